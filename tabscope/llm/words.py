"""Words of whole Arrow text columns as numpy arrays: positions and 64-bit hashes, without a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about so many bytes, so temporary arrays stay small.
GROUP_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, _MASK, 256, dtype=np.uint64, endpoint=True) | np.uint64(1)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_class(separators: list[tuple[int, int]]) -> np.ndarray:
    """True for each byte that belongs to a word, given the inclusive ranges of bytes that don't."""
    out = np.ones(256, bool)
    for low, high in separators:
        out[low : high + 1] = False
    return out


#: Words end at ASCII white space only.
SPACED = byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Words are ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = byte_class([(0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F)])
#: Words are ASCII letters and everything beyond ASCII.
LETTERS = byte_class([(0x00, 0x60), (0x7B, 0x7F)])


class Words(NamedTuple):
    """Words of some texts: byte positions in the shared buffer, hashes, and the first word of each text (one more at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its texts; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8), at


def text_groups(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a column into runs of whole texts of about GROUP_BYTES: first row, end row, their bytes, offsets within them."""
    data, at = text_bytes(column)
    row, rows = 0, len(at) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + GROUP_BYTES, "right")) - 1)
        end = min(end, rows)
        yield row, end, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, step in enumerate((_STEP, _STEP_BACK)):
            table = np.full(max(n, GROUP_BYTES), step, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Words of the texts between ``offsets``, with A-Z lower-cased; no word crosses from one text into the next."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    data = _LOWER[data]
    inside = in_word[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):  # long texts in pieces that end with a word
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + GROUP_BYTES, "right")))
        low, high = starts[done], ends[upto - 1]
        power, back = _power_tables(int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * power[: high - low], out=sums[1:])
        s, e = starts[done:upto] - low, ends[done:upto] - low
        hashes[done:upto] = mix((sums[e] - sums[s]) * back[s])
        done = upto
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def spread(first: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``rows`` the places from ``first[row]`` to ``first[row + 1]``, all in one array, and the number in ``rows`` that each belongs to."""
    sizes = first[rows + 1] - first[rows]
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[rows] - ends + sizes, sizes), np.repeat(np.arange(len(rows)), sizes)


def word_texts(data: np.ndarray, words: Words, which: np.ndarray) -> pa.Array:
    """The words numbered ``which``, with A-Z lower-cased."""
    starts, sizes = words.starts[which], words.ends[which] - words.starts[which]
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(which), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[place]]))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words within a text, in order, and the first of each text; shorter texts give one for the whole sequence."""
    h, first = words.hashes, words.first
    count = np.diff(first)
    factors = [np.uint64(pow(_STEP, 3 * k + 5, 1 << 64)) for k in range(size)]
    total = np.zeros(len(h), np.uint64)
    owner_end = np.repeat(first[1:], count)
    here = np.arange(len(h))
    for k, f in enumerate(factors):  # words beyond the end of the text count nothing; only short texts keep such sums
        ok = here + k < owner_end
        moved = np.zeros(len(h), np.uint64)
        moved[: len(h) - k] = h[k:]
        total += np.where(ok, moved * f, np.uint64(0))
    keep = (here + size <= owner_end) | ((here == np.repeat(first[:-1], count)) & np.repeat(count < size, count))
    per_text = np.where(count == 0, 0, np.maximum(count - size + 1, 1))
    return mix(total[keep] + np.uint64(0)), np.concatenate([[0], np.cumsum(per_text)])
