"""A character tagger: a bidirectional LSTM whose scores feed a conditional random field, trained and run in numpy.

Texts are tagged in windows that overlap by half. Where two windows cover a
character, their scores are averaged, each weighted by the distance to its
window's nearer edge; the best tags are then found over the joined scores, so a
span may cross any number of windows.
"""

from __future__ import annotations

import numpy as np

#: Characters in a window; the next one starts half a window later.
WINDOW = 96
HIDDEN = 24
_STEP = WINDOW // 2

_IDS = np.arange(130, dtype=np.int64)
_IDS[65:91] += 32  # upper case as lower case
_IDS[48:58] = 48  # all digits alike
#: Input number of the places beyond a text's end.
PADDING = 129


def character_ids(text: str) -> np.ndarray:
    """Input numbers of a text's characters: ASCII without case and with all digits alike, and one number for everything else."""
    return _IDS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


def initial_weights(kinds: int, seed: int = 1) -> dict[str, np.ndarray]:
    """Small random weights for ``kinds`` kinds of spans. Tags: 0 outside, then a first and an inner tag for each kind."""
    rng, tags = np.random.default_rng(seed), 2 * kinds + 1
    shapes = {"input": (2, len(_IDS), 4 * HIDDEN), "recurrent": (2, HIDDEN, 4 * HIDDEN), "output": (2 * HIDDEN, tags), "bias": (tags,), "transition": (tags, tags)}
    out = {name: (rng.normal(size=shape) * 0.1).astype(np.float32) for name, shape in shapes.items()}
    out["input"][:, :, HIDDEN : 2 * HIDDEN] += 1  # remember at first
    return out


def _transitions(weights: dict[str, np.ndarray]) -> np.ndarray:
    """Transition scores; an inner tag follows only tags of its own kind."""
    tags = np.arange(len(weights["bias"]))
    kind = (tags + 1) // 2
    inner = (tags > 0) & (tags % 2 == 0)
    return np.where(inner[None] & (kind[:, None] != kind[None]), np.float32(-1e4), weights["transition"])


def _run(weights: dict[str, np.ndarray], ids: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """Outputs (place, direction, window, hidden) of both directions, each in its own reading order; with ``keep`` also what the gradient needs."""
    both = np.stack([ids, ids[:, ::-1]])
    sides = np.arange(2)[:, None]
    h = c = np.zeros((2, len(ids), HIDDEN), weights["input"].dtype)
    out, steps = np.empty((ids.shape[1], *h.shape), h.dtype), []
    scale = np.repeat(np.array([0.5, 1], h.dtype), [3 * HIDDEN, HIDDEN])
    for t in range(ids.shape[1]):
        a = np.tanh((weights["input"][sides, both[:, :, t]] + h @ weights["recurrent"]) * scale)
        a[..., : 3 * HIDDEN] = a[..., : 3 * HIDDEN] * 0.5 + 0.5
        i, f, o, g = np.split(a, 4, axis=-1)
        before, c = c, f * c + i * g
        squashed = np.tanh(c)
        if keep:
            steps.append((a, before, squashed, h))
        h = out[t] = o * squashed
    return out, steps


def tag_scores(weights: dict[str, np.ndarray], ids: np.ndarray) -> np.ndarray:
    """(window, place, tag) scores of windows of input numbers."""
    h, _ = _run(weights, ids)
    joined = np.concatenate([h[:, 0], h[::-1, 1]], axis=-1)
    return (joined @ weights["output"] + weights["bias"]).transpose(1, 0, 2)


def gradient(weights: dict[str, np.ndarray], ids: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean negative log-likelihood a window of the given tags, and its gradient."""
    n, places = ids.shape
    h, steps = _run(weights, ids, keep=True)
    joined = np.concatenate([h[:, 0], h[::-1, 1]], axis=-1)
    scores = joined @ weights["output"] + weights["bias"]  # place, window, tag
    moves = _transitions(weights)

    top = scores.max(axis=2, keepdims=True)
    odds, move_odds = np.exp(np.maximum(scores - top, -60)), np.exp(moves)
    ahead, behind, size = np.empty_like(scores), np.ones_like(scores), np.empty((places, n, 1), scores.dtype)
    for t in range(places):
        ahead[t] = odds[t] * (ahead[t - 1] @ move_odds if t else 1)
        size[t] = ahead[t].sum(axis=1, keepdims=True)
        ahead[t] /= size[t]
    for t in reversed(range(1, places)):
        behind[t - 1] = (odds[t] * behind[t] / size[t]) @ move_odds.T
    right = tags.T
    own = np.take_along_axis(scores, right[:, :, None], 2).sum(dtype=np.float64) + moves[right[:-1], right[1:]].sum(dtype=np.float64)
    loss = float((np.log(size).sum(dtype=np.float64) + top.sum(dtype=np.float64) - own) / n)

    k = len(moves)
    d_moves = move_odds * (ahead[:-1].reshape(-1, k).T @ (odds * behind / size)[1:].reshape(-1, k))
    d_moves -= np.bincount((right[:-1] * k + right[1:]).ravel(), minlength=k * k).reshape(k, k).astype(d_moves.dtype)
    d_scores = ahead * behind - (right[:, :, None] == np.arange(k))
    d_scores /= n
    d_joined = d_scores @ weights["output"].T
    found = {"output": np.tensordot(joined, d_scores, ((0, 1), (0, 1))), "bias": d_scores.sum((0, 1)), "transition": d_moves / n, "input": np.zeros_like(weights["input"]), "recurrent": np.zeros_like(weights["recurrent"])}

    d_out = np.stack([d_joined[..., :HIDDEN], d_joined[::-1, :, HIDDEN:]], axis=1)
    both = np.stack([ids, ids[:, ::-1]])
    d_h = d_c = np.zeros_like(h[0])
    d_inputs = np.empty((places, 2, n, 4 * HIDDEN), h.dtype)
    for t in reversed(range(places)):
        a, before, squashed, last = steps[t]
        i, f, o, g = np.split(a, 4, axis=-1)
        d_h = d_h + d_out[t]
        d_c = d_c + d_h * o * (1 - squashed**2)
        d_a = d_inputs[t] = np.concatenate([d_c * g * i * (1 - i), d_c * before * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], axis=-1)
        found["recurrent"] += last.transpose(0, 2, 1) @ d_a
        d_h, d_c = d_a @ weights["recurrent"].transpose(0, 2, 1), d_c * f
    for side in range(2):
        order = np.argsort(both[side].T, axis=None, kind="stable")
        of = both[side].T.ravel()[order]
        first = np.flatnonzero(np.diff(of, prepend=-1))
        found["input"][side, of[first]] = np.add.reduceat(d_inputs[:, side].reshape(-1, 4 * HIDDEN)[order], first)
    return loss, found


def train(ids: np.ndarray, tags: np.ndarray, kinds: int, steps: int = 240, batch: int = 128, rate: float = 0.01, seed: int = 1) -> dict[str, np.ndarray]:
    """Weights after ``steps`` batches, taken in turn from all windows in random order; every weight has its own step size, and the rate falls to zero."""
    weights, rng = initial_weights(kinds, seed), np.random.default_rng(seed)
    mean, spread = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    left = np.zeros(0, np.int64)
    for turn in range(1, steps + 1):
        if len(left) < batch:
            left = np.concatenate([left, rng.permutation(len(ids))])
        some, left = left[:batch], left[batch:]
        _, found = gradient(weights, ids[some], tags[some])
        size = np.sqrt(sum(float((g**2).sum()) for g in found.values()))
        for name, g in found.items():
            g = g * min(1.0, 5.0 / max(size, 1e-9))
            mean[name] += 0.1 * (g - mean[name])
            spread[name] += 0.01 * (g**2 - spread[name])
            step = rate * (1 - (turn - 1) / steps) * mean[name] / (1 - 0.9**turn)
            weights[name] -= (step / (np.sqrt(spread[name] / (1 - 0.99**turn)) + 1e-8)).astype(np.float32)
    return weights


def best_tags(weights: dict[str, np.ndarray], scores: np.ndarray) -> np.ndarray:
    """(row, place): the most likely tags for rows of joined scores."""
    moves, places = _transitions(weights), scores.shape[1]
    best = scores[:, 0]
    came = np.empty((places, *best.shape), np.int8)
    for t in range(1, places):
        options = best[:, :, None] + moves
        came[t] = options.argmax(1)
        best = options.max(1) + scores[:, t]
    out = np.empty(scores.shape[:2], np.int8)
    out[:, -1] = best.argmax(1)
    rows = np.arange(len(scores))
    for t in reversed(range(1, places)):
        out[:, t - 1] = came[t, rows, out[:, t]]
    return out


def text_windows(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """First places of the windows of a text that hold a wanted character."""
    starts = np.arange(max(1, -(-(len(ids) - _STEP) // _STEP))) * _STEP
    sums = np.concatenate([[0], np.cumsum(wanted)])
    return starts[sums[np.minimum(starts + WINDOW, len(ids))] > sums[starts]]


def window_ids(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The windows' input numbers, padded beyond the text's end."""
    place = starts[:, None] + np.arange(WINDOW)
    return np.where(place < len(ids), ids[np.minimum(place, len(ids) - 1)], PADDING)


def tagged_spans(weights: dict[str, np.ndarray], texts: list[np.ndarray], wanted: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """(kind from 0, start, end) of each text's spans, looked for in the windows that hold a wanted character."""
    starts = [text_windows(ids, w) if len(ids) else np.zeros(0, np.int64) for ids, w in zip(texts, wanted, strict=True)]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    text, start = np.repeat(np.arange(len(texts)), [len(s) for s in starts]), np.concatenate([*starts, np.zeros(0, np.int64)])
    if not len(start):
        return found
    tags = len(weights["bias"])
    runs = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(start, prepend=-WINDOW) != _STEP))
    sizes = np.diff(runs, append=len(start))
    lengths = (sizes - 1) * _STEP + WINDOW
    offset = np.cumsum(lengths) - lengths
    at = np.repeat(offset - start[runs], sizes) + start
    weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)
    scores, weighed = np.zeros((lengths.sum(), tags), np.float32), np.zeros(lengths.sum(), np.float32)
    turn = np.arange(len(start)) - np.repeat(runs, sizes)
    for k in range(0, len(start), 512):
        some = slice(k, k + 512)
        ids = np.concatenate([window_ids(texts[t], start[some][text[some] == t]) for t in np.unique(text[some])])
        new = tag_scores(weights, ids) * weight[:, None]
        for odd in (0, 1):  # every other window of a run: these don't overlap
            rows = turn[some] % 2 == odd
            place = at[some][rows][:, None] + np.arange(WINDOW)
            scores[place] += new[rows]
            weighed[place] += weight
    scores /= weighed[:, None]

    order = np.argsort(lengths, kind="stable")
    done = 0
    while done < len(order):
        upto = done + 1
        while upto < len(order) and lengths[order[upto]] * (upto + 1 - done) <= 1 << 17:
            upto += 1
        some = order[done:upto]
        done = upto
        place = np.arange(lengths[some[-1]])
        inside = place < lengths[some][:, None]
        padded = np.where(inside[:, :, None], scores[np.minimum(offset[some][:, None] + place, len(scores) - 1)], np.where(np.arange(tags) == 0, np.float32(0), np.float32(-1e4)))
        for run, row in zip(some.tolist(), best_tags(weights, padded), strict=True):
            of, first = int(text[runs[run]]), int(start[runs[run]])
            kind = (row.astype(np.int64) + 1) // 2
            opens = np.flatnonzero((kind > 0) & ((row % 2 == 1) | (np.diff(kind, prepend=0) != 0)))
            for a in opens.tolist():
                b = a + 1
                while b < len(row) and kind[b] == kind[a] and row[b] % 2 == 0:
                    b += 1
                found[of].append((int(kind[a]) - 1, first + a, min(first + b, len(texts[of]))))
    return [sorted(spans, key=lambda s: s[1:]) for spans in found]
