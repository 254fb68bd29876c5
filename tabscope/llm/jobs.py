"""Ready-made jobs of this subpackage: each takes (spark, folder of tables) and applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.llm import attention_lm, benchmark_overlap, jaccard, language, mixing, personal_data, repeats, secret_scan, source_divergence, term_search, token_files, vector_groups

#: Target weights of the sources in the training mixture; every source that isn't listed weighs 1.
SOURCE_WEIGHTS = {"src0": 4, "src1": 3, "src2": 2, "src3": 1}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_text(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition, from ``folder`` or else the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that learns from three quarters of the labelled ones.

    ``held_out`` marks the quarter it never saw: those whose CRC-32 of the id leaves 2 when divided by 4.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train_language_model(docs.where(~held_out))
    return language.predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word sequences."""
    return jaccard.similar_documents(_table(spark, folder, "documents"))


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats ten or more consecutive words of a benchmark item, and of which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_overlap.benchmark_hits(docs, _table(spark, folder, "benchmark"))
    ids = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), ids.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_in_mixed_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in an order in which every source has its share by ``SOURCE_WEIGHTS`` at any point, for as long as all last."""
    return mixing.mix_sources(_table(spark, folder, "documents"), SOURCE_WEIGHTS).orderBy("mix_slot", "doc_id")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files in order of their ids, and returns place, length and checksum of each as read back."""
    docs = _table(spark, folder, "documents")
    written = token_files.write_token_files(docs, tokenizer_text(), [F.col("doc_id")])
    return token_files.read_token_files(spark, written).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_equal_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine similarity is at least 0.93."""
    return vector_groups.near_equal_vectors(_table(spark, folder, "embeddings"))


def _places(spans: Column) -> Column:
    """kind:start:end of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each fixed pattern, a digest of their places, and all places found."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(_places(base), 256).alias("base_sha256"), _places(F.col("secrets")).alias("spans"))


def document_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a language model and by word frequencies, both learnt from nine tenths of them.

    ``held_out`` marks the tenth left out: those whose CRC-32 of the id is divisible by 10.
    """
    docs = _table(spark, folder, "documents")
    learn = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 != 0, F.lit(True))
    found = attention_lm.score_documents(docs, learn, tokenizer_text())
    return found.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 100 bytes that occur earlier in the corpus."""
    return repeats.remove_repeats(_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much the fixed patterns find of each kind, a digest of its places, and all places, those that only the tagger found included."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn_finder(docs))
    base = F.filter("personal", lambda s: s["pattern"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(_places(base), 256).alias("base_sha256"), _places(F.col("personal")).alias("spans"))


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return term_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=20)


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of each source departs from the other sources of its language, and which words set it apart."""
    return source_divergence.source_divergence(_table(spark, folder, "documents"))
