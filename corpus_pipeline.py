"""From raw documents to token files, in five stages.

Each stage takes the documents that the one before kept and returns those that
go on, with the same columns; the last returns each document's place in the
token files. Stages are written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.llm.benchmark_overlap import benchmark_hits
from tabscope.llm.jaccard import similar_documents
from tabscope.llm.jobs import SOURCE_WEIGHTS, tokenizer_text
from tabscope.llm.language import UNDETERMINED, predict_language, train_language_model
from tabscope.llm.mixing import mix_sources
from tabscope.llm.token_files import read_token_files, write_token_files
from tabscope.session import new_output_dir

#: A document goes if more than this share of its words are benchmark passages; below, only the passages go.
MOST_OVERLAP = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a text or without a letter have no language and go."""
    found = predict_language(docs, train_language_model(docs))
    return found.where(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest id stays; of rows that repeat an id and text, one. Documents without an id are no group's smallest and stay."""
    copies = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    return left.dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts benchmark passages out of texts; a document that is mostly passages goes."""
    found = benchmark_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), remove=True)
    length = F.when(F.col("n_hit") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return found.where(F.col("n_hit") <= MOST_OVERLAP * F.col("n_words")).withColumn("n_chars", length).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Orders the documents so that every source has its share by ``SOURCE_WEIGHTS`` at any point, for as long as all last."""
    return mix_sources(docs, SOURCE_WEIGHTS).orderBy("mix_slot", "doc_id").select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes token files in the order of the documents' own files."""
    part = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long")
    placed = docs.select("doc_id", "text", part.alias("part"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    written = write_token_files(placed, tokenizer_text(), [F.col("part"), F.col("file"), F.col("row")])
    return read_token_files(spark, written).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("languages", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("benchmark_passages", remove_benchmark_passages),
    ("mixture", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
