"""Clean a table of documents for training, one written stage after another.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps; its result is written and read back before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.byte_pair import encode_texts, read_ranks
from flightlens.llm.credentials import find_secrets, train_forest
from flightlens.llm.decontaminate import find_contamination, without_words
from flightlens.llm.jobs import read_table
from flightlens.llm.languages import identify_languages, learn_languages
from flightlens.llm.similarity_join import similar_documents
from flightlens.sources.storage import new_output_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, changed: Column, text: Column) -> DataFrame:
    """``docs`` with another text, and its length, where it has ``changed``."""
    docs = docs.withColumn("__changed", changed).withColumn("text", F.when(changed, text).otherwise(F.col("text")))
    return docs.withColumn("n_chars", F.when(F.col("__changed"), F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no language; fill in a missing ``lang``."""
    found = identify_languages(docs.select(*COLUMNS), learn_languages(docs))
    found = found.where("lang_pred <> 'und'").withColumn("lang", F.coalesce("lang", "lang_pred"))
    return found.select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates:
    four fifths of their five-word sequences are the same. A row stored several
    times stays once."""
    kept = similar_documents(docs, n=5, percent=80).where("doc_id = component_id").groupBy("doc_id").count().checkpoint()
    docs = docs.select(*COLUMNS)
    once, again = (docs.join(kept.where(rows), "doc_id", "left_semi") for rows in ("count = 1", "count > 1"))
    return once.union(again.dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that largely repeat the benchmark, and cut its passages from
    the others that hold some."""
    found = find_contamination(docs.select(*COLUMNS), read_table(spark, data_dir, "benchmark")).where("not contaminated")
    return _with_text(found, F.size("removal_spans") > 0, without_words("text", "removal_spans"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    found = find_secrets(docs.select(*COLUMNS), train_forest(docs))
    return _with_text(found, F.col("n_secrets") > 0, F.col("redacted_text"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, ready for training."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = read_ranks(lines)
    return encode_texts(docs.select(*COLUMNS), ranks, keep=["doc_id", "lang", "source"], with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("byte-level encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, folder = read_table(spark, data_dir, "documents"), new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
