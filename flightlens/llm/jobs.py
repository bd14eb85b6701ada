"""Runnable jobs: each applies one operator to the tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.byte_pair import encode_texts, read_ranks
from flightlens.llm.decontaminate import find_contamination
from flightlens.llm.language_model import score_texts
from flightlens.llm.languages import identify_languages, learn_languages
from flightlens.llm.licences import scan_licences
from flightlens.llm.credentials import find_secrets, train_forest
from flightlens.llm.personal_data import find_personal_data, train_model
from flightlens.llm.quality import rate_quality
from flightlens.llm.similarity_join import similar_documents
from flightlens.llm.token_counts import count_tokens
from flightlens.llm.toxicity import learn_toxicity, score_toxicity
from flightlens.sources import storage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder. Texts differ in length by orders of magnitude, so
    few of them go to a Python worker at once."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words and benchmark items it shares with the benchmark."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                              keep=["doc_id"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the group of nearly equal documents it belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the credentials in its text and where they stand."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_secrets(docs, train_forest(docs)).drop("text", "redacted_text")


def byte_pair_ids(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per document, its tokens under the multilingual byte-level vocabulary."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return encode_texts(read_table(spark, data_dir, "documents"), read_ranks(lines), keep=["doc_id"])


def token_counts(spark: SparkSession, data_dir: str, folder: str | None = None, cache: str | None = None) -> DataFrame:
    """Per document, its length in tokens; ``cache`` keeps the counts for later runs."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    cache = cache or storage.new_output_dir(spark, "token_counts")
    return count_tokens(read_table(spark, data_dir, "documents"), definition, cache, keep=["doc_id"])


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its language, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model, keep=["doc_id"]).withColumn("held_out", held_out)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licences it names."""
    return scan_licences(read_table(spark, data_dir, "documents"), keep=["doc_id"])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the personal data in its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_personal_data(docs, train_model(docs), keep=["doc_id"])


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the quality rules' figures and whether it is kept."""
    return rate_quality(read_table(spark, data_dir, "documents"), keep=["doc_id"], labels=read_table(spark, data_dir, "labels"))


def language_model_scores(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per document, its log-probability under models of the documents that are not held out."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = read_ranks(lines)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_texts(docs, ~held_out, ranks, keep=["doc_id"]).withColumn("held_out", held_out)


def toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Per document, how likely it is toxic, learned from the labelled documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out), "doc_id", "toxic")
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "patterns")
