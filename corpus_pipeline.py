"""Cleaning of a document corpus in stages, each stored before the next one starts.

Documents that fail the quality rules go, one of each group of near copies
stays, documents with benchmark passages go, personal data is replaced, and the
rest is encoded into pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm.columns import documents, stored
from loadscope.llm.contamination import without_passages
from loadscope.llm.host_quality import judge_documents
from loadscope.llm.near_copies import near_copies
from loadscope.llm.personal_data import redact_documents
from loadscope.llm.piece_encoding import default_model, encode_pieces


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and whose host mostly passes them."""
    return judge_documents(docs).where("quality.kept").drop("quality")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; different texts may share an id or have none."""
    key = "row_key"
    while key in docs.columns:
        key = f"_{key}"
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("hash")))
    first = near_copies(keyed, key).where("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).drop(key)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return without_passages(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the piece ids of their text, in place of the text."""
    return encode_pieces(docs, default_model()).drop("text", "decoded")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared folder and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
