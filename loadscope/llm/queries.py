"""Text operators over a folder of tables, as functions of (spark, folder).

Each applies one operator with its production settings to the whole table and
returns a row per document or page, long results as SHA-256 digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm.columns import documents, hex64
from loadscope.llm.contamination import find_passages
from loadscope.llm.hard_negatives import hard_negatives, whole_numbers
from loadscope.llm.host_quality import MEASURES, judge_documents
from loadscope.llm.language_model import score_texts
from loadscope.llm.main_text import main_text
from loadscope.llm.near_copies import near_copies
from loadscope.llm.periodic_runs import periodic_runs
from loadscope.llm.personal_data import BASE_KINDS, personal_spans
from loadscope.llm.piece_encoding import default_model, encode_pieces
from loadscope.llm.repeated_text import remove_repeats
from loadscope.llm.repeated_windows import remove_repeated_windows
from loadscope.llm.sharding import shard_documents
from loadscope.llm.toxicity import THRESHOLD, toxicity

SHARDS = 40


def id_remainder(divisor: int, id_col: str = "doc_id") -> Column:
    """CRC-32 of the id as text, modulo ``divisor``: a fixed way to hold out documents."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the fixed formats, and all spans."""
    found = documents(spark, folder).select("doc_id", personal_spans(spark, F.col("text")).alias("found"))
    of = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(span_list(of(*BASE_KINDS)), 256).alias("base_sha256"),
                        span_list(F.col("found")).alias("spans"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without strings of 400 bytes that occur more than once."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a word model of six sevenths of them."""
    held_out = id_remainder(7) == 2
    return score_texts(documents(spark, folder), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 40 shards, and its shard among 41."""
    return shard_documents(documents(spark, folder), SHARDS).withColumn("law", F.lit("key"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and its edits."""
    return find_passages(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the text that they decode to."""
    return encode_pieces(documents(spark, folder).select("doc_id", "text"), default_model()).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near copies."""
    return near_copies(documents(spark, folder)).withColumn("fingerprint", hex64("fingerprint"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learned from the labels of two thirds of the ids."""
    docs = documents(spark, folder)
    held_out = id_remainder(3) == 1
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(docs, labels).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document, and whether it is kept after its own and its host's verdict."""
    return judge_documents(documents(spark, folder)).select(
        "doc_id", *[f"quality.{c}" for c in (*MEASURES, "base_failed", "kept")])


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return pages.select("page_id", "url", main_text(spark, F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without windows of 20 words that also start earlier."""
    return remove_repeated_windows(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, its strongest run, and digests of all runs and of the collapsed text.

    The strongest run has the most periods; of equal ones, the first and then the
    shortest period.  Its columns are null where a text has no run.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Periods compare exactly: a / b > c / d where a * d > c * b.  Runs are in order, so earlier ones win ties.
    best = F.reduce("runs", F.expr("CAST(NULL AS struct<start:bigint,length:bigint,period:bigint>)"), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def anchor_negatives(embeddings: DataFrame) -> DataFrame:
    """Up to three hard negatives for each of five positives of every 50th vector, scored in steps of 1/256."""
    return hard_negatives(embeddings.select(F.col("vec_id").alias("id"), "label", whole_numbers(F.col("embedding"), 256).alias("vector")),
                          F.col("id") % 50 == 0)
