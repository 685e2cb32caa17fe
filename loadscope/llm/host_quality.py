"""Quality rules on documents, and verdicts on the hosts that they come from.

Each document is measured against simple text rules.  The failures are then
summed by host, each host's failure rate is shrunk towards the fleet's by a
beta prior fitted to all hosts, and hosts that mostly publish failing text
lose the rest of their documents too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.llm.columns import SPACES, fold, stored, strings

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_HOST_FAILURES = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in windows of ``window`` words that occur twice or more."""
    if len(words) <= window:
        return 0
    hashes = fold(np.fromiter(map(hash, words), np.int64, len(words)), window, 0x9E3779B97F4A7C15)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    twice = np.union1d(order[1:][same], order[:-1][same])
    edge[twice] += 1
    edge[twice + window] -= 1
    return int((np.cumsum(edge) > 0).sum())


def measure(text: str) -> tuple[int, int, int, int, int]:
    """The values of MEASURES for one text."""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)] if "\n" in text else []
    return (
        len(words),
        len(text) - sum(text.count(c) for c in SPACES),
        sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def text_measures(text: Column) -> Column:
    """Struct of MEASURES for each text."""
    @F.arrow_udf("struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">")
    def of(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t) for t in strings(texts)], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(MEASURES))], list(MEASURES))
    return of(text)


def breaks_rules(m: Column) -> Column:
    """Whether measures ``m`` fail: too few words, or too many of them in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def host_rates(failures: DataFrame) -> DataFrame:
    """Per host, its documents, failures and failure rate shrunk by an empirical beta prior.

    ``failures`` has columns host and failed.  The prior's mean is the failure
    rate over all hosts; its weight comes from how much the hosts' rates differ
    beyond what chance explains.  Only the prior's sums reach the driver.
    """
    # Stored, so that texts are not measured again, and Spark knows whether hosts are few enough to broadcast.
    hosts = stored(failures.where("host IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")), "host_failures")
    s = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
                  F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("square")).first()
    mean, weight = 0.0, 1.0
    if s.hosts:
        mean = s.bad / s.n
        chance = mean * (1 - mean)
        # Between-host variance by moments: spread of the rates less the binomial part.
        spread = max((s.square - s.n * mean * mean - (s.hosts - 1) * chance) / s.n, 0.0)
        weight = min(max(chance / spread - 1, 1.0), 1e4) if spread > 0 else 1e4
    return hosts.withColumn("failure_rate", (F.col("bad") + F.lit(mean * weight)) / (F.col("n") + F.lit(weight)))


def judge_documents(docs: DataFrame, text_col: str = "text", host_col: str = "source",
                    max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """``docs`` with a struct column ``quality``: the measures, base_failed, host_failed and kept.

    A null text has no words and fails.  A null host has no verdict, so its
    documents stand on their own.  Repeated rows count as often as they occur.
    An input column called quality is replaced; all others stay as they are.
    """
    measured = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "quality"],
                           text_measures(F.col(text_col)).alias("quality"))
    failures = docs.select(F.col(host_col).alias("host"),
                           breaks_rules(text_measures(F.col(text_col))).alias("failed"))
    rejected = host_rates(failures).where(F.col("failure_rate") > max_host_failures).select(
        F.col("host").alias("_rejected_host"))
    joined = measured.join(rejected, F.col(host_col) == F.col("_rejected_host"), "left")
    q, lost = F.col("quality"), F.col("_rejected_host").isNotNull()
    return joined.withColumn("quality", F.struct(
        *[q[m].alias(m) for m in MEASURES], breaks_rules(q).alias("base_failed"), lost.alias("host_failed"),
        (~breaks_rules(q) & ~lost).alias("kept"))).drop("_rejected_host")
