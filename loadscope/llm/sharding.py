"""Documents dealt to shards by jump consistent hashing.

A document's key and the number of shards alone decide its shard; no table of
shards is kept.  With one more shard, about one document in that many moves,
and every one that moves goes to the new shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_BYTES = 16


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: follow its jumps until one would lead past the last shard."""
    keys = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    at = np.arange(len(keys))
    with np.errstate(over="ignore"):
        while len(at):
            keys = keys * np.uint64(2862933555777941757) + np.uint64(1)
            draw = ((keys >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
            target = ((shard[at] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
            on = target < shards
            at, keys = at[on], keys[on]
            shard[at] = target[on]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard from 0 to ``shards`` - 1 of any key; keys are hashed first, so that their order does not matter."""
    @F.arrow_udf("int")
    def of(hashes: pa.Array) -> pa.Array:
        return pa.array(jump(hashes.to_numpy(zero_copy_only=False).view(np.uint64), shards).astype(np.int32))
    return of(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot, and grown_shard with one more shard.

    size is the text's UTF-8 bytes plus 16.  slot numbers a shard's documents
    from 0 without gaps.  Each shard is cut into blocks by the key's hash;
    blocks are counted first and then numbered side by side, so no task holds a
    whole shard.  A null text counts as empty; null ids share one shard;
    repeated rows each get a slot.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(id_col)
    place = [shard_of(key, shards).alias("shard"), F.pmod(F.xxhash64(key, F.lit(1)), F.lit(blocks)).alias("block")]
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.select(*place).groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(key.alias("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), *place,
                       shard_of(key, shards + 1).alias("grown_shard"))
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("_row", F.row_number().over(inside)).join(starts, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("_row") - 1).alias("slot"),
                    "grown_shard"))
