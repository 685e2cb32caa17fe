"""Repeated word sequences across documents, removed everywhere but where they stand first.

Every window of ``length`` words has a Rabin-Karp hash.  Spark counts the
windows, and each that also starts earlier marks its words; marked windows that
touch or overlap merge into one removed stretch.

Texts are packed into blocks once.  A block sends each distinct window once, so
a passage that a third of all documents share costs one row per block, not per
document.  A window holds its least-hashed gram of ``gram`` words; if that gram
occurs only once in the corpus, so does the window.  Grams are counted first,
which spares most windows of unrepeated text the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.columns import SPACES, fold, pieces, stored
from loadscope.llm.repeated_text import Hashes, least_in_windows

LENGTH = 20
GRAM = 8
BLOCK_BYTES = 2_000_000
#: Odd multipliers of the hashes of grams and windows, and of the windows' check.
GRAM_BASE, WINDOW_BASE, CHECK_BASE = 0xC2B2AE3D27D4EB4F, 0x9E3779B97F4A7C15, 0xA0761D6478BD642F

IS_SPACE = np.isin(np.arange(256), list(SPACES.encode()))


class Block:
    """Hashes of the words of some texts, one after another, and which windows lie in one text."""

    def __init__(self, texts: list[bytes], length: int):
        data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
        edges = np.flatnonzero(np.diff(IS_SPACE[data])) + 1
        start, end = edges[::2], edges[1::2]
        self.words = Hashes(data).of(start, end)
        # Where each text's words begin.
        self.first = np.searchsorted(start, np.cumsum([1, *(len(t) + 1 for t in texts)]))
        self.length = length
        text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.inside = text[:len(text) - length + 1] == text[length - 1:] if len(text) >= length else np.zeros(0, bool)

    def least_grams(self, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all grams, and the least one in each window."""
        grams = mixed(fold(self.words, gram, GRAM_BASE))
        return grams, least_in_windows(grams, self.length - gram + 1) if len(self.inside) else grams[:0]

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and check of each window."""
        return (mixed(fold(self.words, self.length, WINDOW_BASE)),
                (fold(mixed(self.words), self.length, CHECK_BASE) >> np.uint64(33)).astype(np.int32))

    def first_places(self, places: np.ndarray, hashes: np.ndarray, checks: np.ndarray) -> np.ndarray:
        """Those of ``places`` whose window does not start at an earlier one of them."""
        _, first, group = np.unique(hashes[places], return_index=True, return_inverse=True)
        earlier = places[first[group]]
        return places[(earlier == places) | (checks[earlier] != checks[places])]


def mixed(hashes: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents, given as (doc_id, text), in blocks of compressed Arrow data in the order of their ids."""
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))
    for batch in batches:
        batch = batch.sort_by("doc_id")
        for a, b in pieces([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()], BLOCK_BYTES):
            part = pa.RecordBatch.from_arrays([batch.column(0)[a:b], batch.column(1)[a:b]], ["doc_id", "text"])
            with pa.BufferOutputStream() as out:
                with pa.ipc.new_stream(out, part.schema, options=options) as writer:
                    writer.write_batch(part)
                yield pa.RecordBatch.from_arrays([pa.array([out.getvalue().to_pybytes()])], ["data"])


def unpacked(data: pa.Scalar) -> tuple[pa.Array, list[bytes]]:
    """Ids and texts of a block."""
    table = pa.ipc.open_stream(data.as_buffer()).read_all().combine_chunks()
    return table["doc_id"].combine_chunks(), [t or b"" for t in table["text"].cast(pa.binary()).to_pylist()]


def gram_rows(length: int, gram: int):
    """The least grams of a block's windows, given as (block, data), and how often each occurs there."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column(0), batch.column(1)):
                block = Block(unpacked(data)[1], length)
                grams, least = block.least_grams(gram)
                wanted = np.unique(least[block.inside])
                values, counts = np.unique(grams, return_counts=True)
                times = np.minimum(counts[np.searchsorted(values, wanted)], 2) if len(wanted) else wanted
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(wanted), number.as_py())), pa.array(wanted.view(np.int64)),
                     pa.array(times.astype(np.int8))], ["block", "gram", "times"])
    return rows


def window_rows(length: int, gram: int):
    """Distinct windows with a repeated gram, given as (block, data, grams), with the place of the first in the block."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data, grams in zip(*(batch.column(c) for c in ("block", "data", "grams"))):
                ids, texts = unpacked(data)
                block = Block(texts, length)
                repeated = grams.values.to_numpy().view(np.uint64)
                places = np.flatnonzero(block.inside & np.isin(block.least_grams(gram)[1], repeated))
                hashes, checks = block.windows()
                places = block.first_places(places, hashes, checks)
                text = np.searchsorted(block.first, places, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[places].view(np.int64)), pa.array(checks[places]), ids.take(pa.array(text)),
                     pa.array(np.full(len(places), number.as_py())), pa.array(places.astype(np.int32))],
                    ["hash", "check", "doc_id", "block", "place"])
    return rows


def kept_rows(length: int):
    """What stays of a block's documents, given as (data, places), the places of windows that start in earlier blocks."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, places in zip(batch.column("data"), batch.column("places")):
                ids, texts = unpacked(data)
                block = Block(texts, length)
                removed = np.zeros(len(block.words) + 1, np.int32)
                if places.is_valid:
                    # Windows outside of places either stand first in the corpus or repeat one of this block.
                    inside = np.flatnonzero(block.inside)
                    again = np.setdiff1d(inside, block.first_places(inside, *block.windows()), assume_unique=True)
                    again = np.union1d(again, places.values.to_numpy())
                    removed[again] += 1
                    removed[again + length] -= 1
                stays = np.cumsum(removed)[:-1] == 0
                kept, gone = [], []
                for text, a, b in zip(texts, block.first[:-1], block.first[1:]):
                    gone.append(b - a - np.count_nonzero(stays[a:b]))
                    words = text.split()
                    kept.append(b" ".join(compress(words, stays[a:b].tolist()) if gone[-1] else words))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(block.first).astype(np.int64)), pa.array(gone, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])
    return rows


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                            gram: int = GRAM) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept, the words that stay, joined by single spaces.

    A word goes if it lies in a window of ``length`` words that also starts
    earlier: in a document with a smaller id, or before in the same one.  Null
    texts have no words, and texts shorter than a window stay whole.  Documents
    without an id come last; of rows with equal ids, one counts as earlier.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    blocks = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
                    .mapInArrow(packed, "data binary").withColumn("block", F.monotonically_increasing_id())
                    .select("block", "data"), "text_blocks")
    grams = blocks.mapInArrow(gram_rows(length, gram), "block bigint, gram bigint, times tinyint")
    repeated = (grams.withColumn("times", F.sum("times").over(Window.partitionBy("gram"))).where("times > 1")
                .groupBy("block").agg(F.collect_list("gram").alias("grams")))
    windows = blocks.join(repeated, "block").select("block", "data", "grams").mapInArrow(
        window_rows(length, gram), f"hash bigint, check int, doc_id {id_type}, block bigint, place int")
    order = Window.partitionBy("hash", "check").orderBy(F.col("doc_id").asc_nulls_last(), "block", "place")
    later = (windows.withColumn("nth", F.row_number().over(order)).groupBy("block")
             .agg(F.collect_list(F.when(F.col("nth") > 1, F.col("place"))).alias("places")))
    return blocks.join(later, "block", "left").select("data", "places").mapInArrow(
        kept_rows(length), f"doc_id {id_type}, n_words bigint, n_removed bigint, kept string")
