"""Long repeated passages, found with run-compressed Burrows-Wheeler transforms.

Every string of ``length`` bytes belongs to the anchor at its least-hashed gram,
so equal strings share an anchor at the same place.  Strings around an anchor
that all contain one core are handled together: passages with equal cores meet
in one index, where only what stands left and right of the core is compared.
Cores with too many different passages for an index have their strings counted
one by one.

The index sorts all suffixes of its passages and keeps the transform's run ends.
Inside a run, the longest match of a suffix is one shorter than that of the
suffix that starts one symbol earlier, and its partner moves along; so matches
are compared only at run ends, and streamed from there through the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.columns import stored

LENGTH = 400
GRAM = 16
#: Strings handled together: their starts differ by less than this.
SPAN = 192
INDEX_SYMBOLS = 1 << 20
MULTIPLIER = 0xD6E8FEB86659FD93
#: A random number for each byte value, the same ones everywhere.
BYTES = np.random.Generator(np.random.PCG64(3)).integers(0, 2 ** 64, 256, np.uint64)


@lru_cache(2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of MULTIPLIER and of its inverse, modulo 2**64."""
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    out = []
    for base in (MULTIPLIER, inverse):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return tuple(out)


class Hashes:
    """Hashes of any stretch of one text."""

    def __init__(self, data: np.ndarray):
        n = 1 << max(len(data) + 1, 1 << 16).bit_length()
        up, self.down = powers(n)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTES[data] * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.down[start]
        return (x ^ (x >> np.uint64(32))) * np.uint64(0x9FB21C651E98DF25)


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    step = 1
    least = values
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return np.minimum(least[:len(values) - width + 1], least[width - step:]) if width > step else least


def passages(data: np.ndarray, length: int = LENGTH, span: int = SPAN) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring strings: (core hash, passage hash, first start, last start, core start)."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = Hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    # The high half orders grams by hash, the low half breaks ties by place.
    order = (hashes.of(at, at + GRAM) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    anchor = (least_in_windows(order, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.arange(len(anchor))
    part = (anchor - start) // span
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])))
    first, last = start[new], np.append(start[new[1:]], len(start)) - 1
    core = anchor[new] - part[new] * span
    # All strings of a group start in (core - span, core]: each of them holds this stretch.
    key = hashes.of(core, core - span + 1 + length)
    whole = hashes.of(first, last + length) ^ (last - first).astype(np.uint64) ^ ((core - first) << 20).astype(np.uint64)
    return key.view(np.int64), whole.view(np.int64), first, last, core


def matches(groups: np.ndarray, texts: list[np.ndarray], length: int) -> np.ndarray:
    """Where strings of ``length`` symbols start that also start elsewhere in a text of the same group.

    ``texts`` hold symbols up to 256; the last, 256, stands for the core.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes) - 1
    symbols = np.zeros(sizes.sum(), np.int64)
    symbols[np.delete(np.arange(len(symbols)), ends)] = np.concatenate(texts)
    core = symbols == 256
    symbols[core] = 256 + np.repeat(groups, sizes)[core]
    symbols[ends] = -1 - np.arange(len(ends))  # each text ends differently
    # Suffix order by doubling.
    rank, width, n = np.unique(symbols, return_inverse=True)[1], 1, len(symbols)
    while True:
        following = np.append(rank[width:], np.zeros(min(width, n), np.int64))[:n]
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(0, key[1:] != key[:-1]))
        if rank[order[-1]] == n - 1:
            break
        width *= 2
    # Run ends of the transform: where the symbol before a suffix differs from that before its neighbour in order.
    before = symbols[order - 1]
    run_end = np.append(True, before[1:] != before[:-1])
    at = order[run_end]
    partner = order[np.flatnonzero(run_end) - 1]
    partner[0] = at[0]
    # Lengths of the matches at run ends, by comparing ever longer steps.
    match = np.zeros(len(at), np.int64)
    live = np.flatnonzero(at != partner)
    padded = np.append(symbols, np.full(2 * length + 2, np.iinfo(np.int64).min))
    while len(live):
        same = padded[at[live] + match[live]] == padded[partner[live] + match[live]]
        live = live[same]
        match[live] += 1
    # Stream: between run ends the match shrinks by one per symbol, and the partner moves along.
    by_place = np.argsort(at)
    at, partner, match = at[by_place], partner[by_place], match[by_place]
    place = np.arange(n)
    source = np.searchsorted(at, place, side="right") - 1
    long = match[source] - (place - at[source]) >= length
    found = np.zeros(n, bool)
    found[place[long]] = True
    found[(partner[source] + place - at[source])[long]] = True
    return found


def packed(text: str = "_text") -> F.Column:
    """Compressed UTF-8 bytes of a text, for shuffles that carry whole texts."""
    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([zstandard.compress(t or b"", 3) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())
    return of(F.col(text))


def packed_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compressed texts, given as (text_id, text); of equal texts in a task only the first."""
    seen: set[int] = set()
    for batch in batches:
        ids, data = [], []
        for number, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            if number not in seen:
                seen.add(number)
                ids.append(number)
                data.append(zstandard.compress(text.as_py() or b"", 3))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(data, pa.binary())], ["text_id", "data"])


PLACES = "text_id bigint, key bigint, passage bigint, first int, last int, core int"


def places(length: int, span: int):
    """Passages of each text, given as (text_id, text)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found, number = [], []
            for i, text in enumerate(batch.column(1).cast(pa.binary())):
                got = passages(np.frombuffer(text.as_py() or b"", np.uint8), length, span)
                if len(got[0]):
                    found.append(got)
                    number.append(np.full(len(got[0]), ids[i]))
            if found:
                key, passage, *spots = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(number)), pa.array(key), pa.array(passage),
                     *(pa.array(s.astype(np.int32)) for s in spots)],
                    ["text_id", "key", "passage", "first", "last", "core"])
    return rows


SURROUNDINGS = "key bigint, passage bigint, before binary, after binary"
#: Cores with more different passages than this get no index.
GROUP_PASSAGES = 2048


def surroundings(length: int, span: int):
    """What stands before and after the core of each wanted passage of a text, given as (data, wanted)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, wanted in zip(batch.column(0), batch.column(1)):
                text = zstandard.decompress(data.as_py())
                for w in wanted.as_py():
                    core, after = w["core"], w["core"] - span + 1 + length
                    out.append((w["key"], w["passage"], text[w["first"]:core], text[after:w["last"] + length]))
                if len(out) > 20_000:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), KINDS)], NAMES)
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), KINDS)], NAMES)
    return rows


KINDS = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
NAMES = ("key", "passage", "before", "after")


def single_strings(length: int):
    """Hash of each string of the wanted passages of a text, given as (data, wanted), and its distance from the core."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, wanted in zip(batch.column(0), batch.column(1)):
                hashes = Hashes(np.frombuffer(zstandard.decompress(data.as_py()), np.uint8))
                key, passage, first, last, core = (
                    np.array([w[c] for w in wanted.as_py()], np.int64) for c in ("key", "passage", "first", "last", "core"))
                n = last - first + 1
                start = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(key, n)), pa.array(np.repeat(passage, n)),
                     pa.array((np.repeat(core, n) - start).astype(np.int32)),
                     pa.array(hashes.of(start, start + length).view(np.int64))], ["key", "passage", "distance", "string"])
    return rows


def counted_repeats(strings: DataFrame) -> DataFrame:
    """Ranges of distances from the core whose strings also stand in another passage."""
    often = strings.groupBy("string").agg(F.min("passage").alias("a"), F.max("passage").alias("b")).where("a != b")
    # Ranges begin and end where the next distance is missing.
    edges = lambda step: F.array_sort(F.array_except("at", F.transform("at", lambda d: d + step)))
    return (strings.join(often.select("string"), "string", "left_semi").groupBy("key", "passage")
            .agg(F.collect_set("distance").alias("at"))
            .select("key", "passage", F.explode(F.arrays_zip(edges(-1).alias("far"), edges(1).alias("near"))).alias("range"))
            .select("key", "passage", "range.far", "range.near"))


def repeats(span: int):
    """Search passages, sorted by group, in indexes of whole groups; give the strings' distances from the core."""
    def search(groups: list[list[tuple[int, int, bytes, bytes]]]) -> pa.RecordBatch:
        rows = [(g, key, passage, before, after) for g, group in enumerate(groups) for key, passage, before, after in group]
        texts = [np.concatenate([np.frombuffer(b, np.uint8).astype(np.int64), [256], np.frombuffer(a, np.uint8)])
                 for *_, b, a in rows]
        found = matches(np.array([r[0] for r in rows]), texts, span)
        out, at = [], 0
        for (_, key, passage, before, _), text in zip(rows, texts):
            hit = np.flatnonzero(np.diff(found[at:at + len(before) + 1], prepend=False, append=False))
            out += [(key, passage, len(before) - a, len(before) - b + 1) for a, b in zip(hit[::2].tolist(), hit[1::2].tolist())]
            at += len(text) + 1
        return pa.RecordBatch.from_pylist([dict(zip(("key", "passage", "far", "near"), r)) for r in out], pa.schema(
            [("key", pa.int64()), ("passage", pa.int64()), ("far", pa.int32()), ("near", pa.int32())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, group, last, size = [], {}, None, 0
        for batch in batches:
            for key, passage, before, after in zip(*(batch.column(c).to_pylist() for c in NAMES)):
                if key != last:
                    if len(group) > 1:
                        groups.append(list(group.values()))
                        size += sum(len(b) + len(a) + 2 for *_, b, a in groups[-1])
                    if size > INDEX_SYMBOLS:
                        yield search(groups)
                        groups, size = [], 0
                    group, last = {}, key
                group[passage] = key, passage, before, after
        if len(group) > 1:
            groups.append(list(group.values()))
        if groups:
            yield search(groups)
    return rows


def cut(length: int):
    """Each text's size, removed bytes and runs, and the rest, given as (data, starts)."""
    names = ("n_bytes", "n_removed", "n_spans", "kept")

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")
    def of(data: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, ranges in zip(data, starts):
            text = zstandard.decompress(text.as_py())
            spans: list[list[int]] = []
            for r in sorted((r["first"], r["last"] + length) for r in ranges.as_py() or ()):
                if spans and r[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], r[1])
                else:
                    spans.append(list(r))
            edges = [0, *(x for s in spans for x in s), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((len(text), len(text) - len(kept), len(spans), kept))
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in out], pa.int64() if i < 3 else pa.binary()) for i in range(4)], list(names))
    return of


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   span: int = SPAN, group_passages: int = GROUP_PASSAGES) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept, the bytes that stay.

    A byte goes if it lies in a string of ``length`` bytes that starts more than
    once in all texts.  Null and short texts stay whole.  Repeated rows count as
    copies of each other.  ``span`` is at most half of ``length``.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")).withColumn(
        "text_id", F.xxhash64("_text"))
    found = texts.select("text_id", "_text").mapInArrow(places(length, span), PLACES)
    cores = stored(found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("passage").alias("a"), F.max("passage").alias("b"))
                   .where("n > 1").select("key", "n", (F.col("a") != F.col("b")).alias("mixed")), "repeated_cores")
    marked = stored(found.join(cores, "key"), "repeated_places")
    # Passages that occur twice as they are need no search; they still serve as partners for others.
    mixed = marked.where("mixed").groupBy("key", "passage").agg(
        F.count(F.lit(1)).alias("copies"), F.max("n").alias("n"),
        F.min(F.struct("text_id", "first", "last", "core")).alias("at"))
    mixed = stored(mixed, "mixed_passages")
    large = stored(mixed.where(F.col("n") > group_passages).groupBy("key").agg(F.count(F.lit(1)).alias("passages"))
                   .where(F.col("passages") > group_passages).select("key"), "large_cores")
    once = texts.select("text_id", "_text").mapInArrow(packed_once, "text_id bigint, data binary")

    def with_texts(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy(F.col("at.text_id").alias("text_id")).agg(F.collect_list(F.struct(
            "key", "passage", F.col("at.first").alias("first"), F.col("at.last").alias("last"),
            F.col("at.core").alias("core"))).alias("wanted"))
        return once.join(wanted, "text_id").select("data", "wanted")

    searched = (with_texts(mixed.join(large, "key", "left_anti")).mapInArrow(surroundings(length, span), SURROUNDINGS)
                .repartition("key").sortWithinPartitions("key")
                .mapInArrow(repeats(span), "key bigint, passage bigint, far int, near int"))
    if not large.isEmpty():
        strings = with_texts(mixed.join(large, "key", "left_semi")).mapInArrow(
            single_strings(length), "key bigint, passage bigint, distance int, string bigint")
        searched = searched.union(counted_repeats(stored(strings, "single_strings")))
    data = texts.select("doc_id", "text_id", packed().alias("data"))
    whole = marked.where("NOT mixed").select("text_id", "first", "last")
    copied = marked.join(mixed.where("copies > 1").select("key", "passage"), ["key", "passage"]).select(
        "text_id", "first", "last")
    partly = marked.where("mixed").join(searched, ["key", "passage"]).select(
        "text_id", (F.col("core") - F.col("far")).alias("first"), (F.col("core") - F.col("near")).alias("last"))
    starts = whole.union(copied).union(partly).groupBy("text_id").agg(
        F.collect_set(F.struct("first", "last")).alias("starts"))
    return data.join(starts, "text_id", "left").select("doc_id", cut(length)("data", "starts").alias("_cut")).select(
        "doc_id", "_cut.*")
