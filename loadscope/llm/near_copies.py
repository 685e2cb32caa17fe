"""Near copies of documents by SimHash fingerprints and a Gray-order hierarchical index.

Two fingerprints link if they differ in at most ``max_bits`` bits.  Distinct
fingerprints are first dealt out by shared masked bit patterns: of
``max_bits + 2`` blocks of bits, any linked pair agrees on at least two whole
blocks.  These patterns are the top nodes of the index.  Below a top node the
fingerprints lie in Gray order, in which neighbours share long bit patterns;
each run of them keeps the bits it has in common, and a search drops the whole
run when those bits alone differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.columns import stored, strings

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
FANOUT = 16
SEARCH_CELLS = 1 << 21


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text`` (A-Z lower-cased): the majority of their hashes' bits; no word: 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle_words + 1, 1)
    runs = map(b" ".join, zip(*(words[i:last + i] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(r, SEED) for r in runs), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, 1 << 16):
        bits = np.unpackbits(hashes[start:start + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        # Runs of 255 rows add up within single bytes, which is much faster.
        whole = len(bits) // 255 * 255
        ones += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        ones += bits[whole:].sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def fingerprints(shingle_words: int = SHINGLE_WORDS):
    """Column function from a text to its fingerprint as a signed 64-bit number."""
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in strings(texts)], np.uint64).view(np.int64))
    return of


def block_masks(max_bits: int) -> np.ndarray:
    """Masks of two of ``max_bits + 2`` blocks of bits, every pair of blocks once."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return np.array([a | b for a, b in combinations(blocks, 2)], np.uint64)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the order of the reflected Gray code."""
    codes = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        codes ^= codes >> np.uint64(shift)
    return codes


def top_nodes(max_bits: int):
    """Give each fingerprint once under every masked pattern that it has."""
    masks = block_masks(max_bits)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            rank = gray_rank(codes).view(np.int64)
            for i, mask in enumerate(masks):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), i, np.int32)), pa.array((codes & mask).view(np.int64)),
                     pa.array(rank), pa.array(codes.view(np.int64))], ["mask", "pattern", "rank", "code"])
    return rows


def close_rows(codes: np.ndarray, end: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows i < j < end[i] whose codes differ in at most ``max_bits`` bits.

    ``codes`` lie in Gray order within each top node, whose rows end at ``end``.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels) < 3:
        bits, shared = levels[-1]
        at = np.arange(0, len(bits), FANOUT)
        every, some = np.bitwise_and.reduceat(bits, at), np.bitwise_or.reduceat(bits, at)
        levels.append((every, np.bitwise_and.reduceat(shared, at) & ~(every ^ some)))
    span = FANOUT ** (len(levels) - 1)
    first = np.arange(len(codes)) + 1
    queries = np.flatnonzero(first < end)
    wide = np.cumsum((end[queries] - 1) // span - first[queries] // span + 1)
    start = 0
    while start < len(queries):
        stop = max(int(np.searchsorted(wide, (wide[start - 1] if start else 0) + SEARCH_CELLS // FANOUT)), start + 1)
        query = queries[start:stop]
        start, size = stop, span
        n = (end[query] - 1) // size - first[query] // size + 1
        query = np.repeat(query, n)
        node = np.arange(len(query)) - np.repeat(np.cumsum(n) - n, n) + first[query] // size
        for depth in range(len(levels) - 1, -1, -1):
            bits, shared = levels[depth]
            keep = np.bitwise_count((codes[query] ^ bits[node]) & shared[node]) <= max_bits
            query, node = query[keep], node[keep]
            if depth:
                size //= FANOUT
                query = np.repeat(query, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                inside = (node * size < end[query]) & ((node + 1) * size > first[query])
                query, node = query[inside], node[inside]
        yield query, node


def groups_of(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The first row that each of ``n`` rows is joined to by ``pairs``, itself included."""
    root = np.arange(n)
    for a, b in pairs:
        while len(a):
            x, y = root[a], root[b]
            differ = x != y
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root != root[root]).any():
                root = root[root]
    return root


def links_within(max_bits: int):
    """Search each top node's fingerprints, and link every one to the first of its group there."""
    def search(sorted_rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        mask, pattern, code = sorted_rows
        new = np.flatnonzero((mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])) + 1
        bounds = np.concatenate([[0], new, [len(code)]])
        end = np.repeat(bounds[1:], np.diff(bounds))
        root = groups_of(len(code), close_rows(code.view(np.uint64), end, max_bits))
        far = root != np.arange(len(code))
        return pa.RecordBatch.from_arrays([pa.array(code[far]), pa.array(code[root[far]])], ["a", "b"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            got = tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("mask", "pattern", "code"))
            held = got if held is None else tuple(map(np.concatenate, zip(held, got)))
            # The last top node may go on in the next batch.
            cut = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
            if len(cut):
                yield search(tuple(x[:cut[-1] + 1] for x in held))
                held = tuple(x[cut[-1] + 1:] for x in held)
        if held is not None and len(held[0]):
            yield search(held)
    return rows


def fingerprint_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all of the distinct ``codes`` within ``max_bits`` bits of each other, directly or in steps."""
    return (codes.mapInArrow(top_nodes(max_bits), "mask int, pattern bigint, rank bigint, code bigint")
            .repartition("mask", "pattern").sortWithinPartitions("mask", "pattern", "rank")
            .mapInArrow(links_within(max_bits), "a bigint, b bigint"))


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, root) for each node that ``links`` (a, b) join to a smaller one; root is the smallest reachable.

    Every round hangs a node's larger neighbours on its smallest neighbour, then
    all its smaller neighbours likewise, until each node hangs on its root.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = stored(small.select("a", F.col("m").alias("b"))
                       .union(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(),
                       "links")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed) and component_id.

    component_id is the smallest id reachable over links of at most ``max_bits``
    bits.  Null and empty texts have fingerprint 0 and link like any other.
    Repeated rows stay repeated; null ids stay, and are never a component_id
    unless the whole component has no other.
    """
    prints = stored(docs.select(F.col(id_col).alias("doc_id"),
                                fingerprints(shingle_words)(F.col(text_col)).alias("fingerprint")), "fingerprints")
    codes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "codes")
    roots = connected(fingerprint_links(codes.select("fingerprint"), max_bits))
    hung = codes.join(roots, codes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    first = hung.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return prints.join(hung.join(first, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
