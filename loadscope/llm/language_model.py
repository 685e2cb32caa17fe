"""Log probabilities of texts under a word model of the corpus, as a weighted backoff automaton.

A state is the word just read.  Each word pair of the corpus is an arc that
carries its smoothed probability; for any other next word a failure arc leads,
at the state's own weight, to the start state, whose arcs carry single words.

The automaton grows with the corpus, so no task holds it whole.  Documents are
packed into blocks; every block asks for just the arcs that its texts use, and
the answers come back in the order of the questions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loadscope.llm.columns import stored

BLOCK_CHARS = 8 << 20
#: Text whose arcs make up one part of the automaton.
PART_CHARS = 32 << 20
#: How far the pairs of a state are trusted, and the number of readings for half of that trust.
TRUST = 0.5
HALF_TRUST = 3.0
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
ONE = np.uint64(1)
#: Stands for the end of a text; no word hashes its empty string.
END = xxhash.xxh64_intdigest(b"")


def pack(id_type: pa.DataType):
    """Put documents (id, text, learn) into blocks of about BLOCK_CHARS characters with compressed texts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, learn, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            # Only blocks of equal documents share a key, and these ask for the same arcs.
            key = xxhash.xxh3_128(repr((ids, [len(t) for t in texts])).encode())
            for text in texts:
                key.update(text)
            data = zstandard.compress(b"".join(texts), 6)
            return pa.RecordBatch.from_arrays(
                [pa.array([key.digest()], pa.binary()), pa.array([ids], pa.list_(id_type)),
                 pa.array([[len(t) for t in texts]], pa.list_(pa.int32())), pa.array([learn], pa.list_(pa.bool_())),
                 pa.array([data], pa.binary())], ["block", "ids", "sizes", "learn", "data"])

        for batch in batches:
            for i, text, known in zip(*(c.to_pylist() for c in batch.columns)):
                text = (text or "").encode("utf-8", "surrogatepass").lower()
                if ids and size + len(text) > BLOCK_CHARS:
                    yield block()
                    ids, texts, learn, size = [], [], [], 0
                ids.append(i)
                texts.append(text)
                learn.append(bool(known))
                size += len(text)
        if ids:
            yield block()
    return rows


def arcs_used(sizes: np.ndarray, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of single words (even) and pairs (odd) of all texts in a block, and the tokens of each text.

    Every text reads its words and then the end; its first word follows an end.
    """
    data = memoryview(zstandard.decompress(data))
    ends = np.cumsum(sizes)
    tokens, counts = [], np.zeros(len(sizes), np.int64)
    for n, (start, end) in enumerate(zip(ends - sizes, ends)):
        words = bytes(data[start:end]).split()
        counts[n] = len(words) + 1
        tokens.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))
        tokens.append(np.array([END], np.uint64))
    word = np.concatenate(tokens)
    before = np.roll(word, 1)  # each text ends with END, so the next one starts after it
    with np.errstate(over="ignore"):
        pair = (before * MULTIPLIER + (word ^ (word >> np.uint64(29)))) * MULTIPLIER
    return word & ~ONE, pair | ONE, counts


def questions(parts_log2: int):
    """Per block and part of the hash range, the arcs that it uses in order, and their counts in its learned texts."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                word, pair, counts = arcs_used(np.array(block["sizes"]), block["data"])
                learn = np.repeat(np.array(block["learn"]), counts)
                arcs, at = np.unique(np.concatenate([word, pair]), return_inverse=True)
                seen = np.bincount(at, np.tile(learn, 2), len(arcs)).astype(np.uint32)
                cuts = np.searchsorted(arcs >> np.uint64(64 - parts_log2), np.arange(2 ** parts_log2 + 1))
                pieces = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p for p, _, _ in pieces], pa.int32()),
                     pa.array([block["block"]] * len(pieces), pa.binary()),
                     pa.array([arcs[a:b].tobytes() for _, a, b in pieces], pa.binary()),
                     pa.array([zstandard.compress(seen[a:b].tobytes(), 1) for _, a, b in pieces], pa.binary())],
                    ["part", "block", "arcs", "seen"])
    return rows


def answers(table: pa.Table) -> pa.Table:
    """Corpus counts of the arcs that each block asked for in one part, in the order asked; the first row has the sums."""
    asked = [np.frombuffer(a, np.uint64) for a in table.column("arcs").to_pylist()]
    seen = [np.frombuffer(zstandard.decompress(s), np.uint32) for s in table.column("seen").to_pylist()]
    arcs, at = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(at, np.concatenate(seen), len(arcs)).astype(np.int64)
    words = total[(arcs & ONE) == 0]
    found = np.split(total[at], np.cumsum([len(a) for a in asked])[:-1])
    rest = [0] * (len(asked) - 1)
    return pa.table({"block": table.column("block"), "part": table.column("part"),
                     "counts": pa.array([zstandard.compress(f.tobytes(), 1) for f in found], pa.binary()),
                     "tokens": pa.array([int(words.sum()), *rest], pa.int64()),
                     "words": pa.array([int((words > 0).sum()), *rest], pa.int64())})


def traverse(counts: np.ndarray, word: np.ndarray, pair: np.ndarray, tokens: int, words: int) -> tuple[np.ndarray, ...]:
    """Per token of a block: its corpus count, log10 weight from the start state, and log10 weight on the way taken.

    The state before a token is the token before it, so the states of all texts
    are known at once and the weights of the arcs taken can be read off together.
    """
    seen, together = np.split(counts[np.unique(np.concatenate([word, pair]), return_inverse=True)[1]], 2)
    state = np.roll(seen, 1)  # readings of the word before; the first text follows an end like all others
    single = (seen + 1) / (tokens + words + 1)
    trust = TRUST * state / (state + HALF_TRUST)
    taken = trust * together / np.maximum(state, 1) + (1 - trust) * single
    return seen, np.log10(single), np.log10(taken)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Counts come from all documents for which ``learn`` holds.  base_score takes
    every token by itself, with one added to its count; score is the automaton's
    log10 probability of the text.  A null or empty text has the end token only.
    Repeated rows are scored, and learned from, each time.
    """
    kind = docs.schema[id_col].dataType
    name = kind.simpleString()
    blocks = stored(docs.select(id_col, text_col, learn.alias("learn")).mapInArrow(
        pack(to_arrow_type(kind)), f"block binary, ids array<{name}>, sizes array<int>, learn array<boolean>, data binary"),
        "text_blocks")
    # The range of hashes is cut finer as the corpus grows, so that a part's arcs fit in one task.
    size = blocks.agg(F.sum(F.reduce("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    least = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_CHARS)
    parts_log2 = max(least - 1, 1).bit_length()
    told = stored(blocks.mapInArrow(questions(parts_log2), "part int, block binary, arcs binary, seen binary")
                  .groupBy("part").applyInArrow(answers, "block binary, part int, counts binary, tokens bigint, words bigint"),
                  "arc_counts")
    tokens, words = told.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    def scored(block: pa.Table, told: pa.Table) -> pa.Table:
        out = []
        # Equal blocks of repeated rows ask, and are told, the same.
        by_part = dict(zip(told.column("part").to_pylist(), told.column("counts").to_pylist()))
        counts = np.concatenate([np.frombuffer(zstandard.decompress(c), np.int64) for _, c in sorted(by_part.items())])
        for row in block.to_pylist():
            word, pair, n = arcs_used(np.array(row["sizes"]), row["data"])
            seen, single, taken = traverse(counts, word, pair, tokens, words)
            starts = np.cumsum(n) - n
            out.append(pa.table({
                "doc_id": pa.array(row["ids"], to_arrow_type(kind)), "n_tokens": n,
                "n_known": np.add.reduceat((seen > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(n), tokens, np.int64),
                "base_score": np.add.reduceat(single, starts), "score": np.add.reduceat(taken, starts)}))
        return pa.concat_tables(out)

    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        scored, f"doc_id {name}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
