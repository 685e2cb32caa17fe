"""Benchmark passages in documents, found by q-gram counts and checked by banded alignment.

A region that holds a passage with at most k edits shares at least
(length - q + 1) - k * q character q-grams with it, and all of them lie on
diagonals at most k apart.  So shared q-grams are counted in overlapping bands
of diagonals, bands below that bound are dropped, and the rest are aligned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loadscope.llm.columns import fold, pieces, strings

GRAM = 12
EDIT_RATE = 0.06
BLOCK_BYTES = 8 << 20
SLICE_CHARS = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
FILTER_BITS = 22
#: Shared q-grams counted at a time.
SLICE_SHARED = 1 << 20


def plain(text: str) -> str:
    """Lower case with single spaces, so that layout does not hide a passage."""
    return " ".join(text.lower().split())


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def edits(passages: list[np.ndarray], regions: list[np.ndarray], most: np.ndarray) -> np.ndarray:
    """Fewest edits between each passage and any part of its region, over the diagonals that ``most`` edits can reach.

    Pairs are aligned side by side.  One drops out as soon as it needs more than
    ``most`` edits, and then counts as one more than that.
    """
    length = np.array([len(p) for p in passages])
    # A passage may start or end with its own edits, so regions are padded on both sides.
    regions = [np.pad(r, int(k)) for r, k in zip(regions, most)]
    diagonals = np.array([max(len(r) - n, 0) + 1 for r, n in zip(regions, length)])
    wide = int(diagonals.max())
    passage = np.zeros((len(passages), int(length.max())), np.uint32)
    region = np.zeros((len(passages), passage.shape[1] + wide + 1), np.uint32)
    for i, (p, r) in enumerate(zip(passages, regions)):
        passage[i, :len(p)], region[i, :len(r)] = p, r
    far = passage.shape[1] + 1
    steps = np.arange(wide, dtype=np.int32)
    cost = np.where(steps < diagonals[:, None], 0, far).astype(np.int32)
    out, live = most + 1, np.arange(len(passages))
    for i in range(passage.shape[1]):
        done = length[live] == i
        if done.any() or i % 8 == 0:
            least = cost.min(axis=1)
            out[live[done]] = np.minimum(least, most[live] + 1)[done]
            stays = ~done & (least <= most[live])
            live, cost, region, passage = live[stays], cost[stays], region[stays], passage[stays]
            if not len(live):
                return out
        changed = cost + (region[:, i:i + wide] != passage[:, i:i + 1])
        dropped = np.pad(cost[:, 1:], ((0, 0), (0, 1)), constant_values=far) + 1
        # An added character moves on by one diagonal, at one edit each.
        cost = np.minimum.accumulate(np.minimum(changed, dropped) - steps, axis=1) + steps
    out[live] = np.minimum(cost.min(axis=1), most[live] + 1)
    return out


class Passages(NamedTuple):
    """Benchmark passages that are searched by q-grams of one length, with these in order of hash."""

    gram: int
    numbers: list[int]
    texts: list[str]
    most_edits: np.ndarray
    least_shared: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, texts: list[tuple[int, str]], gram: int, edit_rate: float) -> Passages:
        length = np.array([len(t) for _, t in texts], np.int64)
        k = (edit_rate * length).astype(np.int64)
        hashes = [fold(characters(t), gram, MULTIPLIER) for _, t in texts]
        grams = np.concatenate(hashes)
        order = np.argsort(grams, kind="stable")
        item = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        offset = np.concatenate([np.arange(len(h)) for h in hashes])
        return cls(gram, [n for n, _ in texts], [t for _, t in texts], k, length - gram + 1 - k * gram, grams[order],
                   item[order], offset[order])

    def known(self) -> np.ndarray:
        """Which leading bits occur among the hashes, for a quick look."""
        out = np.zeros(1 << FILTER_BITS, bool)
        out[self.grams >> np.uint64(64 - FILTER_BITS)] = True
        return out


def indexed(texts: list[str | None], gram: int = GRAM, edit_rate: float = EDIT_RATE) -> list[Passages]:
    """Passages by q-gram length: ``gram``, or shorter where a passage with all its edits would share no such q-gram."""
    groups: dict[int, list[tuple[int, str]]] = {}
    for number, text in enumerate(plain(t or "") for t in texts):
        if text:
            most = len(text) // (int(edit_rate * len(text)) + 1)
            groups.setdefault(gram if most >= gram else 1 << most.bit_length() - 1, []).append((number, text))
    return [Passages.of(group, size, edit_rate) for size, group in sorted(groups.items())]


def shared_bands(joined: np.ndarray, starts: np.ndarray, passages: Passages, known: np.ndarray) -> Iterator[np.ndarray]:
    """Rows (text, passage, band) of the bands of diagonals that share enough q-grams; texts begin at ``starts``.

    They come in slices of the texts that overlap by the longest passage, so that
    one of them holds any match whole.  Where many passages share a phrase, slices
    are short.
    """
    hashes = fold(joined, passages.gram, MULTIPLIER)
    hits = np.flatnonzero(known[hashes >> np.uint64(64 - FILTER_BITS)])
    low = np.searchsorted(passages.grams, hashes[hits])
    n = np.searchsorted(passages.grams, hashes[hits], side="right") - low
    hits, low, n = hits[n > 0], low[n > 0], n[n > 0]
    total = np.append(0, np.cumsum(n))
    reach = max(map(len, passages.texts)) + int(passages.most_edits.max())
    a = 0
    while a < len(hits):
        b = max(np.searchsorted(total, total[a] + SLICE_SHARED), np.searchsorted(hits, hits[a] + 2 * reach))
        b = min(b, len(hits))
        entry = np.arange(total[b] - total[a]) + np.repeat(low[a:b] - total[a:b] + total[a], n[a:b])
        at, item = np.repeat(hits[a:b], n[a:b]), passages.item[entry]
        text = np.searchsorted(starts, at, side="right") - 1
        # Bands are twice as wide as the spread of one match, and overlap by half: one of them holds it whole.
        band = (at - starts[text] - passages.offset[entry]) // (2 * passages.most_edits[item] + 1) + reach + 1
        bands = len(joined) + 2 * reach + 2
        key = (text * len(passages.texts) + item) * bands + band
        found, shared = np.unique(np.concatenate([key, key - 1]), return_counts=True)
        pair, band = np.divmod(found, bands)
        enough = shared >= passages.least_shared[pair % len(passages.texts)]
        pair, band = pair[enough], band[enough]
        yield np.stack([pair // len(passages.texts), pair % len(passages.texts), band - reach - 1], axis=1)
        if b == len(hits):
            break
        a = max(a + 1, np.searchsorted(hits, hits[b - 1] - reach))


def whole_words(text: str, start: int, end: int) -> bool:
    return not (text[start - 1:start].isalnum() or text[end:end + 1].isalnum())


def search(texts: Iterable[str], index: list[Passages]) -> dict[tuple[int, int], int]:
    """Edits of the best match by (text number, passage number)."""
    longest = max((len(t) for p in index for t in p.texts), default=0)
    parts = [(n, t[s:s + SLICE_CHARS + 2 * longest]) for n, t in enumerate(map(plain, texts))
             for s in range(0, max(len(t), 1), SLICE_CHARS)]
    known = [p.known() for p in index]
    best: dict[tuple[int, int], int] = {}
    for a, b in pieces([t for _, t in parts], SLICE_CHARS):
        group = [t for _, t in parts[a:b]]
        starts = np.cumsum([0] + [len(t) + 1 for t in group[:-1]])
        # Plain texts hold no line end, so no q-gram of a passage crosses it.
        joined = characters("\n".join(group))
        for passages, filled in zip(index, known):
            for bands in shared_bands(joined, starts, passages, filled):
                unsure: dict[tuple[int, str], list[int]] = {}
                for t, i, band in bands.tolist():
                    number, passage, k = parts[a + t][0], passages.texts[i], int(passages.most_edits[i])
                    key = number, passages.numbers[i]
                    if best.get(key) == 0:
                        continue
                    first = band * (2 * k + 1) - k
                    region = group[t][max(first, 0):first + len(passage) + 8 * k + 4]
                    if k == 0 and len(passage) < GRAM:
                        if group[t].startswith(passage, first) and whole_words(group[t], first, first + len(passage)):
                            best[key] = 0
                    elif passage in region:
                        best[key] = 0
                    elif k:
                        unsure.setdefault((i, region), []).append(number)
                align(unsure, passages, best)
    return best


def align(unsure: dict[tuple[int, str], list[int]], passages: Passages, best: dict[tuple[int, int], int]) -> None:
    """Enter the edits of regions, given as (passage, region) with their texts, where these are few enough."""
    pairs = sorted(unsure, key=lambda pair: len(passages.texts[pair[0]]))
    at = 0
    while at < len(pairs):
        # Pairs of like length go together, as many as fit in bounded memory.
        width = len(pairs[at][1]) + 2 * int(passages.most_edits[pairs[at][0]])
        some = pairs[at:at + max(1, SLICE_CHARS // (2 * width))]
        at += len(some)
        items = np.array([i for i, _ in some])
        costs = edits([characters(passages.texts[i]) for i in items], [characters(r) for _, r in some], passages.most_edits[items])
        for pair, cost, most in zip(some, costs.tolist(), passages.most_edits[items].tolist()):
            for number in unsure[pair] if cost <= most else ():
                key = number, passages.numbers[pair[0]]
                best[key] = min(cost, best.get(key, cost))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", passage_col: str = "text", gram: int = GRAM,
                  edit_rate: float = EDIT_RATE) -> DataFrame:
    """One row (doc_id, item_id, edits) per document and benchmark passage that it holds.

    Upper case and layout do not count; beyond that a passage may differ by
    ``edit_rate`` of its length.  Passages below GRAM characters count where they
    stand as whole words; empty and null ones are never found.  The benchmark goes
    to the executors in blocks of bounded size, each searched for in all documents.
    Null texts hold nothing; repeated rows give repeated results.
    """
    size = benchmark.agg(F.sum(F.octet_length(passage_col))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    out = "doc_id " + docs.schema[id_col].dataType.simpleString() + ", item_id " + \
        benchmark.schema[item_col].dataType.simpleString() + ", edits int"
    results = []
    for block in range(blocks):
        mine = F.pmod(F.xxhash64(item_col, passage_col), F.lit(blocks)) == block
        rows = [tuple(r) for r in benchmark.where(mine).select(item_col, passage_col).collect()]
        sent = docs.sparkSession.sparkContext.broadcast(([i for i, _ in rows], indexed([t for _, t in rows], gram, edit_rate)))

        def found(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, index = sent.value
            for batch in batches:
                best = search(strings(batch.column(1)), index)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([t for t, _ in best], pa.int64())),
                     pa.array([ids[i] for _, i in best], item_type),
                     pa.array(best.values(), pa.int32())], ["doc_id", "item_id", "edits"])

        item_type = to_arrow_type(benchmark.schema[item_col].dataType)
        results.append(docs.select(id_col, text_col).mapInArrow(found, out))
    return reduce(DataFrame.unionAll, results)


def without_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """``docs`` less every document that holds a benchmark passage; rows with a null id are kept."""
    leaks = find_passages(docs, benchmark, id_col=id_col, **how).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs[id_col] == leaks["_leak"], "left_anti")
