"""Periodic runs: stretches of a text in which the same words come round three times or more.

The smallest rotation of a run's repeated part is a Lyndon word, and under one
of the two orders of the words (any order and its reverse) the longest Lyndon
word at its place ends there.  Sorting suffixes by Baier's method begins with
groups of suffixes that share their longest Lyndon word, so its first phase
alone gives these words for every place.  A Lyndon word that stands twice in a
row is a root; common extensions to both sides turn it into the whole run.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from loadscope.llm.columns import fold, pieces

MIN_WORDS = 24
MIN_TIMES = 3
BATCH_BYTES = 1_000_000
BASE = 0x9E3779B97F4A7C15


def lyndon_lengths(text: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place.

    Groups hold the places that start with the same Lyndon word, and are taken
    from the highest down.  The highest group's words are final; each joins the
    word of the nearest open place before it, which thereby rises to a new
    group just above its old one.
    """
    symbols, rank = np.unique(text, return_inverse=True)
    n, groups = len(text), len(symbols)
    members = [m.tolist() for m in np.split(np.argsort(rank, kind="stable"), np.cumsum(np.bincount(rank))[:-1])] if n else []
    group, size = rank.tolist(), [1] * groups
    below, above = list(range(-1, groups - 1)), list(range(1, groups + 1))
    before, after = list(range(-1, n)), list(range(1, n + 2))  # open places; n and -1 stand for the ends
    out = [0] * n
    top = groups - 1
    while top >= 0:
        length, joined = size[top], {}
        for place in members[top]:
            if group[place] != top:
                continue
            out[place] = length
            left, right = before[place], after[place]
            before[right] = left
            if left >= 0:
                after[left] = right
                joined[left] = joined.get(left, 0) + 1
        # Places before whose word more copies follow come higher; those of one group stay in order.
        rising: dict[tuple[int, int], list[int]] = {}
        for place, copies in joined.items():
            rising.setdefault((copies, group[place]), []).append(place)
        for copies, old in sorted(rising, reverse=True):
            new = len(size)
            places = rising[copies, old]
            members.append(places)
            size.append(size[old] + copies * length)
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = new
            for place in places:
                group[place] = new
        members[top] = []
        top = below[top]
    return np.array(out, np.int64)


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start of two arrays, compared in growing steps."""
    n, done, step = min(len(a), len(b)), 0, 64
    while done < n:
        end = min(done + step, n)
        differ = np.flatnonzero(a[done:end] != b[done:end])
        if len(differ):
            return done + int(differ[0])
        done, step = end, 2 * step
    return n


def squares(text: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Places where the next ``length`` words stand twice in a row, by their hashes; the first of each row of copies."""
    n = len(text)
    with np.errstate(over="ignore"):
        power = np.cumprod(np.append(np.uint64(1), np.full(n, BASE, np.uint64)))
        value = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        sums = np.append(np.uint64(0), np.cumsum((value ^ (value >> np.uint64(31))) * power[:n]))
        at = np.flatnonzero(np.arange(n) + 2 * length <= n)
        size = length[at]
        middle = sums[at + size]
        twice = (middle - sums[at]) * power[size] == sums[at + 2 * size] - middle
    at, size = at[twice], size[twice]
    root = np.zeros(n, np.int64)
    root[at] = size
    return at[(at < size) | (root[at - size] != size)]


def repeated_stretches(text: np.ndarray, document: np.ndarray, least: int, times: int) -> np.ndarray:
    """(start, end) of stretches made up of grams that repeat in their document.  Every run lies within one.

    Each gram of a run has a copy one period away.  Grams are no longer than a run
    without one period, so they cover all its words.
    """
    gram = max(1, least // times)
    if len(text) < least:
        return np.zeros((0, 2), np.int64)
    key = fold(text.astype(np.uint64) * np.uint64(BASE) + np.uint64(1), gram, 0xC2B2AE3D27D4EB4F)
    key = key ^ document[:len(key)].astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    key[document[:len(key)] != document[gram - 1:]] = 0
    order = np.argsort(key, kind="stable")
    same = np.flatnonzero((key[order][1:] == key[order][:-1]) & (key[order][1:] != 0))
    edge = np.zeros(len(text) + 1, np.int64)
    starts = np.union1d(order[same], order[same + 1])
    edge[starts] += 1
    edge[starts + gram] -= 1
    inside = np.cumsum(edge)[:-1] > 0
    new = np.append(True, document[1:] != document[:-1]) | np.append(True, inside[1:] != inside[:-1])
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(text))
    chosen = inside[start] & (end - start >= least)
    return np.stack([start[chosen], end[chosen]], axis=1)


def find_runs(text: np.ndarray, document: np.ndarray, least: int = MIN_WORDS, times: int = MIN_TIMES) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``least`` words and ``times`` periods, in order.

    ``text`` holds a number for each word, ``document`` that of its document.
    """
    stretches = repeated_stretches(text, document, least, times)
    if not len(stretches):
        return []
    # Stretches stand one after another, each behind a mark that is lower than all words and earlier marks.
    size = stretches[:, 1] - stretches[:, 0] + 1
    begin = np.cumsum(size) - size
    place = np.arange(size.sum()) + np.repeat(stretches[:, 0] - 1 - begin, size)
    words = text[place] + 1
    words[begin] = -np.arange(len(begin))
    found = set()
    for order in (words, np.where(words > 0, words.max() + 1 - words, words)):
        length = lyndon_lengths(order)
        for root in squares(words, length).tolist():
            period = int(length[root])
            left = common(words[root - 1::-1], words[root + period - 1::-1]) if root else 0
            right = common(words[root:], words[root + period:])
            if left + right + period >= max(least, times * period):
                found.add((int(place[root - left]), left + right + period, period))
    return sorted(found)


def collapsed(texts: list[bytes], least: int, times: int) -> list[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs of each text, and its words without the copies that follow a run's first period."""
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    first = np.cumsum(sizes) - sizes
    ids = pd.factorize(np.array([w for ws in words for w in ws], object))[0].astype(np.int64)
    document = np.repeat(np.arange(len(texts)), sizes)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(ids, document, least, times):
        runs[document[start]].append((start - int(first[document[start]]), length, period))
    out = []
    for ws, rs in zip(words, runs):
        if rs:
            edge = np.zeros(len(ws) + 1, np.int64)
            for start, length, period in rs:
                edge[start + period] += 1
                edge[start + length] -= 1
            ws = [ws[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0)]
        out.append((rs, b" ".join(ws)))
    return out


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(text: Column, least: int = MIN_WORDS, times: int = MIN_TIMES) -> Column:
    """Struct of a text's runs, by start and then period, and ``collapsed``, the words left when each keeps one period.

    A run has at least ``least`` words and ``times`` (3 or more) periods, and no
    word beside it continues it.  ``start`` is the number of its first word, from 0.
    ``collapsed`` joins words by single spaces.  Null and blank texts have no
    runs and an empty ``collapsed``.
    """
    @F.arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def of(column: pa.Array) -> pa.Array:
        texts = [t or b"" for t in column.cast(pa.binary()).to_pylist()]
        rows = [row for a, b in pieces(texts, BATCH_BYTES) for row in collapsed(texts[a:b], least, times)]
        runs = pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs, _ in rows], pa.list_(RUN))
        return pa.StructArray.from_arrays([runs, pa.array([t for _, t in rows], pa.binary()).cast(pa.string())],
                                          ["runs", "collapsed"])
    return of(text)
