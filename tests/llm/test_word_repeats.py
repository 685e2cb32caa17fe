"""Repeated word windows and periodic runs against plain definitions, on small made-up texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadscope.llm import periodic_runs
from loadscope.llm.repeated_windows import remove_repeated_windows


def longest_lyndon(text, i):
    """The longest prefix of text[i:] that is smaller than all of its own proper suffixes."""
    return max(n for n in range(1, len(text) - i + 1) if all(text[i:i + n] < text[i + k:i + n] for k in range(1, n)))


def all_runs(words, least, times):
    """Runs by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // times + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > i and end - i + period >= max(least, times * period):
                found.setdefault((i, end - i + period), period)  # the smallest period of a stretch comes first
            i = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_lyndon_words_equal_their_definition():
    r = np.random.default_rng(1)
    for _ in range(300):
        text = r.integers(0, r.integers(1, 5), r.integers(1, 25)).tolist()
        assert periodic_runs.lyndon_lengths(np.array(text)).tolist() == [longest_lyndon(text, i) for i in range(len(text))]


def test_runs_equal_brute_force():
    r = np.random.default_rng(2)
    for least, times in ((3, 3), (6, 3), (24, 3), (10, 4)):
        for _ in range(150):
            texts = []
            for _ in range(r.integers(1, 4)):
                part = r.integers(0, 3, r.integers(1, 12))
                texts.append(np.concatenate([r.integers(0, 3, r.integers(0, 9)), np.resize(part, r.integers(0, 70)), r.integers(0, 3, 4)]))
            texts = [" ".join(f"w{w}" for w in t).encode() for t in texts]
            for text, (runs, rest) in zip(texts, periodic_runs.collapsed(texts, least, times)):
                words = text.split()
                assert runs == all_runs(words, least, times)
                gone = {i for s, n, p in runs for i in range(s + p, s + n)}
                assert rest.split() == [w for i, w in enumerate(words) if i not in gone]


def test_runs_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n\t"), (4, "na " * 50_000), (5, "é x " * 24), (6, "a b c")],
                                 "id int, text string")
    find = periodic_runs.periodic_runs(F.col("text"))
    got = {r.id: (r.found.runs, r.found.collapsed) for r in docs.select("id", find.alias("found")).collect()}
    assert got == {1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([(0, 50_000, 1)], "na"), 5: ([(0, 24, 1)], "é x"), 6: ([], "a b c")}
    assert docs.limit(0).select(find).collect() == []


def without_windows(rows, length):
    """Kept words of (id, text) rows, by remembering every window; rows without an id come last."""
    seen, out = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0], r[1] or "")):
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out[doc_id, len(words), len(gone), kept] += 1
    return out


@pytest.mark.parametrize("length, gram", [(5, 2), (4, 4), (1, 1)])
def test_repeated_windows_equal_brute_force(spark, length, gram):
    r = np.random.default_rng(length)
    notice = "this notice  stands\tin many texts é x"
    rows = [(i, " ".join(f"w{w}" for w in r.integers(0, 6, r.integers(0, 30))) + (f"\n{notice} " if i % 3 == 0 else " ")) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "short"), (203, rows[3][1]), (203, rows[3][1]), (None, rows[4][1]), (204, "x " * 5000)]
    docs = spark.createDataFrame([(*row, "mine", 1) for row in rows], "doc_id bigint, text string, block string, n_words int")
    got = remove_repeated_windows(docs.repartition(5), length=length, gram=gram).collect()
    assert Counter(map(tuple, got)) == without_windows(rows, length)
    assert remove_repeated_windows(docs.limit(0)).collect() == []
