"""Hard negatives against a plain search over all rows, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from loadscope.llm import hard_negatives as module
from loadscope.llm.hard_negatives import hard_negatives, whole_numbers


def plain(rows, is_anchor, positives=5, negatives=3, least=50, most=95):
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a, label, vector in rows:
        if is_anchor(a):
            ranked = sorted((-score(vector, v), i, l) for i, l, v in rows if i != a)
            for p, i, _ in [r for r in ranked if r[2] == label][:positives]:
                fits = [(n, s) for s, n, l in ranked if l != label and least * -p <= 100 * -s <= most * -p][:negatives]
                out += [(a, i, k + 1, n, -p, -s) for k, (n, s) in enumerate(fits)]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(*r, "mine", 1) for r in rows], "id bigint, label int, vector array<bigint>, score string, block int")


def test_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(module, "PART_ROWS", 60)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(module, "SLICE", 7)
    r = np.random.default_rng(1)
    centres = r.integers(-40, 40, (6, 8))
    rows = [(i, int(r.integers(0, 3)), (centres[i % 6] + r.integers(-9, 9, 8)).tolist()) for i in range(400)]
    rows += [(400 + i, i % 2, rows[0][2]) for i in range(90)]  # many equal vectors
    got = hard_negatives(table(spark, rows), F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == plain(rows, lambda i: i % 10 == 0)


def test_anchors_never_pass_through_the_driver(spark, capsys):
    rows = [(i, i % 2, [i, 1]) for i in range(40)]
    hard_negatives(table(spark, rows), F.col("id") % 10 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_distant_subtrees_are_left_out():
    r = np.random.default_rng(2)
    rows = np.repeat(np.eye(8) * 200, 100, axis=0).astype(int) + r.integers(0, 3, (800, 8))
    space = module.Space(float(module.squares(rows).max()))
    roots = rows[module.spread(space, rows, 8)]
    away = space.between(rows, roots)
    home = away.argmin(axis=1)
    anchors = module.Anchors((np.array([-1]), np.array([0]), rows[:1]), np.array([[30_000]]), np.array([[50_000]]), 3, True)
    to_roots = space.at_score(rows[:1], module.products(rows[:1], roots))
    held = [len(anchors.may_hold(space, away[home == k].min(axis=0), away[home == k].max(axis=0), to_roots)) for k in range(8)]
    assert sum(held) == 1 and held[home[0]] == 1


def test_odd_rows_take_no_part(spark):
    rows = [(0, 1, [3.0, 1.0]), (1, 1, [2.5, 1.0]), (2, 2, [2.0, 0.5]), (3, 2, [2.0]), (4, 2, None), (5, None, [2.0, 0.5]),
            (6, 2, [math.nan, 1.0]), (7, 2, [2.0, math.inf]), (8, 2, [2.0, None]), (None, 2, [2.0, 0.5]), (2, 2, [2.0, 0.5]), (9, 3, [])]
    docs = spark.createDataFrame(rows, "id bigint, label int, vector array<float>").withColumn("vector", whole_numbers(F.col("vector"), 2))
    whole = [(0, 1, [6, 2]), (1, 1, [5, 2]), (2, 2, [4, 1]), (3, 2, [4, 0]), (9, 3, [0, 0])]
    got = hard_negatives(docs, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(whole, lambda i: i % 10 == 0) != []
    assert hard_negatives(docs.limit(0), F.lit(True)).collect() == []
    assert hard_negatives(docs, F.lit(False)).collect() == []


def test_large_numbers_score_exactly():
    a = np.array([[2 ** 30 + 1, 3]])
    assert module.products(a, a).tolist() == [[(2 ** 30 + 1) ** 2 + 9]]
