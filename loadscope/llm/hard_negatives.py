"""Hard negatives for contrastive training, searched in a multiway hyperplane tree.

Every row goes to its nearest split point, first among the tree's roots and then
inside its part; each subtree stores the range of distances from all sibling
split points to its rows.  A wanted range of scores is a range of distances
around an anchor, so a subtree goes when these ranges cannot meet.  Leaves that
remain are compared row by row, so results are exact.

Scores are inner products.  With one more component that lifts all rows to one
length, a higher score is a shorter distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.columns import stored

#: Split points at the roots, and the number of rows that they are chosen from; every row is indexed.
ROOTS, ROOT_SAMPLE = 16, 2048
#: Rows and split points of a part of the tree.
PART_ROWS, PART_SPLITS = 4096, 16
#: Anchors in a block, and those compared with a leaf at a time.
BLOCK_ANCHORS, SLICE = 4096, 512
#: Copies of each block of anchors, which share the parts among tasks.
LANES = 48

ROWS = "array<struct<id:bigint,label:bigint,vector:array<bigint>>>"
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
LEAST = int(np.iinfo(np.int64).min)
MOST = int(np.iinfo(np.int64).max)


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if the vector or any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def table(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a table."""
    return lists.flatten().to_numpy().reshape(len(lists), -1) if len(lists) else np.zeros((0, 0), np.int64)


def matrix(rows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of rows."""
    return rows.field("id").to_numpy(), rows.field("label").to_numpy(), table(rows.field("vector"))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; floating point only where it cannot round."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 1 << 53 else a @ b.T


def squares(a: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a.astype(float), a.astype(float))


class Space:
    """Distances between rows lifted to the length of the longest one; anchors stay unlifted."""

    def __init__(self, longest: float):
        self.longest = longest
        self.slack = 1e-6 * (1 + longest ** 0.5)  # more than rounding can shift a distance

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """From each lifted row of ``a`` to each of ``b``."""
        lift = lambda x: np.sqrt(np.maximum(self.longest - squares(x), 0))
        inner = products(a, b) + np.outer(lift(a), lift(b))
        return np.sqrt(np.maximum(2 * self.longest - 2 * inner, 0))

    def at_score(self, anchors: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Distance at which rows have this score with an anchor."""
        return np.sqrt(np.maximum(squares(anchors)[:, None] + self.longest - 2 * score.astype(float), 0))


def spread(space: Space, vectors: np.ndarray, count: int) -> np.ndarray:
    """Numbers of up to ``count`` different rows, each the farthest from those before it."""
    chosen, away = [0], space.between(vectors, vectors[:1])[:, 0]
    while len(chosen) < count and away.max() > 0.5 + space.slack:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, space.between(vectors, vectors[chosen[-1:]])[:, 0])
    return np.array(chosen)


PART = (f"part bigint, rows {ROWS}, splits array<int>, starts array<int>, near array<double>, far array<double>, "
        "root_near array<double>, root_far array<double>")


def subtrees(space: Space, roots: np.ndarray):
    """Parts of the tree from their (part, rows): rows in leaf order, and leaves' distance ranges to all split points."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, listed in zip(batch.column(0), batch.column(1)):
                vectors = matrix(listed.values)[2]
                splits = spread(space, vectors, PART_SPLITS)
                away = space.between(vectors, vectors[splits])
                used, leaf = np.unique(away.argmin(axis=1), return_inverse=True)
                order = np.argsort(leaf, kind="stable")
                starts = np.searchsorted(leaf[order], np.arange(len(used) + 1))
                place = np.argsort(order)
                away, to_root = away[order][:, used], space.between(vectors, roots)
                columns = [place[splits[used]].astype(np.int32), starts.astype(np.int32),
                           *(by.reduceat(away, starts[:-1]).T.ravel() for by in (np.minimum, np.maximum)),
                           to_root.min(axis=0), to_root.max(axis=0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()]), pa.ListArray.from_arrays([0, len(order)], listed.values.take(pa.array(order))),
                     *(pa.array([c]) for c in columns)],
                    ["part", "rows", "splits", "starts", "near", "far", "root_near", "root_far"])
    return build


class Best:
    """The ``count`` rows with the highest scores for each slot; ties go to the smaller id."""

    def __init__(self, slots: int, count: int):
        self.count = count
        self.least = np.full(slots, LEAST)  # what a row must reach to come in
        self.slot = self.id = self.score = np.zeros(0, np.int64)

    def add(self, slot: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        slot, ids, score = (np.concatenate(c) for c in ((self.slot, slot), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, slot))
        slot, ids, score = slot[order], ids[order], score[order]
        nth = np.arange(len(slot)) - np.searchsorted(slot, slot)
        last = nth == self.count - 1
        self.least[slot[last]] = score[last]
        stays = nth < self.count
        self.slot, self.id, self.score = slot[stays], ids[stays], score[stays]


def leading(scores: np.ndarray, wanted: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``count`` highest wanted scores of each row, ties included; of short rows, all."""
    many = np.flatnonzero(wanted.sum(axis=1) > 4 * count)
    if len(many):
        chosen = np.where(wanted[many], scores[many], LEAST)
        wanted[many] &= chosen >= np.partition(chosen, -count, axis=1)[:, -count:][:, :1]
    return np.nonzero(wanted)


class Anchors:
    """Some anchors, each with slots that want the best rows between two scores."""

    def __init__(self, rows: tuple[np.ndarray, ...], low: np.ndarray, high: np.ndarray, count: int, same_label: bool):
        self.ids, self.labels, self.vectors = rows
        self.low, self.high = low, high
        self.best = Best(low.size, count)
        self.same_label = same_label

    def may_hold(self, space: Space, near: np.ndarray, far: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Anchors for which a subtree may hold rows, from its distance ranges to split points and theirs to the anchors."""
        least = np.maximum(self.low, self.best.least.reshape(self.low.shape))
        open_slots = least <= self.high
        outer = space.at_score(self.vectors, np.where(open_slots, least, MOST).min(axis=1)[:, None]) + space.slack
        inner = space.at_score(self.vectors, np.where(open_slots, self.high, LEAST).max(axis=1)[:, None]) - space.slack
        return np.flatnonzero(open_slots.any(axis=1) & ((distance - far <= outer) & (near - distance <= outer)
                                                        & (distance + far >= inner)).all(axis=1))

    def search(self, space: Space, roots: np.ndarray, part: dict) -> None:
        """Take the wanted rows of a part of the tree."""
        to = lambda points: space.at_score(self.vectors, products(self.vectors, points))
        if not len(self.may_hold(space, part["root_near"], part["root_far"], to(roots))):
            return
        ids, labels, vectors = part["rows"]
        distance = to(vectors[part["splits"]])
        near, far = (part[c].reshape(len(part["splits"]), -1) for c in ("near", "far"))
        for leaf, (a, b) in enumerate(zip(part["starts"][:-1], part["starts"][1:])):
            at = self.may_hold(space, near[:, leaf], far[:, leaf], distance)
            if len(at):
                self.compare(at, ids[a:b], labels[a:b], vectors[a:b])

    def compare(self, at: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = products(self.vectors[at], vectors)
        allowed = ((self.labels[at, None] == labels) == self.same_label) & (self.ids[at, None] != ids)
        slots = self.low.shape[1]
        for slot in range(slots):
            least = np.maximum(self.low[at, slot], self.best.least[at * slots + slot])
            row, column = leading(scores, allowed & (scores >= least[:, None]) & (scores <= self.high[at, slot, None]), self.best.count)
            if len(row):
                self.best.add(at[row] * slots + slot, ids[column], scores[row, column])


def searched(space: Space, roots: np.ndarray, count: int, same_label: bool):
    """Best rows of anchors among the parts that one task reads, from blocks of anchors joined to parts, sorted by block."""
    def found(anchors: list[Anchors]) -> Iterator[pa.RecordBatch]:
        for a in anchors:
            number, slot = np.divmod(a.best.slot, a.low.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a.ids[number], slot, a.best.id, a.best.score)],
                                             ["anchor_id", "slot", "id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, anchors = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                values = {c: batch.column(c)[i] for c in batch.schema.names}
                if values["block"].as_py() != block:
                    yield from found(anchors)
                    block, rows = values["block"].as_py(), matrix(values["anchors"].values)
                    low, high = table(values["low"].values), table(values["high"].values)
                    anchors = [Anchors(tuple(r[k:k + SLICE] for r in rows), low[k:k + SLICE], high[k:k + SLICE], count, same_label)
                               for k in range(0, len(low), SLICE)]
                part = {c: values[c].values.to_numpy() for c in ("splits", "starts", "near", "far", "root_near", "root_far")}
                part["rows"] = matrix(values["rows"].values)
                for a in anchors:
                    a.search(space, roots, part)
        yield from found(anchors)
    return search


class Tree:
    """A stored tree over rows of (id, label, vector), searched for many anchors at once."""

    def __init__(self, rows: DataFrame, longest: float):
        self.space = Space(longest)
        sample = rows.orderBy(F.xxhash64("id"), "id").limit(ROOT_SAMPLE).select(F.struct("id", "label", "vector").alias("row")).toArrow()
        vectors = matrix(sample["row"].combine_chunks())[2]
        self.roots = roots = vectors[spread(self.space, vectors, ROOTS)]
        space = self.space

        @F.arrow_udf("int")
        def nearest(column: pa.Array) -> pa.Array:
            return pa.array(space.between(table(column), roots).argmin(axis=1).astype(np.int32) if len(column) else [], pa.int32())

        rows = rows.withColumn("root", nearest("vector"))
        # Large groups are cut by the hash of the id, so every part is bounded.
        cuts = {r.root: -(-r["count"] // PART_ROWS) for r in rows.groupBy("root").count().collect()}
        cut = F.pmod(F.xxhash64("id"), F.element_at(F.array(*[F.lit(cuts.get(i, 1)) for i in range(len(roots))]), F.col("root") + 1))
        parts = rows.groupBy((cut * len(roots) + F.col("root")).cast("bigint").alias("part")).agg(
            F.collect_list(F.struct("id", "label", "vector")).alias("rows"))
        self.parts = stored(parts.mapInArrow(subtrees(space, roots), PART), "tree_parts")

    def best(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """(anchor_id, slot, id, score, nth) of the best ``count`` rows for each slot of ``anchors``.

        Each anchor has arrays ``low`` and ``high`` with the scores that bound each slot.
        """
        blocks = -(-anchors.count() // BLOCK_ANCHORS)
        tasks = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
        asked = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))).cast("int").alias("block")).agg(
            F.collect_list(F.struct("id", "label", "vector", "low", "high")).alias("_all")).select(
            "block", F.transform("_all", lambda a: F.struct(a["id"].alias("id"), a["label"].alias("label"), a["vector"].alias("vector"))).alias("anchors"),
            F.col("_all.low").alias("low"), F.col("_all.high").alias("high"), numbers(LANES).alias("lane"))
        # Every block meets every part, spread over lanes, so that no task or block grows with the table.
        # Blocks are far larger than Spark expects of their compressed rows, so their join must not pass through the driver.
        parts = self.parts.withColumn("lane", F.pmod(F.xxhash64("part"), F.lit(LANES)).cast("int")).select("*", numbers(blocks).alias("block"))
        pairs = parts.repartition(tasks, "block", "lane").join(asked.hint("merge"), ["block", "lane"]).sortWithinPartitions("block")
        found = pairs.mapInArrow(searched(self.space, self.roots, count, same_label), "anchor_id bigint, slot bigint, id bigint, score bigint")
        order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
        return found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """One row per negative: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``rows`` have id, label and vector, an array of whole numbers.  An anchor's
    positives are the best-scored other rows of its label.  Its negatives for a
    positive are the best-scored rows of other labels that reach between
    ``least`` and ``most`` percent of the positive's score.  Rank counts from 1,
    and ties go to the smaller id.

    Rows without id, label or vector take no part.  Of rows with equal ids, only
    the least by label and vector counts.  Shorter vectors are filled up with zeros.
    Scores must fit in 64 bits.
    """
    rows = stored(rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").groupBy("id").agg(
        F.min(F.struct(F.col("label").cast("bigint").alias("label"), "vector")).alias("row")).select("id", "row.*"), "vectors")
    length = F.reduce("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    seen = rows.agg(F.max(F.size("vector")).alias("width"), F.max(length).alias("longest")).first()
    if seen.width is None:
        return rows.sparkSession.createDataFrame([], RESULT)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(seen.width) - F.size("vector"))))
    tree = Tree(rows, seen.longest)
    anchors = rows.where(is_anchor)
    anything = [F.array(F.lit(bound)).alias(name) for name, bound in (("low", LEAST), ("high", MOST))]
    found = stored(tree.best(anchors.select("*", *anything), positives, same_label=True).select(
        "anchor_id", (F.col("nth") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    down = lambda share: f"({share} * positive_score - pmod({share} * positive_score, 100L)) DIV 100"
    bounds = found.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct(
        "slot", F.expr(f"-({down(-least)})").alias("low"), F.expr(down(most)).alias("high")))).alias("slots"))
    # Slots without a positive want nothing.
    filled = lambda name, rest: F.concat(f"slots.{name}", F.array_repeat(F.lit(rest).cast("bigint"), F.lit(positives) - F.size("slots"))).alias(name)
    asked = anchors.join(bounds.hint("merge"), "id").select("id", "label", "vector", filled("low", 1), filled("high", 0))
    return tree.best(asked, negatives, same_label=False).join(found.hint("merge"), ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", F.col("nth").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
