"""Hard negatives: vectors of another label that score nearly as high as a true match.

A score is the inner product of two vectors of whole numbers. Two searches find the
best matches of each anchor: positives of its own label, then for each positive the
vectors of other labels whose score lies in a window below the positive's.

The search uses a tree of split points. A vector goes to the nearest split point of a
node, so that hyperplanes between the points divide the space. A node keeps, for each
split point and each sibling subtree, the range of distances from the point to the
vectors there. A score window is a ring around the anchor; a subtree whose range
no distance from the ring can meet is left out. All vectors of the remaining leaves are scored.

Leaves and anchors meet in blocks of bounded size. An anchor is first searched in its own
leaf: the score of its last match there is the least that any other leaf must offer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.common import on_workers, staged
from pricebook.llm.vectors import matrix, usable

MATCHES = 5
SCALE = 256
#: Split points of a node; the tree has two levels of nodes above its leaves.
POINTS = 8
#: Vectors from which split points are chosen.
SAMPLE = 4096
#: Mean number of vectors, and of anchors, that meet in one task.
BLOCK = 16_384
#: Anchors scored at once.
TILE = 256
#: Whole components end here, which keeps scores exact in doubles.
LIMIT = 1 << 19
#: A score beyond all others.
ANY = 1 << 60


def _apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distances of the rows of ``x`` to those of ``y``."""
    square = (x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T
    return np.sqrt(np.maximum(square, 0))


def _scattered(sample: np.ndarray) -> np.ndarray:
    """Up to POINTS rows that lie far from each other."""
    chosen, gap = [0], _apart(sample, sample[:1])[:, 0]
    while len(chosen) < POINTS and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _apart(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


@dataclass
class Node:
    """Split points, and the least and greatest distance from each to each sibling's vectors."""

    points: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray) -> Node:
        points = _scattered(sample)
        return cls(points, np.full((len(points),) * 2, np.inf), np.full((len(points),) * 2, -np.inf))

    def widen(self, x: np.ndarray, child: np.ndarray) -> None:
        """Take vectors and their subtrees into the ranges."""
        gaps = _apart(x, self.points)
        for c in np.unique(child):
            self.low[:, c] = np.minimum(self.low[:, c], gaps[child == c].min(0))
            self.high[:, c] = np.maximum(self.high[:, c], gaps[child == c].max(0))

    def open(self, anchors: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Which subtrees (anchor, subtree) may hold vectors between ``near`` and ``far`` from each anchor."""
        gap = _apart(anchors, self.points)[:, :, None]
        near, far = near[:, None, None], far[:, None, None]
        meets = (self.low <= gap + far) & (self.high >= gap - far) & (self.high >= near - gap)
        return meets.all(1)


@dataclass
class Tree:
    """A root and a node below each of its split points; leaves are numbered through."""

    root: Node
    nodes: list[Node]
    #: Least and greatest squared length of all vectors.
    squares: tuple[float, float] = (np.inf, -np.inf)

    @classmethod
    def of(cls, sample: np.ndarray) -> Tree:
        root = Node.of(sample)
        child = _apart(sample, root.points).argmin(1)
        return cls(root, [Node.of(sample[child == c]) for c in range(len(root.points))])

    def leaf(self, x: np.ndarray) -> np.ndarray:
        child = _apart(x, self.root.points).argmin(1)
        leaf = np.zeros(len(x), np.int64)
        for c in np.unique(child):
            leaf[child == c] = c * POINTS + _apart(x[child == c], self.nodes[c].points).argmin(1)
        return leaf

    def ranges(self) -> np.ndarray:
        """All ranges in one row; the greatest ones negative, so that the least of each column counts."""
        parts = [x for n in (self.root, *self.nodes) for x in (n.low.ravel(), -n.high.ravel())]
        return np.concatenate([*parts, [self.squares[0], -self.squares[1]]])

    def set_ranges(self, values: np.ndarray) -> None:
        at = 0
        for node in (self.root, *self.nodes):
            size = node.low.size
            node.low = values[at : at + size].reshape(node.low.shape)
            node.high = -values[at + size : at + 2 * size].reshape(node.low.shape)
            at += 2 * size
        self.squares = (values[at], -values[at + 1])

    def widen(self, x: np.ndarray, leaf: np.ndarray) -> None:
        child = leaf // POINTS
        self.root.widen(x, child)
        for c in np.unique(child):
            self.nodes[c].widen(x[child == c], leaf[child == c] % POINTS)
        square = (x**2).sum(1)
        self.squares = (min(self.squares[0], square.min()), max(self.squares[1], square.max()))

    def open(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(anchor, leaf) pairs that may hold scores from ``low`` to ``high``."""
        own = (anchors**2).sum(1)
        # one more than the bounds allow, for rounding
        near = np.sqrt(np.maximum(own + self.squares[0] - 2 * high - 1, 0)) - 1e-6
        far = np.sqrt(np.maximum(own + self.squares[1] - 2 * low + 1, 0)) + 1e-6
        rows, leaves = [], []
        above = self.root.open(anchors, near, far)
        for c, node in enumerate(self.nodes):
            some = np.flatnonzero(above[:, c])
            row, leaf = np.nonzero(node.open(anchors[some], near[some], far[some]))
            rows.append(some[row])
            leaves.append(c * POINTS + leaf)
        return np.concatenate(rows), np.concatenate(leaves)


@dataclass
class Index:
    """All vectors as whole numbers with their leaves, and the tree that says what each leaf may hold."""

    rows: DataFrame
    tree: Tree
    #: Blocks of each leaf.
    blocks: dict[int, int]
    label_type: str


def build_index(vectors: DataFrame, scale: int = SCALE) -> Index:
    """Index every usable vector with a label. Split points come from SAMPLE vectors, ranges from all."""
    on_workers(vectors.sparkSession)
    label_type = vectors.schema["label"].dataType.simpleString()
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
    rows = staged(usable(vectors).where("label is not null").select("vec_id", "label", whole.alias("embedding")), "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()
    if not sample.num_rows:
        return Index(rows.withColumn("leaf", F.lit(0)), Tree.of(np.zeros((1, 1))), {}, label_type)
    tree = Tree.of(matrix(sample["embedding"]))

    @F.arrow_udf("int")
    def leaf(lists: pa.Array) -> pa.Array:
        return pa.array((tree.leaf(matrix(lists)) if len(lists) else np.empty(0)).astype(np.int32))

    rows = staged(rows.withColumn("leaf", leaf("embedding")), "leaves")

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                tree.widen(matrix(batch["embedding"]), batch["leaf"].to_numpy())
        values = tree.ranges()
        yield pa.record_batch({"k": np.arange(len(values)), "v": values})

    least = rows.select("embedding", "leaf").mapInArrow(ranges, "k long, v double").groupBy("k").agg(F.min("v").alias("v")).toArrow()
    values = np.empty(least.num_rows)
    values[least["k"].to_numpy()] = least["v"].to_numpy()
    tree.set_ranges(values)
    blocks = {r.leaf: -(-r["count"] // BLOCK) for r in rows.groupBy("leaf").count().collect()}
    return Index(rows, tree, blocks, label_type)


def best_in_block(ids, labels, x, anchor_ids, anchor_labels, anchors, low, high, same: bool, most: int) -> tuple[np.ndarray, ...]:
    """(anchor, window, row, score) of the ``most`` best rows in each score window of each anchor."""
    found = []
    for at in range(0, len(anchors), TILE):
        tile = slice(at, at + TILE)
        score = anchors[tile] @ x.T
        alike = anchor_labels[tile, None] == labels
        fits = alike & (anchor_ids[tile, None] != ids) if same else ~alike
        for window in range(low.shape[1]):
            row, column = np.nonzero(fits & (score >= low[tile, window, None]) & (score <= high[tile, window, None]))
            got = score[row, column]
            order = np.lexsort((ids[column], -got, row))
            row, column, got = row[order], column[order], got[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            top = rank < most
            found.append((row[top] + at, np.full(top.sum(), window), column[top], got[top]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _search_once(index: Index, anchors: DataFrame, same: bool, most: int, at_home: bool) -> DataFrame:
    """The best rows of each window of ``anchors`` (vec_id, label, embedding, leaf, low, high), at home or in all open leaves."""
    tree, counts = index.tree, index.blocks

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            low, high = matrix(batch["low"]).min(1), matrix(batch["high"]).max(1)
            row, leaf = (np.arange(batch.num_rows), batch["leaf"].to_numpy()) if at_home else tree.open(matrix(batch["embedding"]), low, high)
            blocks = np.array([counts.get(k, 0) for k in range(POINTS * POINTS)])[leaf]
            row, leaf = np.repeat(row, blocks), np.repeat(leaf, blocks)
            block = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            out = batch.drop_columns(["leaf"]).take(pa.array(row))
            yield out.append_column("leaf", pa.array(leaf.astype(np.int32))).append_column("block", pa.array(block))

    shape = f"vec_id long, label {index.label_type}, embedding array<int>, low array<long>, high array<long>, leaf int, block long"
    groups = -(-anchors.count() // BLOCK)
    visiting = anchors.select("vec_id", "label", "embedding", "low", "high", "leaf").mapInArrow(visits, shape)
    visiting = visiting.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(max(groups, 1))))
    blocks = F.create_map(*[F.lit(x) for item in counts.items() for x in item]) if counts else F.create_map(F.lit(0), F.lit(1))
    rows = index.rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.element_at(blocks, F.col("leaf")).cast("long")))
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(groups, 1) - 1).cast("long"))))

    def best(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not rows.num_rows or not anchors.num_rows:
            empty = np.empty(0, np.int64)
            return pa.table({"anchor_id": empty, "window": empty, "vec_id": empty, "score": empty})
        ids, anchor_ids = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
        labels = [t["label"].to_numpy(zero_copy_only=False) for t in (rows, anchors)]
        anchor, window, row, score = best_in_block(
            ids, labels[0], matrix(rows["embedding"]), anchor_ids, labels[1], matrix(anchors["embedding"]),
            matrix(anchors["low"]), matrix(anchors["high"]), same, most)
        return pa.table({"anchor_id": anchor_ids[anchor], "window": window, "vec_id": ids[row], "score": score.astype(np.int64)})

    key = ["leaf", "block", "part"]
    found = rows.groupBy(*key).cogroup(visiting.groupBy(*key)).applyInArrow(best, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return staged(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most), "best")


def search(index: Index, anchors: DataFrame, same: bool, most: int = MATCHES) -> DataFrame:
    """(anchor_id, window, rank, vec_id, score): the best rows of each score window of each anchor.

    ``anchors`` are rows of the index with ``low`` and ``high``, an array of bounds each. Rows
    have the anchor's own label (``same``, the anchor itself left out) or another. Equal scores go by vec_id.
    """
    home = _search_once(index, anchors, same, most, at_home=True)
    last = home.where(F.col("rank") == most).groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("last"))
    known = F.transform("low", lambda low, k: F.coalesce(F.greatest(low, F.element_at("last", k.cast("long"))), low))
    raised = anchors.join(last, anchors["vec_id"] == last["anchor_id"], "left").withColumn("low", known)
    return _search_once(index, raised, same, most, at_home=False)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, share: float = 0.8, positives: int = MATCHES, negatives: int = MATCHES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the vec_ids of ``anchors``.

    An anchor's positives are its best rows of the same label. For each, the negatives
    are the best rows of other labels that score at most as high, and at least ``share``
    of it. Rows with a null label, or a vector that is null or not finite, take no part;
    repeated rows count once. Anchors without positives, and positives without negatives, give no rows.
    """
    index = build_index(vectors)
    chosen = index.rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    chosen = staged(chosen.withColumn("low", F.array(F.lit(-ANY))).withColumn("high", F.array(F.lit(ANY))), "anchors")
    matches = search(index, chosen, True, positives).withColumnRenamed("vec_id", "positive_id").withColumnRenamed("score", "positive_score")
    # in whole numbers, rounded up; below a negative score there is no window
    least = F.expr(f"(positive_score * {round(100 * share)} + 99) div 100")
    windows = matches.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", least.alias("low"), F.col("positive_score").alias("high")))).alias("w"))

    def filled(bounds: str, nothing: int) -> Column:
        """As many bounds for every anchor: windows of missing positives are empty."""
        return F.slice(F.concat(bounds, F.array_repeat(F.lit(nothing), positives)), 1, positives)

    windows = chosen.drop("low", "high").join(windows, chosen["vec_id"] == windows["anchor_id"]).select(
        *index.rows.columns, filled("w.low", ANY).alias("low"), filled("w.high", -ANY).alias("high"))
    found = search(index, staged(windows, "windows"), False, negatives)
    found = found.withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "negative_score").withColumnRenamed("rank", "place")
    return found.join(matches.drop("window").withColumn("window", F.col("rank") - 1).drop("rank"), ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), "negative_id", "positive_score", "negative_score")
