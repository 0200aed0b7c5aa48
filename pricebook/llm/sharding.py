"""Shards of near equal bytes that hold documents of a kind, by a k-d tree.

All documents start in one node. A node is cut at the weighted median of its bytes
along its widest metadata dimension (text length, language or source), and so on
until each leaf holds the target bytes of one shard. Medians come from histograms
of fixed size. Equal texts share all coordinates and therefore a shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.common import read, staged

SHARDS = 16
#: Points on each dimension, and on the line that cuts documents at the same point.
POINTS = 4096
DIMENSIONS = ("length", "language", "origin")
#: Rows of a shard are numbered in this many parts.
PARTS = 1024


@dataclass
class Node:
    """A part of the space for ``shards`` shards; cut, it has a dimension, a place and two children."""

    shards: int
    first: int
    dimension: str = ""
    point: int = 0
    within: int = 0
    level: int = 0
    children: tuple[Node, ...] = ()

    def leaves(self) -> list[Node]:
        return [x for c in self.children for x in c.leaves()] or [self]

    def place(self, number) -> Column:
        """The leaf of a row, as ``number(leaf)``."""
        if not self.children:
            return F.lit(number(self))
        here = F.col(self.dimension)
        right = (here > self.point) | ((here == self.point) & (_line(self.level) >= self.within))
        return F.when(right, self.children[1].place(number)).otherwise(self.children[0].place(number))


def _line(level: int) -> Column:
    """A place for texts at the same point: the same for equal texts, new at each level."""
    return F.pmod(F.xxhash64("hash", "crc", F.lit(level)), F.lit(POINTS))


def _cut(sums: list[tuple[int, float]], goal: float) -> tuple[int, float]:
    """The first place at which the running sum reaches ``goal``, and the sum before it."""
    before = 0.0
    for place, weight in sums[:-1]:
        if before + weight >= goal:
            return place, before
        before += weight
    return sums[-1][0], before


def grow(texts: DataFrame, root: Node) -> None:
    """Cut the tree down to single shards over ``texts`` (hash, crc, weight and DIMENSIONS)."""
    level = 0
    while open_ := {n.first: n for n in root.leaves() if n.shards > 1}:
        level += 1
        at = texts.withColumn("node", root.place(lambda n: n.first)).where(F.col("node").isin(list(open_)))
        widths = [(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]
        found = {r.node: r for r in at.groupBy("node").agg(F.sum("weight").alias("weight"), *widths).collect()}
        for first, node in open_.items():
            node.level = level
            node.dimension = max(DIMENSIONS, key=lambda d, r=found.get(first): r[d] if r else 0)
        along = reduce(lambda c, n: c.when(F.col("node") == n.first, F.col(n.dimension)), open_.values(), F.when(F.lit(False), 0))
        at = at.withColumn("point", along)
        goals = {first: float(r.weight) * (open_[first].shards // 2) / open_[first].shards for first, r in found.items()}
        for first, sums in _histograms(at, F.col("point")):
            open_[first].point, before = _cut(sums, goals[first])
            goals[first] -= before
        on_cut = reduce(lambda c, n: c | ((F.col("node") == n.first) & (F.col("point") == n.point)), open_.values(), F.lit(False))
        for first, sums in _histograms(at.where(on_cut), _line(level)):
            place, before = _cut(sums, goals[first])
            over = before + dict(sums)[place] - goals[first]
            open_[first].within = place + (over < goals[first] - before)
        for node in open_.values():
            half = node.shards // 2
            node.children = (Node(half, node.first), Node(node.shards - half, node.first + half))


def _histograms(at: DataFrame, place: Column) -> list[tuple[int, list[tuple[int, float]]]]:
    """Bytes by place for each node: at most POINTS rows a node reach the driver."""
    rows = at.groupBy("node", place.alias("place")).agg(F.sum("weight").alias("weight")).orderBy("node", "place").collect()
    return [(node, [(r.place, float(r.weight)) for r in rs]) for node, rs in groupby(rows, key=lambda r: r.node)]


def _texts_too_large(texts: DataFrame, shards: int) -> list:
    """Texts whose copies outweigh a fair shard: each gets a shard of its own."""
    total = float(texts.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0])
    alone = []
    for row in texts.orderBy(F.desc("weight"), "hash", "crc").limit(shards - 1).collect():
        if row.weight <= total / (shards - len(alone)):
            break
        alone.append(row)
        total -= row.weight
    return alone


def _row() -> Column:
    """A row's own hash: rows with equal ids and texts share it."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def place(docs: DataFrame, shards: int = SHARDS, target_bytes: int | None = None) -> DataFrame:
    """(doc_id, row, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text, lang, source).

    Shards and, in each shard, slots count from 0 without gaps. With ``target_bytes``
    there are as many shards as reach it. A document's size is its UTF-8 bytes and
    one; null counts as empty. A text whose copies alone exceed a fair shard has one
    to itself. ``row`` is a hash of id and text.
    """
    text = F.coalesce("text", F.lit(""))
    length = F.octet_length(text).cast("long") + 1
    rows = staged(docs.select(
        "doc_id", length.alias("size"), F.xxhash64(text).alias("hash"), F.crc32(text.cast("binary")).alias("crc"), _row().alias("row"),
        F.least(F.floor(F.log2(length) * 128), F.lit(POINTS - 1)).cast("int").alias("length"),
        *[F.pmod(F.xxhash64(c), F.lit(POINTS)).cast("int").alias(d) for c, d in (("lang", "language"), ("source", "origin"))]), "rows")
    texts = staged(rows.groupBy("hash", "crc").agg(F.sum("size").alias("weight"), F.count("*").alias("n"),
                                                   *[F.min(d).alias(d) for d in DIMENSIONS]), "texts")
    if target_bytes:
        shards = max(1, ceil((texts.agg(F.sum("weight")).first()[0] or 0) / target_bytes))
    alone = _texts_too_large(texts, shards)
    is_alone = [(F.col("hash") == r["hash"]) & (F.col("crc") == r["crc"]) for r in alone]
    root = Node(shards - len(alone), len(alone))
    grow(texts.where(~reduce(lambda a, b: a | b, is_alone, F.lit(False))), root)
    shard = root.place(lambda n: n.first)
    for k, this in enumerate(is_alone):
        shard = F.when(this, F.lit(k)).otherwise(shard)

    # copies may differ in language or source; the text's own coordinates hold for all of them
    copied = staged(texts.where("n > 1").select("hash", "crc", shard.alias("text_shard")), "copied")
    placed = staged(rows.join(copied, ["hash", "crc"], "left").select(
        "doc_id", "row", "size", F.col("crc").alias("text_crc32"), F.coalesce("text_shard", shard).alias("shard"),
        F.pmod("row", F.lit(PARTS)).alias("part")), "placed")
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = staged(placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
                    .select("shard", "part", F.coalesce(before, F.lit(0)).alias("start")), "starts")
    rank = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row", "doc_id"))
    return placed.withColumn("rank", rank).join(starts, ["shard", "part"]).select(
        "doc_id", "row", "size", "text_crc32", "shard", (F.col("start") + F.col("rank") - 1).alias("slot"))


def assign(docs: DataFrame, shards: int = SHARDS, target_bytes: int | None = None) -> DataFrame:
    """``docs`` with ``shard`` and ``slot`` as ``place`` gives them; columns of these names are replaced."""
    own = [f"`{c}`" for c in docs.columns if c not in ("shard", "slot")]
    # rows that repeat both id and text pair up by their number
    number = F.row_number().over(Window.partitionBy("row").orderBy("slot"))
    placed = place(docs, shards, target_bytes).select("row", number.alias("again"), "shard", "slot")
    number = F.row_number().over(Window.partitionBy("row").orderBy(F.lit(1)))
    # as one column, the documents' own names cannot clash with these
    rows = docs.select(F.struct(*own).alias("document"), _row().alias("row")).withColumn("again", number)
    return rows.join(placed, ["row", "again"]).select("document.*", "shard", "slot")


def document_shards(spark, tables_dir: str) -> DataFrame:
    """Shard and slot of every document; shard sizes are near equal in bytes."""
    docs = read(spark, tables_dir, "documents")
    placed = place(docs)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
