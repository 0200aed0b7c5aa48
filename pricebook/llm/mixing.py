"""Mixing document sources to target weights, to the word.

Sources share a budget of words by weight; none may take more than twice its own
words. What a source takes beyond whole repeats is a subset-sum problem. It is
solved on the number of documents of each exact length, not on documents: every
length gives its even share until about the longest document's length is missing,
and bounded-knapsack dynamic programming over the documents left fills that gap.
The documents of each length are then drawn in the order of a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.common import WORD, on_workers, read, staged

WEIGHTS = (5, 2, 1)
SHARE, MOST_REPEATS = 1.5, 2
#: Documents of one source and length are ranked in this many parts.
PARTS = 1024


def targets(sizes: dict[str | None, int], weights=WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, have the weights in turn and share
    ``share`` times all words. A target above ``most`` times its source stops there,
    and the others share the excess by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] >= most * sizes[s]}
        out |= {s: float(most * sizes[s]) for s in full} if full else {s: unit * weight[s] for s in open_}
        left -= sum(out[s] for s in full)
        open_ = open_ - full if full else set()
    return out


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``, or come closest below."""
    order = np.argsort(lengths)
    take = np.zeros(len(lengths), np.int64)
    total = int((lengths * counts).sum())
    even = budget - int(lengths.max()) if len(lengths) else 0
    carry, share = 0.0, min(max(even, 0) / total, 1.0) if total else 0.0
    for i in order:
        carry += share * int(lengths[i]) * int(counts[i])
        take[i] = min(int(counts[i]), int(carry // lengths[i]))
        carry -= int(take[i]) * int(lengths[i])
    gap = int(budget) - int((lengths * take).sum())
    if gap <= 0:
        return take
    reached = np.zeros(gap + 1, bool)
    reached[0] = True
    last = np.full(gap + 1, -1, np.int32)
    items: list[tuple[int, int]] = []
    for i in order:
        left, many = min(int(counts[i] - take[i]), gap // int(lengths[i])), 1
        while left > 0 and not reached[gap]:
            many = min(many, left)
            jump = many * int(lengths[i])
            new = np.flatnonzero(reached[:-jump] & ~reached[jump:]) + jump
            last[new] = len(items)
            reached[new] = True
            items.append((i, many))
            left, many = left - many, 2 * many
        if reached[gap] or lengths[i] > gap:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, many = items[last[at]]
        take[i] += many
        at -= many * int(lengths[i])
    return take


def _key(source: str = "source") -> Column:
    """The source as a text that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _row() -> Column:
    """A row's own hash: rows with equal ids and texts share it."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """(doc_id, row, size, source_size, target, times) for every row of ``docs`` (doc_id, text, source).

    ``row`` is a hash of id and text, ``size`` the number of words, null texts have none, and ``times`` how often
    the mix takes the document: 0, 1 or 2. Null sources are one source. The same
    rows and seed give the same mix.
    """
    spark = docs.sparkSession
    on_workers(spark)
    order = F.xxhash64("doc_id", F.lit(seed))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = staged(docs.select("doc_id", _row().alias("row"), F.col("source").cast("string").alias("source"), size.alias("size"))
                   .select("doc_id", "row", _key().alias("key"), "size", F.pmod(order, F.lit(PARTS)).alias("part")), "sized")
    lengths = staged(sized.groupBy("key", "size").agg(F.count("*").alias("n")), "lengths")
    sums = {r.key[1:] if r.key else None: int(r.total) for r in lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("total")).collect()}
    goal = targets(sums)
    whole = {s: int(goal[s] // sums[s]) if sums[s] else 0 for s in sums}
    rest = {s: round(goal[s] - whole[s] * sums[s]) for s in sums}

    def chosen(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        name = key[0].as_py()
        take = fill(rows["size"].to_numpy(), rows["n"].to_numpy(), rest[name[1:] if name else None])
        return rows.select(["key", "size"]).append_column("take", pa.array(take))

    takes = lengths.where("size > 0").groupBy("key").applyInArrow(chosen, "key string, size long, take long")
    before = F.sum("n").over(Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    quotas = (sized.groupBy("key", "size", "part").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(before, F.lit(0)))
              .join(takes, ["key", "size"]).select("key", "size", "part", F.greatest(F.col("take") - F.col("before"), F.lit(0)).alias("quota")))
    rank = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy(order, "doc_id", "row"))
    drawn = sized.withColumn("rank", rank).join(staged(quotas, "quotas"), ["key", "size", "part"], "left")
    sources = spark.createDataFrame([("" if s is None else f"={s}", sums[s], goal[s], whole[s]) for s in sums],
                                    "key string, source_size long, target double, whole int")
    times = F.col("whole") + (F.col("rank") <= F.coalesce("quota", F.lit(0))).cast("int")
    return drawn.join(sources, "key").select("doc_id", "row", "size", "source_size", "target", times.alias("times"))


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix with all their columns; a document taken twice is there twice.

    Rows that repeat both id and text are taken as often as the mix counts them, together.
    """
    number = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("times")))
    taken = mix(docs, seed).withColumn("again", number).where("times > 0").select("row", "again", "times")
    number = F.row_number().over(Window.partitionBy("row").orderBy(F.lit(1)))
    # as one column, the documents' own names cannot clash with these
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("document"), _row().alias("row")).withColumn("again", number)
    return rows.join(taken, ["row", "again"]).select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def source_mix(spark, tables_dir: str) -> DataFrame:
    """What the mix takes of every document."""
    got = mix(read(spark, tables_dir, "documents"))
    return got.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
