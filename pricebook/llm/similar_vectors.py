"""Near-duplicate embeddings: all pairs of one label above a cosine, by tiled comparison.

Vectors are scaled to length one and turned so that their leading coordinates carry
most of the spread (principal components). The product of two vectors then builds up
early: after the leading coordinates, the rest adds at most the product of the norms
of both remainders. Where that cannot reach the threshold, a pair is settled.

Equal vectors count as one row with a weight. The rows of a label are cut into blocks
along their first coordinate, and two blocks meet in a task of their own only if their
coordinates come near enough. A task reports how many links each vector has, and a
vector it hangs together with, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.llm.common import on_workers, read, staged
from pricebook.llm.neardup import components
from pricebook.llm.vectors import matrix, usable

COSINE = 0.98
#: Mean number of rows of a block.
BLOCK = 16_384
#: Rows of a tile, and the coordinates after which its pairs are looked at again.
TILE, STOPS = 512, (8, 16, 32)
#: Steps of the first coordinate, which lies between -1 and 1.
STEPS = 1024
#: Room for rounding where bounds decide.
SLACK = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    # scaled before squaring, so that neither huge nor tiny components leave the range of doubles
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_axes(rows: DataFrame, dims: int) -> np.ndarray:
    """The principal axes of the unit vectors of ``rows``, widest first, as columns."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            if batch.num_rows:
                unit = _unit(matrix(batch["embedding"]))
                total += unit.T @ unit
        yield pa.record_batch({"k": np.arange(dims * dims), "v": total.ravel()})

    sums = rows.select("embedding").mapInArrow(products, "k long, v double").groupBy("k").agg(F.sum("v").alias("v")).toArrow()
    total = np.zeros(dims * dims)
    total[sums["k"].to_numpy()] = sums["v"].to_numpy()
    return np.linalg.eigh(total.reshape(dims, dims))[1][:, ::-1].copy()


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows a common root, the smallest of their trees."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def linked_in_tile(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``a`` and ``b`` (turned unit vectors) whose product reaches ``cosine``."""
    rows, columns = np.arange(len(a)), np.arange(len(b))
    product, done = np.zeros((len(a), len(b))), 0
    for stop in (*[s for s in STOPS if s < a.shape[1]], a.shape[1]):
        product += a[rows, done:stop] @ b[columns, done:stop].T
        rest = np.linalg.norm(a[rows, stop:], axis=1)[:, None] * np.linalg.norm(b[columns, stop:], axis=1)
        possible = product + rest >= cosine - SLACK
        some, any_ = possible.any(1), possible.any(0)
        rows, columns, product, done = rows[some], columns[any_], product[np.ix_(some, any_)], stop
        if not len(rows):
            break
    x, y = np.nonzero(product >= cosine - SLACK)
    return rows[x], columns[y]


def compare(vectors: np.ndarray, weight: np.ndarray, side: np.ndarray, axes: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row to other rows (by weight) and the root of its tree.

    With rows on two sides, 0 and 1, only rows of different sides are compared.
    """
    unit = _unit(vectors)
    turned = unit @ axes
    links, root = np.zeros(len(unit)), np.arange(len(unit))
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    sides = [np.flatnonzero(side == s)[np.argsort(turned[side == s, 0], kind="stable")] for s in (0, 1)]
    both = len(sides[1]) > 0
    for at in range(0, len(sides[0]), TILE):
        a = sides[0][at : at + TILE]
        for to in range(0 if both else at, len(sides[both]), TILE):
            b = sides[both][to : to + TILE]
            if turned[b[0], 0] > turned[a[-1], 0] + reach:
                break
            if turned[b[-1], 0] < turned[a[0], 0] - reach:
                continue
            x, y = linked_in_tile(turned[a], turned[b], cosine)
            if not len(x):
                continue
            # decided on the vectors as they are; turning them rounds
            near = (unit[a] @ unit[b].T)[x, y] >= cosine
            if not both and to == at:
                near &= x < y
            x, y = a[x[near]], b[y[near]]
            links += np.bincount(x, weight[y], len(unit)) + np.bincount(y, weight[x], len(unit))
            _unite(root, x, y)
    return links, root


def _blocks(rows: DataFrame, block: int) -> DataFrame:
    """``rows`` with the number of their ``block`` in their label, along ``step``.

    A hash stands for the exact rank within a step, so that steps of any size are
    cut evenly without sorting them.
    """
    before = F.sum("n").over(Window.partitionBy("label").orderBy("step").rowsBetween(Window.unboundedPreceding, -1))
    steps = rows.groupBy("label", "step").agg(F.count("*").alias("n")).select("label", "step", "n", F.coalesce(before, F.lit(0)).alias("before"))
    rank = F.col("before") + F.pmod(F.xxhash64("id"), F.col("n"))
    return rows.join(steps, ["label", "step"]).withColumn("block", F.floor(rank / block)).drop("n", "before")


def link_similar(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vec_id of ``vectors`` (vec_id, embedding, label).

    Vectors of equal labels link when their cosine reaches ``cosine``; a component is
    named after its smallest vec_id, which alone is kept. Rows without a label, and
    vectors that are null, zero or not finite, link with nothing. Repeated rows count
    once, and rows without vec_id are left out, as :func:`~pricebook.llm.vectors.usable` says.
    """
    spark = vectors.sparkSession
    on_workers(spark)
    whole = usable(vectors).where(F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0))
    whole = staged(whole, "vectors")
    once = staged(whole.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight")), "once")
    first = once.select(F.size("embedding")).first()
    axes = principal_axes(once, first[0]) if first else np.eye(1)

    @F.arrow_udf("int")
    def step(lists: pa.Array) -> pa.Array:
        along = _unit(matrix(lists)) @ axes[:, 0] if len(lists) else np.empty(0)
        return pa.array(np.clip((along + 1) * (STEPS / 2), 0, STEPS - 1).astype(np.int32))

    rows = staged(_blocks(staged(once.withColumn("step", step("embedding")), "steps"), block), "blocks")
    ends = rows.groupBy("label", "block").agg(F.min("step").alias("low"), F.max("step").alias("high"))
    reach = int(np.ceil(np.sqrt(2 - 2 * cosine) * STEPS / 2)) + 1
    meets = (F.col("x.block") <= F.col("y.block")) & (F.col("y.low") - F.col("x.high") <= reach)
    pairs = staged(ends.alias("x").join(ends.alias("y"), "label").where(meets)
                   .select("label", F.col("x.block").alias("i"), F.col("y.block").alias("j")), "pairs")
    places = pairs.select("label", "i", "j", F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))

    def compared(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        links, root = compare(matrix(group["embedding"]), group["weight"].to_numpy(), group["side"].to_numpy(), axes, cosine)
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "other": ids[root[some]]})

    meeting = rows.join(places, ["label", "block"]).select(
        "label", "i", "j", "id", "weight", "embedding", (F.col("block") != F.col("i")).cast("int").alias("side"))
    found = staged(meeting.groupBy("label", "i", "j").applyInArrow(compared, "id long, links long, other long"), "found")
    near = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    several = once.where("weight > 1").select("label", "embedding", "id", "weight")
    copies = staged(whole.join(several, ["label", "embedding"]).select("vec_id", "id", (F.col("weight") - 1).alias("copies")), "copies")
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(near, "id", "left")
    everyone = vectors.where("vec_id is not null").select("vec_id").distinct().join(copies, "vec_id", "left")
    everyone = everyone.withColumn("id", F.coalesce("id", "vec_id")).join(links, "id", "left")
    component = F.coalesce("class_id", "id")
    return everyone.select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(0))).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def similar_embeddings(spark, tables_dir: str) -> DataFrame:
    """Links and component of every vector of ``embeddings``."""
    return link_similar(read(spark, tables_dir, "embeddings"))
