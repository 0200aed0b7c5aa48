"""Walking landed page chains along their next-page links.

A page's successor is page ``N div 100 + 1`` where ``N`` follows ``$skip=`` in
its NextPageLink. The walk starts at a chain's first page and stops at an
unreadable body, a NULL link (the chain ended), a link without a number, a
missing successor, or the first repeated page.

The walk is pointer chasing, which is inherently serial per chain. It runs as
path doubling: a jump table ``J_k(p) = next^(2^k)(p)`` and the visited path
prefix both double with one join each per round, so a chain of ``n`` pages
needs ``ceil(log2 n)`` rounds of fully distributed joins and no chain is ever
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.sources.pages import decode_pages

CHAIN = ["snapshotId", "currencyCode"]
SKIP_PATTERN = r"\$skip=(\d+)"
PAGE_SIZE = 100


def page_links(pages: DataFrame) -> DataFrame:
    """One row per distinct page: readable, has a link, and the successor page."""
    decoded = decode_pages(pages)
    skip = F.regexp_extract(F.col("NextPageLink"), SKIP_PATTERN, 1)
    per_copy = decoded.select(
        *CHAIN,
        "pageIndex",
        "readable",
        F.col("NextPageLink").isNull().alias("_end"),
        F.when(skip != "", (skip.cast("decimal(38,0)") / PAGE_SIZE).cast("bigint") + 1).alias("_succ"),
    )
    return per_copy.groupBy(*CHAIN, "pageIndex").agg(
        F.bool_and("readable").alias("readable"),
        F.min_by(F.col("_end"), ~F.col("readable")).alias("endsHere"),
        F.min_by(F.col("_succ"), ~F.col("readable")).alias("successor"),
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    # Each doubling round adds joins to the plan; a reliable checkpoint in the
    # session's checkpoint folder cuts the lineage and survives lost executors.
    return df.checkpoint(eager=True)


def page_chain_check(pages: DataFrame) -> DataFrame:
    """Per chain: pages, first page, pages reached, whether it ended, and where it broke."""
    from pricebook.session import shared_dir

    shared_dir(pages.sparkSession)
    nodes = _checkpoint(page_links(pages))
    present = nodes.select(*CHAIN, F.col("pageIndex").alias("successor"))
    # next(p): the successor when p is readable, links on and the successor exists.
    edges = (
        nodes.where(F.col("readable") & F.col("successor").isNotNull())
        .select(*CHAIN, "pageIndex", "successor")
        .join(present, CHAIN + ["successor"], "left_semi")
        .select(*CHAIN, F.col("pageIndex").alias("p"), F.col("successor").alias("j"))
    )
    stats = nodes.groupBy(*CHAIN).agg(
        F.count(F.lit(1)).alias("pages"), F.min("pageIndex").alias("firstPage")
    )
    longest = stats.agg(F.max("pages")).first()[0] or 0

    jump = _checkpoint(edges)
    path = _checkpoint(stats.select(*CHAIN, F.lit(0).cast("bigint").alias("pos"), F.col("firstPage").alias("node")))
    step = 1
    while step < longest:
        # positions step..2*step-1 are the jumps of positions 0..step-1
        ahead = path.join(
            jump.withColumnRenamed("p", "node"), CHAIN + ["node"], "inner"
        ).select(*CHAIN, (F.col("pos") + step).alias("pos"), F.col("j").alias("node"))
        path = _checkpoint(path.unionByName(ahead))
        a, b = jump.alias("a"), jump.alias("b")
        jump = _checkpoint(
            a.join(
                b,
                (F.col("a.snapshotId") == F.col("b.snapshotId"))
                & (F.col("a.currencyCode") == F.col("b.currencyCode"))
                & (F.col("a.j") == F.col("b.p")),
            ).select(F.col("a.snapshotId"), F.col("a.currencyCode"), F.col("a.p"), F.col("b.j"))
        )
        step *= 2

    first_visit = path.groupBy(*CHAIN, "node").agg(F.min("pos").alias("pos"))
    walked = first_visit.groupBy(*CHAIN).agg(
        F.count(F.lit(1)).alias("reached"), F.max_by("node", "pos").alias("last")
    )
    last = nodes.select(
        *CHAIN, F.col("pageIndex").alias("last"), F.col("readable").alias("_readable"),
        F.col("endsHere").alias("_ends"),
    )
    has_next = edges.select(*CHAIN, F.col("p").alias("last"), F.lit(True).alias("_moves"))
    result = (
        stats.join(walked, CHAIN, "left")
        .join(last, CHAIN + ["last"], "left")
        .join(has_next, CHAIN + ["last"], "left")
    )
    # The walk ended cleanly only when it stopped at a readable page without a link.
    ended = F.coalesce(F.col("_readable") & F.col("_ends") & F.col("_moves").isNull(), F.lit(False))
    return result.select(
        *CHAIN,
        "pages",
        "firstPage",
        F.col("reached").cast("bigint").alias("reached"),
        ended.alias("ended"),
        F.when(~ended, F.col("last")).cast("bigint").alias("brokenAt"),
    )


__all__ = ["page_chain_check", "page_links"]
