"""From raw documents to training shards.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with
the columns of ``documents``; the last adds shard and slot. ``tables_dir`` also holds
``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebook.llm import contamination, mixing, neardup, quality, sharding
from pricebook.llm.common import fold_of, read, staged


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from three of four folds, as in its own query."""
    model = quality.fit(docs.where(fold_of("doc_id", 4) != 2), read(spark, tables_dir, "labels"))
    columns = docs.columns
    return quality.score(docs, model).where("predicted = 1").select(*columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return neardup.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that benchmark passages contaminate."""
    columns = docs.columns
    return contamination.mark(docs, read(spark, tables_dir, "benchmark")).where("not contaminated").select(*columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring sources to their target weights; a document may come twice or not at all."""
    return mixing.mixed(docs)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give each document its shard and its slot there."""
    return sharding.assign(docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared working folder and read back."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
