"""Tables of embeddings: which rows are usable, and Arrow lists as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str = "embedding") -> Column:
    """Whether a vector is there and holds neither nulls nor infinite components nor NaN."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False)) & (F.size(vector) > 0)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding) of the finite vectors, one row for each vec_id.

    Rows without vec_id are left out. A vec_id that repeats counts with its greatest
    label and vector. Of vectors of several lengths only the most frequent length counts.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & is_finite()).select("vec_id", F.struct("label", "embedding").alias("row"))
    rows = rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.label", "row.embedding")
    length = F.size("embedding")
    usual = vectors.where(is_finite()).groupBy(length.alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return rows.where(length == (usual[0].n if usual else 0))


def matrix(lists: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists without nulls as a matrix of doubles."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(lists), -1) if len(lists) else flat.reshape(0, 1)
