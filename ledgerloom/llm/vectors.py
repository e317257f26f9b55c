"""Vectors as matrices of unit length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: str = "embedding") -> Column:
    """Whether a vector has a direction: it is not NULL, holds finite numbers only, and not just zeros."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def classes(vectors: DataFrame, ids: int = 1) -> DataFrame:
    """Equal vectors as one row: rep (smallest vec_id), copies, and the ``ids`` smallest vec_ids."""
    from pyspark.sql import Window

    rows = vectors.filter("vec_id IS NOT NULL").filter(usable()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    counts = rows.groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"))
    if ids == 1:
        return counts
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    least = rows.withColumn("place", first).filter(F.col("place") <= ids).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    return least.select(F.col("ids")[0].alias("rep"), "ids", "embedding")


def matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; dividing by the largest part first keeps squares in range."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
