"""Reading of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, column: str = "embedding", key: str = "vec_id",
                   below: float = float("inf")) -> DataFrame:
    """``vec_id, vector array<double>`` of the rows whose vector holds numbers of a size ``below`` this one only.

    Rows with a NULL or empty vector, or with NULL or non-finite entries, are left out. So are vectors whose
    length isn't the commonest one (ties: the greater length).
    """
    vector = F.col(f"`{column}`").cast("array<double>")
    sound = rows.select(F.col(f"`{key}`").cast("long").alias("vec_id"), vector.alias("vector")).where(
        (F.size("vector") > 0) & F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < F.lit(below))))
    sizes = sound.groupBy(F.size("vector").alias("size")).count()
    usual = sizes.agg(F.max(F.struct("count", "size")).alias("top")).select(F.col("top.size")).scalar()
    return sound.where(F.size("vector") == usual)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix with one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow list column."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(rows).ravel()))
