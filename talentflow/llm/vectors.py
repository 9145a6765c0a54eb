"""Embedding vectors: which can be compared, and how tasks read them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers (never null)."""
    return vector.isNotNull() & F.forall(F.coalesce(vector, F.array()), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def one_row_per_key(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """(key, columns) of the rows with a key; of those that share it, the greatest."""
    return (rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct(*columns)).alias("_row"))
            .select(key, "_row.*"))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One line of doubles for each vector; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values, sizes = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out
