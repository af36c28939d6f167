"""Reading embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame, *keep: str) -> DataFrame:
    """One row per ``vec_id`` with a vector of finite numbers, as doubles in ``x``; of repeated ids one row counts."""
    x = F.col("embedding").cast("array<double>")
    whole = F.col("embedding").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & whole).select("vec_id", *keep, x.alias("x")).dropDuplicates(["vec_id"])


def matrix(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """An Arrow list column as rows of a matrix; shorter vectors are filled up with zeros."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width or max(lengths, default=0)))
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = column.flatten().to_numpy(zero_copy_only=False)
    return out
