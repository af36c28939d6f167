"""Whitening of embeddings with exact statistics, from bit-sliced cross-products.

Components are turned into whole numbers and shifted so that none is negative.  Each bit of
a dimension, taken over many rows, is packed into machine words: a bit plane.  Two planes
share as many rows as their AND has bits, and these counts, weighted by the places of the
bits, add up to the cross-product of two dimensions without any rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.tables import staged

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
# Weights are kept apart in steps of this many bits, so that sums of weighted counts stay exact.
_STEP = 24
_LONG = 9.2e18


def whole_vectors(vectors: DataFrame, scale: float = 256.0) -> DataFrame:
    """``vec_id`` and ``x``: components as ``floor(scale * x)``, without vectors that are null or hold null or non-finite ones."""
    x = F.col("embedding").cast("array<double>")
    finite = F.col("embedding").isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(finite).select("vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("x"))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def least_components(fit: DataFrame, width: int) -> np.ndarray:
    """The smallest component of each dimension."""
    def least(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(_rows(batch["x"], width).min(0))], ["i", "low"])

    rows = fit.mapInArrow(least, "i long, low long").groupBy("i").agg(F.min("low").alias("low")).toArrow()
    low = np.zeros(width, np.int64)
    low[rows["i"].to_numpy()] = rows["low"].to_numpy()
    return low


def bit_planes(y: np.ndarray) -> np.ndarray:
    """Planes of unsigned rows: by dimension and bit, the rows that have the bit, 64 to a word."""
    bits = max(1, int(y.max()).bit_length())
    filled = np.zeros((-(-len(y) // 64) * 64, y.shape[1]), np.uint64)
    filled[:len(y)] = y
    planes = [np.packbits((filled >> np.uint64(bit) & np.uint64(1)).astype(bool).T, axis=1) for bit in range(bits)]
    return np.ascontiguousarray(np.stack(planes, 1)).view(np.uint64)


def cross_products(fit: DataFrame, low: np.ndarray) -> np.ndarray:
    """Exact sums over all rows of the products of any two dimensions, each shifted by ``low``.

    Dimension 0 is 1 in every row, so row 0 holds the number of rows and the sums of the others.
    Only these sums reach the driver, whatever the number of rows.
    """
    width = len(low)

    def scatter(batches: Iterator[pa.RecordBatch]):
        total = np.zeros((6, width + 1, width + 1), np.int64)
        for batch in batches:
            if not len(batch):
                continue
            y = np.ones((len(batch), width + 1), np.uint64)
            y[:, 1:] = (_rows(batch["x"], width) - low).view(np.uint64)
            planes = bit_planes(y)
            for i, own in enumerate(planes):
                for bit in np.flatnonzero(own.any(1)):
                    shared = np.bitwise_count(own[bit] & planes[i:]).sum(2, dtype=np.int64)
                    for other in range(shared.shape[1]):
                        step, shift = divmod(int(bit) + other, _STEP)
                        total[step, i, i:] += shared[:, other] << shift
        step, i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(i), pa.array(j), pa.array(total[step, i, j])], ["step", "i", "j", "total"])

    sums = (fit.select("x").mapInArrow(scatter, "step long, i long, j long, total long").groupBy("step", "i", "j")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).toArrow())
    out = np.zeros((width + 1, width + 1), object)
    for step, i, j, total in zip(*(sums[name].to_pylist() for name in ("step", "i", "j", "total"))):
        out[i, j] += int(total) << step * _STEP
        out[j, i] = out[i, j]
    return out


def whiten(vectors: DataFrame, components: int = 4, scale: float = 256.0) -> DataFrame:
    """Each vector on the leading principal components, scaled to variance 1: a row per vector and component.

    Statistics cover each distinct vector once.  ``component`` counts from 1 by falling variance.  ``n``
    is the number of distinct vectors, ``deviation`` the exact squared distance of a vector from their
    mean, times n squared (null above 9.2e18), ``explained`` the component's share of all variance, and
    ``identity_error`` how far the covariance of the whitened vectors is from the identity at most.

    Vectors that are null or hold null or non-finite components are left out.  Shorter vectors are filled
    up with zeros.  Repeated rows and rows without ``vec_id`` give rows each.  ``whitened`` is null for
    components without variance.  An empty table gives an empty result.
    """
    spark, whole = vectors.sparkSession, whole_vectors(vectors, scale)
    width = whole.agg(F.max(F.size("x"))).first()[0] or 0
    if not width:
        return spark.createDataFrame([], RESULT)
    whole = whole.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    fit = staged(whole.select("x").distinct(), "distinct-vectors")
    low = least_components(fit, width)
    products = cross_products(fit, low)
    n, sums = products[0, 0], products[0, 1:]
    covariance = ((n * products[1:, 1:] - np.outer(sums, sums)) / n ** 2).astype(float)  # whole numbers up to the division
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varies = values > max(values[0], 0) * width * np.finfo(float).eps
    axes = np.where(varies, axes / np.sqrt(np.where(varies, values, 1)), np.nan)
    mean = (sums / n).astype(float)
    explained = np.where(varies, values, 0) / (np.trace(covariance) or 1)

    def placed(batch: pa.RecordBatch) -> np.ndarray:
        return ((_rows(batch["x"], width) - low) - mean) @ axes

    def squares(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            own = placed(batch)[:, varies]
            total = own.T @ own
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "total"])

    cells = fit.mapInArrow(squares, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).orderBy("cell").toArrow()
    unit = np.eye(int(varies.sum()))
    error = float(np.abs(cells["total"].to_numpy() / n - unit.ravel()).max(initial=0))
    shifted = np.array([int(s) % (1 << 64) for s in sums], np.uint64).view(np.int64)  # products wrap around, the result doesn't

    def project(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            away = (_rows(batch["x"], width) - low)
            exact = ((away * np.int64(n) - shifted) ** 2).sum(1)
            rough = ((away - mean) ** 2).sum(1) * float(n) ** 2
            k = len(values)
            white, ids = placed(batch).ravel(), np.repeat(np.arange(len(batch)), k)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(pa.array(ids)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(ids), n, np.int64)), pa.array(exact[ids], mask=rough[ids] > _LONG),
                pa.array(white, mask=np.isnan(white)), pa.array(np.tile(explained, len(batch))),
                pa.array(np.full(len(ids), error))], [field.split()[0] for field in RESULT.split(", ")])

    return whole.mapInArrow(project, RESULT)
