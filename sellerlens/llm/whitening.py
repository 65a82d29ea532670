"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are turned into integers, so that their scatter matrix is exact however many
rows and in whatever order tasks add them up. Its characteristic polynomial gives the
variances, and these the components, to double precision even where variances nearly
agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlens.llm.spectrum import DIGITS, characteristic_polynomial, eigenvectors, greatest_roots

EXACT = 2.0**53


@dataclass
class Whitening:
    """``n`` fitted vectors with the sums ``total``; ``axes`` are unit vectors by falling variance."""

    n: int
    total: np.ndarray
    axes: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    identity_error: float


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def whole_steps(vector: Column, steps: int) -> Column:
    """Entries in steps of 1 / ``steps``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equally long vectors."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def products(x: np.ndarray) -> np.ndarray:
    """The exact sums of products of all columns, as Python integers."""
    if len(x) * np.abs(x.astype(float)).max(initial=1) ** 2 < EXACT:
        return (x.T.astype(float) @ x.astype(float)).astype(np.int64).astype(object)
    return x.T.astype(object) @ x.astype(object)


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn from the different vectors in column ``x`` (whole numbers); None if they do not vary.

    A vector that makes up much of the table reaches the shuffle once per task. Tasks
    add up products, so that the driver gets one number for each pair of dimensions.
    There are as many components as positive variances, ``components`` at most.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                x = as_matrix(batch.column("x"))
                total = total + products(np.column_stack([np.ones(len(x), np.int64), x]))
        if not isinstance(total, int):
            pair = np.flatnonzero(np.triu(np.ones(total.shape, bool)))
            sums = [Decimal(int(s)) for s in total.ravel()[pair]]
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(sums, pa.decimal128(38, 0))], ["pair", "total"])

    sums = vectors.select("x").distinct().mapInArrow(add, "pair long, total decimal(38,0)").groupBy("pair").agg(F.sum("total"))
    rows = sums.collect()
    size = max((pair for pair, _ in rows), default=0)
    size = int(np.sqrt(size + 1))
    if size < 2:
        return None
    moments = np.zeros((size, size), object)
    for pair, total in rows:
        i, j = divmod(pair, size)
        moments[i, j] = moments[j, i] = int(total)
    n, total = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(total, total)  # n * n times the covariance
    if not scatter.trace():
        return None
    roots = greatest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    axes = np.concatenate([eigenvectors(scatter, value, m) for value, m in roots])[:components].astype(float)
    values = [value for value, m in roots for _ in range(m)][:components]
    with localcontext(prec=DIGITS):
        exact_axes = np.array([[Decimal(float(x)) for x in axis] for axis in axes], object)
        spread = np.array([value.sqrt() for value in values], object)
        unit = exact_axes @ scatter @ exact_axes.T / np.outer(spread, spread)
        error = np.abs(unit - np.eye(len(values), dtype=int)).max()
        variance = np.array([float(value / n / n) for value in values])
        explained = np.array([float(value / Decimal(scatter.trace())) for value in values])
    return Whitening(n, total, axes, variance, explained, float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` of every row (vec_id, x).

    ``deviation`` is the exact sum over dimensions of (n x - total) squared, a decimal
    without fraction; ``whitened`` has an entry for each component.
    """
    mean = (model.total / model.n).astype(float)
    scale = model.axes / np.sqrt(model.variance)[:, None]
    squares = int(model.total @ model.total)
    widest = float(max(map(abs, model.total))) + 1

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column("x")) if len(batch) else np.zeros((0, len(mean)), np.int64)
            largest = np.abs(x.astype(float)).max(initial=1)
            exact = x if x.shape[1] * largest * max(largest, widest) < 2.0**62 else x.astype(object)
            own = (exact * exact).sum(axis=1).astype(object)
            shared = (exact @ model.total.astype(exact.dtype)).astype(object)
            deviation = model.n**2 * own - 2 * model.n * shared + squares
            whitened = (x - mean) @ scale.T
            ends = np.arange(0, whitened.size + 1, len(scale), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array([Decimal(int(d)) for d in deviation], pa.decimal128(38, 0)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel())),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(
        transform, f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>"
    )


def whitened_components(vectors: DataFrame, steps: int = 64, components: int = 16) -> DataFrame:
    """One row for each vector and component, fitted to the different vectors of the same table.

    ``vectors`` has vec_id and embedding; other columns are ignored. Rows whose vector is
    null or holds a null or an infinite or undefined entry are left out. All vectors must
    have the same length. Repeated rows are fitted once and returned as often as they come.
    Components without any variance do not exist, so a table of equal vectors gives no rows.

    ``deviation`` is null where it is beyond the range of a long. Columns: vec_id, component
    (from 1, by falling variance), n, deviation, whitened, explained, identity_error.
    """
    whole = vectors.where(finite(F.col("embedding"))).select("vec_id", whole_steps(F.col("embedding"), steps).alias("x"))
    model = fit_whitening(whole, components)
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        id_type = vectors.schema["vec_id"].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"vec_id {id_type}, {columns}")
    explained = F.array(*(F.lit(float(share)) for share in model.explained))
    rows = whiten(whole, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitened_components(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
