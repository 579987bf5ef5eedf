"""Whitening of embeddings: projection on the leading principal components, each scaled to variance 1."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from townsquare.llm import contour, texts
from townsquare.llm.sums import array_sums, as_batch

#: Steps of the grid that vector entries are rounded down to, per unit.
GRID = 256
COMPONENTS = 4

WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
LOW_BITS = 32


def on_grid(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """vec_id and x, the vector in whole grid steps; without rows whose vector is null or has a null or non-finite entry."""
    entry_is_finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    vector = embeddings[vector_col].cast("array<double>")
    return embeddings.where(vector.isNotNull() & F.forall(vector, entry_is_finite)).select(
        embeddings[id_col].cast("long").alias("vec_id"), F.transform(vector, lambda v: F.floor(v * GRID)).alias("x")
    )


def matrix_of(column: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def totals(fit: DataFrame) -> list[int]:
    """The exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # High and low bits apart, so that sums stay in range whatever the entries are.
        high = low = 0
        for batch in batches:
            x = matrix_of(batch["x"])
            high, low = high + (x >> LOW_BITS).sum(0), low + (x & ((1 << LOW_BITS) - 1)).sum(0)
        if not np.isscalar(high):
            yield as_batch({0: high, 1: low})

    parts = {row.key: row["values"] for row in array_sums(fit.select("x").mapInArrow(add, "key int, values array<long>")).collect()}
    return [(high << LOW_BITS) + low for high, low in zip(parts[0], parts[1])]


def covariance(fit: DataFrame, n: int, mean: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor n) of the vectors less their mean, multiplied by `weights` if given.

    Each task adds up the products of its own rows, a matrix as wide as the result. What is collected is
    one such matrix, whose size depends on the vectors' length and not on their number.
    """
    given = fit.sparkSession.sparkContext.broadcast((mean, weights))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, weights = given.value
        total = None
        for batch in batches:
            centred = matrix_of(batch["x"]) - mean
            centred = centred if weights is None else centred @ weights
            total = centred.T @ centred + (0 if total is None else total)
        if total is not None:
            yield as_batch(dict(enumerate(total)))

    rows = array_sums(fit.select("x").mapInArrow(multiply, "key int, values array<double>")).collect()
    return np.array([row["values"] for row in sorted(rows, key=lambda row: row.key)]) / n


def whiten(
    embeddings: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Rows of WHITENED: one per usable vector and leading component, numbered from 1.

    The components are fitted to every distinct vector once, however often it occurs. `deviation` is
    the exact squared distance of n times the vector from the sum of all, null beyond 38 digits;
    `explained` is the component's share of the variance, and `identity_error` the largest entry by which the
    whitened vectors' covariance differs from the identity.

    Left out are vectors that are null or hold null or non-finite entries, and those that aren't as long as
    most distinct vectors (the longer ones if equally many). Repeated rows are all returned. There
    are fewer components where the vectors have less than that many dimensions with any variance, and no
    rows if all vectors are equal.
    """
    spark = embeddings.sparkSession
    vectors = on_grid(embeddings, id_col, vector_col)
    fit = texts.stored(spark, vectors.select("x", F.size("x").alias("length")).distinct(), "whitening-fit")
    lengths = fit.where("length > 0").groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return spark.createDataFrame([], WHITENED)
    length, n = lengths
    fit = fit.where(F.col("length") == length)
    sums = totals(fit)
    mean = np.array([total / n for total in sums])
    spread = covariance(fit, n, mean)
    values, axes = contour.leading(spread, components)
    if not len(values):
        return spark.createDataFrame([], WHITENED)
    weights = axes / np.sqrt(values)
    error = float(np.abs(covariance(fit, n, mean, weights) - np.eye(len(values))).max())
    given = spark.sparkContext.broadcast((sums, mean, weights, values / np.trace(spread)))

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, mean, weights, explained = given.value
        count, squares = len(explained), sum(total * total for total in sums)
        for batch in batches:
            x = matrix_of(batch["x"])
            # Python's whole numbers where 64 bits might not do.
            wide = len(batch) and length * int(np.abs(x).max()) * max(int(np.abs(x).max()), *map(abs, sums)) >= 1 << 62
            exact = x.astype(object) if wide else x
            own, common = (exact * exact).sum(1), exact @ np.array(sums, exact.dtype)
            deviations = [n * n * int(a) - 2 * n * int(b) + squares for a, b in zip(own, common)]
            deviations = pa.array([Decimal(d) if d < 10**38 else None for d in deviations], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(batch)), count))
            size = len(each)
            columns = [
                batch["vec_id"].take(each),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(size, n)),
                deviations.take(each),
                pa.array(((x - mean) @ weights).ravel()),
                pa.array(np.tile(explained, len(batch))),
                pa.array(np.full(size, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in WHITENED.split(", ")])

    return vectors.where(F.size("x") == length).mapInArrow(transform, WHITENED)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Whitens all embeddings of a table folder; a deviation that 64 bits can't hold is null."""
    rows = whiten(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
