"""Whiten embeddings: uncorrelated components of equal variance.

The covariance comes from variances alone: for two dimensions,
``2 cov(a, b) = var(a + b) - var(a) - var(b)``.  Vectors are rounded to whole
numbers first, so every variance is an exact integer sum that may be added up
in any order, and the differences lose no digit.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.service import ship_package
from ..sources import workspace

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16
#: Entries from here on do not count as numbers, so that whole numbers stay within 64 bits.
LIMIT = 2.0 ** 40
ROWS = 1024
SCHEMA = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whole_vectors(embeddings: DataFrame, vector: str, *more: str) -> DataFrame:
    """``x``, the vectors in whole steps of 1/64, without vectors that hold no, null or non-finite entries."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) < LIMIT, F.lit(False)))
    return (embeddings.where(usable & (F.size(vector) > 0))
            .select(*more, F.transform(vector, lambda c: F.floor(STEPS * c.cast("double")) + OFFSET).alias("x")))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def pair_squares(z: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension (diagonal) and of the sum of every two (above it)."""
    size = z.shape[1]
    total = np.zeros((size, size), object)
    for at in range(0, len(z), ROWS):
        some = z[at:at + ROWS]
        if 4 * float(np.abs(some).max()) ** 2 * len(some) >= 2 ** 62:
            some = some.astype(object)  # Python's numbers have no upper limit
        sums = np.zeros((size, size), some.dtype)
        for i in range(size):
            sums[i, i] = (some[:, i] ** 2).sum()
            sums[i, i + 1:] = ((some[:, i + 1:] + some[:, i:i + 1]) ** 2).sum(0)
        total += sums
    return total


def covariance(fit: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix of the distinct vectors ``fit``, each entry rounded once."""
    size = len(sums)
    centre = np.array([s // n for s in sums])
    upper = np.triu_indices(size)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((pair_squares(matrix(b.column(0), size) - centre) for b in batches if b.num_rows),
                    np.zeros((size, size), object))
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper[0]), pa.array(upper[1]),
             pa.array([Decimal(int(v)) for v in total[upper]], pa.decimal128(38, 0))], ["i", "j", "squares"])

    found = fit.mapInArrow(squares, "i bigint, j bigint, squares decimal(38,0)").groupBy("i", "j").agg(F.sum("squares"))
    rest = [s - n * int(c) for s, c in zip(sums, centre)]  # what the whole centre leaves of the mean, n times
    spread = {(i, j): n * int(v) - (rest[i] + (rest[j] if j > i else 0)) ** 2 for i, j, v in found.collect()}
    result = np.zeros((size, size))
    for (i, j), v in spread.items():
        result[i, j] = result[j, i] = (v - spread[i, i] - spread[j, j]) / (2 * n * n) if j > i else v / (n * n)
    return result


def whiten(embeddings: DataFrame, row_id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component, the largest ``components`` by variance, numbered from 1.

    ``whitened`` is the centred vector's share of the component over the
    component's standard deviation, and null if the component does not vary;
    ``explained`` is its share of the total variance, null if nothing varies;
    ``deviation`` the squared distance from the mean times ``n`` squared, null
    beyond 64 bits.  Mean and covariance come from the ``n`` distinct vectors, in
    steps of 1/64.  ``identity_error`` is the largest entry by which the
    covariance of ``whitened`` misses the identity.  Left out are vectors that
    are null, empty, hold null or non-finite entries or any from 2**40 on, or
    have another length than most.  Repeated and null ids are passed through.
    """
    ship_package()
    spark = embeddings.sparkSession
    folder = workspace.run_folder(spark, "whitening")
    kind = dict(embeddings.dtypes)[row_id]
    whole_vectors(embeddings, vector).distinct().write.parquet(folder)
    fit = spark.read.parquet(folder)
    sizes = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return spark.createDataFrame([], f"{row_id} {kind}, {SCHEMA}")
    size, n = sizes
    fit = fit.where(F.size("x") == size)
    sums = dict(fit.select(F.posexplode("x")).groupBy("pos").sum("col").collect())
    sums = [sums[i] for i in range(size)]
    cov = covariance(fit, n, sums)
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(values))])
    total = float(np.trace(cov))
    varies = values > total * size * np.finfo(float).eps
    scale = vectors[:, varies] / np.sqrt(values[varies])
    centre = np.array([s // n for s in sums])
    rest = np.array([(s - n * int(c)) / n for s, c in zip(sums, centre)])

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - rest) @ scale

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = scale.shape[1]
        total = np.zeros((width + 1, width))
        for batch in batches:
            w = project(matrix(batch.column(0), size))
            total += np.vstack((w.T @ w, w.sum(0)))
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (i, j, total)], ["i", "j", "total"])

    moments = np.zeros((len(values[varies]) + 1, len(values[varies])))
    for i, j, v in fit.mapInArrow(products, "i bigint, j bigint, total double").groupBy("i", "j").sum("total").collect():
        moments[i, j] = v / n
    spread = moments[:-1] - np.outer(moments[-1], moments[-1])
    error = float(np.abs(spread - np.eye(len(spread))).max()) if len(spread) else 0.0
    explained = pa.array(values / total if total > 0 else [None] * len(values), pa.float64())
    exact_sums = np.array(sums)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            x = matrix(batch.column(1), size)
            away = n * (x - centre) - (exact_sums - n * centre)
            whole = (away * away).sum(1)  # right as long as the true sum fits in 64 bits, whatever wraps on the way
            fits = (away.astype(float) ** 2).sum(1) < 2.0 ** 63 - 2.0 ** 20
            w = np.full((len(x), count), np.nan)
            w[:, varies] = project(x)
            row = np.repeat(np.arange(len(x)), count)
            component = np.tile(np.arange(count), len(x))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(component.astype(np.int32) + 1),
                 pa.array(np.full(len(row), n)), pa.array(whole[row], mask=~fits[row]),
                 pa.array(w.ravel(), mask=~varies[component]), explained.take(pa.array(component)),
                 pa.array(np.full(len(row), error))],
                [row_id, *(part.split()[0] for part in SCHEMA.split(", "))])

    vectors_of = whole_vectors(embeddings, vector, row_id).where(F.size("x") == size)
    return vectors_of.mapInArrow(rows, f"{row_id} {kind}, {SCHEMA}")


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened components of the ``embeddings`` table."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
