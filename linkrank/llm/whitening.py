"""Whitens embedding vectors: turns them onto the main axes of their spread and scales
each axis to variance one.

The axes come from a triangular factor R of the centred rows, found by Cholesky
factorisation.  One pass over the rows sums their Gram matrix, whose Cholesky factor is
a first R.  Because squaring loses half of the digits, the next passes solve each row
against the R so far, which makes the columns nearly orthogonal, and sum the Gram matrix
of the results.  Its factor refines R.  A small shift of the diagonal keeps each matrix
positive even if some directions are empty.  The singular vectors of the last R are the
axes.

Only sums of the size of one Gram matrix leave the tasks, and Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import fresh_output_dir

STEPS_PER_UNIT = 256
PASSES = 3
#: Smallest share of the largest variance that counts as a direction of its own.
LEAST_VARIANCE = 1e-18
ROWS_AT_ONCE = 4096

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Give every vector its coordinates on the ``components`` widest axes.

    Takes ``vec_id`` and ``embedding``, an array of numbers; other columns are ignored.
    Entries are rounded down to steps of 1/256 and counted in steps.  The axes are fitted
    to each distinct vector once, so copies don't pull them.  Returns one row per vector
    and axis: ``vec_id``; ``component``, from 1 by falling variance; ``n``, the number of
    distinct vectors; ``deviation``, the squared distance from their mean times ``n``
    squared, exact (null beyond 64 bits); ``whitened``, the coordinate; ``explained``, the
    axis's share of all variance; and ``identity_error``, how far the covariance of the
    coordinates is from the identity at most.

    Vectors that are null, hold a null, NaN or infinite entry, or are shorter or longer
    than most (the longer length wins a tie), are left out.  Repeated rows each get their
    result.  An axis needs variance, so there are fewer rows per vector if the distinct
    vectors span fewer directions, and none if there are fewer than two.
    """
    spark = vectors.sparkSession
    steps = F.transform("embedding", lambda c: F.floor(F.lit(float(STEPS_PER_UNIT)) * c.cast("double")).cast("long"))
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    usable = vectors.where("embedding IS NOT NULL").where(finite).select("vec_id", steps.alias("x"))
    common = (usable.groupBy(F.size("x").alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    if common is None or not common["length"]:
        return spark.createDataFrame([], RESULT)
    usable = usable.where(F.size("x") == common["length"])
    folder = fresh_output_dir(spark, "distinct-vectors")
    usable.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)

    n = distinct.count()
    sums = _summed(distinct, lambda x: x.sum(axis=0, keepdims=True), 1, common["length"], "long")[0]

    def spread(factor: np.ndarray) -> np.ndarray:
        return _summed(distinct, lambda x: _gram(np.linalg.solve(factor.T, _centred(x, n, sums).T).T),
                       len(factor), len(factor), "double")

    gram = spread(np.eye(common["length"]))
    if not gram.any():
        return spark.createDataFrame([], RESULT)
    factor = _shifted_cholesky(gram)
    for _ in range(PASSES - 1):
        factor = _shifted_cholesky(spread(factor)) @ factor
    _, widths, axes = np.linalg.svd(factor)
    variances = widths**2 / n
    found = int((variances[:components] > LEAST_VARIANCE * variances[0]).sum())
    scaled = axes[:found].T / np.sqrt(variances[:found])
    covariance = _summed(distinct, lambda x: _gram(_centred(x, n, sums) @ scaled), found, found, "double") / n
    error = float(np.abs(covariance - np.eye(found)).max())
    return usable.mapInArrow(
        _coordinates(n, sums, scaled, variances[:found] / variances.sum(), error), RESULT)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """The vectors minus their mean, subtracted in whole numbers as long as these fit."""
    if n * float(np.abs(x).max(initial=0)) + float(np.abs(sums).max()) < 2.0**62:
        return (n * x - sums) / n
    return x - sums / n


def _gram(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows


def _shifted_cholesky(gram: np.ndarray) -> np.ndarray:
    """The upper triangular factor of a Gram matrix, its diagonal raised by no more than
    rounding needs."""
    shift = len(gram) * np.finfo(float).eps * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of one matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], height: int, width: int,
            kind: str) -> np.ndarray:
    """The sum of ``part`` over all vectors.  Every task sends one matrix, entry by entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((height, width), np.int64 if kind == "long" else np.float64)
        seen = 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                total += part(_matrix(batch.column("x").slice(start, ROWS_AT_ONCE)))
            seen += batch.num_rows
        if seen:
            yield pa.record_batch({"place": np.arange(total.size), "value": total.ravel()})

    total = np.zeros(height * width, np.int64 if kind == "long" else np.float64)
    for place, value in (vectors.mapInArrow(run, f"place long, value {kind}")
                         .groupBy("place").agg(F.sum("value")).collect()):
        total[place] = value
    return total.reshape(height, width)


def _coordinates(n: int, sums: np.ndarray, scaled: np.ndarray, explained: np.ndarray, error: float) -> Callable:
    found = scaled.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                x = _matrix(batch.column("x"))
                size = (n * np.abs(x).astype(float) + np.abs(sums)) ** 2
                fits = size.sum(axis=1) < 2.0**62
                deviation = np.zeros(len(x), np.int64)
                deviation[fits] = ((n * x[fits] - sums) ** 2).sum(axis=1)
                yield pa.record_batch({
                    "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(len(x)), found))),
                    "component": np.tile(np.arange(1, found + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(x) * found, n),
                    "deviation": pa.array(np.repeat(deviation, found), mask=np.repeat(~fits, found)),
                    "whitened": (_centred(x, n, sums) @ scaled).ravel(),
                    "explained": np.tile(explained, len(x)),
                    "identity_error": np.full(len(x) * found, error)})
    return run


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embedding vectors on the four widest axes of the distinct ones."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
