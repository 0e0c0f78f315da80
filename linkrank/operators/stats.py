"""Exact order statistics over a numeric column, without a global window.

Values are first collapsed to distinct values with counts (ties, such as the
many vertices that share the floor rank, become one row), range-partitioned,
and numbered by running counts within each partition shifted by the totals of
the partitions before it.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def value_counts_ranked(frame: DataFrame, value: Column) -> DataFrame:
    """``x, c, upto``: each distinct value, its count, and how many values are
    less than or equal to it."""
    spark = frame.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    counted = frame.select(value.alias("x")).groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    # Range boundaries come from a sample, so the partition ids are fixed once
    # by a checkpoint before they are counted and used.
    ranged = (counted.repartitionByRange(parts, "x")
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    totals = sorted((r["_part"], r["t"]) for r in
                    ranged.groupBy("_part").agg(F.sum("c").alias("t")).collect())
    offsets, running = [], 0
    for part, t in totals:
        offsets += [F.lit(part), F.lit(running)]
        running += t
    offset = F.create_map(*offsets)[F.col("_part")] if offsets else F.lit(0)
    within = F.sum("c").over(Window.partitionBy("_part").orderBy("x")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranged.select("x", "c", (offset + within).alias("upto"))


def order_statistics(frame: DataFrame, value: Column, ks: list[int]) -> dict:
    """``{k: the smallest value with at least k values at or below it}`` for
    every requested ``k``, found in one pass over the ranked distinct values."""
    ranked = value_counts_ranked(frame, value)
    wanted = F.array(*[F.lit(int(k)) for k in ks])
    hits = ranked.select("x", F.explode(F.filter(
        wanted, lambda k: (F.col("upto") >= k) & (F.col("upto") - F.col("c") < k))).alias("k"))
    return {int(r["k"]): r["x"] for r in hits.collect()}


def nearest_rank_percentiles(frame: DataFrame, value: Column, ps: list[float], n: int) -> DataFrame:
    """``p, value`` for each ``p``: the smallest value such that at least
    ``p * n`` of the ``n`` values are at or below it (nearest-rank method)."""
    ks = {p: max(1, math.ceil(p * n - 1e-9)) for p in ps}
    found = order_statistics(frame, value, list(ks.values())) if n > 0 else {}
    rows = [(float(p), found.get(k)) for p, k in ks.items() if k in found]
    return frame.sparkSession.createDataFrame(rows, "p DOUBLE, value DOUBLE")


def top_k_sums(frame: DataFrame, value: Column, ks: list[int], n: int) -> dict:
    """``{k: sum of the k largest of the n values}``, ties at each cut counted
    exactly: values above the cut plus the cut value as often as needed."""
    ks = [k for k in ks if 0 < k <= n]
    if not ks:
        return {}
    cuts = order_statistics(frame, value, [n - k + 1 for k in ks])
    aggs = []
    for i, k in enumerate(ks):
        cut = F.lit(cuts[n - k + 1])
        aggs += [F.coalesce(F.sum(F.when(F.col("x") > cut, F.col("x"))), F.lit(0.0)).alias(f"s{i}"),
                 F.count(F.when(F.col("x") > cut, 1)).alias(f"c{i}")]
    row = frame.select(value.alias("x")).agg(*aggs).collect()[0]
    return {k: float(row[f"s{i}"]) + (k - int(row[f"c{i}"])) * float(cuts[n - k + 1])
            for i, k in enumerate(ks)}
