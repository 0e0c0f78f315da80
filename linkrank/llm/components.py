"""Connected components over edge tables, for grouping linked documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components that ``edges`` join.

    ``labels`` (``node``, ``label``) names each node's component so far by its
    smallest node; ``edges`` (``a``, ``b``) join labels.  In each pass every label
    gives way to the smallest label next to it, and edges whose ends have become
    equal drop out, so a star ends in one pass and a chain halves.  One table goes through
    the passes and is checkpointed in each: rows with ``old`` tell what that label
    has become (in both ``a`` and ``b``), rows without it are the edges left.
    """
    left = edges.where("a <> b").distinct().checkpoint()
    if left.isEmpty():
        return labels
    table = left.select(F.lit(None).cast("long").alias("old"), "a", "b").unionByName(
        _both_ways(left).select(F.col("a").alias("old"), "a", F.col("a").alias("b")).distinct())
    while not left.isEmpty():
        smaller = _both_ways(left).groupBy("a").agg(F.min("b").alias("to")).select(
            F.col("a").alias("from"), F.least("a", "to").alias("to"))
        for end in ("a", "b"):
            table = (table.join(smaller, F.col(end) == F.col("from"), "left")
                     .withColumn(end, F.coalesce("to", end)).drop("from", "to"))
        table = table.where("old IS NOT NULL OR a <> b").distinct().checkpoint()
        left = table.where("old IS NULL").select("a", "b")
    renamed = table.where("old IS NOT NULL").select("old", F.col("a").alias("new"))
    return (labels.join(renamed, F.col("label") == F.col("old"), "left")
            .select("node", F.coalesce("new", "label").alias("label")).checkpoint())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
