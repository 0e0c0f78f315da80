"""How densely pages are linked among themselves, whatever the direction of the links."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.operators.engine import PARTITION_LINKS
from linkrank.session import RoundStore, checkpoint_dir, fixed_plan

#: Times that vertices fall in one job, between two checkpoints.
FALLS_PER_JOB = 8


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """``id, other``: every two different vertices that a link joins, once in each order."""
    joined = edges.where("src <> dst")
    return (joined.select(F.col("src").alias("id"), F.col("dst").alias("other"))
            .unionByName(joined.select(F.col("dst").alias("id"), F.col("src").alias("other"))).distinct())


def triangle_counts(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``id, neighbours, triangles, clustering`` of every vertex.

    Each pair is turned towards its end with more neighbours.  No vertex then has more than
    about the square root of twice the number of pairs to look at, hubs included, and each
    triangle is found once, from the corner that has the fewest neighbours.
    """
    checkpoint_dir(edges.sparkSession)
    pairs = neighbour_pairs(edges).checkpoint()
    degrees = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("neighbours")).checkpoint()
    rank = F.struct("neighbours", "id")
    turned = (pairs.join(degrees.select("id", rank.alias("a")), "id")
              .join(degrees.select(F.col("id").alias("other"), rank.alias("b")), "other")
              .where("a < b").select("a", "b").persist())
    corners = (turned.join(turned.select("a", F.col("b").alias("c")), "a").where("b < c")
               .join(turned.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"]))
    triangles = (corners.select(F.explode(F.array("a.id", "b.id", "c.id")).alias("id"))
                 .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    possible = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return (vertices.select("id").join(degrees, "id", "left").join(triangles, "id", "left").fillna(0)
            .withColumn("clustering", F.when(F.col("neighbours") > 1, F.col("triangles") / possible)))


def core_numbers(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``id, neighbours, core``: the greatest k such that the vertex lies in a set whose
    members all have k neighbours inside it.

    Every vertex starts from its number of neighbours and falls to the greatest h for which h
    neighbours still have h or more, until nothing falls.  It keeps counts of its neighbours by value,
    with values above its own taken as equal to it, so a hub is a few rows.  The counts and
    the pairs stay where they are; only vertices that fell tell their neighbours.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    joined = (edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
              .distinct().persist())
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(2 * joined.count() / PARTITION_LINKS))
    both_ways = joined.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("of"))
    with fixed_plan(spark, parts):
        pairs = both_ways.select(F.col("of.a").alias("id"), F.col("of.b").alias("other")).repartition(parts, "id").persist()
        degrees = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("neighbours")).checkpoint()
        placed = (pairs.join(degrees.hint("merge"), "id")
                  .select(F.col("other").alias("id"), F.col("id").alias("other"), F.col("neighbours").alias("most"))
                  .repartition(parts, "id").sortWithinPartitions("id").persist())
        store = RoundStore(spark, "core-numbers")
        counts = store.store(placed.join(degrees.hint("merge"), "id")
                             .groupBy("id", F.col("neighbours").alias("core"), F.least("most", "neighbours").alias("value"))
                             .agg(F.count(F.lit(1)).alias("n")))
        joined.unpersist()
        pairs.unpersist()
        falling = not degrees.isEmpty()
        while falling:
            kept = []
            counts = _later(counts.repartition(parts, "id"), kept)
            for _ in range(FALLS_PER_JOB):
                bounds = _later(lower_bounds(counts), kept)
                counts = _later(counts_after_falls(placed, counts, bounds, parts), kept)
            seen = Observation()
            counts = store.store(counts.observe(seen, F.max("fell").alias("fell")).drop("fell"))
            falling = seen.get["fell"]
            for frame in kept:
                frame.unpersist()
    placed.unpersist()
    cores = counts.groupBy("id").agg(F.max("core").alias("core"))
    return vertices.select("id").join(degrees.join(cores, "id"), "id", "left").fillna(0)


def _later(frame: DataFrame, kept: list[DataFrame]) -> DataFrame:
    """``frame``, to be computed once by the job that needs it.  The checkpoint is not run; it
    only keeps the plan of a step from holding those before it."""
    kept.append(frame.persist())
    return frame.checkpoint(eager=False)


def lower_bounds(counts: DataFrame) -> DataFrame:
    """``id, core, h``: what each vertex falls to from ``core``, by the ``counts`` of its neighbours."""
    from_top = Window.partitionBy("id").orderBy(F.desc("value"))
    return (counts.select("id", "core", F.least("value", F.sum("n").over(from_top)).alias("h"))
            .groupBy("id").agg(F.max("core").alias("core"), F.max("h").alias("h")))


def counts_after_falls(pairs: DataFrame, counts: DataFrame, bounds: DataFrame, parts: int) -> DataFrame:
    """``id, core, fell, value, n``: the counts after every vertex has fallen to its bound.

    ``pairs`` (``id, other, most``) says what ``other`` had at most; it needn't hear of falls that
    end there or higher.  Only what the others hear is shuffled."""
    change = F.explode(F.array(F.struct(F.col("core").alias("value"), F.lit(-1).cast("long").alias("n")),
                               F.struct(F.col("h").alias("value"), F.lit(1).cast("long").alias("n"))))
    heard = (pairs.join(bounds.where("h < core").hint("merge"), "id").where("h < most")
             .select(F.col("other").alias("id"), "core", "h").repartition(parts, "id")
             .select("id", change.alias("change")).select("id", "change.value", "change.n"))
    return (counts.select("id", "value", "n").unionByName(heard).join(bounds.hint("merge"), "id")
            .groupBy("id", F.col("h").alias("core"), (F.col("h") < F.col("core")).alias("fell"),
                     F.least("value", "h").alias("value"))
            .agg(F.sum("n").alias("n")).where("n > 0"))
