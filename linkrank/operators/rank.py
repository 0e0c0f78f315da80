"""Rank computation steps and result shaping.

The single-step operators expose one round of the computation from the
uniform start, phase by phase, for inspection and testing; :func:`pagerank`
runs the fused, checkpointed loop of :mod:`linkrank.operators.engine`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators import engine
from linkrank.operators.engine import LinkGraph, RankState


def rank_init(graph: LinkGraph) -> DataFrame:
    """``[group,] id, rank`` with every rank 1/N (or the personalisation)."""
    return engine.start_state(graph).ranks()


def _edge_shares(graph: LinkGraph, state: RankState) -> DataFrame:
    """``[group,] src, dst, w, share`` for every distinct edge."""
    keys = graph.keys
    share = state.frame.where(F.col("deg") > 0).select(
        *keys, F.col("id").alias("src"), (state.rank() / F.col("deg")).alias("share"))
    edges = graph.edges if graph.hot_edges is None else graph.edges.unionByName(graph.hot_edges)
    return edges.join(share, keys + ["src"])


def rank_contributions(graph: LinkGraph, state: RankState | None = None) -> DataFrame:
    """One row per link instance: ``id`` (its target) and the ``contribution``
    ``rank(src) / deg(src)`` it carries.  Dangling vertices emit nothing."""
    state = state or engine.start_state(graph)
    shares = _edge_shares(graph, state)
    return shares.select(*graph.keys, F.col("dst").alias("id"),
                         F.explode(F.array_repeat(F.col("share"), F.col("w").cast("int")))
                         .alias("contribution"))


def inflow_sum(graph: LinkGraph, state: RankState | None = None) -> DataFrame:
    """``id, inflow``: total share arriving at each vertex with an in-link."""
    state = state or engine.start_state(graph)
    shares = _edge_shares(graph, state)
    return shares.groupBy(*graph.keys, F.col("dst").alias("id")).agg(
        F.sum(F.col("share") * F.col("w")).alias("inflow"))


def rank_propagate(graph: LinkGraph, state: RankState | None = None) -> DataFrame:
    """One undamped step: ``id, rank`` where the rank is the inflow, 0.0 for a
    vertex without in-links.  No jump and no redistribution."""
    state = state or engine.start_state(graph)
    return engine.propagate(state).select(*graph.keys, "id", F.col("s").alias("rank"))


def missing_mass(propagated: DataFrame) -> DataFrame:
    """One row: ``missing_mass = 1 - sum(rank)`` of a propagated state, the rank
    lost at dangling vertices.  Not clamped; rounding may make it negative."""
    return propagated.agg((F.lit(1.0) - F.coalesce(F.sum("rank"), F.lit(0.0))).alias("missing_mass"))


def rank_adjust(graph: LinkGraph, alpha: float, state: RankState | None = None) -> DataFrame:
    """Complete one round: ``alpha/N + (1 - alpha) * (s + m/N)`` per vertex."""
    state = engine.step(state or engine.start_state(graph), engine.check_alpha(alpha))
    return state.ranks()


def pagerank(graph: LinkGraph, alpha: float, iterations: int) -> DataFrame:
    """``[group,] id, rank`` after exactly ``iterations`` rounds."""
    return engine.rank_graph(graph, alpha, iterations)


def rank_threshold(ranks: DataFrame, threshold: float | Column) -> DataFrame:
    """Vertices whose rank is strictly above the threshold, ranks unchanged."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return ranks.where(F.col("rank") > t)


def id_text_order(ranks: DataFrame) -> DataFrame:
    """Sort by the decimal text of ``id`` compared byte by byte (1, 10, 2; -1
    before digits), as the ranking program's output files are ordered.  The
    sort is a range-partitioned distributed sort."""
    return ranks.orderBy(F.col("id").cast("string"))


def with_position(frame: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Number rows 1.. in the given order without pulling them into one task.

    Rows are range-partitioned on the order, numbered within each partition,
    and shifted by the row counts of the partitions before them (one small
    count per partition is collected).  The range boundaries come from a
    sample, so the numbered partitions are checkpointed before use.  The order
    must be total (unique).
    """
    spark = frame.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = (frame.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id()).checkpoint(eager=True))
    counts = sorted((r["_part"], r["c"]) for r in
                    ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("c")).collect())
    offsets, total = [], 0
    for part, c in counts:
        offsets += [F.lit(part), F.lit(total)]
        total += c
    offset = F.create_map(*offsets)[F.col("_part")] if offsets else F.lit(0)
    # monotonically_increasing_id numbers each partition's rows consecutively
    # from partition_id << 33, in the (sorted) order the partition is read.
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), 33)
    return ranged.withColumn(name, (offset + local + 1).cast("long")).drop("_part", "_seq")


def rank_order(ranks: DataFrame) -> DataFrame:
    """``pos, id, rank``: position of each row in id-as-text order."""
    numbered = with_position(ranks.withColumn("_id_text", F.col("id").cast("string")),
                             [F.col("_id_text")])
    return numbered.select("pos", "id", "rank")
