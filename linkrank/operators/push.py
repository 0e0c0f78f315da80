"""Brings saved ranks up to date by passing on only what is missing.

Up to a common factor, the ranks are the scores ``y`` with

    y(v) = 1 + (1 - alpha) * sum over links (u, v) of y(u) / deg(u)

since the jump and the rank lost at pages without links reach all pages alike.  Scores
don't depend on the number of pages, so a changed link disturbs only what lies behind
it.  The residual of a page is the right side minus the left.  A page with a large one
adds it to its score and passes its share on along its links; the others rest.  If no
residual exceeds ``tolerance``, every score is within that share of its exact value,
because the scores are what residuals of 1 everywhere add up to.  Ranks are scores
over their sum, so their error is about twice that at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators import engine
from linkrank.session import checkpoint_dir, delete_checkpoint, fixed_plan

TOLERANCE = 0.004


def changed_residuals(saved: DataFrame, before: DataFrame, after: DataFrame, alpha: float) -> DataFrame:
    """``id, change`` of the residuals when the links of some pages change from ``before`` to
    ``after`` (``src, dst`` with marker rows; all links of these pages and no others)."""
    flows = []
    for links, sign in ((before, -1.0), (after, 1.0)):
        edges = links.where("dst <> -1").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
        share = edges.groupBy("src").agg(F.sum("n").alias("degree")).join(
            saved.select(F.col("id").alias("src"), "score"), "src").select(
            "src", (sign * (1 - alpha) * F.col("score") / F.col("degree")).alias("share"))
        flows.append(edges.join(share, "src").select(F.col("dst").alias("id"), (F.col("n") * F.col("share")).alias("flow")))
    return flows[0].unionByName(flows[1]).groupBy("id").agg(F.sum("flow").alias("change"))


def settle(graph: engine.LinkGraph, alpha: float, saved: DataFrame | None = None, change: DataFrame | None = None,
           tolerance: float = TOLERANCE) -> DataFrame:
    """``id, score, residual, rank`` of every vertex of ``graph``, within about twice
    ``tolerance`` of the exact ranks.

    ``saved`` holds the ``id, score, residual`` of an earlier result and ``change`` how its
    residuals have changed since.  Without them the ranks are computed from nothing.
    Vertices that aren't saved yet start without a score.  ``alpha`` must be above 0.
    """
    if not 0 < engine.check_alpha(alpha):
        raise ValueError("alpha must be above 0: without jumps, rank may circle forever")
    spark = graph.vertices.sparkSession
    checkpoint_dir(spark)
    start = graph.vertices.select("id", "deg")
    if saved is not None:
        start = start.join(saved.select("id", "score", "residual"), "id", "left")
    else:
        start = start.withColumns({"score": F.lit(None).cast("double"), "residual": F.lit(None).cast("double")})
    if change is not None:
        start = start.join(change, "id", "left")
    else:
        start = start.withColumn("change", F.lit(0.0))
    start = start.select("id", "deg", F.coalesce("score", F.lit(0.0)).alias("score"),
                         (F.coalesce("residual", F.lit(1.0)) + F.coalesce("change", F.lit(0.0))).alias("residual"))
    large = F.abs("residual") > tolerance
    state, earlier = None, None
    while True:
        if state is None:
            following = start.repartition(graph.partitions, "id")
        else:
            share = state.where(large & (F.col("deg") > 0)).select(
                F.col("id").alias("src"), ((1 - alpha) * F.col("residual") / F.col("deg")).alias("share"))
            pushed = F.when(large, F.col("residual")).otherwise(0.0)
            following = state.join(engine.passed_on(graph, share).hint("merge"), "id", "left").select(
                "id", "deg", (F.col("score") + pushed).alias("score"),
                (F.col("residual") - pushed + F.coalesce("inflow", F.lit(0.0))).alias("residual"))
        seen = Observation()
        with fixed_plan(spark, graph.partitions):
            earlier, state = state, following.observe(
                seen, F.count(F.when(large, 1)).alias("large"), F.sum("score").alias("total")).checkpoint()
        if earlier is not None:
            delete_checkpoint(earlier)
        if not seen.get["large"]:
            break
    return state.select("id", "score", "residual", (F.col("score") / F.lit(seen.get["total"])).alias("rank"))
