"""Hub and authority scores over a link graph.

A good authority is linked from good hubs, and a good hub links to good
authorities.  The links are laid out twice, by source and by target, and stay where
they are: each half of a round moves only partial sums of scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators import engine
from linkrank.session import checkpoint_dir, delete_checkpoint, fixed_plan


def score_sums(graph: engine.LinkGraph, scores: DataFrame, total: float) -> DataFrame:
    """``id, score``: the scores, divided by ``total``, summed over all links that arrive."""
    share = scores.select(F.col("id").alias("src"), (F.col("score") / F.lit(total)).alias("share"))
    return engine.passed_on(graph, share).withColumnRenamed("inflow", "score")


def hub_authority(pairs: DataFrame, rounds: int, no_edge_id: int = -1) -> DataFrame:
    """``id, authority, hub`` of every ``src`` and ``dst``; each kind of score adds up
    to 1, or is 0 everywhere in a graph without links."""
    spark = pairs.sparkSession
    checkpoint_dir(spark)
    outward = engine.build_graph(pairs, no_edge_id=no_edge_id)
    turned = pairs.where(F.col("dst") != no_edge_id).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    inward = engine.build_graph(turned, no_edge_id=None, partitions=outward.partitions)

    scores = {"hub": outward.vertices.select("id", F.lit(1.0).alias("score"))}
    totals = {"hub": 1.0}
    with fixed_plan(spark, outward.partitions):
        for done in range(rounds):
            for kind, source, graph in (("authority", "hub", outward), ("hub", "authority", inward)):
                seen = Observation()
                before = scores.get(kind)
                scores[kind] = (score_sums(graph, scores[source], totals[source])
                                .observe(seen, F.sum("score").alias("total")).checkpoint())
                totals[kind] = seen.get["total"] or 1.0
                if done:
                    delete_checkpoint(before)
        result = outward.vertices.select("id")
        for kind in ("authority", "hub"):
            share = scores[kind].select("id", (F.col("score") / F.lit(totals[kind])).alias(kind))
            result = result.join(share.hint("merge"), "id", "left")
        result = result.fillna(0.0, ["authority", "hub"]).checkpoint()
    for kind in ("authority", "hub"):
        delete_checkpoint(scores[kind])
    outward.release()
    inward.release()
    return result
