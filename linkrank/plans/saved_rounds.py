"""States that a ranking run saves after every round, and resuming from them.

A state has one row per vertex: ``round``, ``node_id``, ``rank`` and ``adj``, the
vertex's link targets.  So a run can go on from any complete round alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import engine


def saver(adjacency: DataFrame, folder: str, first: int = 0) -> Callable:
    """A function that saves each round of a run to ``{folder}/round=k``.

    ``adjacency`` (``id``, ``adj``) is joined to the ranks; rounds count from ``first`` on.
    """
    def save(state: engine.RankState, _stats: engine.RoundStats | None) -> None:
        (state.ranks().join(adjacency, "id", "left")
         .select(F.col("id").alias("node_id"), "rank", F.lit(state.mass[None]).alias("missing_mass"),
                 F.coalesce("adj", F.array().cast("array<long>")).alias("adj"))
         .write.parquet(f"{folder}/round={first + state.round}"))
    return save


def resume(states: DataFrame, alpha: float, rounds: int, folder: str) -> DataFrame:
    """Run the rounds that are missing up to ``rounds``: ``id, resumed_from, rank``.

    Resumes after the latest round that holds every vertex of ``states``, and fails
    if there is none.  Further rounds are saved to ``folder``, which must be
    new; ``states`` stays as it is.  Repeated rows count once.
    """
    states = states.select("round", "node_id", "rank", "adj")
    vertices = states.select("node_id").distinct().count()
    latest = (states.select("round", "node_id").distinct().groupBy("round").count()
              .where(F.col("count") == vertices).agg(F.max("round")).first()[0])
    if latest is None:
        raise ValueError("no saved round is complete, so there is nothing to resume from")
    state = (states.where(F.col("round") == latest).dropDuplicates(["node_id"])
             .select(F.col("node_id").alias("id"), "rank", "adj"))
    graph = engine.build_graph(
        state.select(F.col("id").alias("src"), F.explode("adj").alias("dst")), no_edge_id=None,
        extra_vertices=state.select("id"), init=state.select("id", F.col("rank").alias("init")))
    end = engine.iterate(graph, alpha, max(0, rounds - latest),
                         on_round=saver(state.select("id", "adj"), folder, latest))
    return end.ranks().select("id", F.lit(latest).cast("long").alias("resumed_from"), "rank")
