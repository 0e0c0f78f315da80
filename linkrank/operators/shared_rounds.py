"""Several rankings of one graph at once, over one edge table.

Rankings that differ only in their jump probability or in where their jumps go
need the same links.  Each ranking is a column here, and every round sums all
columns in the same shuffle, so the edge rows read and the partial sums sent don't
grow with the number of rankings.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators.engine import LinkGraph, check_alpha
from linkrank.session import checkpoint_dir, delete_checkpoint, fixed_plan


def rank_columns(graph: LinkGraph, alphas: Sequence[float], rounds: int,
                 jumps: DataFrame | None = None) -> DataFrame:
    """``id, rank_0, rank_1, ...``: one ranking per entry of ``alphas``.

    ``jumps`` (``id, jump_0, jump_1, ...``, one row per id) says where each
    ranking's jumps and lost rank go, and where it starts.  Ids outside the graph are
    ignored, and the rest is scaled to a total of 1; a ranking that is left without any
    weight is 0 everywhere.  Without ``jumps`` they go everywhere alike.  ``graph``
    must be ungrouped; its cached tables are released at the end.
    """
    if rounds < 1:
        raise ValueError("rounds must be >= 1")
    for _, ranks in ranks_by_round(graph, alphas, [rounds] * len(alphas), jumps):
        last = ranks
    graph.release()
    return last


def ranks_by_round(graph: LinkGraph, alphas: Sequence[float], rounds: Sequence[int],
                   jumps: DataFrame | None = None) -> Iterator[tuple[int, DataFrame]]:
    """The number of each round and its ranks, as :func:`rank_columns` returns them.

    Ranking ``i`` takes part in the first ``rounds[i]`` rounds and has no column after that.
    Ranks must be read before the next round is asked for, which deletes them.
    """
    alphas = [check_alpha(a) for a in alphas]
    spark = graph.vertices.sparkSession
    checkpoint_dir(spark)
    each = range(len(alphas))
    carried = ["id", "deg"]
    frame = graph.vertices.select(*carried)
    if jumps is None:
        jump = [F.lit(1.0 / max(graph.n, 1))] * len(alphas)
    else:
        carried += [f"jump_{i}" for i in each]
        with fixed_plan(spark, graph.partitions):
            frame = frame.join(jumps.hint("merge"), "id", "left").select(*carried).checkpoint()
        totals = frame.agg(*(F.sum(f"jump_{i}") for i in each)).first()
        jump = [F.coalesce(F.col(f"jump_{i}"), F.lit(0.0)) / F.lit(float(totals[i] or 1.0)) for i in each]
    ranks = dict(enumerate(jump))

    for number in range(1, max(rounds) + 1):
        ranks = {i: r for i, r in ranks.items() if rounds[i] >= number}
        seen = Observation(f"shared_round_{number}")
        with fixed_plan(spark, graph.partitions):
            following = (_inflow(graph, frame, ranks, carried)
                         .observe(seen, *(F.sum(f"s_{i}").alias(f"total_{i}") for i in ranks)).checkpoint())
        if number > 1 or jumps is not None:
            delete_checkpoint(frame)
        frame = following
        for i in ranks:
            lost = 1.0 - float(seen.get[f"total_{i}"] or 0.0)
            ranks[i] = F.lit(alphas[i]) * jump[i] + F.lit(1.0 - alphas[i]) * (F.col(f"s_{i}") + F.lit(lost) * jump[i])
        yield number, frame.select("id", *(r.alias(f"rank_{i}") for i, r in ranks.items()))


def _inflow(graph: LinkGraph, frame: DataFrame, ranks: dict[int, Column], carried: list[str]) -> DataFrame:
    """``carried`` and the rank that flows into each vertex, as ``s_0, s_1, ...``."""
    names = [f"s_{i}" for i in ranks]
    share = frame.where("deg > 0").select(
        F.col("id").alias("src"), *((r / F.col("deg")).alias(s) for r, s in zip(ranks.values(), names, strict=True)))
    sent = [F.col("dst").alias("id"), *((F.col(s) * F.col("w")).alias(s) for s in names)]
    passed = graph.edges.join(share.hint("merge"), "src").select(*sent)
    if graph.hot_edges is not None:
        hot_share = F.broadcast(share.join(graph.hot_sources, "src", "left_semi"))
        passed = passed.unionByName(graph.hot_edges.join(hot_share, "src").select(*sent))
    inflow = passed.groupBy("id").agg(*(F.sum(s).alias(s) for s in names))
    return frame.select(*carried).join(inflow.hint("merge"), "id", "left").select(
        *carried, *(F.coalesce(s, F.lit(0.0)).alias(s) for s in names))


def stacked(ranks: DataFrame, labels: Sequence, name: str) -> DataFrame:
    """``name, id, rank``: the columns of :func:`rank_columns` below each other."""
    rows = F.explode(F.array(*(
        F.struct(F.lit(label).alias(name), F.col(f"rank_{i}").alias("rank")) for i, label in enumerate(labels))))
    return ranks.select("id", rows.alias("of")).select(f"of.{name}", "id", "of.rank")
