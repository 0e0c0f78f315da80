"""Monte Carlo rank estimation with random surfers.

Every vertex starts ``walkers`` surfers.  At each visited vertex a surfer stops
with probability ``alpha`` and otherwise follows one of the vertex's links,
chosen with probability proportional to its multiplicity; a surfer at a dangling
vertex stops too.  The estimate of a vertex's rank is its share of all visits.

Why stopping at a dangling vertex is right: with ``Q`` the link-following
matrix (zero rows at dangling vertices) and ``u`` uniform, expected visits are
``x = (I - (1 - alpha) Q^T)^-1 u``, and the ranked fixed point is
``r = c x`` with the scalar ``c = alpha + (1 - alpha) * dangling mass``;
normalising visits removes ``c``.

Surfers at one vertex are counted, not listed.  Of ``n`` surfers, each link takes its
expected number ``(1 - alpha) * n * w / deg``, rounded up or down at random so that
the mean stays right.  A step therefore moves at most one row per link, and rows
become fewer with every step; the walk ends when no surfer is left.

The random numbers are hashes of ``(seed, step, src, dst)``, so results do not
depend on partitioning, and a recomputed task draws the same ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators import engine
from linkrank.session import checkpoint_dir, delete_checkpoint, fixed_plan

#: Steps that run as one job, between two checkpoints.
STEPS_PER_JOB = 8

_UNIT = float(1 << 53)


def _uniform(*cols) -> F.Column:
    bits = F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(_UNIT)


def _moved(graph: engine.LinkGraph, here: DataFrame, alpha: float, seed: int, step: int) -> DataFrame:
    """``id, deg, surfers`` after one more step."""
    share = here.where("deg > 0").select(
        F.col("id").alias("src"), (F.lit(1 - alpha) * F.col("surfers") / F.col("deg")).alias("share"))
    rounded = F.floor(F.col("share") * F.col("w") + _uniform(F.lit(seed), F.lit(step), "src", "dst"))
    arrived = engine.passed_on(graph, share, rounded).where("inflow > 0")
    return (graph.vertices.select("id", "deg").join(arrived.hint("merge"), "id")
            .withColumnRenamed("inflow", "surfers"))


def surfer_visits(pairs: DataFrame, alpha: float, walkers: int, *, seed: int = 1,
                  no_edge_id: int | None = -1) -> DataFrame:
    """``id, visits``: how often random surfers visit each vertex.

    ``alpha`` must be above 0: without jumps, surfers on a cycle never stop.
    """
    if engine.check_alpha(alpha) == 0:
        raise ValueError("alpha must be above 0 for random surfers to stop")
    spark = pairs.sparkSession
    checkpoint_dir(spark)
    graph = engine.build_graph(pairs, no_edge_id=no_edge_id)
    here = graph.vertices.select("id", "deg", F.lit(walkers).cast("long").alias("surfers"))
    visits = here.select("id", F.col("surfers").alias("visits"))
    step, left = 0, graph.n
    with fixed_plan(spark, graph.partitions):
        while left:
            last, counted, steps = here, visits, []
            for _ in range(STEPS_PER_JOB):
                # not run yet: this only keeps the plan of a step from holding those before it
                here = _moved(graph, here, alpha, seed, step).checkpoint(eager=False).persist()
                steps.append(here)
                step += 1
            seen = Observation()
            here = here.observe(seen, F.count(F.lit(1)).alias("left")).checkpoint()
            left = seen.get["left"]
            visits = reduce(DataFrame.unionByName,
                            [counted, *(s.select("id", F.col("surfers").alias("visits")) for s in steps)])
            visits = visits.groupBy("id").agg(F.sum("visits").alias("visits")).checkpoint()
            for done in steps:
                done.unpersist()
            if step > STEPS_PER_JOB:
                delete_checkpoint(last)
                delete_checkpoint(counted)
    if step:
        delete_checkpoint(here)
        graph.release()
    return visits


def monte_carlo_rank(pairs: DataFrame, alpha: float, walkers: int = 100, *, seed: int = 1,
                     no_edge_id: int | None = -1) -> DataFrame:
    """``id, rank`` estimated from surfer visits; every vertex is listed, since each
    is visited at its start."""
    visits = surfer_visits(pairs, alpha, walkers, seed=seed, no_edge_id=no_edge_id)
    total = visits.agg(F.sum("visits")).scalar()
    return visits.select("id", (F.col("visits") / total).alias("rank"))
