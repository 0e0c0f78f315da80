"""Iterative rank propagation over a partitioned, cached link graph.

Layout
------
A graph is held as two cached tables that never move again once built:

* ``vertices``: one row per ``(group, id)`` with the out-weight ``deg`` (0 for a
  dangling vertex), the out-edge row count ``fanout`` and optional per-vertex
  ``jump`` (personalisation) and ``init`` (warm-start rank) columns.
* ``edges``: one row per distinct ``(group, src, dst)`` with integer weight
  ``w`` (repeated links collapse into weights), hash-partitioned on
  ``(group, src)`` with the same partition count as the vertex table.

A source whose edge rows exceed a fair share of one partition is *hot*.  Its
edges are kept apart, spread by ``(src, dst)``, and its rank reaches them by a
broadcast of at most ``hot_limit`` rows; that bound holds because a hot source
has more than ``edges / hot_limit`` rows.  Everything else joins without any
shuffle, so one source holding a third of all links cannot make one task hold a
third of the work.

One round
---------
``share = rank / deg`` is joined to the edges of its source (no exchange: both
sides are partitioned on the source id), summed per target with map-side partial
aggregation (so a hub target costs one record per map task), and joined back to
the vertex table (no exchange again).  That is a single shuffle of partial sums
per round.  The round's state is checkpointed to ``spark.checkpoint.dir``, which
cuts the lineage and lets a lost executor cost only the current round; the same
action fills an ``Observation`` with the rank total, from which the missing mass
follows without another pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.session import checkpoint_dir, delete_checkpoint, fixed_plan

#: Upper bound on the number of hot sources whose ranks are broadcast each round.
DEFAULT_HOT_LIMIT = 100_000
#: Distinct links that one partition holds at most, on average.
PARTITION_LINKS = 1_000_000


@dataclass
class LinkGraph:
    """A directed multigraph, or a family of them keyed by ``group``, laid out
    for repeated rank propagation.  Build it with :func:`build_graph`."""

    vertices: DataFrame
    edges: DataFrame
    hot_edges: DataFrame | None
    hot_sources: DataFrame | None
    group: str | None
    sizes: dict
    edge_rows: int
    partitions: int
    has_jump: bool
    has_init: bool
    jump_totals: dict = field(default_factory=dict)
    _cached: list = field(default_factory=list, repr=False)

    @property
    def keys(self) -> list[str]:
        return [self.group] if self.group else []

    @property
    def n(self) -> int:
        """Vertex count of a single (ungrouped) graph."""
        return int(self.sizes.get(None, 0)) if not self.group else sum(self.sizes.values())

    def group_values(self) -> list:
        return list(self.sizes) if self.group else [None]

    def per_group(self, values: dict) -> Column:
        """A column holding ``values[group]`` on every row (a literal when ungrouped)."""
        if not self.group:
            return F.lit(float(values.get(None, 0.0)))
        if not values:
            return F.lit(None).cast("double")
        pairs = []
        for k, v in values.items():
            pairs += [F.lit(k), F.lit(float(v))]
        return F.create_map(*pairs)[F.col(self.group)]

    def uniform_jump(self) -> Column:
        return self.per_group({k: 1.0 / v for k, v in self.sizes.items() if v})

    def jump(self) -> Column:
        """Where the random jump and the dangling mass go: 1/N, or the
        personalisation vector when the graph carries one."""
        if not self.has_jump:
            return self.uniform_jump()
        scale = self.per_group({k: 1.0 / v for k, v in self.jump_totals.items() if v > 0})
        return F.coalesce(F.col("jump"), F.lit(0.0)) * scale

    def release(self) -> None:
        """Drop the cached graph tables."""
        for frame in self._cached:
            frame.unpersist()
        self._cached.clear()


def build_graph(pairs: DataFrame, *, group: str | None = None, weight: str | None = None,
                no_edge_id: int | None = -1, extra_vertices: DataFrame | None = None,
                jump: DataFrame | None = None, init: DataFrame | None = None,
                partitions: int | None = None, hot_out_degree: int | None = None,
                hot_limit: int = DEFAULT_HOT_LIMIT) -> LinkGraph:
    """Lay out a link graph for propagation.

    ``pairs`` holds one row per link: ``src``, ``dst``, the ``group`` column
    when given and an optional numeric ``weight`` column (default 1).  Every
    ``src`` and ``dst`` value becomes a vertex, marker targets included; rows
    whose ``dst`` equals ``no_edge_id`` add no edge.  ``extra_vertices``
    (``[group,] id``) adds vertices without links.  ``jump`` (``[group,] id,
    jump``) personalises the random jump; ``init`` (``[group,] id, init``) sets
    starting ranks, 0 for vertices it does not list.
    """
    spark = pairs.sparkSession
    keys = [group] if group else []
    w = F.col(weight).cast("double") if weight else F.lit(1.0)

    links = (pairs.select(*keys, "src", "dst", w.alias("w"))
             .groupBy(*keys, "src", "dst").agg(F.sum("w").alias("w")).persist())
    # A round runs each partition twice, so small graphs get one per core and not what
    # the session sets for shuffles of any size.
    parts = partitions or max(spark.sparkContext.defaultParallelism, math.ceil(links.count() / PARTITION_LINKS))
    is_edge = (F.col("dst") != F.lit(no_edge_id)) if no_edge_id is not None else F.lit(True)
    edges = links.where(is_edge)

    leaves = is_edge & F.col("src").isNotNull()
    ends = links.select(*keys, F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.when(leaves, F.col("w")).otherwise(0.0).alias("deg"),
                 F.when(leaves, 1).otherwise(0).alias("fanout")),
        F.struct(F.col("dst").alias("id"), F.lit(0.0).alias("deg"), F.lit(0).alias("fanout")))))
    if extra_vertices is not None:
        ends = ends.unionByName(extra_vertices.select(*keys, "id", F.lit(0.0).alias("deg"), F.lit(0).alias("fanout")))
    with fixed_plan(spark, parts):
        # These sums are already dealt as the table is to be, so they are shuffled once.
        table = ends.groupBy(*keys, "id").agg(F.sum("deg").alias("deg"), F.sum("fanout").alias("fanout"))
        if jump is not None:
            table = table.join(jump.select(*keys, "id", F.col("jump").cast("double")), keys + ["id"], "left")
        if init is not None:
            table = table.join(init.select(*keys, "id", F.col("init").cast("double")), keys + ["id"], "left")
        table = table.repartition(parts, *keys, "id").sortWithinPartitions(*keys, "id").persist()

    jump_sum = [F.sum("jump").alias("jump_total")] if jump is not None else []
    stats = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("fanout").alias("rows"),
                                    F.max("fanout").alias("max_fanout"), *jump_sum).collect()
    sizes = {(r[group] if group else None): int(r["n"]) for r in stats}
    jump_totals = ({(r[group] if group else None): float(r["jump_total"] or 0.0) for r in stats}
                   if jump is not None else {})
    edge_rows = sum(int(r["rows"] or 0) for r in stats)
    max_fanout = max([int(r["max_fanout"] or 0) for r in stats], default=0)

    threshold = max(hot_out_degree or math.ceil(edge_rows / parts),
                    math.ceil(edge_rows / hot_limit), 1)
    hot_edges = hot_sources = None
    placed = edges
    if max_fanout > threshold:
        hot_sources = F.broadcast(
            table.where(F.col("fanout") > threshold).select(*keys, F.col("id").alias("src")))
        placed = edges.join(hot_sources, keys + ["src"], "left_anti")
        hot_edges = edges.join(hot_sources, keys + ["src"], "left_semi").persist()
        hot_edges.count()
    placed = placed.repartition(parts, *keys, "src").sortWithinPartitions(*keys, "src").persist()
    placed.count()
    links.unpersist()

    cached = [table, placed] + ([hot_edges] if hot_edges is not None else [])
    return LinkGraph(vertices=table, edges=placed, hot_edges=hot_edges, hot_sources=hot_sources,
                     group=group, sizes=sizes, edge_rows=edge_rows, partitions=parts,
                     has_jump=jump is not None, has_init=init is not None,
                     jump_totals=jump_totals, _cached=cached)


@dataclass
class RankState:
    """Ranks after ``round`` rounds: the checkpointed propagated inflow ``s`` plus
    the per-group scalars needed to turn it into ranks."""

    graph: LinkGraph
    frame: DataFrame
    round: int
    alpha: float | Column | None
    mass: dict

    def rank(self) -> Column:
        """r = alpha * jump + (1 - alpha) * (s + m * jump); the start state holds
        its ranks in ``s`` directly."""
        if self.alpha is None:
            return F.col("s")
        alpha = self.alpha if isinstance(self.alpha, Column) else F.lit(float(self.alpha))
        jump = self.graph.jump()
        return alpha * jump + (F.lit(1.0) - alpha) * (F.col("s") + self.graph.per_group(self.mass) * jump)

    def ranks(self) -> DataFrame:
        return self.frame.select(*self.graph.keys, "id", self.rank().alias("rank"))


def start_state(graph: LinkGraph) -> RankState:
    """Round 0: the ``init`` column when the graph has one (0 where missing),
    else the jump vector (1/N everywhere, or the personalisation)."""
    s0 = F.coalesce(F.col("init"), F.lit(0.0)) if graph.has_init else graph.jump()
    cols = [*graph.keys, "id", "deg"] + (["jump"] if graph.has_jump else [])
    frame = graph.vertices.select(*cols, s0.alias("s"))
    return RankState(graph, frame, 0, None, {})


def passed_on(graph: LinkGraph, share: DataFrame, amount: Column | None = None) -> DataFrame:
    """``[group,] id, inflow``: what arrives at each target when every ``src`` of ``share``
    passes its ``share`` along each of its links.  ``amount`` says what one row of links
    (``src, dst, w, share``) carries, if not ``share * w``."""
    keys = graph.keys
    amount = F.col("share") * F.col("w") if amount is None else amount
    contrib = graph.edges.join(share.hint("merge"), keys + ["src"]).select(
        *keys, F.col("dst").alias("id"), amount.alias("x"))
    if graph.hot_edges is not None:
        hot_share = share.join(graph.hot_sources, keys + ["src"], "left_semi")
        contrib = contrib.unionByName(
            graph.hot_edges.join(F.broadcast(hot_share), keys + ["src"]).select(
                *keys, F.col("dst").alias("id"), amount.alias("x")))
    return contrib.groupBy(*keys, "id").agg(F.sum("x").alias("inflow"))


def propagate(state: RankState, *, track: bool = False, change: Observation | None = None) -> DataFrame:
    """One undamped step: each vertex's inflow ``s`` from the ranks of ``state``.

    Returns the un-materialised next frame (``[group,] id, deg, [jump,] s`` and
    ``prev`` when tracking), aligned with the vertex partitioning.  ``change`` is filled
    with the statistics of ``state`` itself, which must be tracked.
    """
    graph = state.graph
    keys = graph.keys
    share = state.frame.where(F.col("deg") > 0).select(
        *keys, F.col("id").alias("src"), (state.rank() / F.col("deg")).alias("share"))
    inflow = passed_on(graph, share)
    carry = [*keys, "id", "deg"] + (["jump"] if graph.has_jump else [])
    frame = state.frame if change is None else state.frame.observe(change, *_stats_columns(state))
    left = frame.select(*carry, *([state.rank().alias("prev")] if track else []))
    return left.join(inflow.hint("merge"), keys + ["id"], "left").select(
        *carry, F.coalesce(F.col("inflow"), F.lit(0.0)).alias("s"),
        *(["prev"] if track else []))


def _group_sums(graph: LinkGraph, value: Column, name: str) -> list[Column]:
    if not graph.group:
        return [F.sum(value).alias(name)]
    return [F.sum(F.when(F.col(graph.group) == F.lit(g), value)).alias(f"{name}_{i}")
            for i, g in enumerate(graph.group_values())]


def _read_group_sums(graph: LinkGraph, metrics: dict, name: str) -> dict:
    if not graph.group:
        return {None: float(metrics.get(name) or 0.0)}
    return {g: float(metrics.get(f"{name}_{i}") or 0.0) for i, g in enumerate(graph.group_values())}


def step(state: RankState, alpha: float | Column, *, track: bool = False,
         change: Observation | None = None) -> RankState:
    """Run one full round and checkpoint it: propagate, take the missing mass
    ``m = 1 - sum(s)`` per group, and return the adjusted state.  ``track`` and ``change``
    are those of :func:`propagate`."""
    graph = state.graph
    spark = graph.vertices.sparkSession
    checkpoint_dir(spark)
    obs = Observation(f"round_{state.round + 1}")
    with fixed_plan(spark, graph.partitions):
        nxt = propagate(state, track=track, change=change).observe(obs, *_group_sums(graph, F.col("s"), "total"))
        frame = nxt.checkpoint(eager=True)
    totals = _read_group_sums(graph, obs.get, "total")
    mass = {g: 1.0 - t for g, t in totals.items()}
    return RankState(graph, frame, state.round + 1, alpha, mass)


@dataclass
class RoundStats:
    round: int
    missing_mass: dict
    l1_change: dict
    max_rank: dict
    rank_sum: dict


def _stats_columns(state: RankState) -> list[Column]:
    graph, r = state.graph, state.rank()
    if graph.group:
        top = [F.max(F.when(F.col(graph.group) == F.lit(g), r)).alias(f"max_{i}")
               for i, g in enumerate(graph.group_values())]
    else:
        top = [F.max(r).alias("max")]
    return _group_sums(graph, F.abs(r - F.col("prev")), "l1") + _group_sums(graph, r, "sum") + top


def _read_stats(state: RankState, metrics: dict) -> RoundStats:
    return RoundStats(state.round, dict(state.mass), *(
        _read_group_sums(state.graph, metrics, name) for name in ("l1", "max", "sum")))


def round_stats(state: RankState) -> RoundStats:
    """Change from the previous round (needs a tracked step), top and total
    rank, per group, in one pass over the checkpointed round."""
    return _read_stats(state, state.frame.agg(*_stats_columns(state)).collect()[0].asDict())


def iterate(graph: LinkGraph, alpha: float | Column, iterations: int, *,
            tolerance: float | None = None,
            on_round: Callable[[RankState, RoundStats | None], None] | None = None,
            track: bool = False, release: bool = True) -> RankState:
    """Run up to ``iterations`` rounds from :func:`start_state`.

    With a ``tolerance``, stop after the first round whose L1 change (summed
    over all vertices, per group; all groups must pass) is below it.
    ``on_round`` sees every round's state, with its statistics when tracking; it must
    read the state at once, as a round's checkpoint goes when the next one is written.
    The returned state reads only its checkpoint, so with ``release`` the
    graph's cached tables are dropped once at least one round has run.

    A round's statistics are taken while the next round reads it, which saves a job per
    round and costs one round more than needed when the tolerance is met.
    """
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    state = start_state(graph)
    want_stats = track or tolerance is not None

    def met(stats: RoundStats | None) -> bool:
        """Report the current round; whether it is the last one needed."""
        if on_round is not None:
            on_round(state, stats)
        return tolerance is not None and all(v < tolerance for v in stats.l1_change.values())

    while state.round < iterations:
        change = Observation() if want_stats and state.round > 0 else None
        following = step(state, alpha, track=want_stats, change=change)
        if state.round > 0:
            if met(_read_stats(state, change.get) if want_stats else None):
                delete_checkpoint(following.frame)
                break
            delete_checkpoint(state.frame)
        state = following
    else:
        if state.round > 0:
            met(round_stats(state) if want_stats else None)
    if release and state.round > 0:
        graph.release()
    return state


def check_alpha(alpha: float) -> float:
    """The jump probability must be a number in [0, 1] (NaN is refused, since
    Spark orders NaN above every number)."""
    a = float(alpha)
    if math.isnan(a) or not 0.0 <= a <= 1.0:
        raise ValueError(f"alpha must lie in [0, 1], got {alpha!r}")
    return a


def rank_graph(graph: LinkGraph, alpha: float | Column, iterations: int, *,
               tolerance: float | None = None) -> DataFrame:
    """``[group,] id, rank`` after ``iterations`` rounds (K = 0 leaves the
    placeholder rank 1.0 on every vertex, as a freshly built state has, or the
    starting ranks that the graph carries)."""
    if isinstance(alpha, (int, float)):
        alpha = check_alpha(alpha)
    if iterations == 0 and not graph.has_init:
        return graph.vertices.select(*graph.keys, "id", F.lit(1.0).alias("rank"))
    return iterate(graph, alpha, iterations, tolerance=tolerance).ranks()

