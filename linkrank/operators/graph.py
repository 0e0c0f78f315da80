"""Graph construction and structure reports over link pairs.

The input is one row per link (``src``, ``dst``, any other columns), already
free of replays.  Target ``no_edge_id`` (default -1, the crawler's "page seen,
no link" marker) makes its row add a vertex but no edge; ``None`` turns the
marker off.

Vertex sets and both degrees come from a single aggregation keyed by vertex id
with map-side partial aggregation, so a hub that receives a large share of all
links costs one record per map task, not one per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _is_edge(no_edge_id: int | None):
    return (F.col("dst") != F.lit(no_edge_id)) if no_edge_id is not None else F.lit(True)


def link_filter(rows: DataFrame, no_edge_id: int | None = -1) -> DataFrame:
    """Rows that are real links: drop those whose target is the no-link marker.
    Self-links, repeated links and other negative ids stay as they are."""
    return rows if no_edge_id is None else rows.where(F.col("dst") != F.lit(no_edge_id))


def vertex_set(pairs: DataFrame) -> DataFrame:
    """``id`` of every distinct value found as a source or a target."""
    return pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def degrees(pairs: DataFrame, no_edge_id: int | None = -1) -> DataFrame:
    """One row per vertex: ``id, out_degree, in_degree, marked``.

    ``marked`` is true when the vertex is the source of at least one marker row
    (a page fetched without links).  Repeated links and self-links count.
    """
    edge = _is_edge(no_edge_id).cast("long")
    marker = (~_is_edge(no_edge_id)).cast("long")
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), edge.alias("o"), F.lit(0).cast("long").alias("i"),
                 marker.alias("m")),
        F.struct(F.col("dst").alias("id"), F.lit(0).cast("long").alias("o"), edge.alias("i"),
                 F.lit(0).cast("long").alias("m")))).alias("e")).select("e.*")
    return ends.groupBy("id").agg(F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"),
                                  (F.max("m") > 0).alias("marked"))


def vertex_count(pairs: DataFrame) -> DataFrame:
    """One row: ``n``, the exact number of distinct vertices."""
    return vertex_set(pairs).agg(F.count(F.lit(1)).alias("n"))


def out_degree(pairs: DataFrame, no_edge_id: int | None = -1) -> DataFrame:
    """``id, out_degree`` for every vertex; 0 marks a dangling vertex."""
    return degrees(pairs, no_edge_id).select("id", "out_degree")


def in_degree(pairs: DataFrame, no_edge_id: int | None = -1) -> DataFrame:
    """``id, in_degree`` for every vertex; the marker itself always has 0."""
    return degrees(pairs, no_edge_id).select("id", "in_degree")


def dangling_vertices(pairs: DataFrame, no_edge_id: int | None = -1) -> DataFrame:
    """Vertices without out-links (``id, marked``): their rank is what the
    ranking redistributes as missing mass."""
    return degrees(pairs, no_edge_id).where(F.col("out_degree") == 0).select("id", "marked")


def source_only_vertices(pairs: DataFrame, no_edge_id: int | None = -1) -> DataFrame:
    """Vertices that no link points to (``id, out_degree``)."""
    return degrees(pairs, no_edge_id).where(F.col("in_degree") == 0).select("id", "out_degree")


def self_links(pairs: DataFrame, no_edge_id: int | None = -1) -> DataFrame:
    """Pages linking to themselves: ``id, self_links``."""
    return (pairs.where(_is_edge(no_edge_id) & (F.col("src") == F.col("dst")))
            .groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("self_links")))


def repeated_links(pairs: DataFrame, no_edge_id: int | None = -1) -> DataFrame:
    """Source-target pairs linked more than once: ``src, dst, multiplicity``."""
    return (pairs.where(_is_edge(no_edge_id)).groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("multiplicity")).where(F.col("multiplicity") > 1))


def adjacency_list(pairs: DataFrame, no_edge_id: int | None = -1) -> DataFrame:
    """The graph state before ranking: ``id, rank, adj`` with one row per
    vertex, placeholder rank 1.0 and the ascending list of its link targets
    (repeats kept, empty for a dangling vertex).

    The list of one vertex is necessarily one row; list fragments are merged
    after map-side partial aggregation, so only the final row is whole.
    """
    targets = pairs.select(F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.when(_is_edge(no_edge_id), F.col("dst")).alias("t")),
        F.struct(F.col("dst").alias("id"), F.lit(None).cast("long").alias("t")))).alias("e")).select("e.*")
    return targets.groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("adj")).select(
        "id", F.lit(1.0).alias("rank"), "adj")


def degree_histogram(pairs: DataFrame, no_edge_id: int | None = -1) -> DataFrame:
    """How many vertices have each out-degree and each in-degree:
    ``direction ('out'|'in'), degree, vertices``."""
    d = degrees(pairs, no_edge_id)
    both = d.select(F.explode(F.array(
        F.struct(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")),
        F.struct(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")))).alias("x"))
    return both.groupBy("x.direction", "x.degree").agg(F.count(F.lit(1)).alias("vertices")).select(
        "direction", "degree", "vertices")


def graph_profile(pairs: DataFrame, no_edge_id: int | None = -1) -> DataFrame:
    """One-row summary: vertices, edges, dangling and source-only vertices,
    self-loops, repeats, largest degrees and the first round's missing mass.

    The missing mass is ``1 - sum over edges (u, v) of (1/N) / deg(u)``, i.e.
    one minus ``1/N`` for every vertex that has out-links.  The vertex-level and
    pair-level aggregates are one row each; they are stacked and folded rather
    than joined.
    """
    d = degrees(pairs, no_edge_id)
    vstats = d.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.sum("out_degree").alias("edges"),
        F.sum((F.col("out_degree") == 0).cast("long")).alias("dangling"),
        F.sum((F.col("in_degree") == 0).cast("long")).alias("source_only"),
        F.max("out_degree").alias("max_out_degree"),
        F.max("in_degree").alias("max_in_degree"))
    pstats = (pairs.where(_is_edge(no_edge_id)).groupBy("src", "dst")
              .agg(F.count(F.lit(1)).alias("c"))
              .agg(F.count(F.lit(1)).alias("distinct_pairs"),
                   F.sum(F.when(F.col("src") == F.col("dst"), F.col("c")).otherwise(0))
                   .alias("self_loops")))
    both = vstats.unionByName(pstats, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ("vertices", "edges", "dangling", "source_only",
                                      "max_out_degree", "max_in_degree", "distinct_pairs",
                                      "self_loops")])
    n = F.col("vertices").cast("double")
    return both.select(
        F.col("vertices").cast("long").alias("vertices"),
        F.coalesce(F.col("edges"), F.lit(0)).cast("long").alias("edges"),
        F.coalesce(F.col("dangling"), F.lit(0)).cast("long").alias("dangling"),
        F.coalesce(F.col("source_only"), F.lit(0)).cast("long").alias("source_only"),
        F.coalesce(F.col("self_loops"), F.lit(0)).cast("long").alias("self_loops"),
        (F.coalesce(F.col("edges"), F.lit(0)) - F.coalesce(F.col("distinct_pairs"), F.lit(0)))
        .cast("long").alias("repeats"),
        F.coalesce(F.col("max_out_degree"), F.lit(0)).cast("long").alias("max_out_degree"),
        F.coalesce(F.col("max_in_degree"), F.lit(0)).cast("long").alias("max_in_degree"),
        (F.lit(1.0) - (n - F.col("dangling")) * (F.lit(1.0) / n)).alias("missing_mass_1"))
