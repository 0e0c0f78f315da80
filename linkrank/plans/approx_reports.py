"""Approximate and sampled views of the link table, and the current graph.

These trade exactness for bounded memory or speed where monitoring or
development runs do not need exact values; each states its error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import engine, fetches, rank, sketches, walks
from linkrank.plans.rank_runs import ALPHA, ROUNDS
from linkrank.session import fresh_output_dir
from linkrank.sources import tables

#: Pages that the search for heavy in-degrees keeps counters for, and those it returns.
#: At most 100 pages can each receive 1 % of all rows.
HEAVY_COUNTERS = 100_000
HEAVY_CANDIDATES = 1000


def approx_vertex_count(spark: SparkSession, folder: str) -> DataFrame:
    """``n_estimate``: distinct vertices from an HLL sketch over every src and
    dst value; replays and repeats cannot inflate it and slices merge."""
    ends = tables.links(spark, folder).select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(sketches.approx_distinct(F.col("id")).alias("n_estimate"))


def approx_pages_fetched_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """``day, pages_estimate``: distinct fetched pages per UTC day."""
    rows = tables.links(spark, folder).where(F.col("fetched_at").isNotNull())
    return rows.groupBy(tables.utc_date("fetched_at").alias("day")).agg(
        sketches.approx_distinct(F.col("src")).alias("pages_estimate"))


def approx_top_in_degree(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """``id, in_degree_estimate`` of every page receiving at least ``share`` of all links.

    One pass finds candidates with a frequent-items sketch and the number of links with
    a HyperLogLog sketch (0.4 % standard error).  Replays can only raise a page's count in
    the sketch, so no page is missed.  Distinct links are then counted for the
    candidates alone; a page is reported from 0.95 ``share`` on."""
    edges = tables.links(spark, folder).where(F.col("dst") != -1)
    found = edges.agg(F.expr(f"approx_top_k(dst, {HEAVY_CANDIDATES}, {HEAVY_COUNTERS})").alias("top"),
                      sketches.approx_distinct(F.col("link_id")).alias("n")).first()
    least = 0.95 * share * (found["n"] or 0)
    candidates = [r["item"] for r in found["top"] or [] if r["count"] >= least]
    return (edges.where(F.col("dst").isin(candidates)).select("dst", "link_id").distinct()
            .groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree_estimate"))
            .where(F.col("in_degree_estimate") >= least))


def approx_rank_quantiles(spark: SparkSession, folder: str,
                          ps: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """``p, value`` of ``rank * N`` from Spark's approximate percentile with
    a position error of at most N / 10000."""
    graph = engine.build_graph(tables.graph_links(spark, folder))
    ranks = rank.pagerank(graph, ALPHA, ROUNDS)
    x = F.col("rank") * F.lit(float(graph.n))
    found = ranks.agg(F.percentile_approx(x, list(ps), 10000).alias("v"))
    return found.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"),
                                               F.col("v").alias("value"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.value").alias("value"))


def link_sample(spark: SparkSession, folder: str, fraction: float = 0.01,
                seed: int = 20261001) -> DataFrame:
    """A reproducible sample of distinct links, all columns, one copy each.
    Sampling comes before de-duplication, so only the sample is shuffled."""
    kept = sketches.hash_sample(tables.links(spark, folder), "link_id", fraction, seed)
    return tables.distinct_links(kept)


def monte_carlo_rank(spark: SparkSession, folder: str, walkers: int = 200) -> DataFrame:
    """``id, rank`` estimated by random surfers (alpha 0.1)."""
    return walks.monte_carlo_rank(tables.graph_links(spark, folder), ALPHA, walkers)


def adjacency_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """``id, fetched_at, adj, n_links``: each page's links from its latest fetch.

    Links are merged into a stored table of current links month by month, as they
    were ingested."""
    rows = tables.links(spark, folder)
    month = F.trunc(tables.utc_date("ingested_at"), "month")
    current = None
    for r in rows.select(month.alias("month")).distinct().orderBy("month").collect():
        current = fetches.store_merged(rows.where(month.eqNullSafe(F.lit(r["month"]))), current,
                                       fresh_output_dir(spark, "current-links"))
    stored = fetches.latest_fetch_rows(rows) if current is None else spark.read.parquet(current)
    return fetches.current_adjacency(stored)
