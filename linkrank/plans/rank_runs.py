"""Ranking runs over the crawled link table and reports on their results.

Unless a function says otherwise, the graph is the link table with replays
removed: every ``src`` and ``dst`` (the marker -1 included) is a vertex, every
distinct link id with ``dst != -1`` is an edge (repeats and self-links count),
and ranks use jump probability ``alpha = 0.1`` for ``K = 10`` rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions.text import trim_space
from linkrank.functions.urls import url_host
from linkrank.operators import engine, fetches, graph as g, hubs, rank, shared_rounds, stats
from linkrank.plans import saved_rounds
from linkrank.session import fresh_output_dir
from linkrank.sources import tables

ALPHA = 0.1
ROUNDS = 10


def link_graph(spark: SparkSession, folder: str, **options) -> engine.LinkGraph:
    return engine.build_graph(tables.graph_links(spark, folder), **options)


def link_ranks(spark: SparkSession, folder: str, alpha: float = ALPHA,
               iterations: int = ROUNDS) -> DataFrame:
    """``id, rank`` of every vertex of the link graph."""
    return rank.pagerank(link_graph(spark, folder), alpha, iterations)


# -- one round, phase by phase ------------------------------------------------

def rank_init(spark: SparkSession, folder: str) -> DataFrame:
    return rank.rank_init(link_graph(spark, folder))


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    return rank.rank_contributions(link_graph(spark, folder))


def inflow_sum(spark: SparkSession, folder: str) -> DataFrame:
    return rank.inflow_sum(link_graph(spark, folder))


def rank_propagate(spark: SparkSession, folder: str) -> DataFrame:
    return rank.rank_propagate(link_graph(spark, folder))


def missing_mass(spark: SparkSession, folder: str) -> DataFrame:
    return rank.missing_mass(rank.rank_propagate(link_graph(spark, folder)))


def rank_adjust(spark: SparkSession, folder: str) -> DataFrame:
    return rank.rank_adjust(link_graph(spark, folder), ALPHA)


# -- full runs -----------------------------------------------------------------

def link_rank(spark: SparkSession, folder: str) -> DataFrame:
    return link_ranks(spark, folder)


def rank_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks strictly above the uniform share 1/N."""
    graph = link_graph(spark, folder)
    ranks = rank.pagerank(graph, ALPHA, ROUNDS)
    return rank.rank_threshold(ranks, 1.0 / graph.n if graph.n else 0.0)


def rank_order(spark: SparkSession, folder: str) -> DataFrame:
    return rank.rank_order(rank.rank_threshold(link_ranks(spark, folder), 0.0))


def rank_jump_only(spark: SparkSession, folder: str) -> DataFrame:
    """Alpha 1 for four rounds: every vertex ends at exactly 1/N."""
    return link_ranks(spark, folder, alpha=1.0, iterations=4)


def rank_no_marker(spark: SparkSession, folder: str) -> DataFrame:
    """-1 as an ordinary page: links to it are edges too."""
    return rank.pagerank(link_graph(spark, folder, no_edge_id=None), ALPHA, ROUNDS)


def rank_converged(spark: SparkSession, folder: str, tolerance: float = 1e-8,
                   max_rounds: int = 200) -> DataFrame:
    """Rank until the L1 change of a round drops below ``tolerance``:
    ``id, rank, rounds``."""
    graph = link_graph(spark, folder)
    state = engine.iterate(graph, ALPHA, max_rounds, tolerance=tolerance)
    return state.ranks().withColumn("rounds", F.lit(state.round).cast("int"))


def rank_convergence_trace(spark: SparkSession, folder: str, rounds: int = 30) -> DataFrame:
    """``round, l1_change, missing_mass, max_rank, rank_sum`` for each round."""
    graph = link_graph(spark, folder)
    rows = []
    engine.iterate(graph, ALPHA, rounds, track=True,
                   on_round=lambda st, s: rows.append(
                       (s.round, s.l1_change[None], s.missing_mass[None], s.max_rank[None],
                        s.rank_sum[None])))
    return spark.createDataFrame(
        rows, "round INT, l1_change DOUBLE, missing_mass DOUBLE, max_rank DOUBLE, rank_sum DOUBLE")


def rank_rounds(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Rank of every page after each round, with that round's missing mass.

    Each round is saved as a Parquet snapshot ``{out_path}/round=k``, adjacency
    included, from which ``saved_rounds.resume`` can go on; the result is read back
    from the snapshots.
    """
    out = out_path or fresh_output_dir(spark, "rounds")
    adjacency = g.adjacency_list(tables.graph_links(spark, folder)).select("id", "adj")
    engine.iterate(link_graph(spark, folder), ALPHA, ROUNDS,
                   on_round=saved_rounds.saver(adjacency.checkpoint(), out))
    return (spark.read.parquet(out)
            .select(F.col("round").cast("int"), F.col("node_id").alias("id"), "rank", "missing_mass"))


def rank_resume_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Finish a run that stopped after some of its rounds: ``id, resumed_from, rank``."""
    return saved_rounds.resume(tables.read_table(spark, folder, "round_states"), ALPHA, ROUNDS,
                               fresh_output_dir(spark, "resumed-rounds"))


def top_rank_sources(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` sources that pass most rank to each page, to explain its rank:
    ``id, position, src, links, flow, share``.

    Spark keeps only the first ``k`` rows per target before it shuffles, and totals are
    partial sums, so a hub's sources never meet in one task."""
    links = (tables.graph_links(spark, folder).where("dst <> -1")
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")))
    passed = (links.groupBy("src").agg(F.sum("links").alias("degree"))
              .join(link_ranks(spark, folder).withColumnRenamed("id", "src"), "src")
              .select("src", (F.col("rank") / F.col("degree")).alias("each")))
    flows = links.join(passed, "src").select(
        F.col("dst").alias("id"), "src", "links", (F.col("each") * F.col("links")).alias("flow"))
    totals = flows.groupBy("id").agg(F.sum("flow").alias("total"))
    order = Window.partitionBy("id").orderBy(F.desc("flow"), "src")
    return (flows.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .join(totals, "id")
            .select("id", "position", "src", "links", "flow", (F.col("flow") / F.col("total")).alias("share")))


def hub_authority_scores(spark: SparkSession, folder: str, rounds: int = 20) -> DataFrame:
    """``id, authority, hub``: good authorities are linked from good hubs, and good
    hubs link to good authorities.  Both scores add up to 1."""
    return hubs.hub_authority(tables.graph_links(spark, folder), rounds)


def rank_alpha_sweep(spark: SparkSession, folder: str,
                     alphas: tuple[float, ...] = (0.1, 0.15, 0.2, 0.5)) -> DataFrame:
    """Ranks under several jump probabilities in one job: ``alpha, id, rank``.
    All runs share one edge table and every round."""
    ranks = shared_rounds.rank_columns(link_graph(spark, folder), alphas, ROUNDS)
    return shared_rounds.stacked(ranks, [float(a) for a in alphas], "alpha")


def rank_simple_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated links collapsed and self-links dropped; every page still counts
    as a vertex (one linking only to itself becomes dangling)."""
    pairs = tables.graph_links(spark, folder)
    edges = pairs.where((F.col("dst") != -1) & (F.col("src") != F.col("dst"))).distinct()
    graph = engine.build_graph(edges, extra_vertices=g.vertex_set(pairs))
    return rank.pagerank(graph, ALPHA, ROUNDS)


def is_nofollow(rel):
    """True when the rel attribute holds the token ``nofollow`` in any case."""
    tokens = F.split(F.lower(trim_space(rel)), r"\s+")
    return F.coalesce(F.exists(tokens, lambda t: t == "nofollow"), F.lit(False))


def rank_follow_only(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks over links not marked nofollow (their pages only count if another
    row names them)."""
    rows = tables.links(spark, folder).select("link_id", "src", "dst", "rel")
    kept = tables.distinct_links(rows.where(~is_nofollow(F.col("rel")))).select("src", "dst")
    return rank.pagerank(engine.build_graph(kept), ALPHA, ROUNDS)


def rank_current_graph(spark: SparkSession, folder: str) -> DataFrame:
    rows = tables.links(spark, folder).select("link_id", "src", "dst", "fetched_at")
    pairs = fetches.latest_fetch_rows(rows).select("src", "dst")
    return rank.pagerank(engine.build_graph(pairs), ALPHA, ROUNDS)


def monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of each calendar month's fetch graph: ``month, id, rank``.  All
    months run together as groups of one job."""
    rows = tables.links(spark, folder).where(F.col("fetched_at").isNotNull())
    month = F.trunc(tables.utc_date("fetched_at"), "month")
    pairs = tables.distinct_links(rows).select(month.alias("month"), "src", "dst")
    graph = engine.build_graph(pairs, group="month")
    return engine.iterate(graph, ALPHA, ROUNDS).ranks().select("month", "id", "rank")


def topic_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """``topic, id, jump``: usable seed weights per topic key (trimmed, lower
    case); non-positive, null and NaN weights dropped, exact repeats once."""
    seeds = (tables.topic_pages(spark, folder).distinct()
             .where(F.col("weight").isNotNull() & ~F.isnan("weight") & (F.col("weight") > 0)))
    return seeds.groupBy(F.lower(trim_space(F.col("topic"))).alias("topic"),
                         F.col("node_id").alias("id")).agg(F.sum("weight").alias("jump"))


def _topic_ranks(spark: SparkSession, folder: str, only: str | None) -> DataFrame:
    seeds = topic_seeds(spark, folder)
    if only is not None:
        seeds = seeds.where(F.col("topic") == F.lit(only))
    topics = sorted(r["topic"] for r in seeds.select("topic").distinct().collect())
    if not topics:
        return spark.createDataFrame([], "topic STRING, id BIGINT, rank DOUBLE")
    jumps = seeds.groupBy("id").agg(*(
        F.sum(F.when(F.col("topic") == t, F.col("jump"))).alias(f"jump_{i}") for i, t in enumerate(topics)))
    ranks = shared_rounds.rank_columns(link_graph(spark, folder), [ALPHA] * len(topics), ROUNDS, jumps)
    return shared_rounds.stacked(ranks, topics, "topic").where(F.col("rank") > 0)


def personalized_rank(spark: SparkSession, folder: str, topic: str = "travel") -> DataFrame:
    """Ranks whose jumps and dangling mass return to one topic's seed pages."""
    return _topic_ranks(spark, folder, topic).select("id", "rank")


def topic_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Personalised ranks for every topic at once: ``topic, id, rank``."""
    return _topic_ranks(spark, folder, None)


# -- reports on final ranks ---------------------------------------------------------

def top_ranks(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    ranks = link_ranks(spark, folder)
    order = [F.col("rank").desc(), F.col("id")]
    top = ranks.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "id", "rank")


def rank_percentiles(spark: SparkSession, folder: str,
                     ps: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999, 1.0)) -> DataFrame:
    """Exact nearest-rank percentiles of ``rank * N``: ``p, value``."""
    graph = link_graph(spark, folder)
    ranks = rank.pagerank(graph, ALPHA, ROUNDS)
    n = graph.n
    return stats.nearest_rank_percentiles(ranks, F.col("rank") * F.lit(float(n)), list(ps), n)


def rank_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Pages and rank per power-of-two band of ``rank * N``: ``band, pages, rank_sum``."""
    graph = link_graph(spark, folder)
    ranks = rank.pagerank(graph, ALPHA, ROUNDS)
    band = F.floor(F.log2(F.col("rank") * F.lit(float(graph.n)))).cast("int")
    return ranks.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("pages"),
                                                 F.sum("rank").alias("rank_sum"))


def rank_concentration(spark: SparkSession, folder: str,
                       fractions: tuple[float, ...] = (0.01, 0.001, 0.0)) -> DataFrame:
    """Share of all rank held by the top ``ceil(f * N)`` pages (one page for
    ``f = 0``): ``fraction, pages, share``."""
    graph = link_graph(spark, folder)
    ranks = rank.pagerank(graph, ALPHA, ROUNDS).persist()
    n = graph.n
    total = ranks.agg(F.sum("rank")).collect()[0][0] or 0.0
    pages = {f: (1 if f == 0 else math.ceil(f * n - 1e-9)) for f in fractions}
    sums = stats.top_k_sums(ranks, F.col("rank"), [min(k, n) for k in pages.values()], n)
    rows = [(float(f), int(k), sums[min(k, n)] / total if total and min(k, n) in sums else None)
            for f, k in pages.items()]
    return spark.createDataFrame(rows, "fraction DOUBLE, pages BIGINT, share DOUBLE")


def rank_invariants_check(spark: SparkSession, folder: str) -> DataFrame:
    """Laws of a finished run, checked in one pass over the ranks."""
    graph = link_graph(spark, folder)
    ranks = rank.pagerank(graph, ALPHA, ROUNDS)
    # replays name no further pages, so they needn't be removed to count these
    expected = g.vertex_count(tables.links(spark, folder)).select(F.col("n")).scalar()
    floor = (ALPHA / graph.n) * (1 - 1e-9) if graph.n else 0.0
    summary = ranks.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("rank_sum"),
                        F.min("rank").alias("min_rank"), F.max("rank").alias("max_rank"),
                        F.sum((F.col("rank") < F.lit(floor)).cast("long")).alias("below_floor"))
    summary = summary.select("n", expected.alias("expected_n"), "rank_sum", "min_rank", "max_rank",
                             F.coalesce("below_floor", F.lit(0)).alias("below_floor"))
    return summary.withColumn("passed", (F.col("n") == F.col("expected_n"))
                              & (F.abs(F.col("rank_sum") - 1.0) <= 1e-9)
                              & (F.col("below_floor") == 0))


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Final ranks with each page's url and lang (null without a page row)."""
    pages = tables.vertices(spark, folder).select(F.col("node_id").alias("id"), "url", "lang")
    return link_ranks(spark, folder).join(pages, "id", "left")


def ranks_with_urls(spark: SparkSession, folder: str) -> DataFrame:
    return _labelled(spark, folder).select("id", "rank", "url", "lang")


def rank_by_lang(spark: SparkSession, folder: str) -> DataFrame:
    return _labelled(spark, folder).groupBy("lang").agg(F.count(F.lit(1)).alias("pages"),
                                                        F.sum("rank").alias("rank_sum"))


def host_rank_totals(spark: SparkSession, folder: str) -> DataFrame:
    labelled = _labelled(spark, folder).withColumn("host", url_host(F.col("url")))
    return labelled.groupBy("host").agg(F.count(F.lit(1)).alias("pages"),
                                        F.sum("rank").alias("rank_sum"))


def top_pages_per_host(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Up to ``k`` best pages of every host: ``host, position, id, rank``.

    The filter on ``row_number`` lets Spark insert a per-partition group limit
    before the shuffle, so a host with a huge number of pages sends only its
    local top ``k`` from each task."""
    labelled = (_labelled(spark, folder).withColumn("host", url_host(F.col("url")))
                .where(F.col("host").isNotNull()))
    w = Window.partitionBy("host").orderBy(F.col("rank").desc(), F.col("id"))
    return (labelled.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= k).select("host", "position", "id", "rank"))


def host_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Links between hosts: ``src_host, dst_host, links``.

    Links are counted per page pair before the sources get their hosts, and per host
    and target page before the targets do.  A hub then has one row per linking
    host, not one per linking page."""
    pairs = (tables.graph_links(spark, folder).where(F.col("dst") != -1)
             .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links")))
    hosts = tables.vertices(spark, folder).select(F.col("node_id").alias("id"),
                                                  url_host(F.col("url")).alias("host"))
    hosts = hosts.where(F.col("host").isNotNull())
    src_h = hosts.select(F.col("id").alias("src"), F.col("host").alias("src_host"))
    dst_h = hosts.select(F.col("id").alias("dst"), F.col("host").alias("dst_host"))
    per_target = pairs.join(src_h, "src").groupBy("src_host", "dst").agg(F.sum("links").alias("links"))
    joined = per_target.join(dst_h, "dst")
    return joined.groupBy("src_host", "dst_host").agg(F.sum("links").cast("long").alias("links"))


def host_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of hosts over the host graph, page links as edge weights."""
    edges = host_link_graph(spark, folder).select(
        F.col("src_host").alias("src"), F.col("dst_host").alias("dst"), "links")
    graph = engine.build_graph(edges, weight="links", no_edge_id=None)
    return rank.pagerank(graph, ALPHA, ROUNDS).select(F.col("id").alias("host"), "rank")
