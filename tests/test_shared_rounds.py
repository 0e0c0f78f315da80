"""Rankings that share one edge table equal ranks worked out by hand and separate runs."""

import datetime

import pytest
from conftest import edges_frame, sf
from pyspark.sql import functions as F

from linkrank.operators import engine, fetches, rank, shared_rounds
from linkrank.plans import rank_runs
from linkrank.sources import tables


def by_label(frame, name):
    return {(r[name], r["id"]): r["rank"] for r in frame.collect()}


def test_personal_jumps_by_hand(spark):
    """1>2, 2>3, 3 dangling.  One round from page 1 alone: all rank flows to 2, none is
    lost.  From page 3: all is lost and returns to 3.  From 1 and 3 alike: half is lost."""
    graph = engine.build_graph(edges_frame(spark, "1>2 2>3"))
    jumps = spark.createDataFrame([(1, 5.0, None, 2.0, None), (3, None, 1.0, 2.0, None), (99, 7.0, 7.0, 7.0, 7.0)],
                                  "id long, jump_0 double, jump_1 double, jump_2 double, jump_3 double")
    got = by_label(shared_rounds.stacked(
        shared_rounds.rank_columns(graph, [0.1, 0.1, 0.2, 0.1], 1, jumps), list("abcd"), "of"), "of")
    assert got == pytest.approx({
        ("a", 1): 0.1, ("a", 2): 0.9, ("a", 3): 0.0, ("b", 1): 0.0, ("b", 2): 0.0, ("b", 3): 1.0,
        ("c", 1): 0.3, ("c", 2): 0.4, ("c", 3): 0.3, ("d", 1): 0.0, ("d", 2): 0.0, ("d", 3): 0.0})


def test_alphas_equal_separate_runs_with_hot_sources(spark):
    edges = edges_frame(spark, " ".join(f"1>{i}" for i in range(2, 40)) + " 2>1 3>1 5>5 7>1 7>1")
    graph = engine.build_graph(edges, hot_out_degree=3)
    assert graph.hot_edges is not None
    got = by_label(shared_rounds.stacked(shared_rounds.rank_columns(graph, [0.1, 0.5], 5), [0.1, 0.5], "a"), "a")
    for alpha in (0.1, 0.5):
        alone = rank.pagerank(engine.build_graph(edges), alpha, 5).collect()
        assert {r["id"]: got[alpha, r["id"]] for r in alone} == pytest.approx({r["id"]: r["rank"] for r in alone})


def test_topics_equal_grouped_runs(spark):
    """The same ranks as from one copy of the graph per topic."""
    folder = sf("sf0.001")
    seeds = rank_runs.topic_seeds(spark, folder)
    pairs = tables.graph_links(spark, folder).crossJoin(seeds.select("topic").distinct())
    graph = engine.build_graph(pairs, group="topic", jump=seeds)
    grouped = engine.iterate(graph, rank_runs.ALPHA, rank_runs.ROUNDS).ranks().where("rank > 0")
    got = by_label(rank_runs.topic_rank(spark, folder), "topic")
    assert got == pytest.approx(by_label(grouped, "topic"), abs=1e-12)
    travel = {r["id"]: r["rank"] for r in rank_runs.personalized_rank(spark, folder).collect()}
    assert travel == pytest.approx({i: r for (topic, i), r in got.items() if topic == "travel"})


def test_stored_links_take_batches_in_any_order(spark, scratch):
    day = [datetime.datetime(2026, 10, d) for d in (1, 2)]
    old = spark.createDataFrame([(1, 7, 8, day[0]), (2, 9, 1, day[0])], "link_id long, src long, dst long, fetched_at timestamp")
    new = spark.createDataFrame([(3, 7, -1, day[1]), (4, 9, 2, day[0]), (2, 9, 1, day[0]), (5, 9, 3, None)], old.schema)
    for name, batches in (("a", (old, new)), ("b", (new, old))):
        stored = None
        for i, batch in enumerate(batches):
            stored = fetches.store_merged(batch, stored, f"{scratch}/{name}{i}")
        rows = fetches.current_adjacency(spark.read.parquet(stored)).orderBy(F.col("id")).collect()
        assert [(r["id"], r["adj"], r["n_links"]) for r in rows] == [(7, [], 0), (9, [1, 2], 2)]
