"""Resuming from saved rounds, and explanations of ranks."""

import os

import pytest
from conftest import edges_frame, sf
from pyspark.sql import functions as F

from linkrank.operators import engine, graph as g
from linkrank.plans import rank_runs, saved_rounds

EDGES = "1>2 1>2 1>3 2>3 3>1 3>3 4>1 4>5"


def as_dict(ranks):
    return {r["id"]: r["rank"] for r in ranks.collect()}


def test_resumed_rounds_continue_the_run(spark, scratch):
    pairs = edges_frame(spark, EDGES)
    first, then = os.path.join(scratch, "first"), os.path.join(scratch, "then")
    engine.iterate(engine.build_graph(pairs), 0.1, 3,
                   on_round=saved_rounds.saver(g.adjacency_list(pairs).select("id", "adj"), first))
    states = spark.read.parquet(first)
    cut_short = states.where("round < 3 OR node_id < 3").unionByName(states.where("node_id = 1"))
    whole = as_dict(engine.rank_graph(engine.build_graph(pairs), 0.1, 6))
    resumed = saved_rounds.resume(cut_short, 0.1, 6, then)
    assert as_dict(resumed) == pytest.approx(whole, abs=1e-12)
    assert {r["resumed_from"] for r in resumed.collect()} == {2}
    again = saved_rounds.resume(spark.read.parquet(then), 0.1, 6, os.path.join(scratch, "again"))
    assert as_dict(again) == pytest.approx(whole, abs=1e-12)
    with pytest.raises(ValueError):
        saved_rounds.resume(states.where("node_id = round"), 0.1, 6, os.path.join(scratch, "none"))


def test_a_run_leaves_one_checkpoint(spark):
    before = set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    engine.iterate(engine.build_graph(edges_frame(spark, EDGES)), 0.1, 12).ranks().count()
    after = set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    assert len(after - before) == 1


def test_top_sources_share_out_a_pages_inflow(spark):
    folder = sf("sf0.001")
    ranks = as_dict(rank_runs.link_rank(spark, folder))
    links = {}
    for row in rank_runs.tables.graph_links(spark, folder).where("dst <> -1").collect():
        links[row.src, row.dst] = links.get((row.src, row.dst), 0) + 1
    degree, flows = {}, {}
    for (src, _), n in links.items():
        degree[src] = degree.get(src, 0) + n
    for (src, dst), n in links.items():
        flows.setdefault(dst, []).append(ranks[src] * n / degree[src])
    got = rank_runs.top_rank_sources(spark, folder).collect()
    assert len(got) == sum(min(3, len(f)) for f in flows.values())
    for row in got:
        best = sorted(flows[row["id"]], reverse=True)
        assert row.flow == pytest.approx(best[row.position - 1])
        assert row.share == pytest.approx(row.flow / sum(best)) and row.links == links[row.src, row["id"]]


def test_hubs_and_authorities(spark, scratch):
    rows = edges_frame(spark, "1>2 1>3 2>3 4>-1").withColumns({
        "link_id": F.monotonically_increasing_id(), **{c: F.lit(None).cast("string") for c in ("anchor", "rel")},
        **{c: F.lit(None).cast("timestamp") for c in ("fetched_at", "ingested_at")}})
    rows.write.parquet(os.path.join(scratch, "links.parquet"))
    got = {r["id"]: (r.authority, r.hub) for r in rank_runs.hub_authority_scores(spark, scratch).collect()}
    golden = (5**0.5 - 1) / 2
    assert got.keys() == {-1, 1, 2, 3, 4} and got[4] == got[-1] == (0, 0)
    assert got[3] == (pytest.approx(golden, abs=1e-6), 0) and got[1] == (0, pytest.approx(golden, abs=1e-6))
    assert got[2] == (pytest.approx(1 - golden, abs=1e-6), pytest.approx(1 - golden, abs=1e-6))
