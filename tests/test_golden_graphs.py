"""Small graphs whose ranks are worked out by hand from the ranking formula."""

from fractions import Fraction as Fr

import pytest
from conftest import edges_frame

from linkrank.operators import engine, rank

GOLDEN = [
    ("1>2 1>4 2>3 2>5 3>4 4>5 5>1 5>2 5>3", 0.0, 1,
     {1: Fr(1, 15), 2: Fr(1, 6), 3: Fr(1, 6), 4: Fr(3, 10), 5: Fr(3, 10)}),
    ("1>2 1>4 2>3 2>5 3>4 4>5 5>1 5>2 5>3", 0.0, 2,
     {1: Fr(1, 10), 2: Fr(2, 15), 3: Fr(11, 60), 4: Fr(1, 5), 5: Fr(23, 60)}),
    ("1>2 1>4 2>3 2>5 3>4 4>5 5>1 5>2 5>3", 0.1, 10,
     {1: 0.111029877119, 2: 0.161566381296, 3: 0.184288638933, 4: 0.236928982389,
      5: 0.306186120262}),
    ("1>2 2>3", 0.1, 1, {1: Fr(2, 15), 2: Fr(13, 30), 3: Fr(13, 30)}),
    ("1>2 2>3", 0.1, 2, {1: Fr(49, 300), 2: Fr(17, 60), 3: Fr(83, 150)}),
    ("1>1 1>2 2>1", 0.1, 1, {1: Fr(29, 40), 2: Fr(11, 40)}),
    ("1>2 1>2 1>3 2>1 3>1", 0.1, 1, {1: Fr(19, 30), 2: Fr(7, 30), 3: Fr(2, 15)}),
    ("1>-1 2>1 -1>2", 0.1, 1, {-1: Fr(2, 15), 1: Fr(13, 30), 2: Fr(13, 30)}),
    ("1>2 2>3 3>4 4>1", 0.5, 3, {1: Fr(1, 4), 2: Fr(1, 4), 3: Fr(1, 4), 4: Fr(1, 4)}),
    ("1>2 1>2 1>10 2>2 2>1 3>1", 0.1, 0, {1: 1, 10: 1, 2: 1, 3: 1}),
    ("1>2 1>2 1>10 2>2 2>1 3>1", 0.1, 1,
     {1: Fr(67, 160), 10: Fr(5, 32), 2: Fr(11, 32), 3: Fr(13, 160)}),
    ("1>2 1>2 1>10 2>2 2>1 3>1", 0.1, 10,
     {1: 0.321951502594, 10: 0.156887753474, 2: 0.460860796728, 3: 0.060299947203}),
    ("1>2 1>2 1>10 2>2 2>1 3>1", 1.0, 4, {1: 0.25, 10: 0.25, 2: 0.25, 3: 0.25}),
]


@pytest.mark.parametrize("edges,alpha,rounds,expected", GOLDEN)
def test_golden_ranks(spark, edges, alpha, rounds, expected):
    graph = engine.build_graph(edges_frame(spark, edges))
    got = {r["id"]: r["rank"] for r in rank.pagerank(graph, alpha, rounds).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(float(v), abs=1e-12)


def test_hot_source_path_gives_same_ranks(spark):
    """Splitting high out-degree sources onto the broadcast path changes nothing."""
    edges = edges_frame(spark, " ".join(f"1>{i}" for i in range(2, 40)) + " 2>1 3>1 5>5 7>1 7>1")
    plain = engine.build_graph(edges)
    split = engine.build_graph(edges, hot_out_degree=3)
    assert split.hot_edges is not None
    a = {r["id"]: r["rank"] for r in rank.pagerank(plain, 0.15, 6).collect()}
    b = {r["id"]: r["rank"] for r in rank.pagerank(split, 0.15, 6).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-15)


def test_threshold_is_strict(spark):
    graph = engine.build_graph(edges_frame(spark, "1>2 2>3 3>4 4>1"))
    ranks = rank.pagerank(graph, 0.5, 3)
    assert rank.rank_threshold(ranks, 0.25).count() == 0
    assert rank.rank_threshold(ranks, 0.24).count() == 4


def test_first_round_phases(spark):
    graph = engine.build_graph(edges_frame(spark, "1>2 1>2 1>10 2>2 2>1 3>1"))
    prop = {r["id"]: r["rank"] for r in rank.rank_propagate(graph).collect()}
    assert prop == pytest.approx({1: 3 / 8, 10: 1 / 12, 2: 7 / 24, 3: 0.0})
    mass = rank.missing_mass(rank.rank_propagate(graph)).collect()[0][0]
    assert mass == pytest.approx(0.25)
    contributions = sorted(r["contribution"] for r in rank.rank_contributions(graph).collect())
    assert len(contributions) == 6 and contributions.count(pytest.approx(1 / 12)) == 3


def test_bad_alpha_and_rounds_are_refused(spark):
    graph = engine.build_graph(edges_frame(spark, "1>2"))
    for alpha in (float("nan"), -0.1, 1.5):
        with pytest.raises(ValueError):
            rank.pagerank(graph, alpha, 1)
    with pytest.raises(ValueError):
        rank.pagerank(graph, 0.1, -1)


def test_empty_graph_gives_empty_ranks(spark):
    graph = engine.build_graph(spark.createDataFrame([], "src BIGINT, dst BIGINT"))
    assert rank.pagerank(graph, 0.1, 3).count() == 0
