"""Physical plan of a round: one exchange, no Python, constant size."""

from conftest import edges_frame, sf

from linkrank.operators import engine, hubs
from linkrank.session import fixed_plan
from linkrank.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_has_one_exchange_and_no_python(spark):
    graph = engine.build_graph(tables.graph_links(spark, sf("sf0.001")))
    state = engine.start_state(graph)
    sizes = []
    for _ in range(3):
        state = engine.step(state, 0.1)
        with fixed_plan(spark, graph.partitions):
            plan = _plan(engine.propagate(state))
        round_part = plan.split("InMemoryRelation")[0]
        assert round_part.count("Exchange") == 1
        assert "Python" not in plan and "ArrowEvalPython" not in plan
        sizes.append(len(plan.splitlines()))
    assert sizes[0] == sizes[-1]


def test_small_graphs_get_a_partition_per_core(spark):
    with fixed_plan(spark, 200):
        graph = engine.build_graph(edges_frame(spark, "1>2 2>3"))
    assert graph.partitions == spark.sparkContext.defaultParallelism


def test_statistics_need_no_job_of_their_own(spark, monkeypatch):
    """Only the last round's are taken apart, as no round follows it."""
    apart, reported = [], []
    stats = engine.round_stats
    monkeypatch.setattr(engine, "round_stats", lambda state: apart.append(state.round) or stats(state))
    engine.iterate(engine.build_graph(edges_frame(spark, "1>2 2>1 2>3")), 0.1, 4, track=True,
                   on_round=lambda state, seen: reported.append((state.round, seen.round, seen.rank_sum[None])))
    assert apart == [4]
    assert [r[:2] for r in reported] == [(n, n) for n in range(1, 5)]
    assert all(abs(r[2] - 1) < 1e-12 for r in reported)


def test_results_do_not_depend_on_partitioning(spark):
    edges = edges_frame(spark, "1>2 1>2 1>10 2>2 2>1 3>1 10>3 4>4")
    a = engine.rank_graph(engine.build_graph(edges, partitions=3), 0.2, 5)
    b = engine.rank_graph(engine.build_graph(edges.repartition(5), partitions=7), 0.2, 5)
    ra = {r["id"]: r["rank"] for r in a.collect()}
    rb = {r["id"]: r["rank"] for r in b.collect()}
    assert ra.keys() == rb.keys()
    assert all(abs(ra[k] - rb[k]) < 1e-15 for k in ra)


def test_hub_scores_leave_links_in_place(spark):
    """Half a round shuffles sums of scores only."""
    graph = engine.build_graph(tables.graph_links(spark, sf("sf0.001")))
    with fixed_plan(spark, graph.partitions):
        scores = hubs.score_sums(graph, graph.vertices.selectExpr("id", "1D AS score"), 1.0).checkpoint()
        plan = _plan(hubs.score_sums(graph, scores, 2.0))
    assert plan.split("InMemoryRelation")[0].count("Exchange") == 1


def test_counting_links_between_pages_shuffles_them_once(spark):
    """Replays are removed where the links between two pages meet anyway."""
    links = tables.graph_links(spark, sf("sf0.001")).groupBy("src", "dst").count()
    with fixed_plan(spark, 8):
        assert _plan(links).count("Exchange") == 1


def test_vertices_without_links_and_null_ends(spark):
    """A null source passes nothing on, and a null target takes nothing."""
    pairs = spark.createDataFrame([(1, 2), (1, 2), (1, -1), (None, 3), (4, None)], "src long, dst long")
    graph = engine.build_graph(pairs, extra_vertices=spark.createDataFrame([(1,), (9,)], "id long"))
    assert {r.id: (r.deg, r.fanout) for r in graph.vertices.collect()} == {
        1: (2.0, 1), 2: (0.0, 0), -1: (0.0, 0), None: (0.0, 0), 3: (0.0, 0), 4: (0.0, 0), 9: (0.0, 0)}
