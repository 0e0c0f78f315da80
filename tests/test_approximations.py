"""Approximate queries stay within their stated bounds."""

from conftest import sf
from pyspark.sql import functions as F

from linkrank.operators import graph as g
from linkrank.plans import approx_reports
from linkrank.sources import tables


def test_vertex_count_estimate(spark):
    folder = sf("sf0.01")
    est = approx_reports.approx_vertex_count(spark, folder).collect()[0][0]
    exact = g.vertex_count(tables.graph_links(spark, folder)).collect()[0][0]
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_in_degree(spark):
    folder = sf("sf0.01")
    got = {r["id"]: r["in_degree_estimate"]
           for r in approx_reports.approx_top_in_degree(spark, folder).collect()}
    d = g.in_degree(tables.graph_links(spark, folder)).collect()
    edges = sum(r["in_degree"] for r in d)
    exact = {r["id"]: r["in_degree"] for r in d}
    for v, c in exact.items():
        if c >= 0.01 * edges:
            assert v in got
    for v, c in got.items():
        assert exact[v] >= 0.009 * edges and abs(c - exact[v]) <= 0.001 * edges


def test_sample_is_reproducible_and_sized(spark):
    folder = sf("sf0.01")
    a = approx_reports.link_sample(spark, folder)
    b = approx_reports.link_sample(spark, folder)
    ids = sorted(r["link_id"] for r in a.collect())
    assert ids == sorted(r["link_id"] for r in b.collect())
    n = tables.links(spark, folder).select("link_id").distinct().count()
    sd = (n * 0.01 * 0.99) ** 0.5
    assert abs(len(ids) - 0.01 * n) <= 5 * sd
    assert len(ids) == len(set(ids))


def test_current_adjacency_merges_in_any_order(spark):
    from linkrank.operators import fetches
    rows = tables.links(spark, sf("sf0.001")).select("link_id", "src", "dst", "fetched_at")
    whole = fetches.current_adjacency(fetches.latest_fetch_rows(rows))
    first, second = rows.where(F.col("link_id") % 2 == 0), rows.where(F.col("link_id") % 2 == 1)
    merged = fetches.merge_current_links(fetches.latest_fetch_rows(second), first)
    again = fetches.current_adjacency(merged)
    def rows(df):
        return sorted((r["id"], r["fetched_at"], tuple(r["adj"]), r["n_links"]) for r in df.collect())
    assert rows(whole) == rows(again)


def test_replays_are_dropped_after_older_fetches(spark):
    """Rows of older fetches must not be shuffled a second time just to find replays among them."""
    from linkrank.operators import fetches
    rows = spark.sql("""SELECT * FROM VALUES (1L, 1L, 2L, DATE'2026-01-01'), (2L, 1L, 3L, DATE'2026-01-02'),
                        (2L, 1L, 3L, DATE'2026-01-02'), (3L, 4L, 1L, NULL) AS t(link_id, src, dst, fetched_at)""")
    latest = fetches.latest_fetch_rows(rows)
    assert [r["link_id"] for r in latest.collect()] == [2]
    assert latest._jdf.queryExecution().optimizedPlan().toString().startswith("Aggregate [link_id")
