"""Queries over small tables made up here, against ranks worked out in plain Python."""

from collections import Counter

import pytest

from linkrank.plans import approx_reports, graph_reports, rank_runs, search_reports, text_jobs

OCT, NOV = "2026-10-31 23:59:59", "2026-11-01 00:00:00"
# link_id, src, dst, anchor, fetched_at; one replay, one link without a fetch time
LINKS = [
    (1, 1, 2, "Red  fox", OCT), (1, 1, 2, "Red  fox", OCT), (2, 2, 3, "fox\tRED fox", OCT), (3, 3, 1, None, OCT),
    (4, 3, 2, " ", OCT), (5, 1, -1, None, OCT), (6, 1, 3, "blue", NOV), (7, 3, 4, "fox", NOV), (8, 4, 4, "Blue", NOV),
    (9, 5, 2, "red", None), (10, 1, 12, "fox", NOV),
]
# 2 and 12 are one address, and so are 4 and 5
PAGES = [(1, "https://a.org/"), (2, "https://a.org/x"), (12, "HTTPS://A.org/x/"), (3, "https://b.org/"),
         (4, "https://c.org/y"), (5, " https://c.org/y ")]


def plain_ranks(links, alpha=0.1, rounds=10):
    nodes = {end for link in links for end in link}
    edges = [link for link in links if link[1] != -1]
    degree = Counter(src for src, _ in edges)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(rounds):
        inflow = Counter()
        for src, dst in edges:
            inflow[dst] += ranks[src] / degree[src]
        missing = 1 - sum(inflow.values())
        ranks = {v: alpha / len(nodes) + (1 - alpha) * (inflow[v] + missing / len(nodes)) for v in nodes}
    return ranks


def distinct(when=None):
    return [row[1:3] for row in sorted(set(LINKS), key=lambda row: row[0]) if when is None or row[4] == when]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    (spark.createDataFrame(LINKS, "link_id BIGINT, src BIGINT, dst BIGINT, anchor STRING, fetched STRING")
     .selectExpr("link_id", "src", "dst", "anchor", "CAST(NULL AS STRING) rel", "CAST(fetched AS TIMESTAMP) fetched_at",
                 "TIMESTAMP '2026-12-01 00:00:00' ingested_at").write.parquet(f"{path}/links.parquet"))
    (spark.createDataFrame(PAGES, "node_id BIGINT, url STRING").selectExpr("*", "'en' lang")
     .write.parquet(f"{path}/vertices.parquet"))
    return path


def test_each_month_is_ranked_by_itself(spark, folder):
    rows = rank_runs.monthly_rank(spark, folder).collect()
    for month, when in (("2026-10-01", OCT), ("2026-11-01", NOV)):
        got = {r.id: r.rank for r in rows if str(r.month) == month}
        assert got == pytest.approx(plain_ranks(distinct(when)), abs=1e-12)
    assert len({r.month for r in rows}) == 2


def test_hosts_are_ranked_by_their_links(spark, folder):
    host = {1: "a.org", 2: "a.org", 12: "a.org", 3: "b.org", 4: "c.org", 5: "c.org"}
    links = [(host[a], host[b]) for a, b in distinct() if b != -1]
    got = {r.host: r.rank for r in rank_runs.host_rank(spark, folder).collect()}
    assert got == pytest.approx(plain_ranks(links), abs=1e-12)


def test_current_graph_holds_only_latest_fetches(spark, folder):
    latest = {1: NOV, 2: OCT, 3: NOV, 4: NOV}
    links = [row[1:3] for row in set(LINKS) if latest.get(row[1]) == row[4] is not None]
    got = {r.id: r.rank for r in rank_runs.rank_current_graph(spark, folder).collect()}
    assert got == pytest.approx(plain_ranks(links), abs=1e-12)


def test_long_runs_and_saved_runs(spark, folder):
    converged = {r.id: r.rank for r in rank_runs.rank_converged(spark, folder).collect()}
    assert converged == pytest.approx(plain_ranks(distinct(), rounds=500), abs=1e-7)
    saved = {r.id: r.rank for r in text_jobs.rank_links_job(spark, folder).collect()}
    assert saved == pytest.approx(plain_ranks(distinct()), abs=1e-12)
    trace = rank_runs.rank_convergence_trace(spark, folder, rounds=3).collect()
    assert [r.max_rank for r in trace] == pytest.approx(
        [max(plain_ranks(distinct(), rounds=n).values()) for n in (1, 2, 3)])


def test_aliases_and_daily_pages(spark, folder):
    assert {tuple(r.node_ids) for r in graph_reports.url_alias_groups(spark, folder).collect()} == {(2, 12), (4, 5)}
    days = {str(r.day): r.pages_estimate for r in approx_reports.approx_pages_fetched_per_day(spark, folder).collect()}
    assert days == {"2026-10-31": 3, "2026-11-01": 3}


def test_aliases_share_one_rank(spark, folder, scratch):
    out = f"{scratch}/merged"
    rows = {r.id: r for r in search_reports.merged_pages_rank_job(spark, folder, out).collect()}
    page = {12: 2, 5: 4}
    expected = plain_ranks([(page.get(a, a), page.get(b, b)) for a, b in distinct()])
    assert {k: r.rank for k, r in rows.items()} == pytest.approx(expected, abs=1e-12)
    assert {k: r.ids for k, r in rows.items()} == {-1: 1, 1: 1, 2: 2, 3: 1, 4: 2}
    assert rows[4].url == "https://c.org/y" and rows[-1].url is None
    assert {(r.node_id, r.page) for r in spark.read.parquet(f"{out}/pages").collect()} == {(2, 2), (12, 2), (4, 4), (5, 4)}


def test_words_lead_to_the_pages_they_name(spark, folder):
    ranks, degree = plain_ranks(distinct()), Counter(a for a, b in distinct() if b != -1)
    weights, links = {}, Counter()
    for _, src, dst, anchor, _ in set(LINKS):
        for word in set((anchor or "").lower().split()):
            weights.setdefault(word, Counter())[dst] += ranks[src] / degree[src]
            links[word, dst] += 1
    expected = {(word, place): (page, links[word, page], weight) for word, pages in weights.items()
                for place, (page, weight) in enumerate(sorted(pages.items(), key=lambda x: (-x[1], x[0]))[:2], 1)}
    got = {(r.word, r.position): (r.id, r.links, r.weight)
           for r in search_reports.anchor_search_index(spark, folder, k=2).collect()}
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row)


def test_surfers_find_the_ranks(spark, folder):
    from linkrank.operators import walks
    links = spark.createDataFrame(distinct(), "src BIGINT, dst BIGINT")
    got = {r.id: r.rank for r in walks.monte_carlo_rank(links, 0.1, 100_000).collect()}
    assert got == pytest.approx(plain_ranks(distinct(), rounds=300), abs=1e-3)
    with pytest.raises(ValueError):
        walks.monte_carlo_rank(links, 0.0)
