"""Each query that has a SQL statement gives the same rows as DuckDB running it."""

import pytest
from conftest import sf
from sql_compare import duckdb_rows, same_rows

from linkrank.plans import change_reports, graph_reports, rank_runs, text_jobs
from linkrank.plans.sql_equivalents import BY_QUERY

QUERIES = {name: next(getattr(m, name) for m in (change_reports, graph_reports, rank_runs, text_jobs)
                      if hasattr(m, name)) for name in BY_QUERY}


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_sql_smallest_scale(spark, name):
    folder = sf("sf0.001")
    got = [tuple(r) for r in QUERIES[name](spark, folder).collect()]
    assert same_rows(got, duckdb_rows(folder, BY_QUERY[name])) is None


@pytest.mark.parametrize("name", ["vertex_set", "dangling_vertices", "graph_profile", "link_rank",
                                  "rank_follow_only", "rank_by_lang", "unknown_targets",
                                  "host_rank_totals", "job_args_check", "rank_diff", "link_changes",
                                  "links_as_of"])
def test_matches_sql_on_odd_rows(spark, name):
    folder = sf("odd")
    got = [tuple(r) for r in QUERIES[name](spark, folder).collect()]
    assert same_rows(got, duckdb_rows(folder, BY_QUERY[name])) is None
