"""Plain SQL statements of what the link-table queries compute.

They state each result independently of the Spark code (DuckDB dialect, over
views named after the tables: ``links``, ``vertices``, ``job_args``) and serve
as the tests' expected results.  The ranking statements unroll the rounds as
common table expressions.
"""

from __future__ import annotations

from linkrank.plans.change_reports import LINK_CHANGES, LINKS_AS_OF, RANK_DIFF

_LINKS = "l AS (SELECT DISTINCT ON (link_id) link_id, src, dst, rel, fetched_at FROM links)"
_VERTS = "v AS (SELECT src AS id FROM l UNION SELECT dst FROM l)"
_EDGES = "e AS (SELECT src, dst FROM l WHERE dst <> -1)"
_DEGREES = ("dg AS (SELECT v.id, (SELECT count(*) FROM e WHERE e.src = v.id) AS out_degree, "
            "(SELECT count(*) FROM e WHERE e.dst = v.id) AS in_degree FROM v)")


def _with(*ctes: str) -> str:
    return "WITH " + ",\n     ".join(ctes) + "\n"


def _rounds(alpha: float, rounds: int, edges: str = _EDGES, verts: str = _VERTS,
            links: str = _LINKS) -> list[str]:
    """CTEs ``n, d, r0 .. r{rounds}`` (and ``p{k}``, ``m{k}``) of the ranking."""
    a = f"{alpha!r}::DOUBLE"
    ctes = [links, verts, edges,
            "n AS (SELECT count(*)::DOUBLE AS n FROM v)",
            "d AS (SELECT src, count(*)::DOUBLE AS deg FROM e GROUP BY src)",
            "r0 AS (SELECT id, 1.0::DOUBLE / n AS rank FROM v, n)"]
    for k in range(1, rounds + 1):
        ctes += [
            f"s{k} AS (SELECT e.dst AS id, sum(r.rank / d.deg) AS inflow FROM e "
            f"JOIN d ON d.src = e.src JOIN r{k - 1} r ON r.id = e.src GROUP BY e.dst)",
            f"p{k} AS (SELECT v.id, coalesce(s{k}.inflow, 0.0::DOUBLE) AS rank "
            f"FROM v LEFT JOIN s{k} ON s{k}.id = v.id)",
            f"m{k} AS (SELECT 1.0::DOUBLE - sum(rank) AS m FROM p{k})",
            f"r{k} AS (SELECT p.id, {a} / n + (1.0::DOUBLE - {a}) * (p.rank + m / n) AS rank "
            f"FROM p{k} p, m{k}, n)"]
    return ctes


def ranks_sql(alpha: float = 0.1, rounds: int = 10, **parts: str) -> str:
    """``id, rank`` after ``rounds`` rounds."""
    return _with(*_rounds(alpha, rounds, **parts)) + f"SELECT id, rank FROM r{rounds}"


VERTEX_SET = _with(_LINKS, _VERTS) + "SELECT id FROM v"
LINK_FILTER = "SELECT * FROM links WHERE dst <> -1"
LINK_DEDUP = "SELECT DISTINCT * FROM links"
VERTEX_COUNT = _with(_LINKS, _VERTS) + "SELECT count(*) AS n FROM v"
OUT_DEGREE = _with(_LINKS, _VERTS, _EDGES, _DEGREES) + "SELECT id, out_degree FROM dg"
IN_DEGREE = _with(_LINKS, _VERTS, _EDGES, _DEGREES) + "SELECT id, in_degree FROM dg"
DANGLING_VERTICES = _with(_LINKS, _VERTS, _EDGES, _DEGREES) + (
    "SELECT id, EXISTS (SELECT 1 FROM l WHERE l.src = dg.id AND l.dst = -1) AS marked "
    "FROM dg WHERE out_degree = 0")
SOURCE_ONLY_VERTICES = _with(_LINKS, _VERTS, _EDGES, _DEGREES) + (
    "SELECT id, out_degree FROM dg WHERE in_degree = 0")
SELF_LINKS = _with(_LINKS, _EDGES) + (
    "SELECT src AS id, count(*) AS self_links FROM e WHERE src = dst GROUP BY src")
REPEATED_LINKS = _with(_LINKS, _EDGES) + (
    "SELECT src, dst, count(*) AS multiplicity FROM e GROUP BY src, dst HAVING count(*) > 1")
DEGREE_HISTOGRAM = _with(_LINKS, _VERTS, _EDGES, _DEGREES) + (
    "SELECT 'out' AS direction, out_degree AS degree, count(*) AS vertices FROM dg GROUP BY 2 "
    "UNION ALL SELECT 'in', in_degree, count(*) FROM dg GROUP BY 2")
GRAPH_PROFILE = _with(_LINKS, _VERTS, _EDGES, _DEGREES) + (
    "SELECT (SELECT count(*) FROM v) AS vertices, (SELECT count(*) FROM e) AS edges, "
    "(SELECT count(*) FROM dg WHERE out_degree = 0) AS dangling, "
    "(SELECT count(*) FROM dg WHERE in_degree = 0) AS source_only, "
    "(SELECT count(*) FROM e WHERE src = dst) AS self_loops, "
    "(SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS repeats, "
    "(SELECT max(out_degree) FROM dg) AS max_out_degree, "
    "(SELECT max(in_degree) FROM dg) AS max_in_degree, "
    "(SELECT count(*) FILTER (WHERE out_degree = 0)::DOUBLE / count(*) FROM dg) AS missing_mass_1")
TOP_IN_DEGREE = _with(_LINKS, _VERTS, _EDGES, _DEGREES) + (
    "SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, id) AS INTEGER) AS position, id, "
    "in_degree, in_degree / (SELECT count(*) FROM e)::DOUBLE AS share FROM dg "
    "ORDER BY in_degree DESC, id LIMIT 100")
UNKNOWN_TARGETS = _with(_LINKS) + (
    "SELECT dst AS id, count(*) AS links FROM l WHERE dst <> -1 "
    "AND dst NOT IN (SELECT node_id FROM vertices) GROUP BY dst")
RANK_INIT = _with(_LINKS, _VERTS) + "SELECT id, 1.0::DOUBLE / (SELECT count(*) FROM v) AS rank FROM v"
RANK_CONTRIBUTIONS = _with(*_rounds(0.1, 0)) + (
    "SELECT e.dst AS id, r0.rank / d.deg AS contribution FROM e JOIN d ON d.src = e.src "
    "JOIN r0 ON r0.id = e.src")
INFLOW_SUM = _with(*_rounds(0.1, 1)) + "SELECT id, inflow FROM s1"
RANK_PROPAGATE = _with(*_rounds(0.1, 1)) + "SELECT id, rank FROM p1"
MISSING_MASS = _with(*_rounds(0.1, 1)) + "SELECT m AS missing_mass FROM m1"
RANK_ADJUST = ranks_sql(0.1, 1)
LINK_RANK = ranks_sql(0.1, 10)
RANK_THRESHOLD = _with(*_rounds(0.1, 10)) + (
    "SELECT id, rank FROM r10 WHERE rank > 1.0::DOUBLE / (SELECT n FROM n)")
RANK_ORDER = _with(*_rounds(0.1, 10)) + (
    "SELECT row_number() OVER (ORDER BY CAST(id AS VARCHAR)) AS pos, id, rank FROM r10 "
    "WHERE rank > 0")
RANK_JUMP_ONLY = ranks_sql(1.0, 4)
RANK_NO_MARKER = ranks_sql(0.1, 10, edges="e AS (SELECT src, dst FROM l)")
RANK_SIMPLE_GRAPH = ranks_sql(
    0.1, 10, edges="e AS (SELECT DISTINCT src, dst FROM l WHERE dst <> -1 AND src <> dst)")
RANK_FOLLOW_ONLY = ranks_sql(0.1, 10, links=(
    "l AS (SELECT DISTINCT ON (link_id) link_id, src, dst FROM links WHERE rel IS NULL OR NOT "
    "list_contains(string_split_regex(lower(trim(rel, ' \t\n\r')), '\\s+'), 'nofollow'))"))
TOP_RANKS = _with(*_rounds(0.1, 10)) + (
    "SELECT CAST(row_number() OVER (ORDER BY rank DESC, id) AS INTEGER) AS position, id, rank "
    "FROM r10 ORDER BY rank DESC, id LIMIT 100")
RANK_HISTOGRAM = _with(*_rounds(0.1, 10)) + (
    "SELECT CAST(floor(log2(rank * (SELECT n FROM n))) AS INTEGER) AS band, count(*) AS pages, "
    "sum(rank) AS rank_sum FROM r10 GROUP BY 1")
RANKS_WITH_URLS = _with(*_rounds(0.1, 10)) + (
    "SELECT r10.id, r10.rank, vertices.url, vertices.lang FROM r10 "
    "LEFT JOIN vertices ON vertices.node_id = r10.id")
RANK_BY_LANG = _with(*_rounds(0.1, 10)) + (
    "SELECT vertices.lang, count(*) AS pages, sum(r10.rank) AS rank_sum FROM r10 "
    "LEFT JOIN vertices ON vertices.node_id = r10.id GROUP BY vertices.lang")

_HOSTS = ("h AS (SELECT node_id AS id, url, lang, CASE WHEN strpos(trim(url, ' \t\n\r'), '://') > 0 "
          "THEN translate(regexp_extract(trim(url, ' \t\n\r'), '://([^/?]*)', 1), "
          "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS host FROM vertices)")

RANK_PERCENTILES = _with(*_rounds(0.1, 10), "x AS (SELECT rank * (SELECT n FROM n) AS x, "
                         "row_number() OVER (ORDER BY rank) AS pos FROM r10)",
                         "ps AS (SELECT unnest([0.5, 0.9, 0.99, 0.999, 1.0]) AS p)") + (
    "SELECT p, (SELECT x FROM x WHERE pos = greatest(1, ceil(p * (SELECT n FROM n) - 1e-9))) "
    "AS value FROM ps")
RANK_CONCENTRATION = _with(*_rounds(0.1, 10),
                           "o AS (SELECT rank, row_number() OVER (ORDER BY rank DESC) AS pos FROM r10)",
                           "fs AS (SELECT unnest([0.01, 0.001, 0.0]) AS f)",
                           "k AS (SELECT f, CASE WHEN f = 0 THEN 1 ELSE CAST(ceil(f * (SELECT n FROM n) "
                           "- 1e-9) AS BIGINT) END AS pages FROM fs)") + (
    "SELECT f AS fraction, pages, (SELECT sum(rank) FROM o WHERE pos <= pages) / "
    "(SELECT sum(rank) FROM r10) AS share FROM k")
RANK_INVARIANTS_CHECK = _with(*_rounds(0.1, 10)) + (
    "SELECT count(*) AS n, (SELECT count(*) FROM v) AS expected_n, sum(rank) AS rank_sum, "
    "min(rank) AS min_rank, max(rank) AS max_rank, "
    "count(*) FILTER (WHERE rank < (0.1 / (SELECT n FROM n)) * (1 - 1e-9)) AS below_floor, "
    "count(*) = (SELECT count(*) FROM v) AND abs(sum(rank) - 1) <= 1e-9 AND "
    "count(*) FILTER (WHERE rank < (0.1 / (SELECT n FROM n)) * (1 - 1e-9)) = 0 AS passed FROM r10")
HOST_RANK_TOTALS = _with(*_rounds(0.1, 10), _HOSTS) + (
    "SELECT h.host, count(*) AS pages, sum(r10.rank) AS rank_sum FROM r10 "
    "LEFT JOIN h ON h.id = r10.id GROUP BY h.host")
TOP_PAGES_PER_HOST = _with(*_rounds(0.1, 10), _HOSTS) + (
    "SELECT host, position, id, rank FROM (SELECT h.host, CAST(row_number() OVER "
    "(PARTITION BY h.host ORDER BY r10.rank DESC, r10.id) AS INTEGER) AS position, r10.id, r10.rank "
    "FROM r10 JOIN h ON h.id = r10.id WHERE h.host IS NOT NULL) WHERE position <= 3")
HOST_LINK_GRAPH = _with(_LINKS, _HOSTS) + (
    "SELECT a.host AS src_host, b.host AS dst_host, count(*) AS links FROM l "
    "JOIN h a ON a.id = l.src JOIN h b ON b.id = l.dst "
    "WHERE l.dst <> -1 AND a.host IS NOT NULL AND b.host IS NOT NULL GROUP BY 1, 2")
JOB_ARGS_CHECK = r"""
WITH c AS (
  SELECT run_id, submitted_at, in_path, out_path,
    regexp_full_match(trim(alpha, ' \t\n\r'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
      AND TRY_CAST(trim(alpha, ' \t\n\r') AS DOUBLE) BETWEEN 0 AND 1 AS a_ok,
    TRY_CAST(trim(alpha, ' \t\n\r') AS DOUBLE) AS a_v,
    regexp_full_match(iterations, '[+-]?[0-9]+')
      AND TRY_CAST(iterations AS HUGEINT) BETWEEN 0 AND 2147483647 AS i_ok,
    TRY_CAST(iterations AS HUGEINT) AS i_v,
    regexp_full_match(trim(threshold, ' \t\n\r'), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(trim(threshold, ' \t\n\r') AS DOUBLE)) AS t_ok,
    TRY_CAST(trim(threshold, ' \t\n\r') AS DOUBLE) AS t_v,
    in_path IS NOT NULL AND in_path <> '' AS p_ok,
    out_path IS NOT NULL AND out_path IS DISTINCT FROM in_path AS o_basic
  FROM job_args),
d AS (SELECT *, coalesce(a_ok, false) AND coalesce(i_ok, false) AND coalesce(t_ok, false)
             AND coalesce(p_ok, false) AND coalesce(o_basic, false) AS others FROM c),
e AS (SELECT *, coalesce(o_basic, false) AND NOT EXISTS (
        SELECT 1 FROM d d2 WHERE d2.out_path = d.out_path AND d2.others
          AND (d2.submitted_at, d2.run_id) < (d.submitted_at, d.run_id)) AS o_ok FROM d)
SELECT run_id, reason IS NULL AS accepted, reason,
       CASE WHEN coalesce(a_ok, false) THEN a_v END AS alpha_value,
       CASE WHEN coalesce(i_ok, false) THEN CAST(i_v AS INTEGER) END AS iterations_value,
       CASE WHEN coalesce(t_ok, false) THEN t_v END AS threshold_value
FROM (SELECT *, CASE WHEN NOT coalesce(a_ok, false) THEN 'alpha'
                     WHEN NOT coalesce(i_ok, false) THEN 'iterations'
                     WHEN NOT coalesce(t_ok, false) THEN 'threshold'
                     WHEN NOT coalesce(p_ok, false) THEN 'in_path'
                     WHEN NOT o_ok THEN 'out_path' END AS reason FROM e)
"""

#: Every query with a SQL statement, by query name.
BY_QUERY = {
    "vertex_set": VERTEX_SET, "link_filter": LINK_FILTER, "link_dedup": LINK_DEDUP,
    "vertex_count": VERTEX_COUNT, "out_degree": OUT_DEGREE, "in_degree": IN_DEGREE,
    "dangling_vertices": DANGLING_VERTICES, "source_only_vertices": SOURCE_ONLY_VERTICES,
    "self_links": SELF_LINKS, "repeated_links": REPEATED_LINKS,
    "degree_histogram": DEGREE_HISTOGRAM, "graph_profile": GRAPH_PROFILE,
    "top_in_degree": TOP_IN_DEGREE, "unknown_targets": UNKNOWN_TARGETS,
    "rank_init": RANK_INIT, "rank_contributions": RANK_CONTRIBUTIONS, "inflow_sum": INFLOW_SUM,
    "rank_propagate": RANK_PROPAGATE, "missing_mass": MISSING_MASS, "rank_adjust": RANK_ADJUST,
    "link_rank": LINK_RANK, "rank_threshold": RANK_THRESHOLD, "rank_order": RANK_ORDER,
    "rank_jump_only": RANK_JUMP_ONLY, "rank_no_marker": RANK_NO_MARKER,
    "rank_simple_graph": RANK_SIMPLE_GRAPH, "rank_follow_only": RANK_FOLLOW_ONLY,
    "top_ranks": TOP_RANKS, "rank_histogram": RANK_HISTOGRAM,
    "ranks_with_urls": RANKS_WITH_URLS, "rank_by_lang": RANK_BY_LANG,
    "rank_percentiles": RANK_PERCENTILES, "rank_concentration": RANK_CONCENTRATION,
    "rank_invariants_check": RANK_INVARIANTS_CHECK, "host_rank_totals": HOST_RANK_TOTALS,
    "top_pages_per_host": TOP_PAGES_PER_HOST, "host_link_graph": HOST_LINK_GRAPH,
    "job_args_check": JOB_ARGS_CHECK,
    "rank_diff": RANK_DIFF,
    "link_changes": LINK_CHANGES,
    "links_as_of": LINKS_AS_OF,
}
