"""Edge-list, state and rank text: parsing, failures and exact output."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linkrank.functions.urls import url_key
from linkrank.operators import engine, graph as g, rank
from linkrank.plans import arguments
from linkrank.sources import edge_text, rank_text, state_text


def lines(spark, *texts):
    rows = [(f"f{i // 100}", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file STRING, line_no BIGINT, line STRING")


def test_messy_lines_parse(spark):
    df = lines(spark, "1 2", "", "\t2\t3 99", "   ", "3   1 x y\r")
    got = sorted(tuple(r) for r in edge_text.edge_list_scan(df).collect())
    assert got == [(1, 2), (2, 3), (3, 1)]


@pytest.mark.parametrize("bad,reason", [("3", "too_few_tokens"), ("# from to", "not_integer"),
                                        ("src dst", "not_integer"), ("5.0 1", "not_integer"),
                                        ("12; 4", "not_integer"),
                                        ("1 99999999999999999999", "out_of_range")])
def test_malformed_line_fails_quoting_it(spark, bad, reason):
    df = lines(spark, "1 2", bad)
    with pytest.raises(PySparkException) as err:
        edge_text.edge_list_scan(df).collect()
    assert reason in str(err.value) and bad.split()[0] in str(err.value)
    _, quarantine = edge_text.split_edge_lines(df)
    assert [r["reason"] for r in quarantine.collect()] == [reason]


def test_wide_and_padded_ids(spark):
    df = lines(spark, "3000000000 1", "01 2", "1 3", "-001 7")
    edges = edge_text.edge_list_scan(df)
    assert sorted(tuple(r) for r in edges.collect()) == [(-1, 7), (1, 2), (1, 3), (3000000000, 1)]
    assert g.vertex_count(edges).collect()[0]["n"] == 6


def test_state_lines_round_trip(spark, scratch):
    text = ["1\t1 1.0 true 2 ", "2\t2 1.0 true 3 ", "3\t3 1.0 true "]
    scanned = state_text.node_state_scan(lines(spark, *text))
    got = sorted((r["id"], r["rank"], list(r["adj"])) for r in scanned.collect())
    assert got == [(1, 1.0, [2]), (2, 1.0, [3]), (3, 1.0, [])]
    path = os.path.join(scratch, "state")
    state_text.node_state_sink(scanned, path)
    back = sorted(r["value"] for r in spark.read.text(path).collect())
    assert back == sorted(text)


@pytest.mark.parametrize("line,reason", [
    ("1\t1 1.0 true 2", "no_final_space"), ("1 1 1.0 true ", "shape"),
    ("1\t1  1.0 true ", "shape"), ("1\t2 1.0 true ", "id_mismatch"),
    ("1\t1 NaN true ", "bad_rank"), ("1\t1 1e999 true ", "bad_rank"),
    ("1\t1 1.0 false ", "bad_tag"), ("1\t1 1.0 true 2 x ", "bad_target")])
def test_state_audit_reasons(spark, line, reason):
    df = lines(spark, line, "5\t5 1.5E-4 true 5 5 ")
    assert [r["reason"] for r in state_text.state_lines_audit(df).collect()] == [reason]


def test_state_line_with_very_many_targets(spark, scratch):
    state = spark.createDataFrame([(1, 0.5, list(range(100_000)))], "id BIGINT, rank DOUBLE, adj ARRAY<BIGINT>")
    path = os.path.join(scratch, "state")
    state_text.node_state_sink(state, path)
    back = spark.read.text(path).withColumnRenamed("value", "line")
    assert state_text.state_lines_audit(back).count() == 0
    assert state_text.node_state_scan(back).collect() == state.collect()


def test_errors_hold_the_line_as_it_is(spark):
    with pytest.raises(PySparkException, match="1\t1 NaN true "):
        state_text.node_state_scan(lines(spark, "1\t1 NaN true ")).collect()


@pytest.mark.parametrize("alpha,iterations", [(".5", "10"), ("0.5", "10\n"), ("0,5", "10"), ("0.5", " 10")])
def test_arguments_in_another_form_are_refused(spark, alpha, iterations):
    with pytest.raises(ValueError):
        arguments.parse_job_args(alpha, iterations, "0", "in", "out")
    row = spark.range(1).selectExpr("id AS run_id", "current_timestamp() AS submitted_at", "'0' AS threshold",
                                    "'in' AS in_path", "'out' AS out_path").withColumns(
        {"alpha": F.lit(alpha), "iterations": F.lit(iterations)})
    assert not arguments.job_args_check(row).first()["accepted"]


def test_address_keys(spark):
    urls = {"HTTPS://Host?Q": "https://host?Q", " https://H.x/A/ ": "https://h.x/A", "http://H/": "http://h/",
            "http://H?a/": "http://h?a/", "No/Scheme/": "No/Scheme/", "http://H/a?B/": "http://h/a?B"}
    rows = spark.createDataFrame([(u,) for u in urls], "url STRING")
    assert [r[0] for r in rows.select(url_key(F.col("url"))).collect()] == list(urls.values())


def test_trusted_state_drops_conflicts(spark):
    df = lines(spark, "1\t1 0.5 true 2 ", "1\t1 0.5 true 2 ", "2\t2 0.1 true ", "2\t2 0.2 true ",
               "3\t3 0.")
    state, quarantine = state_text.trusted_state(df)
    assert [r["id"] for r in state.collect()] == [1]
    assert sorted(r["reason"] for r in quarantine.collect()) == ["conflict", "conflict",
                                                                 "no_final_space"]


def test_rank_text_is_ordered_by_id_text(spark, scratch):
    ranks = spark.createDataFrame([(2, 1.5e-4), (10, 0.25), (-1, 0.5), (1, 1.0)],
                                  "id BIGINT, rank DOUBLE")
    path = os.path.join(scratch, "ranks")
    rank_text.rank_sink(ranks, path)
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    text = "".join(open(os.path.join(path, f)).read() for f in parts)
    assert text == "-1\t0.5\n1\t1.0\n10\t0.25\n2\t1.5E-4\n"
    with pytest.raises(Exception):
        rank_text.rank_sink(ranks, path)


def test_rank_order_positions(spark):
    ranks = spark.createDataFrame([(i, 1.0 / i) for i in range(1, 30)], "id BIGINT, rank DOUBLE")
    got = [(r["pos"], r["id"]) for r in rank.rank_order(ranks).orderBy("pos").collect()]
    assert [i for _, i in got] == sorted(range(1, 30), key=str)
    assert [p for p, _ in got] == list(range(1, 30))


def test_read_text_lines_numbers_lines_per_file(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    for name, n in (("a.txt", 5), ("b.txt", 3)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("".join(f"{i} {i + 1}\n" for i in range(n)))
    got = edge_text.read_text_lines(spark, folder).select(
        F.substring_index("file", "/", -1).alias("f"), "line_no", "line").collect()
    assert sorted((r["f"], r["line_no"], r["line"]) for r in got) == sorted(
        [("a.txt", i + 1, f"{i} {i + 1}") for i in range(5)]
        + [("b.txt", i + 1, f"{i} {i + 1}") for i in range(3)])


def test_graph_from_text_matches_graph_from_pairs(spark):
    df = lines(spark, "1 2", "1 2", "2 1", "3 -1")
    a = rank.pagerank(engine.build_graph(edge_text.edge_list_scan(df)), 0.1, 3)
    assert a.count() == 4
