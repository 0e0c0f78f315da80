"""Submitted runs over small folders of edge lines."""

import os

import pytest

from linkrank.operators import shared_rounds
from linkrank.plans.submissions import parse_by_folder, run_submissions

# Submissions and edge lines made up for this test.
SUBMISSIONS = [
    (1, "1", "4", "0", "/in/good", "/out/1"),
    (2, "0.5", "1", "0", "/in/good", "/out/2"),
    (3, "0.5", "2", "0.3", "/in/good", "/out/3"),
    (4, "0.5", "0", "0", "/in/good", "/out/4"),
    (5, "0.5", "2", "0", "/in/bad", "/out/5"),
    (6, "0.5", "2", "0", "/in/goo", "/out/6"),
    (7, "1.5", "2", "0", "/in/good", "/out/7"),
]
LINES = [("/in/good/a", "1 2"), ("/in/good/b", "02 1"), ("/in/good/b", "3 1 x"), ("/in/bad/a", "1 2"), ("/in/bad/a", "7")]


def test_each_submission_runs_with_its_own_arguments(spark, scratch):
    run_and_check(spark, scratch)


def test_all_submissions_over_a_folder_share_rounds(spark, scratch, monkeypatch):
    """The longest one has four rounds; the others take part in the first of these."""
    columns, inflow = [], shared_rounds._inflow
    monkeypatch.setattr(shared_rounds, "_inflow", lambda graph, frame, ranks, carried: (
        columns.append(len(ranks)) or inflow(graph, frame, ranks, carried)))
    run_and_check(spark, scratch)
    assert columns == [2, 2, 1, 1]


def run_and_check(spark, scratch):
    args = spark.createDataFrame(
        [(run, f"2026-10-0{run}", *rest) for run, *rest in SUBMISSIONS],
        "run_id BIGINT, submitted_at STRING, alpha STRING, iterations STRING, threshold STRING, in_path STRING, out_path STRING")
    out = f"{scratch}/runs"
    rows = run_submissions(args, spark.createDataFrame(LINES, "file STRING, line STRING"), out).collect()
    ranks = {run: {r.id: r.rank for r in rows if r.run_id == run} for run in {r.run_id for r in rows}}

    third = 1 / 3
    one_round = {1: 0.5 * third + 0.5 * 2 * third, 2: third, 3: 0.5 * third}
    assert ranks.keys() == {1, 2, 3, 4}
    assert ranks[1] == pytest.approx({1: third, 2: third, 3: third})
    assert ranks[2] == pytest.approx(one_round)
    assert ranks[3] == pytest.approx({1: 0.5 * third + 0.5 * (one_round[2] + one_round[3]),
                                      2: 0.5 * third + 0.5 * one_round[1]})
    assert ranks[4] == {1: 1.0, 2: 1.0, 3: 1.0}
    assert sorted(os.listdir(f"{out}/runs")) == ["1", "2", "3", "4"]

    problems = {r.run_id: r.problem for r in spark.read.parquet(f"{out}/problems").collect()}
    assert problems.keys() == {5, 6, 7}
    assert "malformed edge line (too_few_tokens): 7" in problems[5]
    assert problems[6] == "no edge lines"
    assert problems[7] == "rejected: alpha"


def test_lines_are_parsed_once_for_all_folders(spark, scratch):
    lines = spark.createDataFrame(LINES, "file STRING, line STRING")
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    parsed = parse_by_folder(lines.mapInArrow(counted, lines.schema), ["/in/good", "/in", "/in/bad"], f"{scratch}/parsed")
    rows = sorted((r.folder, r.src or 0, r.dst or 0, r.line) for r in parsed.collect())
    assert seen.value == len(LINES)
    assert rows == [(0, 1, 2, None), (0, 2, 1, None), (0, 3, 1, None),
                    (1, 0, 0, "7"), (1, 1, 2, None), (1, 1, 2, None), (1, 2, 1, None), (1, 3, 1, None),
                    (2, 0, 0, "7"), (2, 1, 2, None)]
