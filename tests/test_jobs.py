"""The ranking program from text files to text files, and argument checks."""

import os

import pytest
from conftest import sf
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linkrank.plans import arguments, jobs, text_jobs


def write_files(folder, files):
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)


def test_rank_job_files_to_files(spark, scratch):
    src = os.path.join(scratch, "in")
    write_files(src, {"a.txt": "1 2\n1 2\n1 10\n", "b.txt": "2 2\n\n2 1\n3 1 extra\n"})
    out = os.path.join(scratch, "out")
    jobs.rank_job(spark, "0.1", "1", "0", src, out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    text = "".join(open(os.path.join(out, f)).read() for f in parts)
    ids = [line.split("\t")[0] for line in text.splitlines()]
    assert ids == ["1", "10", "2", "3"]
    got = {int(a): float(b) for a, b in (line.split("\t") for line in text.splitlines())}
    assert got == pytest.approx({1: 67 / 160, 10: 5 / 32, 2: 11 / 32, 3: 13 / 160})
    with pytest.raises(FileExistsError):
        jobs.rank_job(spark, "0.1", "1", "0", src, out)


def test_rank_job_fails_on_malformed_line_and_writes_nothing(spark, scratch):
    src = os.path.join(scratch, "in")
    write_files(src, {"a.txt": "1 2\n7\n"})
    out = os.path.join(scratch, "out")
    with pytest.raises(PySparkException) as err:
        jobs.rank_job(spark, "0.1", "2", "0", src, out)
    assert "): 7" in str(err.value)
    assert not os.path.exists(out)


@pytest.mark.parametrize("args", [("NaN", "1", "0"), ("1.5", "1", "0"), ("0,15", "1", "0"),
                                  ("0.1", "-1", "0"), ("0.1", "10.0", "0"), ("0.1", "1", "abc"),
                                  ("0.1", "3000000000", "0")])
def test_bad_arguments_are_refused_before_reading(spark, scratch, args):
    with pytest.raises(ValueError):
        jobs.rank_job(spark, *args, os.path.join(scratch, "missing"), os.path.join(scratch, "out"))


def test_job_args_check(spark):
    # made-up submissions: paths and times are invented for the test
    rows = [(1, "2026-10-01 00:00:00", " 0.15 ", "10", "0", "/in", "/out/a"),
            (2, "2026-10-02 00:00:00", "0.1", "10", "0", "/in", "/out/a"),
            (3, "2026-10-03 00:00:00", "NaN", "10", "0", "/in", "/out/b"),
            (4, "2026-10-04 00:00:00", "0.1", "10", "0", "/in", "/out/b"),
            (5, "2026-10-05 00:00:00", "0.1", " 5", "0", "/in", "/out/c"),
            (6, "2026-10-06 00:00:00", "0.1", "5", "1e-6", "/x", "/x"),
            (7, "2026-10-07 00:00:00", None, "5", "0", None, None)]
    df = spark.createDataFrame(rows, "run_id BIGINT, submitted_at STRING, alpha STRING, "
                                     "iterations STRING, threshold STRING, in_path STRING, "
                                     "out_path STRING").withColumn(
        "submitted_at", F.to_timestamp("submitted_at"))
    got = {r["run_id"]: (r["accepted"], r["reason"]) for r in arguments.job_args_check(df).collect()}
    assert got == {1: (True, None), 2: (False, "out_path"), 3: (False, "alpha"), 4: (True, None),
                   5: (False, "iterations"), 6: (False, "out_path"), 7: (False, "alpha")}


def test_resume_equals_continuing(spark, scratch):
    """Saving after two rounds and resuming for two more equals four rounds."""
    from conftest import edges_frame
    from linkrank.operators import engine, graph as g, rank
    from linkrank.sources import state_text
    edges = edges_frame(spark, "1>2 1>2 1>10 2>2 2>1 3>1 10>3")
    two = rank.pagerank(engine.build_graph(edges), 0.1, 2)
    state = two.join(g.adjacency_list(edges).select("id", "adj"), "id")
    lines = state_text.format_state_lines(state)
    resumed = jobs.resume_state(lines, 0.1, 2, os.path.join(scratch, "s"), os.path.join(scratch, "q"))
    four = {r["id"]: r["rank"] for r in rank.pagerank(engine.build_graph(edges), 0.1, 4).collect()}
    got = {r["id"]: r["rank"] for r in resumed.collect()}
    assert got == pytest.approx(four, abs=1e-12)


def test_saved_state_ranks_skip_damaged_lines(spark):
    got = text_jobs.saved_state_ranks(spark, sf("sf0.001"))
    assert got.count() > 0 and got.where("rank <= 0").count() == 0
