"""Ranks brought up to date by passing on residuals, against ranks computed exactly."""

import datetime as dt

import numpy as np
import pytest
from conftest import sf

from linkrank.operators import engine, push
from linkrank.operators.fetches import latest_fetch_rows
from linkrank.plans import rank_updates
from linkrank.sources import tables


def exact_ranks(links, alpha):
    """The ranks as the solution of one system of linear equations."""
    ids = sorted({v for link in links for v in link})
    at = {v: i for i, v in enumerate(ids)}
    passed = np.zeros((len(ids), len(ids)))
    for src, dst in links:
        if dst != -1:
            passed[at[dst], at[src]] += 1
    degree = passed.sum(axis=0)
    passed[:, degree > 0] /= degree[degree > 0]
    passed[:, degree == 0] = 1 / len(ids)
    ranks = np.linalg.solve(np.eye(len(ids)) - (1 - alpha) * passed, np.full(len(ids), alpha / len(ids)))
    return dict(zip(ids, ranks, strict=True))


def within_one_percent(rows, exact):
    got = {r["id"]: r["rank"] for r in rows}
    assert got.keys() == exact.keys()
    assert max(abs(got[v] / exact[v] - 1) for v in exact) < 0.01


def current_links(rows):
    return [tuple(r) for r in latest_fetch_rows(rows).select("src", "dst").collect()]


@pytest.mark.parametrize("since", [rank_updates.CRAWL_UPDATE, dt.datetime(2026, 10, 20, tzinfo=dt.timezone.utc)])
def test_updated_ranks_are_within_one_percent(spark, since):
    folder = sf("sf0.001")
    exact = exact_ranks(current_links(tables.links(spark, folder)), 0.1)
    within_one_percent(rank_updates.rank_push_update(spark, folder, since).collect(), exact)


def test_update_disturbs_only_what_changed(spark):
    chain = [(i, i + 1) for i in range(1, 30)]
    links = spark.createDataFrame([(*link, 1) for link in chain] + [(50, 51, 1)], "src long, dst long, n int")
    saved = push.settle(engine.build_graph(links.select("src", "dst")), 0.1)
    changed = spark.createDataFrame([(50, 51), (50, 52), (50, 52)], "src long, dst long")
    before = links.where("src = 50").select("src", "dst")
    change = push.changed_residuals(saved, before, changed, 0.1)
    everything = links.where("src <> 50").select("src", "dst").unionByName(changed)
    updated = push.settle(engine.build_graph(everything), 0.1, saved, change)
    scores, old = ({r["id"]: r["score"] for r in frame.collect()} for frame in (updated, saved))
    assert all(scores[v] == old[v] for v in range(1, 31))
    assert scores[51] < old[51] and 52 not in old
    within_one_percent(updated.collect(), exact_ranks([tuple(r) for r in everything.collect()], 0.1))


def test_alpha_must_be_above_zero(spark):
    with pytest.raises(ValueError):
        push.settle(engine.build_graph(spark.createDataFrame([(1, 2)], "src long, dst long")), 0.0)
