"""Reach and density of small random graphs, compared with plain Python."""

import itertools
import random

import pytest

from linkrank.operators import graph, neighbours
from linkrank.session import fixed_plan


def made_up_links(seed):
    """Random links with a long chain, a hub, repeats, self-links and pages without links."""
    rng = random.Random(seed)
    links = [(rng.randrange(1, 40), rng.randrange(1, 40)) for _ in range(45)]
    links += [(i, i + 1) for i in range(100, 130)] + [(115, 103), (130, 128), (5, 100)]
    links += [(i, 7) for i in range(1, 30)] + [(200, -1), (201, 201), (1, 2), (1, 2)]
    links += list(itertools.permutations(range(300, 306), 2))
    return links


@pytest.fixture(params=[1])
def links(request):
    return made_up_links(request.param)


def frames(spark, links):
    rows = spark.createDataFrame(links, "src long, dst long")
    return graph.link_filter(rows), graph.vertex_set(rows)


def followed(links):
    """Every vertex with the vertices that lie 0, 1, 2 ... clicks away."""
    onward = {v: set() for link in links for v in link}
    for src, dst in links:
        if dst != -1:
            onward[src].add(dst)
    found = {}
    for start in onward:
        levels, seen = [{start}], {start}
        while levels[-1]:
            levels.append({d for v in levels[-1] for d in onward[v]} - seen)
            seen |= levels[-1]
        found[start] = levels[:-1]
    return found


def neighbours_of(links):
    found = {v: set() for link in links for v in link}
    for a, b in links:
        if b != -1 and a != b:
            found[a].add(b)
            found[b].add(a)
    return found


def test_triangles(spark, links):
    near = neighbours_of(links)
    rows = neighbours.triangle_counts(*frames(spark, links)).collect()
    assert {r.id for r in rows} == set(near) and len(rows) == len(near)
    for r in rows:
        closed = sum(b in near[a] for a, b in itertools.combinations(near[r.id], 2))
        possible = len(near[r.id]) * (len(near[r.id]) - 1) // 2
        assert (r.neighbours, r.triangles) == (len(near[r.id]), closed)
        assert r.clustering == (closed / possible if possible else None)


def test_core_numbers(spark, links):
    near = neighbours_of(links)
    core, left = {}, {v: set(n) for v, n in near.items()}
    for k in itertools.count():
        while fallen := [v for v in left if len(left[v]) <= k]:
            for v in fallen:
                core[v] = k
                for w in left.pop(v):
                    if w in left:
                        left[w].discard(v)
        if not left:
            break
    rows = neighbours.core_numbers(*frames(spark, links)).collect()
    assert {r.id: (r.neighbours, r.core) for r in rows} == {v: (len(near[v]), core[v]) for v in near}


def test_falling_cores_leave_counts_and_pairs_in_place(spark):
    """Only what the neighbours of a fallen page hear is shuffled.  Page 1 falls from 3 to 1; page 2
    has a core of 3 and hears of it, page 3 never had more than 1 and doesn't."""
    with fixed_plan(spark, 4):
        pairs = spark.createDataFrame([(1, 2, 3), (1, 3, 1)], "id LONG, other LONG, most LONG").repartition(4, "id").persist()
        counts = spark.createDataFrame([(1, 3, 1, 3), (2, 3, 3, 3), (3, 1, 1, 1)], "id LONG, core LONG, value LONG, n LONG")
        counts = counts.repartition(4, "id").checkpoint()
        after = neighbours.counts_after_falls(pairs, counts, neighbours.lower_bounds(counts), 4)
        rows = sorted((r.id, r.core, r.fell, r.value, r.n) for r in after.collect())
        plan = after._jdf.queryExecution().executedPlan().toString()
    assert rows == [(1, 1, True, 1, 3), (2, 3, False, 1, 1), (2, 3, False, 3, 2), (3, 1, False, 1, 1)]
    assert plan.count("Exchange") - plan.count("InMemoryRelation") == 1
    pairs.unpersist()
