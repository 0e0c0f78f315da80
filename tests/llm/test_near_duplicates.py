import random

import numpy as np
from conftest import sf
from linkrank.llm.near_duplicates import (
    REGISTERS, likely_similar, near_duplicate_documents, near_duplicates, registers_of)


def shingles(text, size):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        found = found.replace(blank, " ")
    found = [w for w in found.split(" ") if w]
    return ({tuple(found[i:i + size]) for i in range(len(found) - size + 1)}
            or ({tuple(found)} if found else set()))


def components_by_hand(rows, size, percent=80):
    sets = {i: shingles(t, size) for i, t in rows}
    label = {i: i for i in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            common = len(sets[a] & sets[b])
            if 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                label[y] = x
    return {i: (len(s), top(i), top(i) == i) for i, s in sets.items()}


def found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in frame.collect()}


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    names = [f"w{i}" for i in range(400)]
    rows = [(None, "w1 w2 w3")]
    texts = [None, "", " \n ", "One", "one", "Two words", "é É", "é É"]
    base = [rng.choice(names) for _ in range(60)]
    for _ in range(150):
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(60)] = rng.choice(names)
        texts.append(" ".join(words))
    for _ in range(30):
        words = [rng.choice(names) for _ in range(rng.choice([4, 30, 900]))]
        texts += [" ".join(words), " ".join(words[:-1] + ["end"])]
    rng.shuffle(texts)
    numbered = [(7 * i - 90, t) for i, t in enumerate(texts)]
    schema = "doc_id long, text string"
    for size in (2, 5):
        got = found(near_duplicates(spark.createDataFrame(rows + numbered, schema), size))
        assert got.pop(None)[1:] == (None, True)
        assert got == components_by_hand(numbered, size)


def test_large_group_around_the_limit(spark):
    """Copies of one text whose edits leave most pairs just below the limit."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(40)]
    texts = []
    for _ in range(2000):
        words = list(base)
        for place in rng.sample(range(40), rng.choice([2, 4, 5])):
            words[place] = f"x{rng.randrange(9)}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    expected = components_by_hand(rows, 2)
    assert 20 < sum(kept for _, _, kept in expected.values()) < 1900
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert found(near_duplicates(docs, 2)) == expected


def test_given_documents(spark):
    rows = [tuple(r) for r in spark.read.parquet(sf("sf0.001") + "/documents.parquet")
            .select("doc_id", "text").collect()]
    assert found(near_duplicate_documents(spark, sf("sf0.001"))) == components_by_hand(rows, 2)


def test_empty_table_repeated_rows_and_clashing_names(spark):
    schema = "doc_id long, text string, label string, node int, band int"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(5, "same words", "x", 1, 1), (5, "same words", "y", 2, 2), (2, "same words", None, None, None)]
    got = sorted(tuple(r) for r in near_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert got == [(2, 1, 2, True), (5, 1, 2, False), (5, 1, 2, False)]


def test_sketches_follow_similarity():
    rng = np.random.default_rng(1)
    common, left, right = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (3000, 500, 500))
    both = np.concatenate([common, left, common, right])
    first, second = registers_of(both, np.array([0, 3500, 7000]))
    assert abs((first == second).mean() - 0.75) < 0.1
    parts = registers_of(both, np.array([0, 1000, 3500]))
    assert (parts.max(axis=0) == first).all()
    sizes = (np.array([3500.0]), np.array([3500.0]))
    assert likely_similar(first[None], second[None], sizes, 0.8)[0]
    assert not likely_similar(first[None], np.zeros((1, REGISTERS), np.uint16), sizes, 0.8)[0]
