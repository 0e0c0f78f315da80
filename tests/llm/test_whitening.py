import math

import numpy as np
from conftest import sf
from linkrank.llm.whitening import whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, component int, x string"


def test_equals_an_eigendecomposition(spark):
    rows = [r for r in spark.read.parquet(sf("odd") + "/embeddings.parquet").collect()
            if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)]
    x = np.array([[math.floor(256 * c) for c in r.embedding] for r in rows])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    found = whitened_embeddings(spark, sf("odd")).toPandas().sort_values(["vec_id", "component"])
    order = np.argsort([r.vec_id for r in rows])
    assert len(found) == 4 * len(rows) and set(found.n) == {n}
    assert found.deviation[found.component == 1].tolist() == ((n * x[order] - sums) ** 2).sum(axis=1).tolist()
    assert found.identity_error.max() < 1e-9
    for component, part in found.groupby("component"):
        expected = (x[order] - sums / n) @ axes[:, -component] / math.sqrt(variances[-component])
        got = part.whitened.to_numpy()
        assert min(abs(got - expected).max(), abs(got + expected).max()) < 1e-9
        assert abs(part.explained / (variances[-component] / variances.sum()) - 1).max() < 1e-9


def found(spark, vectors):
    rows = [(i, vector, 1, "x") for i, vector in enumerate(vectors)]
    return whiten(spark.createDataFrame(rows, SCHEMA)).orderBy("vec_id", "component").collect()


def test_flat_directions_have_no_axis(spark):
    line = found(spark, [[1.0, 2.0, 5.0], [2.0, 4.0, 5.0], [2.0, 4.0, 5.0], [3.0, 6.0, 5.0]])
    assert [(r.vec_id, r.component, r.n) for r in line] == [(i, 1, 3) for i in range(4)]
    assert np.allclose(np.abs([r.whitened for r in line]), [math.sqrt(1.5), 0, 0, math.sqrt(1.5)])
    assert abs(line[0].explained - 1) < 1e-12


def test_strongly_stretched_vectors_keep_their_narrow_axis(spark):
    # One axis is ten million times as wide as the other.
    rows = found(spark, [[4e7 * a, b] for a in (-1.0, 1.0) for b in (-2.0, 2.0)])
    assert len(rows) == 8 and np.allclose([abs(r.whitened) for r in rows], 1, atol=1e-6)


def test_vectors_that_cannot_be_used_are_left_out(spark):
    odd = [None, [], [1.0], [math.nan, 1.0], [None, 1.0], [math.inf, 1.0]]
    assert {r.vec_id for r in found(spark, [*odd, [0.0, 1.0], [1.0, 0.0]])} == {6, 7}
    for vectors in ([], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert found(spark, vectors) == []
