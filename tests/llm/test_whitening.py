# All vectors in these rows are made up for the tests.

import numpy as np
import pytest

from enrichkit.llm.whitening import pair_squares, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n string, component string"
COLUMNS = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def rows(size=20, n=400):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) + 5).astype(np.float32)
    out = [(i, v.tolist(), 1, "x", "y") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * size, [float("nan")] * size, [float("inf")] * size, [1e30] * size, [1.0] * (size - 1)]
    return out + [(1000 + i, v, 1, "x", "y") for i, v in enumerate(odd)] \
        + [(2000 + i, out[3][1], None, None, None) for i in range(150)] + [(None, out[4][1], 1, "x", "y")]


def test_whitening_equals_numpy(spark):
    data = rows()
    found = whiten(spark.createDataFrame(data, SCHEMA).repartition(5))
    assert found.columns == COLUMNS
    found = found.collect()
    kept = [r for r in data if not 1000 <= (r[0] or 0) < 2000]
    assert len(found) == 16 * len(kept)

    x = {r[0]: np.floor(64 * np.array(r[1], float)).astype(int) + 1_000_000 for r in kept}
    fit = np.unique(list(x.values()), axis=0)
    n, sums = len(fit), fit.sum(0)
    assert n == 400
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    for r in found:
        away = [n * int(a) - int(s) for a, s in zip(x[r.vec_id], sums)]
        value, vector = values[-r.component], vectors[:, -r.component]
        assert (r.n, r.deviation) == (n, sum(a * a for a in away))
        assert abs(r.whitened) == pytest.approx(abs(np.array(away) / n @ vector) / value ** 0.5, abs=1e-7)
        assert r.explained == pytest.approx(value / values.sum())
        assert r.identity_error < 1e-9
    whitened = {(r.vec_id, r.component): r.whitened for r in found}
    assert whitened[3, 1] == whitened[2001, 1] and whitened[4, 2] == whitened[None, 2]


def test_vectors_that_do_not_vary(spark):
    data = [(i, [2.0, float(i > 1)], 1, "x", "y") for i in range(4)]
    found = {(r.vec_id, r.component): r for r in whiten(spark.createDataFrame(data, SCHEMA)).collect()}
    assert found[0, 1].n == 2 and abs(found[0, 1].whitened) == 1 and found[0, 1].explained == 1
    assert found[0, 2].whitened is None and found[0, 2].explained == 0
    alone = whiten(spark.createDataFrame(data[:1], SCHEMA)).collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in alone] == [(0, None, None, 0)] * 2
    assert whiten(spark.createDataFrame([], SCHEMA)).columns == COLUMNS


def test_squares_stay_exact_beyond_64_bits():
    z = np.array([[2 ** 40, 3], [-2 ** 40 + 1, 5]])
    a, b = z.T.tolist()
    assert pair_squares(z).tolist() == [[sum(v * v for v in a), sum((v + w) ** 2 for v, w in zip(a, b))], [0, 34]]
