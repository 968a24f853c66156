"""Whitening against plain integer arithmetic, on vectors made up for the tests."""

import math

import numpy as np
import pytest

from churnwise.llm import whitening as W

SCHEMA = "vec_id long, embedding array<float>, x int, id string"


def _exact(x):
    """Distinct rows, their sums and sums of products, in Python integers."""
    rows = sorted({tuple(map(int, r)) for r in x})
    d = len(rows[0])
    return rows, [sum(r[i] for r in rows) for i in range(d)], [[sum(r[i] * r[j] for r in rows) for j in range(d)] for i in range(d)]


@pytest.mark.parametrize("low, high", [(-3, 4), (0, 1), (-40_000, 90_000), (-2 ** 63, 2 ** 63 - 1)])
def test_bit_slices_give_exact_sums(low, high):
    x = np.random.default_rng(2).integers(low, high, (131, 5), endpoint=True)
    sums, products = W.bit_sliced_sums(x)
    big = x.astype(object)
    assert (sums == big.sum(axis=0)).all() and (products == big.T @ big).all()


def test_vectors_are_whitened_over_distinct_ones(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) / 4).astype(np.float32)
    vectors[390:] = vectors[5]  # copies count once
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0] * 5 + [None]), (902, [math.nan] * 6), (903, [math.inf] + [0.0] * 5), (904, [])]
    # The last columns have names that the operator uses inside.
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in [*rows, *odd, (None, rows[0][1])]], SCHEMA)
    got = W.whiten(table.repartition(5)).collect()
    assert len(got) == 4 * 401

    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    distinct, sums, products = _exact(x)
    n = len(distinct)
    covariance = np.array([[(n * products[i][j] - sums[i] * sums[j]) / n ** 2 for j in range(6)] for i in range(6)])
    values = np.linalg.eigvalsh(covariance)[::-1]
    place = {(r.vec_id, r.component): r for r in got if r.vec_id is not None}
    for k in range(1, 5):
        whitened = np.array([place[i, k].whitened for i in range(400)])
        assert np.allclose(place[0, k].explained, values[k - 1] / values.sum())
        direction = np.linalg.lstsq(x - np.array(sums) / n, whitened, rcond=None)[0]
        assert np.allclose(covariance @ direction, values[k - 1] * direction)
        assert np.isclose(direction @ covariance @ direction, 1)
    assert {r.n for r in got} == {n} and 0 <= got[0].identity_error < 1e-9
    for i in range(0, 400, 50):
        assert int(place[i, 1].deviation) == sum((n * int(v) - s) ** 2 for v, s in zip(x[i], sums))


def test_odd_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, "")], SCHEMA)
    flat = W.whiten(table).collect()
    assert [(r.vec_id, r.component, r.n, int(r.deviation), r.whitened) for r in sorted(flat)] == [
        (i, k, 1, 0, None) for i in (1, 2) for k in (1, 2)]
    assert W.whiten(table.limit(0)).count() == 0
    huge = spark.createDataFrame([(i, [float(i) * 1e30, 1.0], 0, "") for i in range(-2, 3)], SCHEMA)
    assert {(r.component, r.deviation) for r in W.whiten(huge).collect() if r.vec_id == 2} == {(1, None), (2, None)}
    with pytest.raises(ValueError, match="between 1 and 2 entries"):
        W.whiten(table.unionByName(spark.createDataFrame([(3, [1.0], 0, "")], SCHEMA)))
