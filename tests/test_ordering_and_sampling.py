"""Distributed indexes, exact quantiles, splits, folds and samples."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import ordering, quantiles, sampling


def test_sequential_index_is_dense_and_layout_free(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    for parts in (1, 3, 17):
        idx = ordering.sequential_index(df.repartition(parts), ["k"], "i").collect()
        assert sorted(r.i for r in idx) == list(range(1000))
        assert all(r.i == r.k for r in idx)


def test_first_per_key_nulls_first(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, None, "z"), (2, 3, "a"), (2, 3, None)],
                               "k int, a int, b string")
    got = {r.k: (r.a, r.b) for r in ordering.first_per_key(df, ["k"], ["a", "b"]).collect()}
    assert got == {1: (None, "z"), 2: (3, None)}


@pytest.mark.parametrize("values", [
    [1.0, 2.0, 3.0, 4.0] * 3 + [10.0, None, float("nan")],
    [float(i * 7919 % 5003) for i in range(5003)],
    [5.0] * 2000 + [-1.5, 0.25, 9.0],
    [4.0],
], ids=["few", "many", "one value repeated", "single row"])
def test_exact_quantiles(spark, values):
    df = spark.createDataFrame([(v, 1) for v in values], "v double, w int").repartition(5)
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = quantiles.exact_quantile_table(df.withColumn("none", F.lit(None).cast("double")), ["v", "none", "w"], qs)
    expected = np.quantile([v for v in values if v is not None and v == v], qs)
    assert got["v"] == pytest.approx(list(expected))
    assert got["none"] is None and got["w"] == [1.0] * len(qs)


def test_first_rows_with_nulls_and_ties(spark):
    df = spark.createDataFrame([(None, 1), (3, 2), (3, 1), (1, 9), (7, 0)], "a int, b int").repartition(3)
    first = [tuple(r) for r in sampling.limit_rows(df, 3, ["a", "b"]).collect()]
    assert sorted(first, key=str) == sorted([(None, 1), (1, 9), (3, 1)], key=str)
    assert sampling.limit_rows(df, 50, ["a"]).count() == 5
    assert sampling.limit_rows(df.where("b > 100"), 3, ["a"]).count() == 0


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "customer_id")
    a = {r.customer_id: r.in_test for r in sampling.split_assignment(df).collect()}
    b = {r.customer_id: r.in_test for r in sampling.split_assignment(df.repartition(7)).collect()}
    assert a == b and len(a) == 5000
    share = sum(a.values()) / 5000
    assert abs(share - 0.2) < 0.02
    other = {r.customer_id: r.in_test for r in sampling.split_assignment(df, seed=7).collect()}
    assert other != a


def test_folds_balanced_per_label(spark):
    df = spark.range(0, 1001).select(F.col("id").alias("customer_id"),
                                     (F.col("id") % 3 == 0).cast("int").alias("label"))
    folds = sampling.stratified_folds(df, "label").groupBy("label", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in folds if r.label == label]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1


def test_sample_exact_size_and_repeatable(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "customer_id")
    s1 = {r.customer_id for r in sampling.sample_rows(df, 100, "customer_id").collect()}
    s2 = {r.customer_id for r in sampling.sample_rows(df.repartition(5), 100, "customer_id").collect()}
    assert len(s1) == 100 and s1 == s2
    assert sampling.sample_rows(df, 10_000, "customer_id").count() == 3000


def test_only_a_few_values_are_sorted_for_quantiles():
    spaced = [float(i) for i in range(501)]
    found = quantiles._brackets([0, 25_000, 25_001, 99_999], 100_000, spaced, 1)
    assert found == [(None, 2.0), (124.0, 127.0), (498.0, None)]


def test_ranks_that_a_sketch_misses_are_searched_again(spark, monkeypatch):
    rows = spark.range(5000).select(F.lit(0).alias("c"), (F.col("id") * 7 % 5000).cast("double").alias("v"))
    right, margins = quantiles._brackets, []

    def misled(ranks, n, spaced, margin):
        margins.append(margin)
        return [(0.0, 10.0)] if margin == 1 else [(4000.0, None)] if margin == 8 else right(ranks, n, spaced, margin)

    monkeypatch.setattr(quantiles, "_brackets", misled)
    assert quantiles.values_at_ranks(rows, lambda n: [3, 2500]) == ({0: 5000}, {(0, 3): 3.0, (0, 2500): 2500.0})
    assert margins == [1, 8, 64]


def test_limit_by_text(spark):
    rows = spark.createDataFrame([("b", 1), (None, 2), ("a", 3), ("c", 4)], "t string, n int")
    assert [r.n for r in sampling.limit_rows(rows, 3, ["t"]).collect()] == [2, 3, 1]


def test_numbers_by_group_follow_one_order(spark):
    df = spark.range(500).select(F.when(F.col("id") % 5 > 0, F.col("id") % 2).alias("k"), (F.col("id") * 7 % 500).alias("v"))
    got = ordering.sequential_index_by_group(df.repartition(7), ["k", F.floor(F.col("v") / 60)], ["k", "v"], "i").orderBy("i").collect()
    assert [r.i for r in got] == list(range(500))
    assert [(r.k, r.v) for r in got] == [tuple(r) for r in df.orderBy("k", "v").collect()]
