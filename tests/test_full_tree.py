"""The full decision tree separates whatever its features can separate."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnwise.operators.ordering import running_totals
from churnwise.plans import full_tree, training


def _table(spark, x, y):
    return spark.createDataFrame([(list(map(float, r)), int(v)) for r, v in zip(x, y)], "x array<double>, label int")


@pytest.mark.parametrize("task_rows", [100_000, 60])
def test_training_rows_are_told_apart(spark, task_rows):
    rng = np.random.default_rng(6)
    x = np.c_[rng.integers(0, 9, (1500, 2)), rng.integers(0, 2, 1500), rng.normal(size=1500).round(1)]
    y = rng.integers(0, 2, 1500)  # nothing but noise
    tree = full_tree.grow_full_tree(_table(spark, x, y).repartition(5), task_rows)
    share = tree.share[tree.leaf_of(x)]
    # Only equal rows share a leaf, or rows that all have one label.
    _, group = np.unique(x, axis=0, return_inverse=True)
    assert np.allclose(share, (np.bincount(group, y) / np.bincount(group))[group])


def test_splits_without_any_gain_are_made(spark):
    x = np.array([[a, b] for a in (0, 1) for b in (0, 1)] * 3)
    tree = full_tree.grow_full_tree(_table(spark, x, x[:, 0] ^ x[:, 1]))
    assert (tree.share[tree.leaf_of(x)] == x[:, 0] ^ x[:, 1]).all()


def test_large_nodes_split_as_small_ones_do(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 12, (800, 3))
    y = (x[:, 0] + x[:, 1] > 11) ^ (rng.random(800) < 0.1)
    trees = [full_tree.grow_full_tree(_table(spark, x, y), n) for n in (100_000, 50)]
    grid = np.array(np.meshgrid(*[np.arange(12)] * 3)).reshape(3, -1).T
    a, b = (t.share[t.leaf_of(grid)] for t in trees)
    assert np.array_equal(a, b)


def test_values_next_to_each_other_and_few_rows(spark):
    x = np.array([[1.0], [np.nextafter(1.0, 2)], [np.nextafter(np.nextafter(1.0, 2), 2)]])
    tree = full_tree.grow_full_tree(_table(spark, x, [0, 1, 0]))
    assert tree.share[tree.leaf_of(x)].tolist() == [0, 1, 0]
    none = full_tree.grow_full_tree(_table(spark, x, [0, 1, 0]).limit(0))
    assert none.leaf_of(x).tolist() == [0, 0, 0]


def test_model_reloads_with_its_pipeline(spark, tmp_path):
    rows = spark.range(300).select(F.col("id").alias("customer_id"), (F.col("id") % 17).alias("a"),
                                   (F.col("id") % 5 == 0).alias("b"), ((F.col("id") * 7 % 17 > 8)).cast("double").alias("label"))
    model = training.scaled_pipeline(["a", "b"], training.decision_tree()).fit(rows)
    model.write().save(f"{tmp_path}/tree")
    for fitted in (model, PipelineModel.load(f"{tmp_path}/tree")):
        assert all(r.prediction == r.label == r.probability for r in training.predictions(fitted, rows).collect())


def test_running_totals_cross_partitions(spark):
    rows = spark.range(1000).select((F.col("id") % 3 > 0).alias("k"), (F.col("id") * 7 % 1000).alias("v"), F.lit(2).alias("w"))
    expected, seen = {}, {}
    for k, v in sorted((r.k, r.v) for r in rows.collect()):
        seen.setdefault(k, []).append(v)
        expected[k, v] = 2 * len(seen[k])
    following = {(k, v): n for k, vs in seen.items() for v, n in zip(vs, [*vs[1:], None])}
    got = running_totals(rows, ["k"], "v", ["w"]).collect()
    assert {(r.k, r.v): r.w_upto for r in got} == expected and {(r.k, r.v): r.next_value for r in got} == following
