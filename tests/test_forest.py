"""Forests learn from counts of equal rows, and small forests are parts of large ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.plans import forest


def _rows(spark, n):
    """``n`` rows of 210 kinds; the first value decides nine labels in ten."""
    values = F.array(*[(F.col("id") % m).cast("double") for m in (10, 7, 3)])
    odd_one = F.col("id").cast("long") % 11 == 0
    return spark.range(n).select(values.alias("x"), ((F.col("id") % 10 > 4) != odd_one).cast("int").alias("label"),
                                 F.pmod(F.xxhash64("id"), F.lit(3)).cast("int").alias("fold"))


def test_more_equal_rows_are_no_more_work(spark):
    for n in (2_100, 42_000):
        rows = _rows(spark, n)
        edges = forest.bin_edges(rows)
        assert [len(e) for e in edges] == [9, 6, 2]
        block, = forest.counted_blocks(rows, edges, 3).collect()
        assert len(block.x) == 210 * 3 and np.frombuffer(block.n, np.int64).sum() == n


@pytest.mark.parametrize("block_rows", [200_000, 50])
def test_the_best_point_is_a_forest_of_its_own(spark, monkeypatch, block_rows):
    monkeypatch.setattr(forest, "BLOCK_ROWS", block_rows)
    rows = _rows(spark, 6_000)
    grid = [(3, 1), (3, 3), (8, 1), (8, 3)]
    accuracy, best = forest.tune_forest(rows, 3, grid)
    again, same = forest.tune_forest(rows.repartition(5), 3, grid)
    assert accuracy == again and np.array_equal(best.share, same.share)
    assert max(accuracy) == pytest.approx(10 / 11, abs=0.02)
    trees, depth = grid[accuracy.index(max(accuracy))]
    _, alone = forest.tune_forest(rows, 3, [(trees, depth)])
    assert np.array_equal(best.threshold, alone.threshold) and np.array_equal(best.share, alone.share)


def test_many_values_are_put_into_bins(spark):
    rows = spark.range(5_000).select(F.array(F.rand(3), F.lit(1.0)).alias("x")).withColumn(
        "label", (F.col("x")[0] > 0.3).cast("int")).withColumn("fold", F.lit(0)).localCheckpoint()
    edges = forest.bin_edges(rows)
    assert 100 < len(edges[0]) < forest.BINS and len(edges[1]) == 0
    grown, = forest.grow_forests(forest.counted_blocks(rows, edges, 1), 2, 1, [forest.ALL], 10, 3)
    shares = forest.with_values(grown, edges).shares(np.array([[0.1, 1.0], [0.28, 1.0], [0.32, 1.0], [0.9, 1.0]]))
    assert (shares > 0.5).tolist() == [False, False, True, True]


def test_trees_grown_by_one_task_are_those_grown_level_by_level(spark, monkeypatch):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 100)
    rows = _rows(spark, 3_000)
    blocks = forest.counted_blocks(rows, forest.bin_edges(rows), 3)
    assert 1 < blocks.count() <= forest.TREE_BLOCKS
    alone = forest.grow_forests(blocks, 3, 3, [0, forest.ALL], 4, 3)
    monkeypatch.setattr(forest, "TREE_BLOCKS", 0)
    for a, b in zip(alone, forest.grow_forests(blocks, 3, 3, [0, forest.ALL], 4, 3)):
        assert all(np.array_equal(getattr(a, name), getattr(b, name)) for name in ("feature", "threshold", "share"))


def test_equal_rows_follow_the_trees_once(monkeypatch):
    rng = np.random.default_rng(4)
    grown = forest.Forest(rng.integers(0, 2, (5, 7)), rng.normal(size=(5, 7)).round(1), rng.random((5, 15)))
    grown.threshold[0, 0] = np.inf
    x = np.vstack([rng.normal(size=(400, 2)).round(1), [[np.nan, 0.1], [-np.inf, np.inf]]])
    expected, followed = grown.shares(x), []
    shares = forest.Forest.shares
    monkeypatch.setattr(forest.Forest, "shares", lambda self, x: followed.append(len(x)) or shares(self, x))
    scorer = grown.scorer(2)
    assert np.array_equal(np.concatenate([scorer(x[:150]), scorer(x[150:])]), expected)
    assert np.array_equal(scorer(x), expected) and sum(followed) < 402 and followed[-1] == 0
