"""A Gini decision tree that grows until every leaf is pure or cannot be split.

MLlib's trees stop at a depth, put values into bins and don't split where no single split
gains anything. This one has none of these limits, so it tells apart all rows that differ in
any feature.

Rows with equal features are first counted together. Nodes that hold many different rows are
split level by level with Spark aggregates over all their values. Each smaller node is then
finished by one task. The tree itself has at most one leaf per different row; it is kept in
arrays and saved with the model.
"""

from __future__ import annotations

import base64
import io
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.columns import rows_each
from churnwise.operators.ordering import running_totals
from churnwise.session import stored

TASK_ROWS = 100_000  # different rows that one task may finish alone
LEAF = -1


@dataclass
class Tree:
    """Nodes as arrays: the feature to test (LEAF for a leaf), its threshold, the child for
    values up to it, the child for larger ones, and the share of class 1 among the rows."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, nodes: list[tuple]) -> Tree:
        columns = zip(*nodes)
        return cls(*[np.array(c, t) for c, t in zip(columns, (np.int32, float, np.int32, np.int32, float))])

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row of ``x`` falls into."""
        node = np.zeros(len(x), np.int32)
        live = np.arange(len(x))
        while len(live := live[self.feature[node[live]] != LEAF]):
            at = node[live]
            below = x[live, self.feature[at]] <= self.threshold[at]
            node[live] = np.where(below, self.left[at], self.right[at])
        return node

    def text(self) -> str:
        """The tree as one line of text."""
        file = io.BytesIO()
        np.savez_compressed(file, **{f.name: getattr(self, f.name) for f in fields(self)})
        return base64.b64encode(file.getvalue()).decode()

    @classmethod
    def from_text(cls, text: str) -> Tree:
        with np.load(io.BytesIO(base64.b64decode(text))) as saved:
            return cls(**{f.name: saved[f.name] for f in fields(cls)})


def _rows(features: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def _between(low, high):
    """Half way from ``low`` to ``high``, but never ``high`` itself."""
    middle = low + (high - low) / 2
    return np.where(middle < high, middle, low)


def _best_splits(node: np.ndarray, x: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature and threshold with the least impurity for each node (numbered from 0).

    Every node must hold two different rows. Ties go to the first feature, then the lowest value.
    """
    totals = np.stack([np.bincount(node, c) for c in counts])
    found = []
    for feature in range(x.shape[1]):
        order = np.lexsort((x[:, feature], node))
        value, of = x[order, feature], node[order]
        upto = np.cumsum(counts[:, order], axis=1) - (np.cumsum(totals, axis=1) - totals)[:, of]
        at = np.flatnonzero((of[1:] == of[:-1]) & (value[1:] > value[:-1]))
        left, right = upto[:, at], (totals[:, of] - upto)[:, at]
        impurity = left[0] * left[1] / left.sum(axis=0) + right[0] * right[1] / right.sum(axis=0)
        found.append((of[at], impurity, np.full(len(at), feature), _between(value[at], value[at + 1])))
    of, impurity, feature, threshold = map(np.concatenate, zip(*found))
    order = np.lexsort((threshold, feature, impurity, of))
    first = order[np.searchsorted(of[order], np.arange(totals.shape[1]))]
    return feature[first], threshold[first]


def grow(x: np.ndarray, counts: np.ndarray) -> Tree:
    """The full tree over different rows ``x`` with ``counts`` (class x row) of each class."""
    nodes: list[tuple] = []
    node, depth_start = np.zeros(len(x), np.int64), 0
    while len(x):
        totals = np.stack([np.bincount(node, c) for c in counts])
        open_ = (totals > 0).all(axis=0) & (np.bincount(node) > 1)
        place = np.cumsum(open_) - 1  # number of each open node on this level
        feature, threshold = np.full(len(open_), LEAF), np.zeros(len(open_))
        live = open_[node]
        x, counts, node = x[live], counts[:, live], node[live]
        if len(x):
            feature[open_], threshold[open_] = _best_splits(place[node], x, counts)
        child = depth_start + len(open_) + 2 * place
        share = totals[1] / totals.sum(axis=0)
        nodes += zip(feature, threshold, np.where(open_, child, 0), np.where(open_, child + 1, 0), share)
        depth_start += len(open_)
        above = x[np.arange(len(x)), feature[node]] > threshold[node]
        node = 2 * place[node] + above
    return Tree.of(nodes)


def _split_level(cells: DataFrame) -> list:
    """The best split of each node, from cells (node, x, n0, n1) of its different rows.

    Also returns the number of different rows and of either class on both sides.
    """
    amounts = ["n", "n0", "n1"]
    values = (cells.select("node", F.posexplode("x").alias("feature", "value"), "n0", "n1")
              .groupBy("node", "feature", "value")
              .agg(F.count("*").alias("n"), F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))
    totals = cells.groupBy("node").agg(F.count("*").alias("n_all"), F.sum("n0").alias("n0_all"), F.sum("n1").alias("n1_all"))
    sides = (running_totals(values, ["node", "feature"], "value", amounts).where("next_value IS NOT NULL")
             .join(F.broadcast(totals), "node")  # one row per node that is still to be split
             .withColumns({f"{a}_above": F.col(f"{a}_all") - F.col(f"{a}_upto") for a in amounts}))
    impurity = F.expr("n0_upto * n1_upto / (n0_upto + n1_upto) + n0_above * n1_above / (n0_above + n1_above)")
    split = F.struct(impurity.alias("impurity"), "feature", "value", "next_value",
                     *[f"{a}_{side}" for side in ("upto", "above") for a in amounts])
    return sides.groupBy("node").agg(F.min(split).alias("split")).select("node", "split.*").collect()


def grow_full_tree(rows: DataFrame, task_rows: int = TASK_ROWS) -> Tree:
    """The full tree over ``rows`` with ``x`` (array of double) and ``label`` (0 or 1).

    A column ``rows`` tells how many equal rows each one stands for.
    No task handles more than ``task_rows`` different rows of one node. Without rows the tree
    is a single leaf with the share 0.
    """
    counts = [F.sum(F.when(F.col("label") == label, rows_each(rows)).otherwise(0)).alias(f"n{label}") for label in (0, 1)]
    different = stored(rows.groupBy("x").agg(*counts), "tree_rows")
    n, n0, n1 = different.agg(F.count("*"), F.sum("n0"), F.sum("n1")).first()
    if not n:
        return Tree.of([(LEAF, 0.0, 0, 0, 0.0)])
    nodes = [(LEAF, 0.0, 0, 0, n1 / (n0 + n1))]
    sizes = {0: (n, n0, n1)}  # of leaves that hold both classes

    def placed(leaves: list[int]) -> DataFrame:
        tree = Tree.of(nodes)
        leaf = F.arrow_udf(lambda x: pa.array(tree.leaf_of(_rows(x))), "int")
        return different.withColumn("node", leaf("x")).where(F.col("node").isin(leaves))

    while large := [leaf for leaf, (n, n0, n1) in sizes.items() if n > task_rows and n0 and n1]:
        for s in sorted(_split_level(placed(large)), key=lambda s: s["node"]):
            del sizes[s["node"]]
            nodes[s["node"]] = (s["feature"], float(_between(s["value"], s["next_value"])), len(nodes), len(nodes) + 1,
                                nodes[s["node"]][4])
            for side in ("upto", "above"):
                sizes[len(nodes)] = n, n0, n1 = tuple(s[f"{a}_{side}"] for a in ("n", "n0", "n1"))
                nodes.append((LEAF, 0.0, 0, 0, n1 / (n0 + n1)))

    def finish(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        tree = grow(np.stack(group["x"]), group[["n0", "n1"]].to_numpy(float).T)
        return pd.DataFrame({"node": [key[0]], "tree": [tree.text()]})

    mixed = [leaf for leaf, (n, n0, n1) in sizes.items() if n > 1 and n0 and n1]
    if mixed:
        # In the order of their values, so that the tree never depends on how rows arrived.
        for leaf, text in placed(mixed).groupBy("node").applyInPandas(finish, "node int, tree string").orderBy("node").collect():
            part, at = Tree.from_text(text), len(nodes) - 1
            moved = [(f, t, a + at, b + at, s) for f, t, a, b, s in zip(
                part.feature, part.threshold, part.left, part.right, part.share)]
            nodes[leaf] = moved[0]
            nodes += moved[1:]
    return Tree.of(nodes)


class FullTreeClassifier(Estimator, HasFeaturesCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns a :class:`Tree` from a vector column and a label of 0 or 1."""

    def _fit(self, dataset: DataFrame) -> FullTreeModel:
        rows = dataset.select(vector_to_array(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).alias("label"),
                              rows_each(dataset).alias("rows"))
        return FullTreeModel().setTree(grow_full_tree(rows))._set(featuresCol=self.getFeaturesCol())


class FullTreeModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability`` (a vector, as MLlib's models do) and ``prediction``, 1 above one half."""

    tree = Param(Params._dummy(), "tree", "the fitted tree as text", TypeConverters.toString)

    def setTree(self, tree: Tree) -> FullTreeModel:
        return self._set(tree=tree.text())

    def getTree(self) -> Tree:
        return Tree.from_text(self.getOrDefault(self.tree))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tree = self.getTree()
        share = F.arrow_udf(lambda x: pa.array(tree.share[tree.leaf_of(_rows(x))]), "double")
        return (dataset.withColumn("__share", share(vector_to_array(self.getFeaturesCol())))
                .withColumn("probability", array_to_vector(F.array(1 - F.col("__share"), F.col("__share"))))
                .withColumn("prediction", (F.col("__share") > 0.5).cast("double")).drop("__share"))
