"""A bootstrapped random forest that learns from counted rows.

Churn features take few values: many customers share all of theirs. So values are put into at
most ``BINS`` bins per feature, and rows with equal bins and labels are counted together. A
bootstrap sample draws each row a Poisson number of times; the draws of n equal rows add up to a
Poisson number with mean n, so one draw per count gives the same samples as one per row.

A tree grows level by level: the drawn labels are added up per node, feature and bin, and the sums
give each node's best split. Up to ``TREE_BLOCKS`` blocks of counted rows fit into one task, which
then grows some of the trees alone. Of more blocks, each task adds up one for some of the trees. A tree
never depends on how many others grow or how deep, so the first trees of a forest, cut at some
depth, are what a smaller forest would be. One that is tuned needs only the largest one per fold.
"""

from __future__ import annotations

import base64
import io
import math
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
from churnwise.plans.full_tree import _between, _rows
from churnwise.session import stored

BINS = 128
BLOCK_ROWS = 200_000  # counted rows in a block
TREE_BLOCKS = 10  # blocks that one task may hold to grow whole trees
KNOWN_CELLS = 1_000_000  # scored combinations of bins that one task remembers
SEED = 42
ALL = -1  # stands for the forest that learns from every fold


@dataclass
class Forest:
    """Trees (rows) of nodes (columns). The children of node i are 2i + 1, for values up to its
    threshold, and 2i + 2. A node that is not split sends all rows to the first of them. The
    nodes of the last level are leaves, which have only a share of class 1."""

    feature: np.ndarray
    threshold: np.ndarray
    share: np.ndarray

    @classmethod
    def unsplit(cls, trees: int, depth: int) -> Forest:
        inner = trees, 2 ** depth - 1
        return cls(np.zeros(inner, np.int16), np.full(inner, np.inf), np.zeros((trees, 2 ** (depth + 1) - 1)))

    def first(self, trees: int, depth: int) -> Forest:
        """The forest of fewer trees and levels that would have grown in its place."""
        inner = slice(2 ** depth - 1)
        return Forest(self.feature[:trees, inner], self.threshold[:trees, inner], self.share[:trees, :2 ** (depth + 1) - 1])

    def put_level(self, tree: int, level: int, splits) -> None:
        """Set the nodes of a level to ``splits``, as :func:`_best_splits` gives them, and their children's shares."""
        begin = 2 ** level - 1
        nodes = slice(begin, 2 * begin + 1)
        self.feature[tree, nodes], self.threshold[tree, nodes] = splits["feature"], splits["cut"]
        self.share[tree, 2 * begin + 1:4 * begin + 3] = splits["share"]
        if not level:
            self.share[tree, 0] = splits["root"][0]

    def node_of(self, tree: int, x: np.ndarray, depth: int) -> np.ndarray:
        """The node at ``depth`` that each row of ``x`` falls into."""
        node, values, row = np.zeros(len(x), np.int32), x.ravel(), np.arange(0, x.size, x.shape[1], np.int32)
        feature, threshold = self.feature[tree].astype(np.int32), self.threshold[tree]
        if x.dtype == np.uint8:  # numbers of bins
            threshold = threshold.clip(max=BINS).astype(np.uint8)
        for _ in range(depth):
            node = 2 * node + 1 + (values.take(row + feature.take(node)) > threshold.take(node))
        return node

    def shares(self, x: np.ndarray) -> np.ndarray:
        """The mean share of class 1 in the leaves of each row."""
        trees, nodes = self.share.shape
        depth = nodes.bit_length() - 1
        return sum((self.share[t, self.node_of(t, x, depth)] for t in range(trees)), np.zeros(len(x))) / trees

    def scorer(self, features: int):
        """:meth:`shares` for one batch after another, which follows the trees once for rows that no threshold tells apart."""
        splits = np.isfinite(self.threshold)
        ends = [np.unique(self.threshold[splits & (self.feature == f)]) for f in range(features)]
        sizes = [len(e) + 1 for e in ends]
        if math.prod(sizes) >= 2 ** 62:  # too many combinations to number
            return self.shares
        known, found = np.empty(0, np.int64), np.empty(0)

        def shares(x: np.ndarray) -> np.ndarray:
            nonlocal known, found
            below = np.where(np.isnan(x), -np.inf, x)  # a missing number is above no threshold
            cell = np.zeros(len(x), np.int64)
            for e, size, values in zip(ends, sizes, below.T):
                cell = cell * size + np.searchsorted(e, values)
            cells, first, of = np.unique(cell, return_index=True, return_inverse=True)
            at = np.searchsorted(known, cells)
            new = np.append(known, -1)[at] != cells
            share = np.empty(len(cells))
            share[~new] = found[at[~new]]
            share[new] = self.shares(x[first[new]])
            if len(known) < KNOWN_CELLS:
                known, found = np.insert(known, at[new], cells[new]), np.insert(found, at[new], share[new])
            return share[of]

        return shares

    def text(self) -> str:
        file = io.BytesIO()
        np.savez_compressed(file, **{f.name: getattr(self, f.name) for f in fields(self)})
        return base64.b64encode(file.getvalue()).decode()

    @classmethod
    def from_text(cls, text: str) -> Forest:
        with np.load(io.BytesIO(base64.b64decode(text))) as saved:
            return cls(**{f.name: saved[f.name] for f in fields(cls)})


def bin_edges(rows: DataFrame) -> list[np.ndarray]:
    """Per feature of ``x``, where one bin ends and the next begins: between all values if ``BINS`` suffice, else at quantiles."""
    values = rows.select(F.posexplode("x").alias("feature", "value")).distinct()
    kinds = {r["feature"]: r["count"] for r in values.groupBy("feature").count().collect()}
    few = [f for f, n in kinds.items() if n <= BINS]
    found: dict[int, list] = {f: [] for f in kinds}
    for r in values.where(F.col("feature").isin(few)).collect():  # at most BINS for each
        found[r["feature"]].append(r["value"])
    edges = {f: _between(v[:-1], v[1:]) for f, v in ((f, np.sort(np.array(v, float))) for f, v in found.items())}
    if many := [f for f in kinds if f not in few]:
        at = [i / BINS for i in range(1, BINS)]
        each = rows.select("x", F.explode(F.array_repeat(F.lit(0), rows_each(rows).cast("int"))))
        row = each.agg(*[F.percentile_approx(F.col("x")[f], at).alias(str(f)) for f in many]).first()
        edges |= {f: np.unique(row[str(f)]) for f in many}
    return [edges[f] for f in sorted(edges)]


def counted_blocks(rows: DataFrame, edges: list[np.ndarray], folds: int) -> DataFrame:
    """Blocks of different binned rows: ``x`` and, per fold and label, how many rows each stands for."""
    def binned(x):
        found = np.stack([np.searchsorted(e, v) for e, v in zip(edges, _rows(x).T)], axis=1).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * len(edges)), pa.array(found.ravel()))

    counts = [F.sum(F.when((F.col("fold") == k) & (F.col("label") == label), rows_each(rows)).otherwise(0)).alias(f"n{k}_{label}")
              for k in range(folds) for label in (0, 1)]
    counted = stored(rows.withColumn("x", F.arrow_udf(binned, "array<int>")("x")).groupBy("x").agg(*counts), "counted_rows")
    blocks = max(1, math.ceil(counted.count() / BLOCK_ROWS))

    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(block["x"]).astype(np.uint8)
        order = np.lexsort(x.T)  # so that draws don't depend on how rows arrived
        n = block[[f"n{k}_{label}" for k in range(folds) for label in (0, 1)]].to_numpy(np.int64)
        return pd.DataFrame({"block": [key[0]], "bins": [int(x.max()) + 1], "x": [x[order].tobytes()], "n": [n[order].tobytes()]})

    return stored(counted.withColumn("block", F.pmod(F.xxhash64("x"), F.lit(blocks)).cast("int"))
                  .groupBy("block").applyInPandas(pack, "block int, bins int, x binary, n binary"), "blocks")


def _unpack(row: dict, features: int, folds: int) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(row["x"], np.uint8).reshape(-1, features),
            np.frombuffer(row["n"], np.int64).reshape(-1, folds, 2))


def _shared_out(blocks: DataFrame, items: int) -> DataFrame:
    """Every block with each number below ``items`` in one of its lists ``items``, spread over the cluster."""
    tasks = 2 * blocks.sparkSession.sparkContext.defaultParallelism
    lists = min(items, math.ceil(tasks / blocks.count()))
    numbers = F.explode(F.array(*[F.array(*map(F.lit, range(i, items, lists))) for i in range(lists)]))
    return blocks.withColumn("items", numbers).repartition(tasks)


def _drawn_features(seed: list[int], level: int, features: int) -> np.ndarray:
    """The features that each node of a level may be split by: the square root of their number."""
    order = np.random.default_rng([*seed, level]).random((2 ** level, features)).argsort(axis=1)
    return order[:, :math.ceil(math.sqrt(features))]


def _best_splits(drawn: np.ndarray, sums: np.ndarray) -> dict[str, np.ndarray]:
    """The purest split per node from label sums (node, drawn feature, bin, label); bin ``BINS`` if none gains."""
    upto = sums.cumsum(axis=2)
    total = upto[:, :, -1:]
    above = total - upto

    def impurity(n: np.ndarray) -> np.ndarray:
        return n[..., 0] * (n[..., 1] / np.maximum(n.sum(axis=-1), 1))

    left = (impurity(upto) + impurity(above)).reshape(len(sums), -1)
    best, node = left.argmin(axis=1), np.arange(len(sums))
    at, cut = np.divmod(best, sums.shape[2])
    whole = impurity(total[:, 0, 0])
    splits = left[node, best] < whole * (1 - 1e-9)
    sides = np.stack([np.where(splits[:, None], upto[node, at, cut], total[:, 0, 0]),
                      np.where(splits[:, None], above[node, at, cut], 0)], axis=1)
    return {"feature": np.where(splits, drawn[node, at], 0), "cut": np.where(splits, cut, BINS),
            "share": (sides[..., 1] / np.maximum(sides.sum(axis=-1), 1)).ravel(),
            "root": total[0, 0, 0, 1:] / max(total[0, 0, 0].sum(), 1)}


def _learned_from(by_fold: np.ndarray, left_out: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of row and label that a forest learns from, and how many rows each stands for."""
    n = by_fold.sum(axis=1) - (by_fold[:, left_out] if left_out != ALL else 0)
    pairs = np.flatnonzero(n)
    return pairs, n.ravel()[pairs]


def _bootstrap(x: np.ndarray, pairs: np.ndarray, n: np.ndarray, seed: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values, label and number of draws of each pair of row and label in a tree's sample."""
    weights = np.random.default_rng(seed).poisson(n)
    used = np.flatnonzero(weights)
    of, label = np.divmod(pairs[used], 2)
    return x[of], label, weights[used]


def _label_sums(values: np.ndarray, label: np.ndarray, weights: np.ndarray, node: np.ndarray, drawn: np.ndarray, bins: int) -> np.ndarray:
    """Draws per node of a level, drawn feature, bin and label."""
    sums = np.empty((*drawn.shape, 2 * bins))
    flat, at = values.ravel(), np.arange(0, values.size, values.shape[1])
    for i, feature in enumerate(drawn.T):
        slots = (node * bins + flat.take(at + feature.take(node))) * 2 + label
        sums[:, i] = np.bincount(slots, weights, len(drawn) * bins * 2).reshape(len(drawn), -1)
    return sums.reshape(*drawn.shape, bins, 2)


def _grow_in_tasks(blocks: DataFrame, bins: int, features: int, folds: int, left_out: list[int], trees: int, depth: int,
                   seed: int) -> list[Forest]:
    """:func:`grow_forests` where a task may hold all blocks: each grows its share of the trees to the end."""
    items = len(left_out) * trees
    lists = min(items, 2 * blocks.sparkSession.sparkContext.defaultParallelism)
    numbers = F.explode(F.sequence(F.lit(0), F.lit(lists - 1)))

    def grow(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        held = [(row["block"], *_unpack(row, features, folds)) for row in parts.sort_values("block").to_dict("records")]
        learns, out = {}, []
        for item in range(key[0], items, lists):
            which, tree = divmod(item, trees)
            own = [seed, left_out[which] + 1, tree]
            if which not in learns:
                learns = {which: [_learned_from(by_fold, left_out[which]) for _, _, by_fold in held]}
            drawn_rows = [_bootstrap(x, *pairs, [*own, block, 1]) for (block, x, _), pairs in zip(held, learns[which])]
            values, label, weights = map(np.concatenate, zip(*drawn_rows))
            grown, node, at = Forest.unsplit(1, depth), np.zeros(len(values), np.int64), np.arange(0, values.size, features)
            for level in range(depth):
                drawn = _drawn_features(own, level, features)
                best = _best_splits(drawn, _label_sums(values, label, weights, node, drawn, bins))
                grown.put_level(0, level, best)
                node = 2 * node + (values.ravel().take(at + best["feature"].take(node)) > best["cut"].take(node))
            out.append((item, grown.feature[0].tolist(), grown.threshold[0].tolist(), grown.share[0].tolist()))
        return pd.DataFrame(out, columns=["item", "feature", "threshold", "share"])

    # A range of its own for each list, so that no task gets two of them.
    spread = blocks.withColumn("list", numbers).repartitionByRange(lists, "list")
    forests = [Forest.unsplit(trees, depth) for _ in left_out]
    for r in spread.groupBy("list").applyInPandas(
            grow, "item int, feature array<int>, threshold array<double>, share array<double>").collect():
        which, tree = divmod(r["item"], trees)
        for name in ("feature", "threshold", "share"):
            getattr(forests[which], name)[tree] = r[name]
    return forests


def grow_forests(blocks: DataFrame, features: int, folds: int, left_out: list[int], trees: int, depth: int,
                 seed: int = SEED) -> list[Forest]:
    """One forest over binned values for each fold in ``left_out``, which it doesn't learn from."""
    bins, n_blocks = blocks.agg(F.max("bins"), F.count("*")).first()
    if 0 < n_blocks <= TREE_BLOCKS:
        return _grow_in_tasks(blocks, bins, features, folds, left_out, trees, depth, seed)
    grown = [Forest.unsplit(trees, depth) for _ in left_out]
    tasks = _shared_out(blocks, len(left_out) * trees)
    for level in range(depth):
        begin = 2 ** level - 1

        def count(batches):
            for row in (row for batch in batches for row in batch.to_pylist()):
                x, by_fold = _unpack(row, features, folds)
                learns = {}
                for item in row["items"]:
                    which, tree = divmod(item, trees)
                    own = [seed, left_out[which] + 1, tree]
                    if which not in learns:
                        learns[which] = _learned_from(by_fold, left_out[which])
                    values, label, weights = _bootstrap(x, *learns[which], [*own, row["block"], 1])
                    node = grown[which].node_of(tree, values, level) - begin
                    sums = _label_sums(values, label, weights, node, _drawn_features(own, level, features), bins)
                    yield pa.RecordBatch.from_arrays([pa.array([item], pa.int32()), pa.array([sums.tobytes()])], ["item", "sums"])

        def split(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            which, tree = divmod(key[0], trees)
            drawn = _drawn_features([seed, left_out[which] + 1, tree], level, features)
            sums = sum(np.frombuffer(p) for p in parts["sums"]).reshape(*drawn.shape, bins, 2)
            return pd.DataFrame({"item": [key[0]]} | {k: [v.tolist()] for k, v in _best_splits(drawn, sums).items()})

        # A number of its own keeps adaptive execution from giving all trees to one task.
        sums = tasks.mapInArrow(count, "item int, sums binary").repartition(2 * blocks.sparkSession.sparkContext.defaultParallelism, "item")
        found = sums.groupBy("item").applyInPandas(
            split, "item int, feature array<int>, cut array<int>, share array<double>, root array<double>").collect()
        for r in found:
            which, tree = divmod(r["item"], trees)
            grown[which].put_level(tree, level, r)
    return grown


def with_values(forest: Forest, edges: list[np.ndarray]) -> Forest:
    """A forest over binned values as one over the values themselves."""
    ends = np.full((len(edges), BINS + 1), np.inf)
    for f, e in enumerate(edges):
        ends[f, :len(e)] = e
    return Forest(forest.feature, ends[forest.feature, forest.threshold.clip(max=BINS).astype(int)], forest.share)


def tune_forest(rows: DataFrame, folds: int, grid: list[tuple[int, int]], seed: int = SEED) -> tuple[list[float], Forest]:
    """Mean accuracy on the held-out folds per (trees, depth), and the best one grown from all rows.

    ``rows`` has ``x`` (array of double), ``label`` (0 or 1), ``fold`` and, where a row stands for
    several equal ones, their number ``rows``. Ties go to the earlier point.
    """
    edges = bin_edges(rows)
    blocks = counted_blocks(rows, edges, folds)
    trees, depth = (max(g) for g in zip(*grid))
    *held_out, whole = grow_forests(blocks, len(edges), folds, [*range(folds), ALL], trees, depth, seed)

    def judge(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            x, n = _unpack(row, len(edges), folds)
            for item in row["items"]:
                fold, point = divmod(item, len(grid))
                own = n[:, fold].any(axis=1)
                says, n_own = (held_out[fold].first(*grid[point]).shares(x[own]) > 0.5).astype(int), n[own, fold]
                right = n_own[np.arange(len(says)), says].sum()
                yield pa.RecordBatch.from_arrays([pa.array([item], pa.int32()), pa.array([right]), pa.array([n_own.sum()])],
                                                 ["item", "right", "n"])

    sums = (_shared_out(blocks, folds * len(grid)).mapInArrow(judge, "item int, right long, n long")
            .groupBy("item").agg(F.sum("right").alias("right"), F.sum("n").alias("n")).collect())
    accuracy = {r["item"]: r["right"] / r["n"] if r["n"] else 0.0 for r in sums}
    means = [sum(accuracy.get(k * len(grid) + i, 0.0) for k in range(folds)) / folds for i in range(len(grid))]
    return means, with_values(whole.first(*grid[means.index(max(means))]), edges)


class ForestClassifier(Estimator, HasFeaturesCol, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Learns a :class:`Forest` from a vector column and a label of 0 or 1."""

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "levels of splits", TypeConverters.toInt)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        rows = dataset.select(vector_to_array(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).alias("label"),
                              F.lit(0).alias("fold"), rows_each(dataset).alias("rows"))
        edges = bin_edges(rows)
        forest, = grow_forests(counted_blocks(rows, edges, 1), len(edges), 1, [ALL],
                               self.getOrDefault(self.numTrees), self.getOrDefault(self.maxDepth))
        return ForestModel().setForest(with_values(forest, edges))._set(featuresCol=self.getFeaturesCol())


class ForestModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability`` (a vector, as MLlib's models do) and ``prediction``, 1 above one half."""

    forest = Param(Params._dummy(), "forest", "the fitted forest as text", TypeConverters.toString)

    def setForest(self, forest: Forest) -> ForestModel:
        return self._set(forest=forest.text())

    def getForest(self) -> Forest:
        return Forest.from_text(self.getOrDefault(self.forest))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        forest, scorer = self.getForest(), None

        def scored(x: pa.Array) -> pa.Array:
            nonlocal scorer
            if not len(x):
                return pa.array([], pa.float64())
            rows = _rows(x)
            scorer = scorer or forest.scorer(rows.shape[1])
            return pa.array(scorer(rows))

        share = F.arrow_udf(scored, "double")
        return (dataset.withColumn("__share", share(vector_to_array(self.getFeaturesCol())))
                .withColumn("probability", array_to_vector(F.array(1 - F.col("__share"), F.col("__share"))))
                .withColumn("prediction", (F.col("__share") > 0.5).cast("double")).drop("__share"))
