"""Training, tuning, comparison and persistence of churn classifiers with MLlib.

Every candidate is a ``Pipeline`` of population standardization (learned on
the rows it is fitted on, so test rows and held-out folds never inform it),
a ``VectorAssembler`` and a classifier. The fitted pipeline is one
``PipelineModel``: saving it keeps the feature list, its order and the
scaling statistics together with the classifier.
"""

from __future__ import annotations

import math
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.columns import rows_each
from churnwise.operators.metrics import recall_report
from churnwise.operators.prepare import fit_standard_scaler
from churnwise.operators.sampling import FOLDS, stratified_folds, train_test_split
from churnwise.plans.forest import ForestClassifier, ForestModel, tune_forest
from churnwise.plans.full_tree import FullTreeClassifier
from churnwise.session import stored

SEED = 42
LABEL = "churned"
KEY = "customer_id"
SCALED_SUFFIX = "__scaled"
# Candidate order decides ties: the earlier model wins.
MODEL_NAMES = ["LogisticRegression", "DecisionTree", "RandomForest"]
# Random-forest grid: trees x depth, searched in this order.
FOREST_TREES = [50, 100]
FOREST_DEPTHS = [5, 10]
LOGISTIC_MAX_ITER = 1000
FOREST_DEPTH = 5
ROWS_PER_PARTITION = 200_000  # iterative fits gain nothing from smaller partitions


def _sql_double(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


class PopulationScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns per-column mean and population deviation; yields a SQLTransformer.

    The transformer adds ``{column}__scaled`` = (x − mean) / std, 0 for a
    constant column, booleans counting 1 and 0. It is a built-in MLlib stage,
    so it is saved and loaded with the rest of the pipeline.
    """

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        cols = self.getInputCols()
        numeric = dataset.select(*[F.col(c).cast("double").alias(c) for c in cols])
        stats = fit_standard_scaler(numeric, cols)
        exprs = []
        for c in cols:
            mean, std = stats[c]
            x = f"CAST(`{c}` AS DOUBLE)"
            if mean is None:
                expr = "CAST(NULL AS DOUBLE)"
            elif not std or not math.isfinite(std):
                # Always 0, yet the fitted stage still tells the column's mean and deviation.
                expr = f"({x} - {_sql_double(mean)}) * {_sql_double(0.0)}"
            else:
                expr = f"({x} - {_sql_double(mean)}) / {_sql_double(std)}"
            exprs.append(f"{expr} AS `{c}{SCALED_SUFFIX}`")
        return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def scaled_pipeline(features: list[str], classifier, scaler: SQLTransformer | None = None) -> Pipeline:
    """Scaling, assembly and a classifier as one estimator; a fitted ``scaler`` is kept as it is."""
    return Pipeline(stages=[
        scaler or PopulationScaler(inputCols=features),
        VectorAssembler(inputCols=[f"{c}{SCALED_SUFFIX}" for c in features],
                        outputCol="features", handleInvalid="error"),
        classifier,
    ])


class CountedLogisticRegression(LogisticRegression):
    """Logistic regression that counts equal rows first, so that its many passes read each kind of row once."""

    def _fit(self, dataset: DataFrame):
        features, label = self.getFeaturesCol(), self.getLabelCol()
        kinds = dataset.groupBy(vector_to_array(features).alias("x"), label).agg(F.sum(rows_each(dataset)).cast("double").alias("rows"))
        counted = kinds.sortWithinPartitions("x", label).select(array_to_vector("x").alias(features), label, "rows")
        return super()._fit(counted)


def logistic_regression(n_train: int) -> LogisticRegression:
    """L2-penalised logistic regression, penalty strength 1 per training set.

    MLlib averages the loss over rows, so a unit-strength penalty on the
    summed loss becomes ``regParam = 1 / n``; inputs are already scaled.
    """
    return CountedLogisticRegression(maxIter=LOGISTIC_MAX_ITER, regParam=1.0 / max(n_train, 1),
                                     elasticNetParam=0.0, standardization=False, labelCol="label",
                                     featuresCol="features", weightCol="rows")


def decision_tree() -> FullTreeClassifier:
    """Gini tree grown until leaves are pure or cannot split."""
    return FullTreeClassifier()._set(labelCol="label", featuresCol="features")


def random_forest(num_trees: int = 100, max_depth: int = FOREST_DEPTH) -> ForestClassifier:
    """Bootstrapped forest with √(features) candidates per split.

    Deeper trees memorise label noise and fall behind the majority share on a holdout.
    """
    return ForestClassifier()._set(numTrees=num_trees, maxDepth=max_depth, labelCol="label", featuresCol="features")


def feature_list(df: DataFrame, key: str = KEY, label: str = LABEL) -> list[str]:
    return [c for c in df.columns if c not in (key, label, "label", "fold")]


def with_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def predictions(model: PipelineModel, df: DataFrame, key: str = KEY) -> DataFrame:
    """Per row: key, prediction (int) and probability of class 1."""
    out = model.transform(df)
    return out.select(key, *[c for c in ("label",) if c in out.columns],
                      F.col("prediction").cast("int").alias("prediction"),
                      vector_to_array(F.col("probability"))[1].alias("probability"))


def accuracy_of(counts: dict) -> float:
    """Share of correct predictions from confusion counts; 0 without rows."""
    rows = sum(counts[c] for c in ("tp", "fn", "fp", "tn"))
    return (counts["tp"] + counts["tn"]) / rows if rows else 0.0


def majority_rate(df: DataFrame, label: str = "label", rows: str | None = None) -> float | None:
    """Share of the most common label; each row stands for as many as its column ``rows`` says, else for one."""
    counts = df.groupBy(label).agg(F.sum(rows or F.lit(1)).alias("count"))
    row = counts.agg(F.max("count").alias("m"), F.sum("count").alias("n")).first()
    return None if not row["n"] else row["m"] / row["n"]


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` in as many partitions as its ``rows`` deserve, for fits that scan it many times.

    Rows are sorted, so that sums of doubles don't depend on how they arrived.
    """
    keys = keys or (KEY,)
    return df.repartition(max(1, math.ceil(rows / ROWS_PER_PARTITION)), *keys).sortWithinPartitions(*keys)


def folded_kinds(train: DataFrame, features: list[str], key: str = KEY) -> DataFrame:
    """Training rows dealt into class-balanced folds, equal ones of a fold counted together in ``rows``."""
    folded = stratified_folds(train.select(key, "label", *features), "label", key)
    return stored(folded.groupBy("label", "fold", *features).agg(F.count("*").alias("rows")), "train_kinds")


def grid_search_forest(kinds: DataFrame, features: list[str]):
    """Three-fold, class-balanced cross-validation over the forest grid, from :func:`folded_kinds`.

    Returns (grid rows, refitted best pipeline). Ties go to the earlier grid
    point; the best point is refitted on all training rows. Trees only use the
    order of values, so the features go in unscaled.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    folded = assembler.transform(kinds).select(vector_to_array("features").alias("x"), "label", "fold", "rows")
    grid = [(trees, depth) for trees in FOREST_TREES for depth in FOREST_DEPTHS]
    metrics, forest = tune_forest(folded, FOLDS, grid, SEED)
    best = metrics.index(max(metrics))
    rows = [{"num_trees": trees, "max_depth": depth, "mean_accuracy": metrics[i], "is_best": i == best}
            for i, (trees, depth) in enumerate(grid)]
    return rows, PipelineModel(stages=[assembler, ForestModel().setForest(forest)._set(featuresCol="features")])


def train_candidates(clean: DataFrame, parallelism: int = 4) -> dict:
    """Fit every candidate on one seeded 80/20 split and score the holdout.

    Returns a dict with the split, per-model fitted pipelines, parameters,
    holdout accuracy and the forest grid. Many customers are equal in all
    features, so the classifiers read each kind of training customer once,
    with their number; the scaling is learned from the single rows. The kinds are cached for the repeated fits and released
    afterwards. Up to ``parallelism`` candidates are fitted side by side.
    """
    data = with_label(clean)
    train, test = train_test_split(data)
    features = feature_list(clean)
    counted = folded_kinds(train, features)
    n_kinds, n_train = counted.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0))).first()
    kinds = spread(counted, n_kinds, *features, "label", "fold").cache()
    try:
        fitted, params = {}, {}
        with ThreadPoolExecutor(max_workers=max(parallelism, 1)) as pool:
            # Neither needs the scaling.
            forest = pool.submit(grid_search_forest, kinds, features)
            tested = pool.submit(lambda: stored(test.groupBy(*features, "label").agg(F.count("*").alias("rows")), "test_kinds"))
            scaler = PopulationScaler(inputCols=features).fit(spread(train.select(KEY, *features), n_train))
            logistic = pool.submit(scaled_pipeline(features, logistic_regression(n_train), scaler).fit, kinds)
            tree = pool.submit(scaled_pipeline(features, decision_tree(), scaler).fit, kinds)
        fitted["LogisticRegression"] = logistic.result()
        params["LogisticRegression"] = {"penalty": "l2", "maxIter": str(LOGISTIC_MAX_ITER),
                                        "regParam": repr(1.0 / max(n_train, 1))}
        fitted["DecisionTree"] = tree.result()
        params["DecisionTree"] = {"impurity": "gini", "maxDepth": "unlimited"}
        grid_rows, best_forest = forest.result()
        fitted["RandomForest"] = best_forest
        best_point = next(r for r in grid_rows if r["is_best"])
        params["RandomForest"] = {"numTrees": str(best_point["num_trees"]),
                                  "maxDepth": str(best_point["max_depth"]),
                                  "featureSubsetStrategy": "sqrt", "seed": str(SEED)}
        # Equal customers get equal predictions, so each kind is scored once.
        test_kinds = tested.result()
        confusion = {name: recall_report(predictions(fitted[name], test_kinds, "rows"), rows="rows").first().asDict()
                     for name in MODEL_NAMES}
        accuracy = {name: accuracy_of(confusion[name]) for name in MODEL_NAMES}
    finally:
        kinds.unpersist()
    return {"features": features, "train": train, "kinds": kinds, "scaler": scaler, "test": test, "fitted": fitted,
            "params": params, "accuracy": accuracy, "confusion": confusion, "grid": grid_rows,
            "majority_rate": majority_rate(test_kinds, rows="rows")}


def unfitted(name: str, params: dict[str, str], features: list[str], rows: int) -> Pipeline:
    """A candidate as it was trained, ready to be fitted on other ``rows`` rows."""
    if name == "LogisticRegression":
        return scaled_pipeline(features, logistic_regression(rows))
    if name == "DecisionTree":
        return scaled_pipeline(features, decision_tree())
    return scaled_pipeline(features, random_forest(int(params["numTrees"]), int(params["maxDepth"])))


def choose_best(accuracy: dict[str, float], order: list[str] = MODEL_NAMES) -> str:
    """Highest accuracy, the earlier-listed winning ties; fails if none exceeds 0."""
    best, best_acc = None, 0.0
    for name in order:
        if accuracy[name] > best_acc:
            best, best_acc = name, accuracy[name]
    if best is None:
        raise RuntimeError("No model reached an accuracy above 0")
    return best


def select_best_model(leaderboard: DataFrame) -> DataFrame:
    """The row with the highest accuracy (> 0), earliest position on ties.

    A top-1 over a small leaderboard; fails when no accuracy exceeds 0.
    """
    best = (leaderboard.where(F.col("accuracy") > 0)
            .orderBy(F.desc("accuracy"), F.asc("position")).limit(1))
    if best.isEmpty():
        raise RuntimeError("No model reached an accuracy above 0")
    return best


def model_features(model: PipelineModel) -> list[str]:
    """Feature names in the order the fitted pipeline expects them."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return [c[:-len(SCALED_SUFFIX)] if c.endswith(SCALED_SUFFIX) else c
                    for c in stage.getInputCols()]
    raise ValueError("the model has no feature assembler")


def scaler_statistics(model: PipelineModel) -> list[tuple[str, float, float]]:
    """(feature, mean, population deviation) as the fitted pipeline holds them."""
    statement = next(s for s in model.stages if isinstance(s, SQLTransformer)).getStatement()
    number = r"CAST\('(\S+)' AS DOUBLE\)"
    found = re.findall(rf"- {number}\) [/*] {number} AS `(.+?){SCALED_SUFFIX}`", statement)
    return [(name, float(mean), float(std)) for mean, std, name in found]
