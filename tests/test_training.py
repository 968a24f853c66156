"""Models learn a planted signal, and a saved pipeline reloads exactly."""

import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from churnwise.functions.hashing import seeded_uniform
from churnwise.operators.metrics import recall_report
from churnwise.plans import training


@pytest.fixture(scope="module")
def planted(spark):
    base = spark.range(0, 900).select(
        F.col("id").alias("customer_id"),
        (F.col("id") % 2 == 0).alias("marketing_opt_in"),
        F.log1p((F.col("id") * 37 % 20).cast("double")).alias("total_orders"),
        (2015 + F.col("id") % 9).cast("int").alias("signup_year"),
        (1 + F.col("id") % 12).cast("int").alias("signup_month"),
        (F.col("id") % 7).cast("int").alias("country_encoded"))
    median = base.approxQuantile("total_orders", [0.5], 0.0)[0]
    flip = seeded_uniform(1, F.col("customer_id"), salt="flip:") < 0.05
    label = (F.col("total_orders") < median).cast("int")
    return base.withColumn("churned", F.when(flip, 1 - label).otherwise(label).cast("int")).cache()


@pytest.fixture(scope="module")
def run(planted):
    return training.train_candidates(planted, parallelism=2)


def test_every_model_beats_majority(run):
    for name in training.MODEL_NAMES:
        assert run["accuracy"][name] > run["majority_rate"], name
    assert [r["num_trees"] for r in run["grid"]] == [50, 50, 100, 100]
    assert [r["max_depth"] for r in run["grid"]] == [5, 10, 5, 10]
    assert sum(r["is_best"] for r in run["grid"]) == 1


def test_holdout_counts_stand_for_every_test_row(run):
    kinds = run["test"].groupBy(*run["features"], "label").agg(F.count("*").alias("rows"))
    for name, model in run["fitted"].items():
        each = recall_report(training.predictions(model, run["test"])).first()
        assert each == recall_report(training.predictions(model, kinds, "rows"), rows="rows").first()
        assert each.asDict() == run["confusion"][name]


def test_scaler_uses_training_rows_only(run):
    stats = {c: (m, s) for c, m, s in training.scaler_statistics(run["fitted"]["LogisticRegression"])}
    row = run["train"].agg(F.avg("signup_year").alias("m"), F.stddev_pop("signup_year").alias("s")).first()
    assert list(stats) == run["features"]
    assert stats["signup_year"] == pytest.approx((row.m, row.s))


def test_saved_model_reloads_identically(spark, run):
    best = training.choose_best(run["accuracy"])
    path = tempfile.mkdtemp(prefix="churnwise-model-") + "/m"
    run["fitted"][best].write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    assert training.model_features(loaded) == run["features"]
    a = training.predictions(run["fitted"][best], run["test"]).select("customer_id", "probability")
    b = training.predictions(loaded, run["test"]).select("customer_id", F.col("probability").alias("p2"))
    assert all(r.probability == r.p2 for r in a.join(b, "customer_id").collect())


def test_choose_best_prefers_first_and_fails_on_zero():
    assert training.choose_best({"a": 0.8, "b": 0.8, "c": 0.7}, ["a", "b", "c"]) == "a"
    with pytest.raises(RuntimeError):
        training.choose_best({"a": 0.0, "b": 0.0}, ["a", "b"])


def test_select_best_model_table(spark):
    board = spark.createDataFrame([(0, "x", 0.8), (1, "y", 0.8), (2, "z", 0.7)],
                                  "position int, model_name string, accuracy double")
    assert training.select_best_model(board).first().model_name == "x"
    zero = spark.createDataFrame([(0, "x", 0.0)], "position int, model_name string, accuracy double")
    with pytest.raises(RuntimeError):
        training.select_best_model(zero)


def test_counted_rows_give_the_same_logistic_model(planted):
    data = training.with_label(planted).select("total_orders", "signup_month", "label")
    counted = training.scaled_pipeline(["total_orders", "signup_month"], training.logistic_regression(900)).fit(data)
    plain = LogisticRegression(maxIter=1000, regParam=1 / 900, standardization=False)
    each = training.scaled_pipeline(["total_orders", "signup_month"], plain).fit(data)
    assert counted.stages[-1].coefficients.toArray() == pytest.approx(each.stages[-1].coefficients.toArray(), rel=1e-3)
