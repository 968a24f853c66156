"""Reports and scores that need a trained model."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise import catalog
from churnwise.plans import drivers, features, training


def test_recall_report_agrees_with_training(spark, small):
    trained = {r.model_name: r.accuracy for r in catalog.model_training_job(spark, small).collect()}
    rows = catalog.model_recall_report(spark, small).collect()
    assert {r.model_name: r.accuracy for r in rows} == trained
    assert len({(r.tp + r.fn, r.fp + r.tn) for r in rows}) == 1
    assert all(r.recall == pytest.approx(r.tp / (r.tp + r.fn)) for r in rows)


def test_weekly_report_counts_each_request_once(spark, small):
    rows = catalog.weekly_monitoring_report(spark, small).collect()
    requests = spark.read.parquet(f"{small}/score_requests.parquet")
    assert sum(r.requests for r in rows) == requests.select("request_id").distinct().count()
    assert all(r.week_start.weekday() == 0 for r in rows)
    assert all(r.psi >= 0 and r.drift == (r.psi > 0.2) for r in rows if r.requests > r.rejected)


def test_saved_preparation_ignores_new_countries(spark):
    # Customers invented for the test.
    schema = "customer_id bigint, country string, signup_date date, marketing_opt_in boolean, total_orders bigint"
    day = dt.date(2024, 8, 3)
    known = [(1, "Peru", day, True, 2), (2, None, None, None, None)]
    codes = spark.createDataFrame([("Chile", 0), ("Peru", 1)], "country string, code int")
    state = {"modes": {"country": "Chile", "marketing_opt_in": False}}
    before = features.prepare_with(spark.createDataFrame(known, schema), state, codes)
    after = features.prepare_with(
        spark.createDataFrame([*known, (3, "Atlantis", day, True, 1)], schema), state, codes)
    assert after.where("customer_id = 3").first().country_encoded is None
    assert sorted(before.collect()) == sorted(after.where(F.col("customer_id") < 3).collect())
    assert [r.country_encoded for r in before.orderBy("customer_id").collect()] == [1, 0]


def test_new_customers_are_scored(spark, small):
    rows = catalog.score_new_customers(spark, small).collect()
    joined = catalog.feature_extract(spark, small).where(F.col("signup_date") >= "2024-07-01")
    assert len(rows) == joined.count() > 0
    assert all((r.probability is None) == (r.country_encoded is None) for r in rows)


def test_drivers_score_equal_customers_once(spark, monkeypatch):
    i = F.col("id")
    rows = spark.range(400).select(i.alias("customer_id"), (i % 4).cast("double").alias("a"), (i % 2).cast("double").alias("label"))
    model = training.scaled_pipeline(["a"], training.decision_tree()).fit(rows)
    scored, predict = [], drivers.predictions
    monkeypatch.setattr(drivers, "predictions", lambda model, df, key: scored.append(df.count()) or predict(model, df, key))
    found = drivers.churn_drivers(model, rows).first()
    assert found["accuracy"] == 1 and 0.3 < found["shuffled_accuracy"] < 0.7
    assert max(scored) <= 4 * 2  # values of a, labels
