"""Backtest, calibration, feature importance and the registry, on the small shop tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise import catalog
from churnwise.plans import backtest, calibration, churn, drivers, training
from churnwise.sources import model_registry
from churnwise.sources.tables import read_table


@pytest.fixture
def few_trees(monkeypatch):
    monkeypatch.setattr(training, "FOREST_TREES", [5])
    monkeypatch.setattr(training, "FOREST_DEPTHS", [2, 4])


def test_backtest_knows_nothing_of_later_orders(spark, small, few_trees):
    customers, orders = read_table(spark, small, "customers"), read_table(spark, small, "customer_orders")
    begin = dt.datetime(2024, 12, 1) - dt.timedelta(days=90)
    snapshots = [churn.point_in_time_features(customers, o, catalog.DEFAULT_AS_OF)
                 for o in (orders, orders.where(F.col("order_date") < F.lit(begin).cast("timestamp_ntz")))]
    full, cut = ({r.risk_tier: r for r in backtest.churn_backtest(s).collect()} for s in snapshots)
    assert list(full) and set(full) == {"high", "medium", "low"}
    last = snapshots[0].where(F.col("snapshot_date") == F.lit(begin.date()))
    assert sum(r.customers for r in full.values()) == last.count()
    assert sum(r.churned for r in full.values()) == last.where("churned = 1").count()
    for tier, row in full.items():
        assert (row.customers, row.mean_probability) == (cut[tier].customers, cut[tier].mean_probability)
        assert (row.churn_rate is None) == (row.customers == 0)
        assert cut[tier].churned == cut[tier].customers  # without later orders everybody has churned


def test_backtest_needs_a_past(spark, small):
    one_day = catalog.point_in_time_features(spark, small).where("snapshot_date = '2024-09-02'")
    with pytest.raises(ValueError, match="at least two snapshots"):
        backtest.churn_backtest(one_day)


def test_calibrated_probabilities_keep_the_order(spark, small):
    rows = sorted(catalog.calibrated_churn_probabilities(spark, small).collect(), key=lambda r: r.raw_probability)
    assert {r.customer_id for r in rows} == {r.customer_id for r in catalog.training_run(spark, small)["test"].collect()}
    for a, b in zip(rows, rows[1:]):
        assert 0 <= a.probability <= b.probability <= 1
        assert a.raw_probability < b.raw_probability or a.probability == b.probability


def test_calibration_corrects_a_biased_model(spark):
    # A made-up model that always says twice the true rate.
    rows = spark.range(20_000).select((F.col("id") % 50 / 50).alias("probability"),
                                      (F.pmod(F.xxhash64("id"), F.lit(1000)) < F.col("id") % 50 * 10).cast("double").alias("label"))
    fitted = calibration.fit_calibration(rows)
    got = fitted.transform(rows).agg(F.avg(F.pow(F.col("calibrated") - F.col("label"), F.lit(2))).alias("after"),
                                     F.avg(F.pow(F.col("probability") - F.col("label"), F.lit(2))).alias("before"),
                                     F.max(F.abs(F.col("calibrated") - F.col("probability") / 2)).alias("off")).first()
    assert got.after < got.before - 0.05 and got.off < 0.06


def test_only_used_features_matter(spark, small):
    run = catalog.training_run(spark, small)
    rows = catalog.churn_drivers(spark, small).collect()
    assert [r.feature for r in rows] and {r.feature for r in rows} == set(run["features"])
    assert {r.accuracy for r in rows} == {run["accuracy"][run["best"]]}
    constant = run["test"].withColumn("total_orders", F.lit(1.0))
    shuffled = {r.feature: r for r in drivers.churn_drivers(run["fitted"][run["best"]], constant.repartition(3)).collect()}
    assert shuffled["total_orders"].importance == 0
    again = drivers.churn_drivers(run["fitted"][run["best"]], constant.repartition(7))
    assert {r.feature: r for r in again.collect()} == shuffled


def test_registry_keeps_replaced_versions(spark, tmp_path):
    registry = str(tmp_path / "models")
    assert model_registry.production_version(spark, registry) is None
    assert model_registry.registered_models(spark, registry).count() == 0
    for day in (1, 2, 3):
        version = model_registry.register(spark, registry, dt.date(2024, 1, day), "DecisionTree", {"a": "b"}, 0.5, 10,
                                          f"/models/{day}", f"/baselines/{day}")
        assert version == day
        if day < 3:
            model_registry.promote(spark, registry, version)
    rows = {r.version: r for r in model_registry.registered_models(spark, registry).collect()}
    assert [v for v, r in rows.items() if r.in_production] == [2]
    assert rows[1].model_path == "/models/1" and rows[3].params == {"a": "b"}
    with pytest.raises(ValueError, match="no version 9"):
        model_registry.promote(spark, registry, 9)


def test_drift_brings_a_new_model(spark, small, few_trees):
    drifted = {r.version: r for r in catalog.retrain_on_drift(spark, small).collect()}
    assert drifted[1].psi > 0.2 and set(drifted) == {1, 2}
    assert [r.in_production for _, r in sorted(drifted.items())] == [False, True]
    assert drifted[1].trained_as_of == dt.date(2024, 6, 1)
    steady = catalog.retrain_on_drift(spark, small, threshold=1e9).collect()
    assert [(r.version, r.in_production, r.accuracy) for r in steady] == [(1, True, drifted[1].accuracy)]
