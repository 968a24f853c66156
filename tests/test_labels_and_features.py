"""Churn labels, recency and preparation rules on small hand-built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.operators import columns, encoding, prepare
from churnwise.plans import churn, features
from churnwise.schemas import CUSTOMERS, ORDERS

AS_OF = dt.date(2024, 8, 23)
T = dt.datetime


def _tables(spark):
    customers = spark.createDataFrame([
        (i, "A", "B", None, "2021-03-04", "Utopia", True) for i in range(1, 7)
    ] + [(1, "A", "B", None, "2021-03-04", "Utopia", True)], CUSTOMERS)  # an exact copy
    orders = spark.createDataFrame([
        (11, 2, T(2024, 5, 25), "completed", None),
        (12, 3, T(2024, 5, 24, 23, 59, 59), "completed", None),
        (13, 4, None, "completed", None),
        (14, 5, T(2023, 1, 15), "completed", None),
        (15, 5, T(2024, 8, 20, 12), "cancelled", None),
        (16, 6, T(2024, 8, 20, 12), "completed", None),
        (16, 6, T(2024, 8, 20, 12), "completed", None),  # an exact copy
        (17, None, T(2024, 8, 20), "completed", None),
        (18, 99, T(2024, 8, 20), "completed", None),
    ], ORDERS)
    return customers, orders


EXPECTED = {  # customer: (join-first, pre-aggregated, completed, total, calendar, elapsed)
    1: (0, 1, 1, 0, 0, 0),
    2: (0, 0, 0, 1, 90, 90),
    3: (1, 1, 1, 1, 91, 90),
    4: (0, 1, 1, 1, 0, 0),
    5: (0, 0, 1, 1, 586, 586),
    6: (0, 0, 0, 1, 3, 2),
}


def test_three_label_definitions(spark):
    customers, orders = _tables(spark)
    q1 = {r.customer_id: r.churned for r in churn.churn_report_join_first(customers, orders, AS_OF).collect()}
    q2 = {r.customer_id: r.churned for r in churn.churn_report_preaggregated(customers, orders, AS_OF).collect()}
    q3 = {r.customer_id: r for r in churn.customer_features(customers, orders, AS_OF).collect()}
    rec = {r.customer_id: r for r in churn.recency_days(customers, orders, AS_OF).collect()}
    for cid, (j, p, c, total, cal, el) in EXPECTED.items():
        assert (q1[cid], q2[cid], q3[cid].churned) == (j, p, c), cid
        assert q3[cid].total_orders == total
        assert q3[cid].days_since_last_order == cal
        assert (rec[cid].calendar_days, rec[cid].elapsed_days) == (cal, el)


def test_reports_differ_only_where_no_dated_order(spark):
    customers, orders = _tables(spark)
    a = churn.churn_report_join_first(customers, orders, AS_OF).collect()
    b = {r.customer_id: r for r in churn.churn_report_preaggregated(customers, orders, AS_OF).collect()}
    for r in a:
        other = b[r.customer_id]
        assert (r.country, r.total_orders, r.last_order_date) == \
            (other.country, other.total_orders, other.last_order_date)
        if r.churned != other.churned:
            assert r.last_order_date is None


def test_join_keeps_customers_without_orders(spark):
    from churnwise.operators.joins import join_customer_orders
    customers, orders = _tables(spark)
    rows = join_customer_orders(customers, orders).collect()
    assert sorted(r.customer_id for r in rows if r.order_id is None) == [1]
    assert sum(1 for r in rows if r.order_id == 16) == 1
    assert all(r.customer_id != 99 for r in rows)


def test_normalize_column_names(spark):
    df = spark.createDataFrame([(1,)], "` Signup Date ` int")
    assert columns.normalize_column_names(df).columns == ["signup_date"]


def test_mode_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    filled, modes = encoding.impute_mode(df, ["c"])
    assert modes == {"c": "a"}
    assert [r.c for r in filled.collect()].count("a") == 3


def test_codes_by_code_point_and_missing(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(
        ["USA", "UK", "India", "Germany", "Canada", None, "Türkiye ", "Turkiye"])], "id int, c string")
    codes = {r.id: r.code for r in encoding.categorical_codes(df, "c", "code").collect()}
    assert [codes[i] for i in range(5)] == [6, 5, 2, 1, 0]
    assert codes[5] == -1
    assert codes[6] == 4 and codes[7] == 3


def test_prune_drops_only_the_later_correlated_column(spark):
    df = spark.createDataFrame([(float(x), -float(x), 3.0) for x in range(10)], "x double, y double, k double")
    report = prepare.fit_prune_correlated(df, ["x", "y", "k"])
    assert [r["dropped"] for r in report] == [False, True, False]
    assert report[2]["max_abs_corr_with_earlier"] is None


def test_iqr_fences_are_inclusive(spark):
    a = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 7]], "v double")
    b = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 8]], "v double")
    assert prepare.fit_iqr_fences(a, "v") == (-1.0, 7.0)
    assert [r.v for r in prepare.filter_iqr_outliers(a, "v").collect()][-1] == 7.0
    assert 8.0 not in [r.v for r in prepare.filter_iqr_outliers(b, "v").collect()]


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "v double")
    z = sorted((r.v_z for r in prepare.standardize(df, ["v"]).collect()), key=lambda x: (x is None, x))
    assert z[:3] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert z[3] is None


def test_signup_parts_defaults(spark):
    df = spark.createDataFrame([("junk",), ("2020-02-30",), (None,), ("2021-07-09",)], "signup_date string")
    rows = features.signup_date_parts(df).collect()
    assert [(r.signup_year, r.signup_month) for r in rows] == [(2020, 1), (2020, 1), (2020, 1), (2021, 7)]


def test_clip_keeps_null(spark):
    from churnwise.functions.numeric import clip
    df = spark.createDataFrame([(-3,), (None,), (2,)], "v int")
    assert [r.c for r in df.select(clip(F.col("v"), lower=0).alias("c")).collect()] == [0, None, 2]


def test_validation_gate_order(spark):
    from churnwise.operators.quality import ValidationError, validate_features
    schema = "customer_id bigint, churned int"
    with pytest.raises(ValidationError, match="empty"):
        validate_features(spark.createDataFrame([], schema))
    with pytest.raises(ValidationError, match="0 or 1"):
        validate_features(spark.createDataFrame([(1, 2), (1, 1)], schema))
    with pytest.raises(ValidationError, match="0 or 1"):
        validate_features(spark.createDataFrame([(1, None)], schema))
    with pytest.raises(ValidationError, match="duplicate"):
        validate_features(spark.createDataFrame([(1, 1), (1, 0)], schema))
    with pytest.raises(ValidationError, match="duplicate"):
        validate_features(spark.createDataFrame([(None, 1), (None, 0)], schema))
    assert validate_features(spark.createDataFrame([(1, 1), (2, 0)], schema)).first().passed


def test_require_columns_lists_missing_sorted(spark):
    df = spark.createDataFrame([(1,)], "customer_id int")
    with pytest.raises(ValueError, match=r"\['churned', 'country'"):
        columns.require_columns(df, features.REQUIRED_FEATURE_COLUMNS)


def test_split_features_label_rejects_null(spark):
    df = spark.createDataFrame([(1, 1.0, 0), (2, None, 1)], "customer_id bigint, x double, churned int")
    with pytest.raises(Exception):
        columns.split_features_label(df).collect()


def test_transform_and_clean_on_odd_rows(spark, odd):
    from churnwise import catalog
    t = catalog.transform_features(spark, odd)
    assert t.count() == t.select("customer_id").distinct().count()
    clean, state, _ = features.fit_clean_features(catalog.feature_extract(spark, odd))
    assert clean.where(F.col("total_orders").isNull()).count() == 0
    lo, hi = state["fences"]
    assert lo <= hi


def test_customers_can_be_scored_from_the_features_kept_with_the_clean_table(spark, tmp_path):
    i = F.col("id")
    extract = spark.range(60).select(
        (i % 50).alias("customer_id"), F.when(i % 7 > 0, F.concat(F.lit("C"), i % 3)).alias("country"),
        F.when(i % 11 > 0, F.date_add(F.lit("2020-01-01").cast("date"), (i * 37 % 900).cast("int"))).alias("signup_date"),
        (i % 4 == 0).alias("marketing_opt_in"), (i % 50 % 6).alias("total_orders"), (i % 50 * 1.5).alias("avg_order_value"),
        (i % 50 * 3).cast("int").alias("days_since_last_order"), (i % 50 % 2).cast("int").alias("churned"))
    features.write_clean_features(spark, extract, str(tmp_path))
    kept = features.transform_features(features.read_known_features(spark, str(tmp_path)))
    assert sorted(map(str, kept.collect())) == sorted(map(str, features.transform_features(extract).collect()))
