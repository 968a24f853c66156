"""Payload validation, probability resolution, tiers and retention decisions."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from churnwise.functions.tiers import percent_text
from churnwise.operators import metrics
from churnwise.plans import scoring

T0 = dt.datetime(2024, 6, 1, 12, 0, 0)

# Made-up scoring requests for the test, one per rule and edge.
PAYLOADS = [
    ('{"total_orders": 5, "country_encoded": 0, "signup_year": 2020, "signup_month": 1, '
     '"marketing_opt_in": true}', None),
    ('{"total_orders": "2", "country_encoded": "3"}', None),
    ('{"total_orders": 1.5, "country_encoded": 2.0, "note": "caf\\u00e9"}', None),
    (None, "bad_json"),
    ('{"total_orders": 3', "bad_json"),
    ('[1, 2]', "bad_json"),
    ('{"country_encoded": 1}', "total_orders"),
    ('{"total_orders": null, "country_encoded": 1}', "total_orders"),
    ('{"total_orders": -1, "country_encoded": 1}', "total_orders"),
    ('{"total_orders": "n/a", "country_encoded": 1}', "total_orders"),
    ('{"total_orders": 1, "country_encoded": -1}', "country_encoded"),
    ('{"total_orders": 1, "country_encoded": 0.5}', "country_encoded"),
    ('{"total_orders": 1, "country_encoded": "n/a"}', "country_encoded"),
    ('{"total_orders": 1, "country_encoded": 1, "signup_year": 1899}', "signup_year"),
    ('{"total_orders": 1, "country_encoded": 1, "signup_year": 2101}', "signup_year"),
    ('{"total_orders": 1, "country_encoded": 1, "signup_year": null}', "signup_year"),
    ('{"total_orders": 1, "country_encoded": 1, "signup_month": 0}', "signup_month"),
    ('{"total_orders": 1, "country_encoded": 1, "signup_month": 13}', "signup_month"),
    ('{"total_orders": 1, "country_encoded": 1, "marketing_opt_in": "yes"}', "marketing_opt_in"),
    ('{"total_orders": 1, "country_encoded": 1, "marketing_opt_in": null}', "marketing_opt_in"),
]


def _requests(spark, payloads):
    rows = [(i, T0 + dt.timedelta(seconds=i), T0, "web_form", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, "
                                       "sent_at timestamp_ntz, source string, payload string")


def test_validation_reasons(spark):
    df = _requests(spark, [p for p, _ in PAYLOADS])
    got = {r.request_id: r for r in scoring.validate_scoring_rows(df).collect()}
    for i, (_, reason) in enumerate(PAYLOADS):
        assert got[i].reason == reason, PAYLOADS[i]
        if reason:
            assert got[i].total_orders is None and got[i].marketing_opt_in is None
    assert (got[0].total_orders, got[0].country_encoded, got[0].marketing_opt_in) == (5.0, 0, True)
    assert (got[1].total_orders, got[1].country_encoded, got[1].signup_year,
            got[1].signup_month, got[1].marketing_opt_in) == (2.0, 3, 2020, 1, False)
    assert got[2].total_orders == 1.5 and got[2].country_encoded == 2


def test_last_value_of_a_repeated_field_counts_in_any_session(spark):
    plain = spark.newSession()
    plain.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    # A made-up request that names one field twice.
    df = _requests(plain, ['{"total_orders": 1, "country_encoded": 1, "total_orders": 7}'])
    row = scoring.validate_scoring_rows(df).first()
    assert (row.reason, row.total_orders) == (None, 7.0)


def test_alignment_log_scales_counts(spark):
    df = _requests(spark, [PAYLOADS[0][0]])
    accepted, _ = scoring.split_scoring_rows(df)
    row = scoring.align_scoring_features(accepted).first()
    assert row.total_orders == pytest.approx(1.791759, abs=1e-6)
    assert scoring.align_scoring_features(accepted).columns[2:] == [
        "total_orders", "country_encoded", "signup_year", "signup_month", "marketing_opt_in"]


def test_first_arrival_keeps_earliest_retry(spark):
    p = PAYLOADS[0][0]
    rows = [(7, T0 + dt.timedelta(seconds=20), T0, "web_form", p),
            (7, T0, T0, "web_form", p), (8, T0, T0, "mobile", p)]
    df = spark.createDataFrame(rows, "request_id bigint, received_at timestamp_ntz, "
                                     "sent_at timestamp_ntz, source string, payload string")
    log = {r.request_id: r.received_at for r in scoring.prediction_log(df).collect()}
    assert log == {7: T0, 8: T0}


def test_resolve_probability_order_and_clamp(spark):
    df = spark.createDataFrame([(1.7, None, None), (None, 0.0, None), (None, None, 1), (-0.2, 5.0, 0)],
                               "p double, m double, c int")
    got = [r.x for r in df.select(scoring.resolve_probability(F.col("p"), F.col("m"), F.col("c"))
                                  .alias("x")).collect()]
    assert got == [1.0, 0.5, 1.0, 0.0]


def test_risk_tier_bands(spark):
    df = spark.createDataFrame([(0.39,), (0.4,), (0.7,), (0.71,), (None,)], "probability double")
    got = [(r.risk_tier, r.action) for r in scoring.with_tier_actions(df).collect()]
    assert got == [("low", "upsell campaign"), ("medium", "success team outreach"),
                   ("medium", "success team outreach"), ("high", "retention offer"), (None, None)]


def test_percent_text_rounds_half_up(spark):
    df = spark.createDataFrame([(0.18,), (0.123449,), (0.12345,), (1.0,)], "p double")
    assert [r.t for r in df.select(percent_text(F.col("p")).alias("t")).collect()] == \
        ["18.00%", "12.34%", "12.35%", "100.00%"]


def test_tier_report_has_every_tier(spark):
    scored = spark.createDataFrame([(1, 1, 0.9, "high"), (2, 1, 0.8, "high"), (3, None, None, None)],
                                   "customer_id bigint, churn_risk int, probability double, risk_tier string")
    rows = {r.risk_tier: r for r in scoring.risk_tier_report(scored).collect()}
    assert rows["high"].customers == 2 and rows["high"].share == 1.0
    assert rows["low"].customers == 0 and rows["low"].share == 0.0
    assert rows["medium"].action == "success team outreach"


def test_campaign_ranks_ties_by_id(spark):
    scored = spark.createDataFrame([(5, 0.9), (3, 0.9), (4, 0.95), (6, 0.5)], "customer_id bigint, probability double")
    customers = spark.createDataFrame([(3, "X"), (4, None)], "customer_id bigint, country string")
    got = sorted((r.campaign_rank, r.customer_id, r.country)
                 for r in scoring.retention_campaign_list(scored, customers).collect())
    assert got == [(1, 4, None), (2, 3, "X"), (3, 5, None)]


def test_accuracy_and_recall(spark):
    pred = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (1, 1)], "label int, prediction int")
    acc = metrics.accuracy_report(pred).first()
    assert (acc.rows, acc.correct) == (5, 4) and acc.accuracy == 0.8 and acc.majority_rate == 0.6
    rec = metrics.recall_report(pred).first()
    assert (rec.tp, rec.fn, rec.fp, rec.tn) == (2, 1, 0, 2) and rec.recall == pytest.approx(2 / 3)
    none = metrics.recall_report(spark.createDataFrame([(0, 0)], "label int, prediction int")).first()
    assert none.recall is None
    assert math.isclose(acc.accuracy, 0.8)
