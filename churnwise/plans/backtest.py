"""Backtest: would the model have foreseen churn on past data?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.tiers import TIER_ORDER, risk_tier
from churnwise.operators.encoding import category_dictionary, encode_with_dictionary
from churnwise.plans.training import folded_kinds, grid_search_forest, predictions, with_label
from churnwise.session import stored

BACKTEST_FEATURES = ["total_orders", "avg_order_value", "days_since_last_order", "country_code"]


def churn_backtest(snapshots: DataFrame) -> DataFrame:
    """Per risk tier: customers of the last snapshot, how many churned, and what was predicted.

    ``snapshots`` has one row per past date and customer, as ``point_in_time_features`` gives
    it. A tuned forest learns from all dates but the last, whose outcomes were known by then,
    and scores every customer of the last one. Country codes come from the training dates too,
    so nothing that happened later can reach the model. Fails without rows to learn from.
    """
    rows = stored(snapshots.withColumn("row_key", F.concat_ws(":", "snapshot_date", "customer_id")), "snapshots")
    last = rows.agg(F.max("snapshot_date")).first()[0]
    past, latest = rows.where(F.col("snapshot_date") < F.lit(last)), rows.where(F.col("snapshot_date") == F.lit(last))
    if past.isEmpty():
        raise ValueError("a backtest needs at least two snapshots with customers")
    dictionary = stored(category_dictionary(past, "country"), "country_codes")

    def prepared(df: DataFrame) -> DataFrame:
        return with_label(encode_with_dictionary(df, "country", dictionary, "country_code"))

    _, model = grid_search_forest(folded_kinds(prepared(past), BACKTEST_FEATURES, "row_key"), BACKTEST_FEATURES)
    scored = predictions(model, prepared(latest), "row_key")
    per_tier = scored.groupBy(risk_tier(F.col("probability")).alias("risk_tier")).agg(
        F.count("*").alias("customers"), F.count_if(F.col("label") == 1).alias("churned"),
        F.avg("probability").alias("mean_probability"))
    tiers = rows.sparkSession.createDataFrame([(t,) for t in TIER_ORDER], "risk_tier string")
    count = {c: F.coalesce(c, F.lit(0)) for c in ("customers", "churned")}
    return tiers.join(per_tier, "risk_tier", "left").select(
        "risk_tier", count["customers"].alias("customers"), count["churned"].alias("churned"),
        F.try_divide("churned", "customers").alias("churn_rate"), "mean_probability")
