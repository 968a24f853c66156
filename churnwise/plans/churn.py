"""Churn reports and the per-customer feature extract.

All three label definitions share one shape: orders are deduplicated and
aggregated per customer first (partial aggregation, so a reseller account
with a large share of the orders costs one row per map task), then joined
to the deduplicated customers on ``customer_id``. Both sides leave their
shuffle hash-partitioned on that key, so the join adds no exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.dates import (CHURN_WINDOW_DAYS, calendar_days, churn_flag, elapsed_days,
                                       parse_date_strict)
from churnwise.operators.aggregates import mean_as_double, order_stats
from churnwise.operators.sampling import limit_rows
from churnwise.sources.tables import by_key, drop_copies

COMPLETED = "completed"
TRAINING_EXTRACT_ROWS = 100_000


def clean_orders(orders: DataFrame, completed_only: bool = False) -> DataFrame:
    """Orders once each, with a customer; optionally only status 'completed'.

    The status filter runs before deduplication (copies share the status),
    so it reaches the Parquet scan as a pushed filter. Completed orders come
    without their status, which would only be moved around.
    """
    out = orders.select("order_id", "customer_id", "order_date", "status", "order_total")
    if completed_only:
        out = out.where(F.col("status") == COMPLETED).drop("status")
    out = out.where(F.col("customer_id").isNotNull())
    return drop_copies(out, "order_id")


def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Per ordering customer (unknown ones included): count, latest time, mean value."""
    return order_stats(clean_orders(orders))


def _customers(customers: DataFrame, columns: list[str]) -> DataFrame:
    return drop_copies(customers.select("customer_id", *columns), "customer_id")


def churn_report(customers: DataFrame, orders: DataFrame, as_of,
                 missing_is_churned: bool) -> DataFrame:
    """Per customer: order count, latest order time and the 90-day churn flag."""
    # Only what the report shows is shuffled to remove copies.
    placed = drop_copies(orders.where(F.col("customer_id").isNotNull())
                         .select("order_id", "customer_id", "order_date"), "order_id")
    stats = placed.groupBy("customer_id").agg(F.count("*").alias("total_orders"),
                                              F.max("order_date").alias("last_order_date"))
    return (_customers(customers, ["country"]).join(stats, "customer_id", "left")
            .select("customer_id", "country",
                    F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
                    "last_order_date",
                    churn_flag(F.col("last_order_date"), as_of, missing_is_churned).alias("churned")))


def churn_report_join_first(customers: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """The report whose label keeps customers without a dated order active.

    Count and maximum are decomposable, so aggregating before the join gives
    the same rows as joining every order first, without moving every order
    of a hot customer into one task.
    """
    return churn_report(customers, orders, as_of, missing_is_churned=False)


def churn_report_preaggregated(customers: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """The report whose label counts customers without a dated order as churned."""
    return churn_report(customers, orders, as_of, missing_is_churned=True)


def _with_completed_stats(customers: DataFrame, orders: DataFrame) -> DataFrame:
    stats = order_stats(clean_orders(orders, completed_only=True))
    return customers.join(stats, "customer_id", "left")


def customer_features(customers: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """One feature row per customer from completed orders.

    ``total_orders`` and ``avg_order_value`` are 0 without completed orders;
    ``days_since_last_order`` counts calendar days to ``as_of`` (0 without a
    dated order) and ``churned`` is 1 when there is no dated completed order
    or the last one is before the 90-day cutoff. The signup text becomes a
    date, NULL when it is not a valid ``yyyy-MM-dd`` day.
    """
    return features_from_stats(customers, order_stats(clean_orders(orders, completed_only=True)), as_of)


def features_from_stats(customers: DataFrame, stats: DataFrame, as_of, *more: Column) -> DataFrame:
    """The feature rows from order statistics per customer, with ``more`` columns of those."""
    stats = by_key(stats, "customer_id", customers.count())
    joined = _customers(customers, ["country", "signup_date", "marketing_opt_in"]).join(stats, "customer_id", "left")
    last = F.col("last_order_date")
    return joined.select(
        "customer_id", "country",
        parse_date_strict(F.col("signup_date")).alias("signup_date"),
        "marketing_opt_in",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce("avg_order_value", F.lit(0.0)).cast("double").alias("avg_order_value"),
        calendar_days(last, as_of).alias("days_since_last_order"),
        churn_flag(last, as_of, missing_is_churned=True).alias("churned"), *more)


def training_extract(customers: DataFrame, orders: DataFrame, as_of,
                     max_rows: int = TRAINING_EXTRACT_ROWS) -> DataFrame:
    """The training variant of the extract: recency in whole elapsed days,
    no signup or opt-in columns, the ``max_rows`` smallest customer ids.

    The cap is the feature. It is applied to the customers before their
    orders are joined.
    """
    first = limit_rows(_customers(customers, ["country"]), max_rows, ["customer_id"])
    joined = _with_completed_stats(first, orders)
    last = F.col("last_order_date")
    return joined.select(
        "customer_id", "country",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce("avg_order_value", F.lit(0.0)).cast("double").alias("avg_order_value"),
        elapsed_days(last, as_of).alias("days_since_last_order"),
        churn_flag(last, as_of, missing_is_churned=True).alias("churned"))


def recency_days(customers: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """Calendar days and whole elapsed 24-hour periods since the last completed order."""
    # Copies of an order cannot change a maximum, so they stay.
    completed = orders.where((F.col("status") == COMPLETED) & F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"))
    last = F.col("last_order_date")
    return (_customers(customers, []).join(completed, "customer_id", "left")
            .select("customer_id", "last_order_date",
                    calendar_days(last, as_of).alias("calendar_days"),
                    elapsed_days(last, as_of).alias("elapsed_days")))


def churn_label_comparison(customers: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """Cross-tabulation of the three churn labels over all customers.

    One aggregate over the orders yields both the latest order of any status
    and the latest completed order, so the three labels cost one shuffle of
    pre-aggregated rows and one join.
    """
    last = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_any"),
        F.max(F.when(F.col("status") == COMPLETED, F.col("order_date"))).alias("last_completed"))
    labelled = _customers(customers, []).join(last, "customer_id", "left").select(
        churn_flag(F.col("last_any"), as_of, False).alias("churned_join_first"),
        churn_flag(F.col("last_any"), as_of, True).alias("churned_preaggregated"),
        churn_flag(F.col("last_completed"), as_of, True).alias("churned_completed"))
    return (labelled.groupBy("churned_join_first", "churned_preaggregated", "churned_completed")
            .agg(F.count(F.lit(1)).alias("customers")))


def churn_rate_by_country(features: DataFrame) -> DataFrame:
    """Per stored country value (NULL as its own group): customers, churned
    customers, churn rate and mean completed orders, from the feature extract.

    One map-side combined aggregate; the country column is low-cardinality
    but a dominant country costs only one partial row per task.
    """
    return features.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("churned").cast("long").alias("churned_customers"),
        F.avg(F.col("churned").cast("double")).alias("churn_rate"),
        F.avg(F.col("total_orders").cast("double")).alias("avg_total_orders"))


def churn_rate_by_signup_cohort(features: DataFrame) -> DataFrame:
    """Per signup year and month: customers, churned ones, churn rate and how many never ordered.

    Customers without a valid signup date form one group of their own.
    ``no_dated_order`` counts those without a dated completed order; they are
    the churned customers whose recency is 0, since others are churned only
    after 90 days.
    """
    never = (F.col("churned") == 1) & (F.col("days_since_last_order") == 0)
    return features.groupBy(F.year("signup_date").alias("signup_year"),
                            F.month("signup_date").alias("signup_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churned") == 1).alias("churned"),
        F.avg(F.col("churned").cast("double")).alias("churn_rate"),
        F.count_if(never).alias("no_dated_order"))


def point_in_time_features(customers: DataFrame, orders: DataFrame, as_of,
                           days_back: tuple[int, ...] = (90, 180, 270, 360)) -> DataFrame:
    """What was known about each customer at past dates, and whether they then churned.

    One row per snapshot (``as_of`` less each of ``days_back``) and customer
    who had signed up by then or has no valid signup date. Features use dated
    completed orders before the snapshot; ``churned`` is 0 when one falls in
    the 90 days from it. All snapshots come from one aggregate over the
    orders, which keeps one row per customer.
    """
    days = [as_of - dt.timedelta(days=d) for d in days_back]
    placed, total = F.col("order_date"), F.col("order_total")
    stats = []
    for i, day in enumerate(days):
        start = F.lit(day).cast("timestamp_ntz")
        end = F.lit(day + dt.timedelta(days=CHURN_WINDOW_DAYS)).cast("timestamp_ntz")
        stats += [F.count_if(placed < start).alias(f"n{i}"),
                  mean_as_double(F.when(placed < start, total)).alias(f"mean{i}"),
                  F.max(F.when(placed < start, placed)).alias(f"last{i}"),
                  F.count_if((placed >= start) & (placed < end)).alias(f"next{i}")]
    dated = clean_orders(orders.where(placed.isNotNull()), completed_only=True)
    known = _customers(customers, ["country", "signup_date", "marketing_opt_in"]).withColumn(
        "signup_date", parse_date_strict(F.col("signup_date")))
    joined = known.join(dated.groupBy("customer_id").agg(*stats), "customer_id", "left")
    snapshots = F.array(*[F.struct(
        F.lit(day).alias("snapshot_date"),
        F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.col(f"mean{i}"), F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(F.datediff(F.lit(day), F.col(f"last{i}").cast("date")), F.lit(0))
        .alias("days_since_last_order"),
        F.when(F.col(f"next{i}") > 0, 0).otherwise(1).alias("churned")) for i, day in enumerate(days)])
    return (joined.select("customer_id", "country", "signup_date", "marketing_opt_in", F.inline(snapshots))
            .where(F.col("signup_date").isNull() | (F.col("signup_date") < F.col("snapshot_date")))
            .select("snapshot_date", "customer_id", "country", "signup_date", "marketing_opt_in",
                    "total_orders", "avg_order_value", "days_since_last_order", "churned"))


def category_sales(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category (NULL as its own group): order lines, units and revenue.

    Revenue is quantity × price paid over lines with both present; lines whose
    product is unknown are left out. The catalog holds one row per product
    (adaptive execution broadcasts it when it is measured small), and the
    aggregate combines map-side, so a best-selling product holding a large
    share of the lines costs one partial row per task.
    """
    catalog = products.select("product_id", "category")
    lines = order_items.select("product_id", "quantity", "unit_price")
    return (lines.join(catalog, "product_id", "inner")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("order_lines"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
                 F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")),
                            F.lit(0)).cast("decimal(20,2)").alias("revenue")))
