"""Distributed synthetic shop tables for load and scale tests.

Each generator takes a row count and a seed and builds its table from
``spark.range`` with per-column seeded hashes, so any size is produced in
parallel without a driver-side random stream, and reruns give the same rows.
The distributions follow the shop's original data generator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.hashing import seeded_uniform

# First names, last names, countries, opt-in flags, categories and statuses with
# their shares; None stands for a missing value.
FIRST_NAMES = [("John", 0.3), ("Jane", 0.3), ("Alex", 0.2), ("Sam", 0.1), (None, 0.1)]
LAST_NAMES = [("Doe", 0.4), ("Smith", 0.3), ("Brown", 0.2), (None, 0.1)]
COUNTRIES = [("USA", 0.4), ("UK", 0.2), ("India", 0.2), ("Germany", 0.1), ("Canada", 0.1)]
OPT_IN = [(True, 0.6), (False, 0.3), (None, 0.1)]
CATEGORIES = [("Electronics", 0.4), ("Clothing", 0.3), ("Home", 0.2), (None, 0.1)]
STATUSES = [("completed", 0.7), ("cancelled", 0.1), ("returned", 0.1), ("pending", 0.1)]
# Every hundredth customer shares one address.
SHARED_EMAIL = "duplicate@example.com"
SIGNUP_RANGE = (dt.date(2020, 1, 1), dt.date(2024, 1, 1))
ORDER_RANGE = (dt.datetime(2023, 1, 1), dt.datetime(2024, 8, 22))
ORDER_DATE_MISSING = 0.01
PRODUCT_ACTIVE = 0.9
PRICE_RANGE = (10.0, 500.0)
ORDER_TOTAL_RANGE = (20.0, 1000.0)
QUANTITY_RANGE = (1, 4)


def _u(seed: int, salt: str) -> Column:
    return seeded_uniform(seed, F.col("id"), salt=f"{salt}:")


def weighted_choice(u: Column, choices: list[tuple]) -> Column:
    """The value whose cumulative share first exceeds the uniform ``u``."""
    out, acc = None, 0.0
    for value, share in choices[:-1]:
        acc += share
        lit = F.lit(value)
        out = F.when(u < acc, lit) if out is None else out.when(u < acc, lit)
    last = F.lit(choices[-1][0])
    return last if out is None else out.otherwise(last)


def _uniform_between(u: Column, lo: float, hi: float, scale: int = 2) -> Column:
    return F.round(F.lit(lo) + u * F.lit(hi - lo), scale)


def _spaced(n: int, span: float) -> Column:
    """0 for the first row rising evenly to ``span`` for the last."""
    return (F.col("id") - 1) * F.lit(span / max(n - 1, 1))


def generate_customers(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    days = (SIGNUP_RANGE[1] - SIGNUP_RANGE[0]).days
    i = F.col("id") - 1
    return spark.range(1, n + 1).select(
        F.col("id").alias("customer_id"),
        weighted_choice(_u(seed, "first"), FIRST_NAMES).cast("string").alias("first_name"),
        weighted_choice(_u(seed, "last"), LAST_NAMES).cast("string").alias("last_name"),
        F.when(i % 100 == 0, F.lit(SHARED_EMAIL))
        .otherwise(F.concat(F.lit("user"), i.cast("string"), F.lit("@example.com"))).alias("email"),
        F.date_add(F.lit(SIGNUP_RANGE[0]), F.floor(_spaced(n, days)).cast("int")).alias("signup_date"),
        weighted_choice(_u(seed, "country"), COUNTRIES).cast("string").alias("country"),
        weighted_choice(_u(seed, "opt_in"), OPT_IN).cast("boolean").alias("marketing_opt_in"))


def generate_products(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    return spark.range(1, n + 1).select(
        F.col("id").alias("product_id"),
        F.concat(F.lit("Product_"), F.col("id").cast("string")).alias("product_name"),
        weighted_choice(_u(seed, "category"), CATEGORIES).cast("string").alias("category"),
        _uniform_between(_u(seed, "price"), *PRICE_RANGE).cast("decimal(10,2)").alias("unit_price"),
        (_u(seed, "active") < F.lit(PRODUCT_ACTIVE)).alias("active"))


def generate_orders(spark: SparkSession, n: int, n_customers: int, seed: int = 42) -> DataFrame:
    seconds = (ORDER_RANGE[1] - ORDER_RANGE[0]).total_seconds()
    placed = F.timestamp_add("SECOND", F.floor(_spaced(n, seconds)).cast("long"),
                             F.lit(ORDER_RANGE[0].isoformat(sep=" ")).cast("timestamp_ntz"))
    return spark.range(1, n + 1).select(
        F.col("id").alias("order_id"),
        (F.floor(_u(seed, "customer") * n_customers) + 1).cast("long").alias("customer_id"),
        F.when(_u(seed, "undated") >= F.lit(ORDER_DATE_MISSING), placed).alias("order_date"),
        weighted_choice(_u(seed, "status"), STATUSES).cast("string").alias("status"),
        _uniform_between(_u(seed, "total"), *ORDER_TOTAL_RANGE).cast("decimal(12,2)").alias("order_total"))


def generate_order_items(spark: SparkSession, n: int, n_orders: int, n_products: int,
                         seed: int = 42) -> DataFrame:
    lo, hi = QUANTITY_RANGE
    return spark.range(1, n + 1).select(
        F.col("id").alias("order_item_id"),
        (F.floor(_u(seed, "order") * n_orders) + 1).cast("long").alias("order_id"),
        (F.floor(_u(seed, "product") * n_products) + 1).cast("long").alias("product_id"),
        (F.floor(_u(seed, "quantity") * (hi - lo + 1)) + lo).cast("int").alias("quantity"),
        _uniform_between(_u(seed, "item_price"), *PRICE_RANGE).cast("decimal(10,2)").alias("unit_price"))
