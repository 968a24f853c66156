"""Synthetic shop tables: shapes, keys and shares."""

import pytest
from pyspark.sql import functions as F

from churnwise.sources import synthetic


def _shares(df, col):
    n = df.count()
    return {r[col]: r["count"] / n for r in df.groupBy(col).count().collect()}


def test_customers(spark):
    df = synthetic.generate_customers(spark, 20_000)
    assert df.count() == 20_000 and df.select("customer_id").distinct().count() == 20_000
    shares = _shares(df, "country")
    assert shares["USA"] == pytest.approx(0.4, abs=0.02)
    assert _shares(df, "first_name")[None] == pytest.approx(0.1, abs=0.01)
    assert df.where(F.col("email") == synthetic.SHARED_EMAIL).count() == 200
    first, last = df.agg(F.min("signup_date"), F.max("signup_date")).first()
    assert (str(first), str(last)) == ("2020-01-01", "2024-01-01")
    again = synthetic.generate_customers(spark, 20_000).exceptAll(df).count()
    assert again == 0


def test_orders_and_items(spark):
    orders = synthetic.generate_orders(spark, 30_000, n_customers=1000)
    assert orders.agg(F.min("customer_id"), F.max("customer_id")).first() == (1, 1000)
    assert _shares(orders, "status")["completed"] == pytest.approx(0.7, abs=0.02)
    undated = orders.where(F.col("order_date").isNull()).count() / 30_000
    assert undated == pytest.approx(0.01, abs=0.004)
    lo, hi = orders.agg(F.min("order_total"), F.max("order_total")).first()
    assert 20 <= float(lo) and float(hi) <= 1000
    items = synthetic.generate_order_items(spark, 10_000, n_orders=30_000, n_products=50)
    q = items.agg(F.min("quantity"), F.max("quantity")).first()
    assert tuple(q) == (1, 4)
    products = synthetic.generate_products(spark, 500)
    assert _shares(products, "active")[True] == pytest.approx(0.9, abs=0.05)
