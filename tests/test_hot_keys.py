"""Results stay exact when one key holds a third of all rows."""

import datetime as dt
import tempfile

import duckdb
from pyspark.sql import functions as F

from churnwise import catalog, catalog_sql
from churnwise.plans import churn_sql
from churnwise.sources import tables

from .helpers import assert_same


def _skewed_folder(spark, source: str) -> str:
    """Copy the small tables, then give customer 7 a third of all orders and
    product 3 a third of all order lines (repeated rows included)."""
    out = tempfile.mkdtemp(prefix="churnwise-hot-")
    for name in ("customers", "products", "score_requests"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    orders = spark.read.parquet(f"{source}/customer_orders.parquet")
    n = orders.count()
    hot = (spark.range(n // 2).select(
        (F.col("id") + 10_000_000).alias("order_id"), F.lit(7).cast("long").alias("customer_id"),
        (F.lit(dt.datetime(2024, 1, 1)) + F.expr("make_interval(0, 0, 0, 0, 0, 0, id)"))
        .cast("timestamp_ntz").alias("order_date"),
        F.when(F.col("id") % 3 == 0, "completed").otherwise("cancelled").alias("status"),
        (F.col("id") % 500).cast("decimal(12,2)").alias("order_total")))
    orders.unionByName(hot).unionByName(hot.limit(50)).write.parquet(f"{out}/customer_orders.parquet")
    items = spark.read.parquet(f"{source}/order_items.parquet")
    m = items.count()
    hot_items = spark.range(m // 2).select(
        (F.col("id") + 50_000_000).alias("order_item_id"), (F.col("id") % 1000 + 1).alias("order_id"),
        F.lit(3).cast("long").alias("product_id"), F.lit(1).alias("quantity"),
        F.lit(9.99).cast("decimal(10,2)").alias("unit_price"))
    items.unionByName(hot_items).write.parquet(f"{out}/order_items.parquet")
    return out


def test_hot_customer_and_product(spark, small):
    folder = _skewed_folder(spark, small)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("customers", "products", "customer_orders", "order_items", "score_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name, sql in [("churn_report_preaggregated", churn_sql.CHURN_REPORT_PREAGGREGATED_SQL),
                      ("customer_features", churn_sql.CUSTOMER_FEATURES_SQL),
                      ("join_customer_orders", churn_sql.JOIN_CUSTOMER_ORDERS_SQL),
                      ("foreign_key_orphans", catalog_sql.FOREIGN_KEY_ORPHANS_SQL),
                      ("check_primary_keys", catalog_sql.CHECK_PRIMARY_KEYS_SQL)]:
        assert_same(getattr(catalog, name)(spark, folder), con, sql)


def test_tasks_of_a_larger_table_hold_no_more_rows(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    rows = spark.range(3_000)
    once = tables.drop_copies(rows.union(rows), "id").withColumn("part", F.spark_partition_id())
    sizes = [r["count"] for r in once.groupBy("part").count().collect()]
    assert sum(sizes) == 3_000 and max(sizes) < 200
