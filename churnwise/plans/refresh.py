"""Customer features kept current from newly delivered orders alone.

What an update needs is stored: per customer the number, value and latest date of its orders,
and the ids of the orders counted so far. An order that arrives late, again or in another
delivery therefore counts once, and no earlier order is read again. Ids are stored in blocks
of neighbouring ids, so an update reads only the blocks that its own orders fall into.

All parts of an update become visible together, with the record that names its version. An
update that fails on the way leaves nothing behind that a later one would read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.plans.churn import clean_orders, features_from_stats
from churnwise.session import stored
from churnwise.sources import versions
from churnwise.sources.feature_column import path_exists

IDS_PER_BLOCK = 1_000_000


def refresh_customer_features(store: str, customers: DataFrame, delivery: DataFrame, number: int, as_of) -> DataFrame:
    """Add one delivery of orders to the features in ``store`` and return them all.

    The features are those of ``customer_features`` over all orders delivered so far, and
    ``last_delivery``, the highest ``number`` that brought a new completed order for the
    customer (0 if none). A delivery without any new completed order changes nothing. The
    store must be updated by one job at a time.
    """
    spark = customers.sparkSession
    orders = f"{store.rstrip('/')}/orders"
    counted = clean_orders(delivery, completed_only=True).withColumn("block", F.floor(F.col("order_id") / IDS_PER_BLOCK))
    current = versions.current_version(spark, store) if path_exists(spark, f"{store.rstrip('/')}/current") else None
    if current and path_exists(spark, orders):
        counted = stored(counted, "delivery")
        blocks = [r["block"] for r in counted.select("block").distinct().collect()]
        known = spark.read.parquet(orders).where(F.col("block").isin(blocks))
        # Ids of an update that never became current don't count.
        known = known.join(F.broadcast(versions.published_versions(spark, store)), "version", "left_semi")
        counted = counted.join(known.select("order_id"), "order_id", "left_anti")
    fresh = stored(counted, "new_orders")
    if current and fresh.isEmpty():
        return spark.read.parquet(f"{current}/features")

    added = fresh.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"), F.sum("order_total").cast("decimal(38,2)").alias("value"),
        F.count("order_total").alias("valued"), F.max("order_date").alias("last_order_date"), F.lit(number).alias("last_delivery"))
    if current:
        added = (spark.read.parquet(f"{current}/state").unionByName(added).groupBy("customer_id").agg(
            F.sum("total_orders").alias("total_orders"), F.sum("value").cast("decimal(38,2)").alias("value"),
            F.sum("valued").alias("valued"), F.max("last_order_date").alias("last_order_date"),
            F.max("last_delivery").alias("last_delivery")))
    version = versions.new_version(store)
    name = version.rsplit("/", 1)[1]
    fresh.select("order_id", "block", F.lit(name).alias("version")).write.mode("append").partitionBy("block", "version").parquet(orders)
    added.write.parquet(f"{version}/state")
    stats = spark.read.parquet(f"{version}/state").withColumn(
        "avg_order_value", F.try_divide(F.col("value").cast("double"), "valued"))
    features = features_from_stats(customers, stats, as_of, F.coalesce("last_delivery", F.lit(0)).alias("last_delivery"))
    features.write.parquet(f"{version}/features")
    versions.make_current(spark, store, version)
    return spark.read.parquet(f"{version}/features")
