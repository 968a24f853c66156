"""Cross-sell offers from products that are ordered together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.plans.churn import COMPLETED


def cross_sell_offers(customers: DataFrame, products: DataFrame, orders: DataFrame,
                      order_items: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Per buyer: the active, never-bought product most often ordered with one that they bought.

    A purchase is a line of a completed order with a known product. Ties go
    to the smaller offer, then the smaller bought product; buyers without any
    candidate get NULLs. ``stored`` writes a table and reads it back.

    A buyer of k products needs at most the k best partners of each: of those,
    at most k − 1 are bought already. So candidates stay few even for products
    that were ordered with the whole catalog. Places fall into bands that double
    in width, and a buyer meets only the bands up to k: a popular product's many
    buyers never meet all of its partners.
    """
    completed = orders.where(F.col("status") == COMPLETED).select("order_id", "customer_id").distinct()
    catalog = products.select("product_id", (F.col("active") == F.lit(True)).alias("active")).distinct()
    lines = order_items.select("order_id", "product_id").distinct()
    lines = stored(lines.join(completed, "order_id").join(catalog, "product_id"), "purchase_lines")

    baskets = lines.select("order_id", F.col("product_id").alias("bought"))
    offered = lines.where("active").select("order_id", F.col("product_id").alias("offer"))
    together = (baskets.join(offered, "order_id").where(F.col("bought") != F.col("offer"))
                .groupBy("bought", "offer").agg(F.count(F.lit(1)).alias("n")))
    # A product has at most as many partners as the catalog has products.
    best_first = Window.partitionBy("bought").orderBy(F.desc("n"), "offer")
    # Stored, so that the join below can split the buyers of a very popular product.
    partners = stored(together.withColumn("place", F.row_number().over(best_first)), "partners")

    bought = lines.select("customer_id", F.col("product_id").alias("bought")).distinct()
    bought = bought.join(customers.select("customer_id").distinct(), "customer_id")
    bought = stored(bought, "bought_products")
    kinds = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("kinds"))
    buyers = stored(bought.join(kinds, "customer_id"), "buyers")
    bands = F.explode(F.sequence(F.lit(1), F.length(F.bin("kinds"))))
    candidates = (buyers.withColumn("band", bands).join(partners.withColumn("band", F.length(F.bin("place"))), ["bought", "band"])
                  .where(F.col("place") <= F.col("kinds")))
    fresh = candidates.join(bought.withColumnRenamed("bought", "offer"), ["customer_id", "offer"], "left_anti")
    best = fresh.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("n")).alias("fewer"), "offer", "bought")).alias("best"))
    return kinds.join(best, "customer_id", "left").select(
        "customer_id", F.col("best.offer").alias("product_id"),
        F.col("best.bought").alias("bought_product_id"), (-F.col("best.fewer")).alias("orders_together"))
