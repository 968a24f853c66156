"""Joins between shop tables and reference-integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.sources.tables import drop_copies

ORDER_COLUMNS = ["order_id", "order_date", "status", "order_total"]


def join_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Every (customer, order) pair, plus one row per customer without orders.

    Repeated rows count once; orders with a NULL or unknown customer do not
    appear. The pairs come from an inner join, which adaptive execution may
    split when one customer owns a large share of the orders (an outer join
    could only split its preserved side, here the customers). Customers
    without orders come from an anti join against the distinct ordering
    customer ids, which are combined map-side and so carry no skew.
    """
    # A plain distinct() leaves the join its own exchange, which a hot customer needs to be split.
    cust = customers.select("customer_id", "country").distinct()
    ords = drop_copies(orders.select("customer_id", *ORDER_COLUMNS), "order_id") \
        .where(F.col("customer_id").isNotNull())
    pairs = cust.join(ords, "customer_id", "inner")
    ordering = ords.select("customer_id").distinct()
    lonely = cust.join(ordering, "customer_id", "left_anti").select(
        "customer_id", "country",
        *[F.lit(None).cast(dict(orders.dtypes)[c]).alias(c) for c in ORDER_COLUMNS])
    return pairs.select("customer_id", "country", *ORDER_COLUMNS).unionByName(lonely)


# Relationship name -> (child table, child key, reference column, parent table, parent key).
RELATIONSHIPS = {
    "orders_customer": ("customer_orders", "order_id", "customer_id", "customers", "customer_id"),
    "items_order": ("order_items", "order_item_id", "order_id", "customer_orders", "order_id"),
    "items_product": ("order_items", "order_item_id", "product_id", "products", "product_id"),
}


def orphans(child: DataFrame, child_key: str, ref: str, parent: DataFrame,
            parent_key: str) -> DataFrame:
    """Distinct (child key, reference) whose non-NULL reference has no parent.

    The references without a parent are found among the distinct references, so
    a hot one counts once there; only then are the child rows that hold them picked.
    """
    refs = child.select(F.col(ref).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    missing = refs.join(parent.select(F.col(parent_key).alias("__ref")), "__ref", "left_anti")
    return (child.select(F.col(child_key).alias("child_key"), F.col(ref).alias("__ref"))
            .where(F.col("__ref").isNotNull())
            .join(missing, "__ref", "left_semi")
            .select("child_key", F.col("__ref").alias("missing_ref"))
            .distinct())


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan child rows for orders→customers and order lines→orders and →products."""
    out = None
    for name, (child, ckey, ref, parent, pkey) in RELATIONSHIPS.items():
        part = orphans(tables[child], ckey, ref, tables[parent], pkey).select(
            F.lit(name).alias("relationship"), "child_key", "missing_ref")
        out = part if out is None else out.unionByName(part)
    return out
