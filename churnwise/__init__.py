"""churnwise: customer-retention analytics on Spark.

Turns shop tables (customers, products, customer_orders, order_items) and a
log of scoring requests into per-customer features and churn labels, profiles,
cleans and validates them, trains and compares MLlib classifiers, scores
customers in batch or as a stream, sorts them into risk tiers and watches
feature drift with the population stability index.

Everything is expressed with DataFrame, SQL, MLlib and Structured Streaming
operations, so the work is partitioned and shuffled by Spark and grows with
the cluster.
"""

__all__ = ["session"]
