"""Opt-in stand-ins for missing training columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.hashing import seeded_uniform

BACKFILL_SEED = 42
# Stand-in order counts are whole numbers from 1 to 49; about 30% of labels are 1.
ORDERS_LOW, ORDERS_HIGH = 1, 49
CHURN_SHARE = 0.3


def backfill_missing_columns(df: DataFrame, key: str = "customer_id",
                             seed: int = BACKFILL_SEED) -> DataFrame:
    """Add ``total_orders`` and ``churned`` only when absent, from seeded key hashes.

    Existing columns are never replaced; reruns give the same values.
    """
    out = df
    if "total_orders" not in out.columns:
        u = seeded_uniform(seed, F.col(key), salt="orders:")
        span = ORDERS_HIGH - ORDERS_LOW + 1
        out = out.withColumn("total_orders",
                             (F.floor(u * span) + ORDERS_LOW).cast("long"))
    if "churned" not in out.columns:
        u = seeded_uniform(seed, F.col(key), salt="churned:")
        out = out.withColumn("churned", F.when(u < CHURN_SHARE, 1).otherwise(0).cast("int"))
    return out
