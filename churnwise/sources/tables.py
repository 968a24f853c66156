"""Reading the shop tables from a folder of Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from churnwise.schemas import SHOP_TABLES

SHOP_TABLE_NAMES = ["customers", "products", "customer_orders", "order_items", "score_requests"]
TASK_ROWS = 250_000  # rows that one task may have to tell apart in memory


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; Parquet keeps scans pruned and filtered."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names=None) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in (names or SHOP_TABLE_NAMES)}


def primary_key(table_name: str) -> str:
    return SHOP_TABLES[table_name][1]


def by_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df`` partitioned on ``key`` for a table of ``rows`` rows.

    Adaptive execution merges partitions until there are about as many as cores, so the memory
    of a task would grow with the table. A larger table therefore gets a fixed number of them.
    """
    parts = math.ceil(rows / TASK_ROWS)
    few = parts <= df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(key) if few else df.repartition(parts, key)


def drop_copies(df: DataFrame, key: str | None = None) -> DataFrame:
    """Remove exact repeated rows of a (projected) shop table.

    The exports promise that rows sharing ``customer_id`` (customers) or
    ``order_id`` (customer_orders) are identical copies, so after projecting
    the columns a job needs, ``distinct()`` keeps one row per key. Select
    first: columns that are not selected are then never read.

    With ``key``, rows are hash-partitioned on the key first and the
    duplicates removed inside each partition: one shuffle, after which the
    table stays partitioned on the key, so a later join or aggregation on it
    adds no exchange. Keys of copies are unique otherwise, so this shuffle
    carries no skew.
    """
    if key is None:
        return df.distinct()
    return by_key(df, key, df.count()).distinct()
