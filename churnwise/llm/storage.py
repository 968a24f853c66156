"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import fresh_path

BROADCAST_BYTES = 32 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return the stored table.

    The stored table cuts the lineage, survives lost executors, and has a known size,
    so later joins can choose a broadcast by that size.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_below(df: DataFrame, size: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast if its ``size``, measured in bytes, is below ``limit``."""
    return F.broadcast(df) if size < limit else df


def hashed_sample(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """The ``rows`` rows with the smallest hashes of ``columns``, or all if there are fewer.

    A threshold first leaves about four times as many, so that the final choice never
    gathers more than that in one task, however many tasks read the table.
    """
    total, steps = df.count(), 1 << 30
    at = F.xxhash64(*columns)
    if total > 4 * rows:
        df = df.where(F.pmod(at, F.lit(steps)) < max(1, steps * 4 * rows // total))
    return df.withColumn("at", F.pmod(at, F.lit(steps))).orderBy("at", *columns).limit(rows).drop("at")


def partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
