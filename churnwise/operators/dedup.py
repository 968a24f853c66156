"""Row and key deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnwise.operators.ordering import first_per_key


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove identical rows; NULLs compare equal, text compares exactly."""
    return df.distinct()


def dedup_by_key(df: DataFrame, key: str, order: list[str] | None = None) -> DataFrame:
    """Keep the first row per key in ascending ``order`` (NULLs first).

    ``order`` defaults to the remaining columns, so reruns agree whatever
    the file order or partitioning.
    """
    order = order or [c for c in df.columns if c != key]
    return first_per_key(df, [key], order)
