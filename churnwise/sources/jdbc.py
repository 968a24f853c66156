"""Parallel reads of a query result from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, query: str, key: str, lower: int, upper: int, partitions: int,
                 fetch_size: int = 10_000, **extra: str) -> dict[str, str]:
    """Reader options that split the query into ``partitions`` ranges of ``key``.

    The query is wrapped as a derived table so the database evaluates it
    once per range; rows outside [lower, upper] still land in the first or
    last range, so the bounds only shape the split.
    """
    options = {
        "url": url,
        "dbtable": f"({query}) AS q",
        "partitionColumn": key,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(partitions),
        "fetchsize": str(fetch_size),
    }
    options.update({k: str(v) for k, v in extra.items()})
    return options


def load_jdbc(spark: SparkSession, url: str, query: str, key: str, lower: int, upper: int,
              partitions: int, **extra: str) -> DataFrame:
    """Read ``query`` in parallel key ranges, one JDBC connection per range."""
    return spark.read.format("jdbc").options(
        **jdbc_options(url, query, key, lower, upper, partitions, **extra)).load()


def key_bounds(df: DataFrame, key: str) -> tuple[int, int]:
    """Minimum and maximum of ``key``, to size the ranges of a later read."""
    row = df.selectExpr(f"min({key}) AS lo", f"max({key}) AS hi").first()
    return int(row["lo"] or 0), int(row["hi"] or 0)
