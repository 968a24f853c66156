"""A registry of trained models: what each version learned from, and which one is in production.

Both tables are append-only. A version is never changed, and the promotion recorded last says
which version is in production, so a replaced model stays loadable.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.feature_column import path_exists

MODELS = ("version int, trained_as_of date, model_name string, params map<string,string>, accuracy double, "
          "baseline_customers bigint, model_path string, baseline_path string")
PROMOTIONS = "promoted_at bigint, version int"


def _table(spark: SparkSession, registry: str, name: str, schema: str) -> DataFrame:
    path = f"{registry.rstrip('/')}/{name}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def registered_models(spark: SparkSession, registry: str) -> DataFrame:
    """Every version with ``in_production``, true for one at most."""
    live = production_version(spark, registry)
    return _table(spark, registry, "models", MODELS).withColumn("in_production", F.col("version").eqNullSafe(F.lit(live)))


def register(spark: SparkSession, registry: str, trained_as_of: dt.date, model_name: str, params: dict[str, str],
             accuracy: float, baseline_customers: int, model_path: str, baseline_path: str) -> int:
    """Add a trained model and return its version, one above the last."""
    last = _table(spark, registry, "models", MODELS).agg(F.max("version")).first()[0]
    version = (last or 0) + 1
    row = (version, trained_as_of, model_name, params, accuracy, baseline_customers, model_path, baseline_path)
    spark.createDataFrame([row], MODELS).coalesce(1).write.mode("append").parquet(f"{registry.rstrip('/')}/models")
    return version


def promote(spark: SparkSession, registry: str, version: int) -> None:
    """Put a registered version into production in place of the one before."""
    if registered_models(spark, registry).where(F.col("version") == version).isEmpty():
        raise ValueError(f"{registry} has no version {version}")
    spark.createDataFrame([(time.time_ns(), version)], PROMOTIONS).coalesce(1).write.mode("append").parquet(
        f"{registry.rstrip('/')}/promotions")


def production_version(spark: SparkSession, registry: str) -> int | None:
    """The version in production, or None."""
    newest = _table(spark, registry, "promotions", PROMOTIONS).orderBy(F.desc("promoted_at")).first()
    return newest["version"] if newest else None
