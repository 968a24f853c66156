"""Schema-level operators: names, required columns, numeric columns, feature vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def normalized_name(name: str) -> str:
    """Trimmed, lower-cased, each remaining space turned into '_'."""
    return name.strip().lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized name; data is untouched."""
    return df.toDF(*[normalized_name(c) for c in df.columns])


def column_name_report(df: DataFrame) -> DataFrame:
    """One row per column in position order: original and normalized name."""
    rows = [(i, c, normalized_name(c)) for i, c in enumerate(df.columns)]
    return df.sparkSession.createDataFrame(
        rows, "position int, original_name string, normalized_name string")


def missing_columns(df: DataFrame, required) -> list[str]:
    present = set(df.columns)
    return sorted(set(required) - present)


def require_columns(df: DataFrame, required) -> DataFrame:
    """Fail with the sorted list of missing columns; return ``df`` unchanged.

    Only the schema is inspected: no Spark job runs.
    """
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"The table lacks the columns {missing}")
    return df


def required_column_report(df: DataFrame, required) -> DataFrame:
    """One row per required column, sorted by name: ``column_name``, ``present``."""
    present = set(df.columns)
    rows = [(c, c in present) for c in sorted(set(required))]
    return df.sparkSession.createDataFrame(rows, "column_name string, present boolean")


def rows_each(df: DataFrame) -> Column:
    """How many equal rows each row of ``df`` stands for: its column ``rows`` if it has one, else 1."""
    return F.col("rows") if "rows" in df.columns else F.lit(1)


def drop_columns(df: DataFrame, columns, if_present: bool = False) -> DataFrame:
    """Drop columns; fail when one is absent unless ``if_present``."""
    if not if_present:
        require_columns(df, columns)
    return df.drop(*columns)


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer, decimal and floating columns in schema order; booleans excluded."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def numeric_column_report(df: DataFrame) -> DataFrame:
    rows = [(i, c) for i, c in enumerate(numeric_columns(df))]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string")


def select_numeric_columns(df: DataFrame) -> DataFrame:
    return df.select(*numeric_columns(df))


def feature_columns(df: DataFrame, key: str = "customer_id", label: str = "churned") -> list[str]:
    """Every column but the key and the label, in table order."""
    return [c for c in df.columns if c not in (key, label)]


def split_features_label(df: DataFrame, key: str = "customer_id",
                         label: str = "churned") -> DataFrame:
    """Per row: ``features`` = all other columns as doubles, ``label`` as double.

    A NULL feature fails the job (``assert_true`` inside the projection), so
    no row is silently dropped or imputed.
    """
    feats = feature_columns(df, key, label)
    values = [F.col(c).cast("double") for c in feats]
    no_nulls = F.assert_true(
        F.lit(True) if not values else ~F.exists(F.array(*values), lambda x: x.isNull()),
        F.lit("NULL feature value: features must be complete"))
    return df.select(
        F.col(key),
        F.when(no_nulls.isNull(), F.array(*values)).alias("features"),
        F.col(label).cast("double").alias("label"))
