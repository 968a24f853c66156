"""Data-quality checks. Each returns a report DataFrame; strict forms raise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.joins import RELATIONSHIPS

# Known order statuses, as exact text.
ORDER_STATUSES = ["completed", "cancelled", "returned", "pending"]
CHURN_LABELS = [0, 1]


class ValidationError(ValueError):
    """A quality gate failed."""


def check_not_empty(tables: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    """One row per table: ``row_count`` and ``passed`` (row_count > 0)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed"))
        for name, df in tables.items()]
    out = _union(parts)
    if strict:
        for name, df in tables.items():
            if df.isEmpty():
                raise ValidationError(f"table {name} has no rows")
    return out


def count_disallowed(df: DataFrame, column: str, allowed: list) -> DataFrame:
    """Rows whose value is NULL or outside ``allowed``."""
    c = F.col(column)
    return df.agg(F.count_if(c.isNull() | ~c.isin(*allowed)).alias("bad_rows"))


def check_allowed_values(checks: dict[str, tuple[DataFrame, str, list]]) -> DataFrame:
    """One row per named check: ``bad_rows`` and ``passed``."""
    parts = [count_disallowed(df, col, allowed).select(
        F.lit(name).alias("check_name"), "bad_rows", (F.col("bad_rows") == 0).alias("passed"))
        for name, (df, col, allowed) in checks.items()]
    return _union(parts)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values (NULL as its own value) in two or more rows, with their count.

    A map-side combined count per key: a key held by a large share of the
    rows costs one partial row per task.
    """
    return (df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_primary_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: NULL keys, distinct non-NULL keys in more than one row, ``passed``."""
    parts = []
    for name, (df, key) in tables.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).alias("repeated_values"))
            .select(F.lit(name).alias("table_name"), F.col("null_keys").cast("long"),
                    F.col("repeated_values").cast("long"),
                    ((F.col("null_keys") == 0) & (F.col("repeated_values") == 0)).alias("passed")))
    return _union(parts)


def validation_report(df: DataFrame, key: str = "customer_id", label: str = "churned") -> DataFrame:
    """One row: row_count, bad_labels, repeated_keys (rows beyond the first per key,
    NULL keys counting as one value) and passed."""
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label).isNull() | ~F.col(label).isin(*CHURN_LABELS)).alias("bad"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("bad"), F.lit(0)).cast("long").alias("bad_labels"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated_keys"),
    ).withColumn("passed", (F.col("row_count") > 0) & (F.col("bad_labels") == 0)
                 & (F.col("repeated_keys") == 0))


def enforce(report_row) -> None:
    """Raise on the first failed check, in the order empty, labels, keys."""
    if report_row["row_count"] == 0:
        raise ValidationError("The feature table is empty: it has no rows")
    if report_row["bad_labels"] > 0:
        raise ValidationError("Some labels are not 0 or 1")
    if report_row["repeated_keys"] > 0:
        raise ValidationError("Some customers have duplicate rows")


def validate_features(df: DataFrame, strict: bool = True) -> DataFrame:
    """The quality gate on model input; the report is one small row."""
    report = validation_report(df)
    if strict:
        enforce(report.first())
    return report


def data_quality_report(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Key and reference defects per table: NULL keys, exact copies,
    conflicting keys and orphan references, as ``failing_rows`` and ``passed``."""
    parts = [_key_defects(name, tables[name], key) for name, key in keys.items()]
    orphan_checks = {"orders_customer": ("customer_orders", "orphan_customer"),
                     "items_order": ("order_items", "orphan_order"),
                     "items_product": ("order_items", "orphan_product")}
    for rel, (table, check) in orphan_checks.items():
        child, _, ref, parent, pkey = RELATIONSHIPS[rel]
        # Rows are counted per reference first, so a hot one is a single row in the join.
        refs = (tables[child].where(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("__ref"))
                .agg(F.count(F.lit(1)).alias("n")))
        n = refs.join(tables[parent].select(F.col(pkey).alias("__ref")), "__ref", "left_anti").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
        parts.append(n.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                              F.col("n").cast("long").alias("failing_rows")))
    return _union(parts).withColumn("passed", F.col("failing_rows") == 0)


def _key_defects(name: str, df: DataFrame, key: str) -> DataFrame:
    """NULL keys, exact copies and conflicting keys of one table, from one count per distinct row."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = per_row.groupBy(F.col(key).alias("__key")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("__copies").alias("n"))
    has_key = F.col("__key").isNotNull()
    defects = {"null_key": F.when(~has_key, F.col("n")),
               "exact_copies": F.col("n") - F.col("variants"),
               "conflicting_key": F.when(has_key & (F.col("variants") > 1), F.col("variants"))}
    totals = per_key.agg(*[F.coalesce(F.sum(rows), F.lit(0)).cast("long").alias(check) for check, rows in defects.items()])
    return totals.select(F.lit(name).alias("table_name"), F.inline(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.col(check).alias("failing_rows")) for check in defects])))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
