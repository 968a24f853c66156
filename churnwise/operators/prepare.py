"""Learned preparation steps: correlation pruning, IQR fences, standardization.

Each step is split into a fit, which runs one aggregate and returns a small
Python state (column list, two fences, per-column mean and deviation), and an
apply, which is a projection or filter with those values as literals. Only
statistics reach the driver; rows never do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.aggregates import correlation_pairs
from churnwise.operators.quantiles import exact_quantile_values

CORRELATION_THRESHOLD = 0.95
IQR_FACTOR = 1.5


def fit_prune_correlated(df: DataFrame, columns: list[str],
                         threshold: float = CORRELATION_THRESHOLD) -> list[dict]:
    """Per candidate in order: its largest |r| with an earlier column and whether it drops.

    A column drops when any earlier column, dropped or not, correlates with
    it above ``threshold``; undefined correlations never drop.
    """
    pairs = correlation_pairs(df, columns)
    report = []
    for j, c in enumerate(columns):
        earlier = [pairs[(columns[i], c)] for i in range(j)]
        defined = [r for r in earlier if r is not None]
        best = max(defined) if defined else None
        report.append({"column_name": c, "position": j, "max_abs_corr_with_earlier": best,
                       "dropped": bool(best is not None and best > threshold)})
    return report


def prune_report(df: DataFrame, columns: list[str],
                 threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    rows = [(r["column_name"], r["position"], r["max_abs_corr_with_earlier"], r["dropped"])
            for r in fit_prune_correlated(df, columns, threshold)]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, position int, max_abs_corr_with_earlier double, dropped boolean")


def prune_correlated(df: DataFrame, columns: list[str],
                     threshold: float = CORRELATION_THRESHOLD) -> tuple[DataFrame, list[str]]:
    """Drop the correlated columns; returns the table and the dropped names."""
    dropped = [r["column_name"] for r in fit_prune_correlated(df, columns, threshold) if r["dropped"]]
    return df.drop(*dropped), dropped


def fit_iqr_fences(df: DataFrame, column: str, factor: float = IQR_FACTOR) -> tuple[float, float]:
    """(Q1 − factor·IQR, Q3 + factor·IQR) from exact interpolated quartiles."""
    q = exact_quantile_values(df, column, [0.25, 0.75])
    if q is None:
        raise ValueError(f"column {column!r} has no values to fit fences on")
    iqr = q[1] - q[0]
    return q[0] - factor * iqr, q[1] + factor * iqr


def apply_fences(df: DataFrame, column: str, fences: tuple[float, float]) -> DataFrame:
    """Keep rows with lo ≤ value ≤ hi (inclusive); NULL falls out."""
    lo, hi = fences
    return df.where(F.col(column).between(F.lit(float(lo)), F.lit(float(hi))))


def filter_iqr_outliers(df: DataFrame, column: str, factor: float = IQR_FACTOR) -> DataFrame:
    return apply_fences(df, column, fit_iqr_fences(df, column, factor))


def fit_standard_scaler(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Per column: mean and population standard deviation of the non-NULL values."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(columns)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def standardized(column: str, mean: float | None, std: float | None):
    """(x − mean) / std; 0 when the deviation is 0; NULL stays NULL."""
    x = F.col(column).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(mean))) / F.lit(float(std))


def standardize(df: DataFrame, columns: list[str], suffix: str = "_z") -> DataFrame:
    """Add ``{column}{suffix}`` z-scores learned from ``df`` itself."""
    stats = fit_standard_scaler(df, columns)
    return df.select("*", *[standardized(c, *stats[c]).alias(f"{c}{suffix}") for c in columns])
