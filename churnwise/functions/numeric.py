"""Numeric column helpers that keep NULL semantics explicit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(col: Column, lower=None, upper=None) -> Column:
    """Clamp to bounds; NULL stays NULL (``greatest`` would turn it into the bound)."""
    out = col
    if lower is not None:
        out = F.when(out < F.lit(lower), F.lit(lower)).otherwise(out)
    if upper is not None:
        out = F.when(out > F.lit(upper), F.lit(upper)).otherwise(out)
    return out


def nan_to_null(col: Column) -> Column:
    """Treat floating NaN as missing, as the pandas-based workflow did."""
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def log1p(col: Column) -> Column:
    """ln(1 + x) on the double value."""
    return F.log1p(col.cast("double"))


def sigmoid(col: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
