"""Per-customer order statistics and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.numeric import nan_to_null
from churnwise.operators.quantiles import exact_quantile_table


def mean_as_double(column: str):
    """Mean of the non-NULL values: the exact sum as double over the count.

    ``avg`` of a decimal column would round to six decimals first.
    """
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def order_stats(orders: DataFrame) -> DataFrame:
    """Per customer: number of orders, latest order time, mean order value.

    An undated order counts but does not affect the latest time. The
    aggregate is partial before the shuffle, so a customer with a large
    share of all orders sends one row per map task, not all its orders.
    """
    return orders.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        F.max("order_date").alias("last_order_date"),
        mean_as_double("order_total").alias("avg_order_value"),
    )


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row, column and cell counts per table (repeated rows included)."""
    parts = []
    for name, df in tables.items():
        ncols = len(df.columns)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows"),
            F.lit(ncols).cast("int").alias("columns"),
            (F.col("rows") * F.lit(ncols)).cast("long").alias("cells")))
    return _union_all(parts)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing values per table and column, with the table's row count.

    One aggregate per table counts every column in a single scan.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)]
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
            for i, c in enumerate(df.columns)]))
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), stacked.alias("s"),
                                          F.col("__rows").alias("rows"))
                     .select("table_name", "s.column_name", "s.nulls", "rows"))
    return _union_all(parts)


def column_modes(df: DataFrame) -> DataFrame:
    """Most frequent non-NULL value of every column, written as text.

    Ties go to the smallest value in the column's own order (numbers by
    value, text by code point, false before true). All columns are stacked
    into (column, value) pairs and counted in one shuffle with map-side
    combining; the winner per column is then a ``min`` over
    (−count, value), also an aggregate, so no column is collected whole.
    """
    packed = []
    for c, dtype in df.dtypes:
        col = F.col(c)
        if dtype in ("boolean",):
            num_key, str_key = col.cast("int").cast("double"), F.lit(None).cast("string")
            text = F.when(col, F.lit("true")).when(~col, F.lit("false"))
        elif dtype.startswith(("tinyint", "smallint", "int", "bigint", "decimal", "double", "float")):
            num_key, str_key = col.cast("double"), F.lit(None).cast("string")
            text = col.cast("string")
        else:
            num_key, str_key = F.lit(None).cast("double"), col.cast("string")
            text = col.cast("string")
        packed.append(F.when(col.isNotNull(), F.struct(
            F.lit(c).alias("column_name"), num_key.alias("num_key"),
            str_key.alias("str_key"), text.alias("mode_value"))))
    stacked = df.select(F.explode(F.array(*packed)).alias("s")).where(F.col("s").isNotNull())
    counted = (stacked.groupBy("s.column_name", "s.num_key", "s.str_key", "s.mode_value")
               .agg(F.count(F.lit(1)).alias("frequency")))
    best = counted.groupBy("column_name").agg(F.min(F.struct(
        (-F.col("frequency")).alias("neg"), "num_key", "str_key", "mode_value", "frequency"
    )).alias("b")).select("column_name", "b.mode_value", "b.frequency")
    names = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(df.columns)], "position int, column_name string")
    return (names.join(best, "column_name", "left").orderBy("position")
            .select("column_name", "mode_value", "frequency"))


def mode_value(df: DataFrame, column: str):
    """The mode of one column as a Python value (None when the column is all NULL).

    Counted per distinct value with a map-side combined aggregate; only the
    winning value reaches the driver.
    """
    row = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col(column).alias("v"))).alias("m"))
           .first())
    return None if row is None or row["m"] is None else row["m"]["v"]


DESCRIBE_STATS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column."""
    spark = df.sparkSession
    vals = {c: nan_to_null(F.col(c)) for c in columns}
    aggs = []
    for c, v in vals.items():
        aggs += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    base = df.agg(*aggs).first()
    quart = exact_quantile_table(df, columns, [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        q = quart[c] or [None, None, None]
        n = base[f"{c}__count"]
        std = base[f"{c}__std"] if n and n >= 2 else None
        stats = [float(n), base[f"{c}__mean"], std, base[f"{c}__min"], q[0], q[1], q[2],
                 base[f"{c}__max"]]
        for name, value in zip(DESCRIBE_STATS, stats):
            rows.append((c, name, None if value is None else float(value)))
    return spark.createDataFrame(rows, "column_name string, statistic string, value double")


def correlation_pairs(df: DataFrame, columns: list[str]) -> dict[tuple[str, str], float | None]:
    """|Pearson r| of every pair over rows where both are present, in one aggregate.

    A constant column or fewer than two rows gives None (never an error):
    the deviations are taken over the pair-complete rows and divided with
    ``try_divide``.
    """
    vals = {c: nan_to_null(F.col(c)) for c in columns}
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    for i, (a, b) in enumerate(pairs):
        both = vals[a].isNotNull() & vals[b].isNotNull()
        xa, xb = F.when(both, vals[a]), F.when(both, vals[b])
        aggs.append(F.try_divide(F.covar_samp(xa, xb),
                                 F.stddev_samp(xa) * F.stddev_samp(xb)).alias(f"p{i}"))
    row = df.agg(*aggs).first()
    out = {}
    for i, (a, b) in enumerate(pairs):
        r = row[f"p{i}"]
        if r is not None and r == r:
            r = min(abs(float(r)), 1.0)
        else:
            r = None
        if r is not None and a == b:
            r = 1.0
        out[(a, b)] = out[(b, a)] = r
    return out


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ordered pair (a, b), the diagonal included: ``abs_corr``."""
    pairs = correlation_pairs(df, columns)
    rows = [(a, b, pairs[(a, b)]) for a in columns for b in columns]
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, abs_corr double")


def histogram_counts(df: DataFrame, column: str, edges: list[float]) -> DataFrame:
    """Counts per bin [lo, hi), the last bin closed; empty bins give 0.

    Values outside [edges[0], edges[-1]] are not counted. The bin index is
    a plain expression, so counting is one partial aggregate over at most
    ``len(edges) - 1`` groups.
    """
    spark = df.sparkSession
    v = nan_to_null(F.col(column))
    nbins = len(edges) - 1
    in_range = (v >= F.lit(float(edges[0]))) & (v <= F.lit(float(edges[-1])))
    bin_expr = F.lit(0)
    for e in edges[1:-1]:
        bin_expr = bin_expr + F.when(v >= F.lit(float(e)), 1).otherwise(0)
    bin_expr = bin_expr.cast("int")
    counts = (df.select(bin_expr.alias("bin")).where(in_range)
              .groupBy("bin").agg(F.count(F.lit(1)).alias("orders")))
    bins = spark.createDataFrame([(i, float(edges[i]), float(edges[i + 1])) for i in range(nbins)],
                                 "bin int, lower double, upper double")
    return (bins.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["order_stats", "table_shape", "null_counts", "column_modes", "mode_value",
           "describe_numeric", "correlation_pairs", "correlation_matrix", "histogram_counts",
           "mean_as_double"]
