"""Category dictionaries, category codes and mode imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.ordering import sequential_index
from churnwise.sources import versions
from churnwise.sources.feature_column import path_exists

MISSING_CODE = -1


def category_dictionary(df: DataFrame, column: str, value_name: str | None = None,
                        code_name: str = "code") -> DataFrame:
    """Distinct non-NULL values of ``column`` numbered 0..n−1 in code-point order.

    Values are compared exactly (case, spaces and accents matter). The
    numbering is a distributed sorted index, so it never depends on row
    order or partitioning and no single task has to hold all values.
    """
    value_name = value_name or column
    values = df.select(F.col(column).alias(value_name)).where(F.col(value_name).isNotNull()).distinct()
    return (sequential_index(values, [value_name], code_name)
            .select(value_name, F.col(code_name).cast("int").alias(code_name)))


def extend_dictionary(df: DataFrame, column: str, store: str, training: int) -> DataFrame:
    """Add the values of ``column`` that the dictionary in ``store`` lacks, and return it whole.

    Values keep their codes for good, even when ``df`` no longer has them. New ones get the
    next codes in code-point order and ``added_in``, the number of this training. Each
    training stores a version of its own; earlier ones stay readable.
    """
    spark = df.sparkSession
    schema = f"{column} string, code int, added_in int"
    known = (versions.current(spark, store) if path_exists(spark, f"{store.rstrip('/')}/current")
             else spark.createDataFrame([], schema))
    seen = df.select(column).where(F.col(column).isNotNull()).distinct()
    new = sequential_index(seen.join(known, column, "left_anti"), [column], "code")
    new = new.select(column, (F.col("code") + known.count()).cast("int").alias("code"), F.lit(training).alias("added_in"))
    return versions.publish(known.unionByName(new), store)


def encode_with_dictionary(df: DataFrame, column: str, dictionary: DataFrame,
                           out: str, missing_code: int | None = MISSING_CODE) -> DataFrame:
    """Add ``out`` = the dictionary code of ``column``; unknown or NULL gives ``missing_code``.

    A plain left join: adaptive execution turns it into a broadcast join
    when the dictionary's measured size is under the broadcast threshold and
    keeps a shuffle join otherwise.
    """
    d = dictionary.toDF("__value", "__code")
    joined = df.join(d, df[column] == d["__value"], "left")
    code = F.col("__code") if missing_code is None else F.coalesce("__code", F.lit(missing_code))
    return joined.withColumn(out, code.cast("int")).drop("__value", "__code")


def categorical_codes(df: DataFrame, column: str, out: str) -> DataFrame:
    """Code-point rank among the distinct non-NULL values; NULL gives -1."""
    return encode_with_dictionary(df, column, category_dictionary(df, column), out)


def fit_modes(df: DataFrame, columns: list[str]) -> dict:
    """The most frequent non-NULL value per column (smallest wins a tie).

    One scan and one shuffle for all columns: a grouping set per column
    counts its values (combined map-side), and the winner of each set is a
    ``min`` over (−count, value) — only one row per column reaches the driver.
    """
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return {}
    counted = (df.groupingSets([[F.col(c)] for c in cols], *cols)
               .agg(F.count(F.lit(1)).alias("__n"), F.grouping_id().alias("__g")))
    best = counted.groupBy("__g").agg(*[
        F.min(F.when(F.col(c).isNotNull(), F.struct((-F.col("__n")).alias("neg"),
                                                     F.col(c).alias("v")))).alias(c)
        for c in cols]).collect()
    modes = {c: None for c in cols}
    for row in best:
        for c in cols:
            if row[c] is not None:
                modes[c] = row[c]["v"]
    return modes


def impute_with(df: DataFrame, fills: dict) -> DataFrame:
    """Replace NULL by the given value per column; other values are unchanged."""
    out = df
    for c, value in fills.items():
        if c in out.columns and value is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(value)))
    return out


def impute_mode(df: DataFrame, columns: list[str]) -> tuple[DataFrame, dict]:
    """Fill NULL in ``columns`` with each column's mode; returns the modes too."""
    modes = fit_modes(df, columns)
    return impute_with(df, modes), modes


def label_encode(df: DataFrame, column: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Replace ``column`` by its code-point rank; returns the dictionary too.

    Applied after imputation, so every value has a code.
    """
    dictionary = category_dictionary(df, column)
    return encode_with_dictionary(df, column, dictionary, out, missing_code=None), dictionary
