"""Model-input preparation: the transform, the gated feature job and the
clean training table that doubles as the drift baseline."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.dates import parse_date_strict, signup_month, signup_year
from churnwise.functions.numeric import clip, log1p
from churnwise.operators.columns import require_columns
from churnwise.operators.encoding import (category_dictionary, encode_with_dictionary,
                                          fit_modes, impute_with)
from churnwise.operators.ordering import first_per_key
from churnwise.operators.prepare import apply_fences, fit_iqr_fences, fit_prune_correlated
from churnwise.operators.quality import enforce, validation_report
from churnwise.session import fresh_path, stored
from churnwise.sources.versions import make_current, new_version

REQUIRED_FEATURE_COLUMNS = ["customer_id", "country", "signup_date", "marketing_opt_in",
                            "total_orders", "churned"]
TRANSFORMED_COLUMNS = ["customer_id", "marketing_opt_in", "total_orders", "churned",
                       "signup_year", "signup_month", "country_encoded"]
PRUNE_CANDIDATES = ["total_orders", "signup_year", "signup_month", "country_encoded"]
IMPUTED_COLUMNS = ["country", "marketing_opt_in"]

CLEAN_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("marketing_opt_in", T.BooleanType()),
    T.StructField("total_orders", T.DoubleType()),
    T.StructField("churned", T.IntegerType()),
    T.StructField("signup_year", T.IntegerType()),
    T.StructField("signup_month", T.IntegerType()),
    T.StructField("country_encoded", T.IntegerType()),
])


def _signup_day(df: DataFrame):
    dtype = dict(df.dtypes)["signup_date"]
    return F.col("signup_date") if dtype == "date" else parse_date_strict(F.col("signup_date").cast("string"))


def signup_date_parts(df: DataFrame) -> DataFrame:
    """Add ``signup_day`` (a valid yyyy-MM-dd date or NULL), year and month with defaults."""
    day = _signup_day(df)
    return df.select("*", day.alias("signup_day")).select(
        "*", signup_year(F.col("signup_day")).alias("signup_year"),
        signup_month(F.col("signup_day")).alias("signup_month"))


def transform_features(features: DataFrame) -> DataFrame:
    """Extracted features to model input.

    Requires the six extract columns; drops unlabelled rows, keeps one row
    per customer (the first by the remaining columns, so reruns agree),
    clips negative order counts to 0 (NULL stays NULL), derives signup year
    and month, and encodes country by code-point rank with -1 for NULL.
    """
    require_columns(features, REQUIRED_FEATURE_COLUMNS)
    df = features.where(F.col("churned").isNotNull())
    df = first_per_key(df, ["customer_id"], [c for c in df.columns if c != "customer_id"])
    df = df.withColumn("total_orders", clip(F.col("total_orders"), lower=0))
    day = _signup_day(df)
    df = df.withColumn("signup_year", signup_year(day)).withColumn("signup_month", signup_month(day))
    df = encode_with_dictionary(df, "country", category_dictionary(df, "country"), "country_encoded")
    return df.select(*TRANSFORMED_COLUMNS)


def publish_validated(df: DataFrame, output: str) -> DataFrame:
    """Write ``df`` as a new version of ``output``, gate it, then make it the current one.

    The gate reads the written rows, so what is checked is exactly what is
    published; when it fails, the earlier version stays current.
    """
    spark = df.sparkSession
    version = new_version(output)
    df.write.parquet(version)
    written = spark.read.parquet(version)
    enforce(validation_report(written).first())
    make_current(spark, output, version)
    return written


def prepare_with(features: DataFrame, state: dict, dictionary: DataFrame) -> DataFrame:
    """Model inputs prepared with what an earlier training run learned.

    NULL country and opt-in take the learned fill values and country its
    learned code (NULL for a country unseen then); nothing is learned from
    ``features`` and no row is dropped.
    """
    df = impute_with(features, state["modes"])
    df = encode_with_dictionary(df, "country", dictionary, "country_encoded", missing_code=None)
    day = _signup_day(df)
    return df.select("customer_id", log1p(F.coalesce("total_orders", F.lit(0))).alias("total_orders"),
                     "country_encoded", signup_year(day).alias("signup_year"),
                     signup_month(day).alias("signup_month"), "marketing_opt_in")


def fit_clean_features(features: DataFrame, keep: str | None = None) -> tuple[DataFrame, dict, DataFrame]:
    """The training preparation, in order, returning (table, state, dictionary).

    Drops identical rows; fills NULL country and opt-in with their modes and
    NULL order counts with 0; derives signup year and month; encodes the
    filled country by code-point rank; drops country and signup date; drops
    columns that an earlier candidate correlates with above 0.95; keeps rows
    inside the 1.5·IQR fences of the order count; log-scales the order count.
    The state holds the modes, the kept and dropped columns and the fences.
    The distinct rows are stored in the folder ``keep``, or in a new one.
    """
    spark = features.sparkSession
    keep = keep or fresh_path(spark, "distinct_features")
    # Stored by column, so that each of the small fits below reads only what it needs.
    features.drop("avg_order_value", "days_since_last_order").distinct().write.mode("overwrite").parquet(keep)
    df = spark.read.parquet(keep)
    modes = fit_modes(df, IMPUTED_COLUMNS)
    df = impute_with(df, modes).withColumn("total_orders",
                                           F.coalesce(F.col("total_orders"), F.lit(0)))
    day = _signup_day(df)
    df = df.withColumn("signup_year", signup_year(day)).withColumn("signup_month", signup_month(day))
    dictionary = category_dictionary(df, "country")
    df = encode_with_dictionary(df, "country", dictionary, "country_encoded", missing_code=None)
    df = stored(df.drop("country", "signup_date"), "encoded_features")
    prune = fit_prune_correlated(df, [c for c in PRUNE_CANDIDATES if c in df.columns])
    dropped = [r["column_name"] for r in prune if r["dropped"]]
    df = df.drop(*dropped)
    fences = fit_iqr_fences(df, "total_orders")
    df = apply_fences(df, "total_orders", fences).withColumn("total_orders", log1p(F.col("total_orders")))
    kept = [c for c in CLEAN_SCHEMA.names if c in df.columns]
    state = {"modes": modes, "dropped_columns": dropped, "kept_columns": kept,
             "fences": list(fences), "log_scaled": ["total_orders"]}
    return df.select(*kept), state, dictionary


def write_clean_features(spark: SparkSession, features: DataFrame, output: str) -> tuple[DataFrame, dict]:
    """Prepare, write the baseline as CSV with a header (replacing any old one)
    and keep the learned state (modes, dictionary, kept columns, fences) beside it,
    with the features that all this was learned from.

    Returns the table as read back from the written CSV, with its schema.
    """
    base = output.rstrip("/")
    table, state, dictionary = fit_clean_features(features, f"{base}/features")
    table.write.mode("overwrite").option("header", True).csv(f"{base}/table")
    dictionary.write.mode("overwrite").parquet(f"{base}/country_dictionary")
    state_df = spark.createDataFrame([(json.dumps(state, default=str),)], "state string")
    state_df.coalesce(1).write.mode("overwrite").text(f"{base}/state")
    return read_clean_features(spark, base, state["kept_columns"]), state


def read_clean_features(spark: SparkSession, base: str, kept: list[str] | None = None) -> DataFrame:
    if kept is None:
        kept = json.loads(spark.read.text(f"{base}/state").first()[0])["kept_columns"]
    schema = T.StructType([f for f in CLEAN_SCHEMA.fields if f.name in kept])
    return spark.read.schema(schema).option("header", True).csv(f"{base}/table")


def read_known_features(spark: SparkSession, base: str) -> DataFrame:
    """The distinct extracted features that the clean table in ``base`` was made from."""
    return spark.read.parquet(f"{base.rstrip('/')}/features")


def read_clean_state(spark: SparkSession, base: str) -> dict:
    return json.loads(spark.read.text(f"{base.rstrip('/')}/state").first()[0])
