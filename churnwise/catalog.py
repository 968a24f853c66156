"""Ready-to-run jobs over a folder of shop tables.

Every function here takes a SparkSession and the folder holding the shop
tables as Parquet files (``customers``, ``products``, ``customer_orders``,
``order_items``, ``score_requests``) and returns the job's result as a
DataFrame. Parameters that a deployment would set (evaluation date,
thresholds, bins) default to the values the churn workflow uses.
"""

from __future__ import annotations

import datetime as dt
import json as _json

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import (aggregates, columns, daily_sketches, dedup, drift, encoding, joins,
                                 prepare, quality, quantiles, sampling)
from churnwise.operators.synthetic import backfill_missing_columns as _backfill
from churnwise.plans import (backtest, calibration, churn, drivers, monitoring, offers, scoring,
                             training)
from churnwise.plans import features as feats
from churnwise.schemas import CUSTOMER_FEATURES
from churnwise.sources import csv_io, feature_column, model_registry, typed_tables, versions
from churnwise.streaming import scoring_stream
from churnwise.session import fresh_path, published_path, stored
from churnwise.sources.tables import drop_copies, read_table, read_tables

# Evaluation date for labels and recency: the day after the last order day
# covered by the shop exports.
DEFAULT_AS_OF = dt.date(2024, 12, 1)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def customer_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per ordering customer: order count, latest order time, mean order value."""
    return churn.customer_order_stats(_t(spark, folder, "customer_orders"))


def churn_report_join_first(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn report whose label keeps customers without a dated order active."""
    return churn.churn_report_join_first(_t(spark, folder, "customers"),
                                         _t(spark, folder, "customer_orders"), as_of)


def churn_report_preaggregated(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn report whose label counts customers without a dated order as churned."""
    return churn.churn_report_preaggregated(_t(spark, folder, "customers"),
                                            _t(spark, folder, "customer_orders"), as_of)


def feature_extract(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The per-customer feature extract as a lazy DataFrame, for jobs built on it."""
    return churn.customer_features(_t(spark, folder, "customers"),
                                   _t(spark, folder, "customer_orders"), as_of)


def customer_features(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                      output: str | None = None) -> DataFrame:
    """One feature row per customer from completed orders, with the churn label.

    The table is written as CSV with a header (replacing any earlier output)
    and returned as read back with its declared schema.
    """
    output = output or fresh_path(spark, "customer_features")
    csv_io.write_csv(feature_extract(spark, folder, as_of), output)
    return csv_io.load_csv_typed(spark, output, CUSTOMER_FEATURES)


def training_extract(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Training variant of the extract: elapsed days, capped at 100,000 customers."""
    return churn.training_extract(_t(spark, folder, "customers"),
                                  _t(spark, folder, "customer_orders"), as_of)


def recency_days(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calendar and elapsed days since each customer's last completed order."""
    return churn.recency_days(_t(spark, folder, "customers"),
                              _t(spark, folder, "customer_orders"), as_of)


def churn_label_comparison(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How often the three churn label definitions agree and disagree."""
    return churn.churn_label_comparison(_t(spark, folder, "customers"),
                                        _t(spark, folder, "customer_orders"), as_of)


def churn_rate_by_country(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn rate and order activity per stored country value."""
    return churn.churn_rate_by_country(feature_extract(spark, folder, as_of))


def churn_rate_by_signup_cohort(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn rate per signup year and month."""
    return churn.churn_rate_by_signup_cohort(feature_extract(spark, folder, as_of))


def point_in_time_features(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Features of each customer at four past dates, with the churn that followed."""
    return churn.point_in_time_features(_t(spark, folder, "customers"),
                                        _t(spark, folder, "customer_orders"), as_of)


def cross_sell_offers(spark: SparkSession, folder: str) -> DataFrame:
    """The product to offer each buyer, by what is ordered together."""
    return offers.cross_sell_offers(*[_t(spark, folder, t) for t in (
        "customers", "products", "customer_orders", "order_items")], stored)


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines, units and revenue per product category."""
    return churn.category_sales(_t(spark, folder, "order_items"), _t(spark, folder, "products"))


def join_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with each of its orders; customers without orders once."""
    return joins.join_customer_orders(_t(spark, folder, "customers"),
                                      _t(spark, folder, "customer_orders"))


# --- preparation, profiling and quality --------------------------------------
CUSTOMER_FEATURE_NUMERIC = ["total_orders", "avg_order_value", "days_since_last_order", "churned"]
ORDER_VALUE_EDGES = [0.0, 25.0, 50.0, 100.0, 250.0, 1000.0, 100000.0]
APPROX_QS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
QUARTILES_AND_EXTREMES = [0.0, 0.25, 0.5, 0.75, 1.0]
SAMPLE_ROWS = 10_000
LIMIT_ROWS = 100_000
SHOP_KEYS = {"customers": "customer_id", "products": "product_id",
             "customer_orders": "order_id", "order_items": "order_item_id"}

_clean_cache: dict[tuple, str] = {}


def _distinct_customers(spark, folder, *columns):
    """Customers once each, reading only ``columns`` (all when none are named)."""
    df = _t(spark, folder, "customers")
    return drop_copies(df.select(*columns) if columns else df)


def _distinct_orders(spark, folder, *columns):
    """Orders once each, reading only ``columns`` plus the order key."""
    df = _t(spark, folder, "customer_orders")
    return drop_copies(df.select("order_id", *columns) if columns else df)


def transform_features(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Model input from the extract; the transformed table is written and read back."""
    out = fresh_path(spark, "transformed_features")
    feats.transform_features(feature_extract(spark, folder, as_of)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def validate_features(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quality gate on the model input; fails on the first failed check."""
    return quality.validate_features(transform_features(spark, folder, as_of), strict=True)


def churn_feature_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                      output: str | None = None) -> DataFrame:
    """Extract, transform, gate and publish the model-input table."""
    table = feats.transform_features(feature_extract(spark, folder, as_of))
    return feats.publish_validated(table, output or published_path(spark, "model_input"))


def _training_key(spark: SparkSession, folder: str, as_of) -> tuple:
    """Names a result by its input files' sizes and times too, so changed tables are read anew."""
    state = []
    for name in ("customers", "customer_orders"):
        # One row per file; their contents are not read.
        files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{name}.parquet").select(
            "path", "length", "modificationTime")
        state.append(files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0])
    return (spark.sparkContext.applicationId, folder, str(as_of), *state)


def clean_features_path(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, key: tuple | None = None) -> str:
    """Build (once per application) the clean training table and return its folder."""
    key = key or _training_key(spark, folder, as_of)
    if key not in _clean_cache:
        base = fresh_path(spark, "clean_features")
        feats.write_clean_features(spark, feature_extract(spark, folder, as_of), base)
        _clean_cache[key] = base
    return _clean_cache[key]


def clean_features(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The training table and drift baseline, as written with its header."""
    return feats.read_clean_features(spark, clean_features_path(spark, folder, as_of))


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct countries numbered 0..n−1 in code-point order."""
    return encoding.category_dictionary(_distinct_customers(spark, folder, "customer_id", "country"),
                                        "country")


def categorical_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Country code per customer, -1 for a missing country."""
    return encoding.categorical_codes(_distinct_customers(spark, folder, "customer_id", "country"),
                                      "country", "country_code").select("customer_id", "country_code")


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Country and opt-in with NULL replaced by each column's mode."""
    df = _distinct_customers(spark, folder, "customer_id", "country", "marketing_opt_in")
    filled, _ = encoding.impute_mode(df, ["country", "marketing_opt_in"])
    return filled


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Code-point rank of the mode-filled country per customer."""
    df = _distinct_customers(spark, folder, "customer_id", "country")
    filled, _ = encoding.impute_mode(df, ["country"])
    coded, _ = encoding.label_encode(filled, "country", "country_encoded")
    return coded.select("customer_id", "country_encoded")


def signup_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient signup date with year and month defaults."""
    df = _distinct_customers(spark, folder, "customer_id", "signup_date")
    return feats.signup_date_parts(df).select("customer_id", "signup_day", "signup_year", "signup_month")


def prune_correlated(spark: SparkSession, folder: str) -> DataFrame:
    """Which numeric extract columns an earlier column correlates with above 0.95."""
    df = feature_extract(spark, folder)
    return prepare.prune_report(df, ["customer_id", *CUSTOMER_FEATURE_NUMERIC])


def filter_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose completed-order count lies inside the 1.5·IQR fences."""
    return prepare.filter_iqr_outliers(stored(feature_extract(spark, folder), "extract"), "total_orders")


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """z-scores of the clean numeric features (NULL columns for pruned ones)."""
    df = clean_features(spark, folder)
    cols = [c for c in feats.PRUNE_CANDIDATES if c in df.columns]
    stats = prepare.fit_standard_scaler(df, cols)
    return df.select("customer_id", *[
        (prepare.standardized(c, *stats[c]) if c in stats else F.lit(None).cast("double")).alias(f"{c}_z")
        for c in feats.PRUNE_CANDIDATES])


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """|Pearson r| of every pair of numeric extract columns."""
    return aggregates.correlation_matrix(feature_extract(spark, folder), CUSTOMER_FEATURE_NUMERIC)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every numeric column of the extract."""
    df = feature_extract(spark, folder)
    numeric = columns.numeric_columns(df)
    return aggregates.describe_numeric(stored(df.select(*numeric), "numeric_extract"), numeric)


def column_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent value of every customers column, rows as stored."""
    return aggregates.column_modes(_t(spark, folder, "customers"))


def exact_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles and extremes of order totals."""
    df = _distinct_orders(spark, folder, "order_total").select(
        F.col("order_total").cast("double").alias("order_total"))
    return quantiles.exact_quantiles(df, "order_total", QUARTILES_AND_EXTREMES)


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of the unit price of all order lines."""
    df = _t(spark, folder, "order_items").select(F.col("unit_price").cast("double").alias("unit_price"))
    return quantiles.approx_quantiles(df, "unit_price", APPROX_QS)


def histogram_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per order-value band, empty bands included."""
    df = _distinct_orders(spark, folder, "order_total").select(
        F.col("order_total").cast("double").alias("order_total"))
    return aggregates.histogram_counts(df, "order_total", ORDER_VALUE_EDGES)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of every shop table."""
    return aggregates.null_counts(read_tables(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row, column and cell counts of each shop table."""
    return aggregates.table_shape(read_tables(spark, folder))


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Row count per shop table and whether it has rows."""
    return quality.check_not_empty(read_tables(spark, folder))


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The customers table without identical rows."""
    return dedup.dedup_rows(_t(spark, folder, "customers"))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One order line per line key, the first by order, product, quantity, price."""
    return dedup.dedup_by_key(_t(spark, folder, "order_items"), "order_item_id",
                              ["order_id", "product_id", "quantity", "unit_price"])


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 100,000 customers with the smallest ids, copies removed."""
    return sampling.limit_rows(_distinct_customers(spark, folder), LIMIT_ROWS, ["customer_id"])


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded sample of 10,000 clean training rows."""
    return sampling.sample_rows(clean_features(spark, folder), SAMPLE_ROWS, "customer_id")


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Presence of the six columns the transform needs in the extract."""
    df = feature_extract(spark, folder)
    columns.require_columns(df, feats.REQUIRED_FEATURE_COLUMNS)
    return columns.required_column_report(df, feats.REQUIRED_FEATURE_COLUMNS)


def select_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric columns of the extract, in schema order."""
    return columns.numeric_column_report(feature_extract(spark, folder))


def split_features_label(spark: SparkSession, folder: str) -> DataFrame:
    """Feature array and label per clean training row."""
    return columns.split_features_label(clean_features(spark, folder))


def check_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Churn labels in {0, 1} and order statuses in the known vocabulary."""
    return quality.check_allowed_values({
        "churned": (feature_extract(spark, folder), "churned", quality.CHURN_LABELS),
        "status": (_t(spark, folder, "customer_orders"), "status", quality.ORDER_STATUSES),
    })


def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line keys that occur more than once."""
    return quality.repeated_keys(_t(spark, folder, "order_items"), "order_item_id")


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and repeated primary keys per shop table."""
    tables = read_tables(spark, folder, list(SHOP_KEYS))
    return quality.check_primary_keys({n: (tables[n], k) for n, k in SHOP_KEYS.items()})


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Key and reference defects across the shop tables."""
    return quality.data_quality_report(read_tables(spark, folder, list(SHOP_KEYS)), SHOP_KEYS)


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose reference names no parent row."""
    return joins.foreign_key_orphans(read_tables(spark, folder, list(SHOP_KEYS)))


def baseline_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Quantile bins of the drift baseline's order count."""
    return drift.baseline_bins(clean_features(spark, folder), "total_orders", drift.DEFAULT_BINS)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Test-side membership per clean training row (seed 42, 20% test)."""
    return sampling.split_assignment(clean_features(spark, folder))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = sampling.train_test_split(clean_features(spark, folder))
    return train


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Three class-balanced folds over the training rows."""
    return sampling.stratified_folds(training_rows(spark, folder), "churned").select("customer_id", "fold")


def backfill_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in order counts and labels for a table that lacks them (opt-in)."""
    df = dedup.dedup_rows(_t(spark, folder, "customers"))
    return _backfill(df).select("customer_id", "total_orders", "churned")


# --- training, scoring, streaming and drift ----------------------------------

_model_cache: dict[tuple, dict] = {}


def training_run(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> dict:
    """Train every candidate once per application and save the best pipeline.

    The winner is saved as a ``PipelineModel`` (feature list, order and
    scaling inside) with the clean-table preparation state beside it.
    """
    key = _training_key(spark, folder, as_of)
    if key not in _model_cache:
        _model_cache[key] = _train_and_save(spark, clean_features_path(spark, folder, as_of, key))
    return _model_cache[key]


def _train_and_save(spark: SparkSession, base: str) -> dict:
    """Train on the clean table in folder ``base``; save the winner with all it needs to score."""
    # The table is text; stored by column, it is parsed only once.
    run = training.train_candidates(stored(feats.read_clean_features(spark, base), "clean_rows"))
    best = training.choose_best(run["accuracy"])
    model_path = fresh_path(spark, "churn_model")
    run["fitted"][best].write().overwrite().save(f"{model_path}/pipeline")
    state = feats.read_clean_state(spark, base)
    state.update({"model_name": best, "features": run["features"], "params": run["params"][best]})
    spark.createDataFrame([(_json.dumps(state, default=str),)], "state string") \
        .coalesce(1).write.text(f"{model_path}/preparation")
    spark.read.parquet(f"{base}/country_dictionary").write.parquet(f"{model_path}/country_dictionary")
    # One record per candidate run: name, parameters, holdout accuracy and recall, chosen or not.
    runs = [(i, name, run["params"][name], float(run["accuracy"][name]),
             run["confusion"][name]["recall"], name == best)
            for i, name in enumerate(training.MODEL_NAMES)]
    spark.createDataFrame(runs, "position int, model_name string, params map<string,string>, "
                                "accuracy double, recall double, is_best boolean") \
        .write.parquet(f"{model_path}/runs")
    run["best"], run["model_path"] = best, model_path
    return run


def _prepared_by(spark: SparkSession, model_path: str, features: DataFrame) -> DataFrame:
    """Model inputs of ``features`` with the fill values and country codes saved with a model."""
    state = _json.loads(spark.read.text(f"{model_path.rstrip('/')}/preparation").first()[0])
    dictionary = spark.read.parquet(f"{model_path.rstrip('/')}/country_dictionary")
    return feats.prepare_with(features, state, dictionary)


def saved_model(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                model_path: str | None = None) -> PipelineModel:
    """The saved best model: loaded from ``model_path`` (a folder written by a
    training run) when given, else trained first if this application has none."""
    if model_path:
        path = f"{model_path.rstrip('/')}/pipeline"
        if not feature_column.path_exists(spark, path):
            raise FileNotFoundError(f"No saved churn model at {model_path}")
        return PipelineModel.load(path)
    return PipelineModel.load(f"{training_run(spark, folder, as_of)['model_path']}/pipeline")


def model_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout accuracy of each candidate, its majority rate and the chosen best."""
    run = training_run(spark, folder)
    rows = [(name, float(run["accuracy"][name]), run["majority_rate"], name == run["best"])
            for name in training.MODEL_NAMES]
    return spark.createDataFrame(rows, "model_name string, accuracy double, majority_rate double, "
                                       "is_best boolean")


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate's position, name, parameters and holdout accuracy."""
    run = training_run(spark, folder)
    rows = [(i, name, run["params"][name], float(run["accuracy"][name]))
            for i, name in enumerate(training.MODEL_NAMES)]
    return spark.createDataFrame(rows, "position int, model_name string, "
                                       "params map<string,string>, accuracy double")


def model_recall_report(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts, accuracy and churn recall of each candidate on the holdout."""
    run = training_run(spark, folder)
    rows = [(name, *[run["confusion"][name][c] for c in ("tp", "fn", "fp", "tn")],
             float(run["accuracy"][name]), run["confusion"][name]["recall"])
            for name in training.MODEL_NAMES]
    return spark.createDataFrame(rows, "model_name string, tp bigint, fn bigint, fp bigint, tn bigint, "
                                       "accuracy double, recall double")


def grid_search_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Mean three-fold accuracy per forest grid point and the chosen one."""
    rows = [(r["num_trees"], r["max_depth"], r["mean_accuracy"], r["is_best"])
            for r in training_run(spark, folder)["grid"]]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, mean_accuracy double, "
                                       "is_best boolean")


def churn_backtest(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What a model trained on earlier snapshots foresaw for the latest one, per risk tier."""
    return backtest.churn_backtest(point_in_time_features(spark, folder, as_of))


def calibrated_churn_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probabilities of the test customers before and after calibration.

    The calibration is learned from training customers and saved beside the model.
    """
    run = training_run(spark, folder)
    best, train = run["best"], run["train"]
    path = f"{run['model_path']}/calibration"
    if not feature_column.path_exists(spark, path):
        candidate = training.unfitted(best, run["params"][best], run["features"], train.count())
        calibration.fit_calibration(calibration.out_of_fold(candidate, train)).write().overwrite().save(path)
    return calibration.calibrated(run["fitted"][best], IsotonicRegressionModel.load(path), run["test"])


def churn_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much the best model's holdout accuracy owes to each feature."""
    run = training_run(spark, folder)
    return drivers.churn_drivers(run["fitted"][run["best"]], run["test"])


def _train_version(spark: SparkSession, folder: str, registry: str, day: dt.date) -> int:
    """Train on what was known before ``day``, register the winner and put it into production."""
    customers, orders = _t(spark, folder, "customers"), _t(spark, folder, "customer_orders")
    known = churn.customer_features(customers, orders.where(F.col("order_date") < F.lit(day).cast("timestamp_ntz")), day)
    known = known.where(F.col("signup_date").isNull() | (F.col("signup_date") < F.lit(day)))
    base = fresh_path(spark, "baseline")
    baseline, _ = feats.write_clean_features(spark, known, base)
    run = _train_and_save(spark, base)
    version = model_registry.register(spark, registry, day, run["best"], run["params"][run["best"]],
                                      float(run["accuracy"][run["best"]]), baseline.count(), run["model_path"], base)
    model_registry.promote(spark, registry, version)
    return version


def retrain_on_drift(spark: SparkSession, folder: str, trained_as_of=dt.date(2024, 6, 1), as_of=DEFAULT_AS_OF,
                     threshold: float = drift.DRIFT_THRESHOLD, registry: str | None = None) -> DataFrame:
    """The registered models after one round of monitoring, with the live requests' drift from each.

    The model trained as of ``trained_as_of`` is in production. If the live requests have
    drifted from its baseline, another is trained as of ``as_of`` and takes its place.
    """
    registry = registry or fresh_path(spark, "model_registry")
    live = spark.read.parquet(_live_log_path(spark, folder))
    psi: dict[int, float] = {}

    def train(day: dt.date) -> float:
        version = _train_version(spark, folder, registry, day)
        models = model_registry.registered_models(spark, registry)
        baseline = feats.read_clean_features(spark, models.where(F.col("version") == version).first()["baseline_path"])
        psi[version] = drift.population_stability_index(baseline, live, "total_orders").first()["psi"]
        return psi[version]

    if train(trained_as_of) > threshold:
        train(as_of)
    drifted = spark.createDataFrame(list(psi.items()), "version int, psi double")
    return model_registry.registered_models(spark, registry).join(F.broadcast(drifted), "version").select(
        "version", "trained_as_of", "model_name", "accuracy", "baseline_customers", "psi", "in_production")


def _test_predictions(run: dict, model: PipelineModel) -> DataFrame:
    return training.predictions(model, run["test"]).select("customer_id", "prediction", "probability")


def train_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout predictions of the standardized L2 logistic regression."""
    run = training_run(spark, folder)
    return _test_predictions(run, run["fitted"]["LogisticRegression"])


def train_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout predictions of the fully grown Gini tree."""
    run = training_run(spark, folder)
    return _test_predictions(run, run["fitted"]["DecisionTree"])


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout predictions of a 100-tree bootstrapped forest (√features per split)."""
    run = training_run(spark, folder)
    model = training.scaled_pipeline(run["features"], training.random_forest(100), run["scaler"]).fit(run["kinds"])
    return _test_predictions(run, model)


def fit_scaled_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Scaling statistics held by the fitted unit: training rows only."""
    run = training_run(spark, folder)
    rows = training.scaler_statistics(run["fitted"]["LogisticRegression"])
    return spark.createDataFrame(rows, "feature_name string, mean double, std double")


def save_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout probabilities of the winner before saving and after reloading."""
    run = training_run(spark, folder)
    before = run["fitted"][run["best"]]
    after = PipelineModel.load(f"{run['model_path']}/pipeline")
    if training.model_features(after) != training.model_features(before):
        raise RuntimeError("the reloaded model changed its feature list")
    p0 = training.predictions(before, run["test"]).select("customer_id", F.col("probability").alias("probability_before"))
    p1 = training.predictions(after, run["test"]).select("customer_id", F.col("probability").alias("probability_after"))
    return p0.join(p1, "customer_id")


def validate_scoring_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored request with its rejection reason or typed values;
    accepted and rejected rows are also written to their own tables."""
    parsed = stored(scoring.parse_requests(_t(spark, folder, "score_requests")), "parsed_requests")
    accepted, rejected = scoring.split_parsed(parsed)
    out = fresh_path(spark, "scoring_rows")
    accepted.write.mode("overwrite").parquet(f"{out}/accepted")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return scoring.validated_rows(parsed)


def align_scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted requests as model-scale inputs in the model's column order."""
    accepted, _ = scoring.split_scoring_rows(_t(spark, folder, "score_requests"))
    return scoring.align_scoring_features(accepted)


def score_requests_batch(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Scores of every distinct request with the saved model; rejects are written aside."""
    model = saved_model(spark, folder, model_path=model_path)
    scores, rejects = scoring.score_requests_batch(_t(spark, folder, "score_requests"), model)
    rejects.write.mode("overwrite").parquet(fresh_path(spark, "request_rejects"))
    return scores


def score_request_stream(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """The streaming scorer run over all arrivals; returns its output table."""
    model = saved_model(spark, folder, model_path=model_path)
    out, ckpt = fresh_path(spark, "request_stream"), fresh_path(spark, "request_stream_ckpt")
    stream = scoring_stream.request_table_stream(spark, folder)
    scoring_stream.run_scoring_stream(stream, out, ckpt, model).awaitTermination()
    return scoring_stream.read_stream_output(spark, out, "scores", scoring_stream.SCORES_SCHEMA)


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """The live log appended by the request stream: accepted inputs, model scale."""
    out, ckpt = fresh_path(spark, "prediction_log"), fresh_path(spark, "prediction_log_ckpt")
    stream = scoring_stream.request_table_stream(spark, folder)
    scoring_stream.run_scoring_stream(stream, out, ckpt, None).awaitTermination()
    return scoring_stream.read_stream_output(spark, out, "log", scoring_stream.LOG_SCHEMA)


def _live_log_path(spark: SparkSession, folder: str) -> str:
    path = fresh_path(spark, "live_log")
    scoring.prediction_log(_t(spark, folder, "score_requests")).write.mode("overwrite").parquet(path)
    return path


def drift_check(spark: SparkSession, folder: str, column: str = "total_orders",
                bins: int = drift.DEFAULT_BINS, threshold: float = drift.DRIFT_THRESHOLD) -> DataFrame:
    """PSI of the live log against the training baseline on one column, with the drift flag."""
    base = clean_features_path(spark, folder)
    baseline = feature_column.load_feature_column(spark, f"{base}/table", column, "csv")
    live = feature_column.load_feature_column(spark, _live_log_path(spark, folder), column, "parquet")
    return drift.population_stability_index(baseline, live, "value", bins, threshold).withColumn(
        "column_name", F.lit(column))


def population_stability_index(spark: SparkSession, folder: str) -> DataFrame:
    """PSI of every model feature, live requests against the baseline."""
    baseline = clean_features(spark, folder)
    live = spark.read.parquet(_live_log_path(spark, folder))
    return drift.psi_per_column(baseline, live, feats.PRUNE_CANDIDATES)


def approx_population_stability_index(spark: SparkSession, folder: str) -> DataFrame:
    """PSI with approximate baseline quantiles, reporting the edges used."""
    baseline = clean_features(spark, folder)
    live = spark.read.parquet(_live_log_path(spark, folder))
    return drift.population_stability_index(baseline, live, "total_orders", approximate=True,
                                            with_edges=True)


def stream_drift_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Final PSI row of the streaming drift monitor after all arrivals."""
    out, ckpt = fresh_path(spark, "drift_monitor"), fresh_path(spark, "drift_monitor_ckpt")
    stream = scoring_stream.request_table_stream(spark, folder)
    scoring_stream.run_drift_monitor(stream, clean_features(spark, folder), "total_orders",
                                     out, ckpt).awaitTermination()
    latest = spark.read.parquet(f"{out}/latest")
    if latest.first()["live_rows"] == 0:
        raise ValueError("no request was accepted, so there is nothing to compare with the baseline")
    return latest.select("column_name", "psi", "bins_used", "drift")


def drift_between_months(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Drift of the live order counts between any two months, from stored daily summaries."""
    log = scoring.prediction_log(_t(spark, folder, "score_requests"))
    output = output or fresh_path(spark, "daily_summaries")
    daily_sketches.summarize_days(log, "received_at", "total_orders").write.parquet(output)
    return daily_sketches.drift_between_months(spark.read.parquet(output))


def weekly_monitoring_report(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Requests, rejections, predicted churners and drift per week."""
    return monitoring.weekly_monitoring_report(
        _t(spark, folder, "score_requests"), saved_model(spark, folder, model_path=model_path),
        clean_features(spark, folder))


def score_customer_base(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                        output: str | None = None, model_path: str | None = None) -> DataFrame:
    """Every customer scored with the saved model; the risk table gets a new version.

    A model given by ``model_path`` brings its own fill values and country codes.
    """
    model = saved_model(spark, folder, as_of, model_path=model_path)
    if model_path:
        features = feature_extract(spark, folder, as_of)
        scores = scoring.score_prepared(_prepared_by(spark, model_path, features), model).select(
            "customer_id", "churn_risk", "probability", "risk_tier")
    else:
        # The training has stored the features of these very tables.
        features = feats.read_known_features(spark, clean_features_path(spark, folder, as_of))
        scores = scoring.score_customers(feats.transform_features(features), model)
    return versions.publish(scores, output or published_path(spark, "customer_risk"))


def score_new_customers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                        joined_from=dt.date(2024, 7, 1)) -> DataFrame:
    """Customers who joined from ``joined_from`` on, scored by a model that never saw them.

    The model, its fill values and its country codes come from all other
    customers, so new customers never change each other's scores.
    """
    features = stored(feature_extract(spark, folder, as_of), "extract")
    is_new = F.coalesce(F.col("signup_date") >= F.lit(joined_from), F.lit(False))
    base = fresh_path(spark, "known_customers")
    feats.write_clean_features(spark, features.where(~is_new), base)
    model_path = _train_and_save(spark, base)["model_path"]
    prepared = _prepared_by(spark, model_path, features.where(is_new))
    return scoring.score_prepared(prepared, saved_model(spark, folder, model_path=model_path)).drop("risk_tier")


def risk_tier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scored customers per risk tier with share and planned action."""
    return scoring.risk_tier_report(score_customer_base(spark, folder))


def retention_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Two-way retention decision per scored customer."""
    return scoring.retention_actions(score_customer_base(spark, folder))


def retention_campaign_list(spark: SparkSession, folder: str) -> DataFrame:
    """High-risk customers ranked for the retention offer."""
    return scoring.retention_campaign_list(score_customer_base(spark, folder),
                                           _t(spark, folder, "customers"))


# --- sources and sinks -------------------------------------------------------


def load_feature_column(spark: SparkSession, folder: str, table: str = "customer_orders",
                        column: str = "order_total") -> DataFrame:
    """One named column of a stored table as ``value`` (double), every stored row."""
    return feature_column.load_feature_column(spark, f"{folder.rstrip('/')}/{table}.parquet",
                                              column, "parquet")


def write_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The feature extract written as CSV with a header and read back unchanged."""
    return csv_io.csv_round_trip(feature_extract(spark, folder), fresh_path(spark, "features_csv"))


def load_typed_tables(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Strict typed load of the four shop tables; fails on any bad value or key."""
    tables = read_tables(spark, folder, typed_tables.TABLE_ORDER)
    return typed_tables.load_typed_tables(spark, tables, output or published_path(spark, "typed_tables"))


def load_typed_tables_with_rejects(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed load that sets aside rows breaking types or keys; counts per outcome."""
    tables = read_tables(spark, folder, typed_tables.TABLE_ORDER)
    return typed_tables.load_with_rejects(spark, tables, output or published_path(spark, "typed_tables"))
