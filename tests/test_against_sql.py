"""Each job equals its reference SQL over the same tables (DuckDB)."""

import pytest

from churnwise import catalog
from churnwise import catalog_sql as csql
from churnwise.plans import churn_sql, drift_sql, scoring_sql, training_sql

from .conftest import duck
from .helpers import assert_same

CASES = [
    ("customer_order_stats", churn_sql.CUSTOMER_ORDER_STATS_SQL),
    ("churn_report_join_first", churn_sql.CHURN_REPORT_JOIN_FIRST_SQL),
    ("churn_report_preaggregated", churn_sql.CHURN_REPORT_PREAGGREGATED_SQL),
    ("customer_features", churn_sql.CUSTOMER_FEATURES_SQL),
    ("training_extract", churn_sql.TRAINING_EXTRACT_SQL),
    ("recency_days", churn_sql.RECENCY_DAYS_SQL),
    ("churn_label_comparison", churn_sql.CHURN_LABEL_COMPARISON_SQL),
    ("join_customer_orders", churn_sql.JOIN_CUSTOMER_ORDERS_SQL),
    ("churn_rate_by_country", churn_sql.CHURN_RATE_BY_COUNTRY_SQL),
    ("category_sales", churn_sql.CATEGORY_SALES_SQL),
    ("churn_rate_by_signup_cohort", churn_sql.CHURN_RATE_BY_SIGNUP_COHORT_SQL),
    ("point_in_time_features", churn_sql.POINT_IN_TIME_FEATURES_SQL),
    ("cross_sell_offers", churn_sql.CROSS_SELL_OFFERS_SQL),
    ("transform_features", csql.TRANSFORM_FEATURES_SQL),
    ("validate_features", csql.VALIDATE_FEATURES_SQL),
    ("churn_feature_job", csql.CHURN_FEATURE_JOB_SQL),
    ("category_dictionary", csql.CATEGORY_DICTIONARY_SQL),
    ("categorical_codes", csql.CATEGORICAL_CODES_SQL),
    ("impute_mode", csql.IMPUTE_MODE_SQL),
    ("label_encode", csql.LABEL_ENCODE_SQL),
    ("signup_date_parts", csql.SIGNUP_DATE_PARTS_SQL),
    ("prune_correlated", csql.PRUNE_CORRELATED_SQL),
    ("filter_iqr_outliers", csql.FILTER_IQR_OUTLIERS_SQL),
    ("correlation_matrix", csql.CORRELATION_MATRIX_SQL),
    ("describe_numeric", csql.DESCRIBE_NUMERIC_SQL),
    ("column_mode", csql.COLUMN_MODE_SQL),
    ("exact_quantiles", csql.EXACT_QUANTILES_SQL),
    ("histogram_counts", csql.HISTOGRAM_COUNTS_SQL),
    ("null_counts", csql.NULL_COUNTS_SQL),
    ("table_shape", csql.TABLE_SHAPE_SQL),
    ("check_not_empty", csql.CHECK_NOT_EMPTY_SQL),
    ("dedup_rows", csql.DEDUP_ROWS_SQL),
    ("dedup_by_key", csql.DEDUP_BY_KEY_SQL),
    ("limit_rows", csql.LIMIT_ROWS_SQL),
    ("require_columns", csql.REQUIRE_COLUMNS_SQL),
    ("select_numeric_columns", csql.SELECT_NUMERIC_COLUMNS_SQL),
    ("check_allowed_values", csql.CHECK_ALLOWED_VALUES_SQL),
    ("check_unique_key", csql.CHECK_UNIQUE_KEY_SQL),
    ("check_primary_keys", csql.CHECK_PRIMARY_KEYS_SQL),
    ("data_quality_report", csql.DATA_QUALITY_REPORT_SQL),
    ("foreign_key_orphans", csql.FOREIGN_KEY_ORPHANS_SQL),
    ("load_typed_tables_with_rejects", csql.LOAD_TYPED_TABLES_WITH_REJECTS_SQL),
    ("validate_scoring_rows", scoring_sql.VALIDATE_SCORING_ROWS_SQL),
    ("align_scoring_features", scoring_sql.ALIGN_SCORING_FEATURES_SQL),
    ("prediction_log", scoring_sql.PREDICTION_LOG_SQL),
    ("baseline_bins", drift_sql.BASELINE_BINS_SQL),
    ("drift_check", drift_sql.DRIFT_CHECK_SQL),
    ("train_test_split", training_sql.TRAIN_TEST_SPLIT_SQL),
    ("stratified_folds", training_sql.STRATIFIED_FOLDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small, name, sql):
    assert_same(getattr(catalog, name)(spark, small), duck(small), sql)


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] in (
    "customer_features", "churn_report_join_first", "churn_report_preaggregated",
    "transform_features", "churn_rate_by_signup_cohort", "point_in_time_features",
    "cross_sell_offers", "data_quality_report", "column_mode", "dedup_by_key",
    "foreign_key_orphans", "describe_numeric", "load_typed_tables_with_rejects",
    "validate_scoring_rows", "prediction_log")], ids=lambda x: x if isinstance(x, str) and "\n" not in x else "")
def test_job_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(catalog, name)(spark, odd), duck(odd), sql)
