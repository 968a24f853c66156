import shutil

from churnwise import catalog


def test_changed_tables_give_new_clean_features(spark, small, tmp_path):
    for name in ("customers", "customer_orders"):
        shutil.copy(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    path = catalog.clean_features_path(spark, str(tmp_path))
    assert catalog.clean_features_path(spark, str(tmp_path)) == path
    fewer = spark.read.parquet(f"{small}/customers.parquet").where("customer_id % 2 = 0").toPandas()
    (tmp_path / "customers.parquet").chmod(0o644)
    fewer.to_parquet(tmp_path / "customers.parquet")
    spark.catalog.refreshByPath(str(tmp_path / "customers.parquet"))
    assert catalog.clean_features_path(spark, str(tmp_path)) != path


def test_drift_check_reads_the_named_column(spark, small):
    row = catalog.drift_check(spark, small, column="signup_year").first()
    assert row["column_name"] == "signup_year"
