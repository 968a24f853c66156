"""CSV round trips, typed loads and single-column reads."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from churnwise.sources import csv_io, feature_column, jdbc


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up values chosen to stress CSV quoting.
    rows = [(1, "Côte d'Ivoire", 1.0000000000000002, dt.date(2020, 1, 31)),
            (2, ' Brazil, "BR" ', -0.0, None),
            (3, "line\nbreak", 1e-300, dt.date(1999, 12, 31)),
            (4, None, None, None),
            (5, "Türkiye ", 123456789.123456789, dt.date(2024, 2, 29))]
    df = spark.createDataFrame(rows, "id bigint, country string, x double, d date")
    back = csv_io.csv_round_trip(df, tempfile.mkdtemp(prefix="churnwise-csv-") + "/t")
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
    again = csv_io.csv_round_trip(df.limit(2), tempfile.mkdtemp(prefix="churnwise-csv-") + "/t")
    assert again.count() == 2


@pytest.mark.parametrize("text,split", [('say "hi", then go', True), ("two\nlines", False)])
def test_large_csv_files_are_split_unless_fields_hold_line_breaks(spark, text, split):
    df = spark.range(20_000).select("id", F.when(F.col("id") % 1000 == 7, F.lit(text)).otherwise("plain").alias("note"))
    path = tempfile.mkdtemp(prefix="churnwise-csv-") + "/t"
    csv_io.write_csv(df.coalesce(1), path)
    small_parts = spark.newSession()
    small_parts.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    small_parts.conf.set("spark.sql.files.openCostInBytes", "1k")
    for back in (csv_io.load_csv_typed(small_parts, path, df.schema), csv_io.load_csv_inferred(small_parts, path)):
        rows = back.select(F.spark_partition_id().alias("task"), "id", "note").collect()
        assert (len({r.task for r in rows}) > 1) == split
        assert sorted((r.id, r.note) for r in rows) == [(i, text if i % 1000 == 7 else "plain") for i in range(20_000)]


def test_inferred_read_types(spark):
    df = spark.createDataFrame([(1, "a", 2.5, True)], "i int, s string, d double, b boolean")
    path = tempfile.mkdtemp(prefix="churnwise-csv-") + "/t"
    csv_io.write_csv(df, path)
    types = dict(csv_io.load_csv_inferred(spark, path).dtypes)
    assert types == {"i": "int", "s": "string", "d": "double", "b": "boolean"}


def test_feature_column_errors(spark):
    path = tempfile.mkdtemp(prefix="churnwise-col-") + "/t"
    spark.createDataFrame([(1.5,), (None,)], "order_total double").write.parquet(path)
    assert [r.value for r in feature_column.load_feature_column(spark, path, "order_total").collect()] == [1.5, None]
    with pytest.raises(FileNotFoundError, match="No table"):
        feature_column.load_feature_column(spark, path + "-missing", "order_total")
    with pytest.raises(ValueError, match="Order_Total"):
        feature_column.load_feature_column(spark, path, "Order_Total")


def test_jdbc_range_options():
    # A made-up connection string: only the reader options are checked, nothing connects.
    opts = jdbc.jdbc_options("jdbc:postgresql://db/shop", "SELECT * FROM orders", "order_id",
                             1, 1_000_000, 32)
    assert opts["dbtable"] == "(SELECT * FROM orders) AS q"
    assert (opts["partitionColumn"], opts["numPartitions"]) == ("order_id", "32")
