"""Reading one named column of a stored table, with clear failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def load_feature_column(spark: SparkSession, path: str, column: str, fmt: str = "parquet",
                        schema: StructType | None = None) -> DataFrame:
    """One row per stored row: ``value`` = the column cast to double, NULL kept.

    Fails naming the path when the table is missing and naming the column
    and table when the column is; names match exactly. Only the one column
    is read.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"No table is stored at {path}")
    reader = spark.read
    if fmt == "csv":
        reader = reader.option("header", True)
        if schema is not None:
            reader = reader.schema(schema)
    df = reader.format(fmt).load(path)
    if column not in df.columns:
        raise ValueError(f"{path} has no column named {column!r}")
    return df.select(F.col(f"`{column}`").cast("double").alias("value"))
