"""CSV at the edges: typed and inferred reads, header writes, round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Quotes are doubled inside quoted fields (RFC 4180), so text with commas,
# quotes or line breaks survives a write and read; surrounding spaces are kept
# (the writer would otherwise trim them).
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _reader(spark: SparkSession, path: str) -> DataFrameReader:
    """A reader that splits large files over many tasks unless a field holds a line break.

    Only a file read whole, in one task, can have line breaks inside fields. Such a field
    leaves an odd number of quotes on the line where it begins, so one look at the lines
    tells; it ends at the first such line.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    broken = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    return spark.read.options(**CSV_OPTIONS).option("multiLine", str(broken).lower())


def load_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Columns by position into a declared schema; an empty field is NULL and
    a value that does not fit fails the read."""
    return _reader(spark, path).option("mode", "FAILFAST").schema(schema).csv(path)


def load_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header, with each column's type inferred by the reader.

    Inference makes one extra pass over the files; prefer a declared schema
    for large inputs.
    """
    return _reader(spark, path).option("inferSchema", "true").csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as CSV with one header line per file; NULL is empty."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV and read it back with the same schema."""
    write_csv(df, path)
    return load_csv_typed(df.sparkSession, path, df.schema)
