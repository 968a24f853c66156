"""CSV records from files that may be split anywhere, and loads that keep unreadable ones.

A CSV reader that allows line breaks inside quotes must read each file from its start, in one
task. Here files are read as plain lines in parallel. Counting the quotes in each part of a
file tells whether the next part begins inside a quoted field; only parts with a line break
in quotes are then put together again. Quotes inside a field must be doubled, and a quote
that never closes makes one record of everything up to the next quote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.dates import parse_date_strict
from churnwise.session import stored
from churnwise.sources import versions
from churnwise.sources.csv_io import CSV_OPTIONS

QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'
REJECT_COLUMNS = ["reason", "raw_line"]


def read_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """One row per CSV record as ``raw_line``, without each file's header line."""
    part = ["file", "block"]
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
             .withColumn("quotes", F.length("line") - F.length(F.replace("line", F.lit('"')))))
    # One row per part of a file, so this table is small enough for a window and a broadcast.
    in_file = Window.partitionBy("file").orderBy("block")
    parts = stored(lines.groupBy(*part).agg(F.min("at").alias("first"), F.sum("quotes").alias("quotes"),
                                            F.max(F.col("quotes") % 2).alias("odd"))
                   .select(*part, F.when(F.row_number().over(in_file) == 1, F.col("first")).alias("header_at"),
                           ((F.sum("quotes").over(in_file) - F.col("quotes")) % 2).alias("open"), "odd"), "parts")
    lines = lines.join(F.broadcast(parts), part)
    if header:
        lines = lines.where(~F.col("at").eqNullSafe(F.col("header_at")))
    broken = (F.col("open") == 1) | (F.col("odd") == 1)
    whole = lines.where(~broken).select(F.col("line").alias("raw_line"))
    if parts.where(broken).isEmpty():
        return whole

    # A line that begins inside quotes belongs to the record that the last other line began.
    torn = stored(lines.where(broken), "torn_lines")
    inside = Window.partitionBy(*part).orderBy("at")
    before = F.coalesce(F.sum("quotes").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begun = torn.withColumn("starts", (F.col("open") + before) % 2 == 0).withColumn(
        "record", F.last(F.when(F.col("starts"), F.col("at")), ignorenulls=True).over(inside))
    last = (begun.groupBy(*part).agg(F.max("record").alias("record"))
            .select(*part, F.last("record", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier")))
    joined = (begun.join(F.broadcast(last), part).withColumn("record", F.coalesce("record", "earlier"))
              .groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("block", "at", "line"))).alias("lines")))
    return whole.unionByName(joined.select(F.array_join("lines.line", "\n").alias("raw_line")))


def _typed(text: Column, kind: T.DataType) -> Column:
    """The text as a value of ``kind``, NULL when it isn't written as one."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DateType):
        return parse_date_strict(text)
    if isinstance(kind, T.BooleanType):
        return F.when(text.isin("true", "false"), text == "true")
    if isinstance(kind, T.IntegralType):
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(kind))
    return text.try_cast(kind)


def parse_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed values of ``raw_line``, or ``reason`` and the line itself where it doesn't fit ``schema``.

    The reason is ``field_count`` or the first column whose text isn't of its type. An empty
    field is NULL, which only columns declared as not nullable refuse.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    unquoted = F.regexp_replace("raw_line", QUOTED_FIELD, "$1")
    n_fields = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","))) + 1
    parsed = records.select("raw_line", n_fields.alias("n_fields"),
                            F.from_csv("raw_line", F.lit(texts.simpleString()[7:-1].replace(":", " ")), CSV_OPTIONS).alias("text"))
    parsed = parsed.select("raw_line", "n_fields", *[F.nullif(f"text.{f.name}", F.lit("")).alias(f"text_{f.name}") for f in schema])
    values = parsed.select("*", *[_typed(F.col(f"text_{f.name}"), f.dataType).alias(f.name) for f in schema])

    def unfit(f: T.StructField) -> Column:
        return F.col(f.name).isNull() & (F.col(f"text_{f.name}").isNotNull() | F.lit(not f.nullable))

    reason = reduce(lambda so_far, f: so_far.when(unfit(f), F.lit(f.name)), schema,
                    F.when(F.col("n_fields") != len(schema), F.lit("field_count")))
    judged = values.withColumn("reason", reason)
    loaded = F.col("reason").isNull()
    return judged.select(*[F.when(loaded, F.col(f.name)).alias(f.name) for f in schema], "reason",
                         F.when(~loaded, F.col("raw_line")).alias("raw_line"))


def load_csv_keeping_bad_lines(spark: SparkSession, path: str, schema: T.StructType, output: str) -> DataFrame:
    """Load every record into ``{output}/loaded`` or, with its reason, into ``{output}/rejects``.

    Returns both together: typed columns, ``reason`` and ``raw_line``, one row per record.
    """
    rows = stored(parse_records(read_records(spark, path), schema), "parsed_lines")
    loaded = versions.publish(rows.where("reason IS NULL").drop(*REJECT_COLUMNS), f"{output.rstrip('/')}/loaded")
    rejects = versions.publish(rows.where("reason IS NOT NULL").select(*REJECT_COLUMNS), f"{output.rstrip('/')}/rejects")
    return loaded.unionByName(rejects, allowMissingColumns=True).select(*schema.names, *REJECT_COLUMNS)
