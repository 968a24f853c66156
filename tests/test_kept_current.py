"""Results that are kept current or compared from stored summaries."""

import csv
import datetime as dt
import io
import math

import numpy as np
import pytest
from pyspark.sql import types as T

from churnwise.operators import encoding
from churnwise.sources import csv_records

AS_OF = dt.date(2024, 12, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_codes_never_change(spark, tmp_path):
    store, schema = str(tmp_path / "codes"), "country string"
    steps = [["b", "é", None, "b", "B "], ["a", "b"], ["a", "b"], [None], ["z", "c", "é"]]
    first = {"B ": (0, 1), "b": (1, 1), "é": (2, 1)}
    expected = [first, first | {"a": (3, 2)}, first | {"a": (3, 2)}, first | {"a": (3, 2)},
                first | {"a": (3, 2), "c": (4, 5), "z": (5, 5)}]
    stored = []
    for number, (values, codes) in enumerate(zip(steps, expected), 1):
        df = encoding.extend_dictionary(spark.createDataFrame([(v,) for v in values], schema), "country", store, number)
        stored.append(df)
        assert {r.country: (r.code, r.added_in) for r in df.collect()} == codes
    assert {r.country for r in stored[0].collect()} == set(first)  # earlier versions stay readable


SCHEMA = T.StructType([T.StructField("id", T.LongType(), False), T.StructField("name", T.StringType()),
                       T.StructField("day", T.DateType()), T.StructField("ok", T.BooleanType())])


def _made_up_csv() -> list[str]:
    """Records made up for the test, some damaged on purpose."""
    records = []
    for i in range(400):
        name = ["plain", " spaces ", 'a "quoted" word', "comma, here", "two\nlines", "\n\n", "é,\n\"\"", '"', ""][i % 9]
        line = io.StringIO()
        csv.writer(line, lineterminator="").writerow([i, name, "2024-02-29", ["true", "false", ""][i % 3]])
        records.append(line.getvalue())
    return records + ["x1,a,,", ",a,,", "1.5,a,,", "7,a,2023-02-29,true", "8,a,,yes", "9,a,", '9,"a,b",,,', "", "99999999999999999999,a,,"]


@pytest.mark.parametrize("part_bytes", [None, 64])
def test_every_csv_record_is_kept(spark, tmp_path, part_bytes):
    records = _made_up_csv()
    (tmp_path / "in").mkdir()
    for n in range(2):
        (tmp_path / "in" / f"{n}.csv").write_text("\n".join(["id,name,day,ok", *records[n::2]]) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if part_bytes:  # many parts, so that records cross their borders
        spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        assert sorted(r.raw_line for r in csv_records.read_records(spark, str(tmp_path / "in")).collect()) == sorted(records)
        got = csv_records.load_csv_keeping_bad_lines(spark, str(tmp_path / "in"), SCHEMA, str(tmp_path / "out")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    loaded = {r.id: r for r in got if r.reason is None}
    assert len(got) == len(records) and set(loaded) == set(range(400))
    for i in range(400):
        cells = next(csv.reader([records[i]] if "\n" not in records[i] else io.StringIO(records[i], newline="")))
        assert (loaded[i].name or "") == cells[1] and loaded[i].day == dt.date(2024, 2, 29) and loaded[i].raw_line is None
        assert loaded[i].ok == {"true": True, "false": False, "": None}[cells[3]]
    assert sorted((r.reason, r.raw_line) for r in got if r.reason) == sorted([
        ("id", "x1,a,,"), ("id", ",a,,"), ("id", "1.5,a,,"), ("day", "7,a,2023-02-29,true"), ("ok", "8,a,,yes"),
        ("field_count", "9,a,"), ("field_count", '9,"a,b",,,'), ("field_count", ""), ("id", "99999999999999999999,a,,")])
