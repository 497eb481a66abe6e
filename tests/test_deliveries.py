"""Jobs on delivered CSV files against a plain-Python reading of the same lines."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crashlens.functions.timeparts import parse_timestamp, seconds_between
from crashlens.plans import deliveries
from crashlens.schema import RAW_COLUMNS, RAW_FIELDS, RAW_SCHEMA
from crashlens.sources.report_csv import explain_bad_lines, parse_report_lines
from crashlens.sources.sinks import csv_sink
from crashlens.sources.tables import exported_csv_scan
from tests import plain_csv
from tests.oracle import assert_matches, duck

FOLDERS = ["sf0.01", "odd"]


def data_lines(spark, tables):
    """{(file_name, line_no): fields or None} of the lines that are neither empty nor headers."""
    found = {}
    for r in spark.read.parquet(os.path.join(tables, "report_lines.parquet")).collect():
        text = r.line.removeprefix("﻿").removesuffix("\r")
        if text not in ("", plain_csv.HEADER):
            fields = plain_csv._split(text)
            found[r.file_name, r.line_no] = fields and [v or None for _, v in fields]
    return found


def reads(text, kind):
    if kind == "string":
        return True
    form = {"int": plain_csv._INT, "double": plain_csv._DBL, "timestamp": plain_csv._TS}.get(kind)
    if form is None:
        return text in ("True", "False")
    try:
        return bool(form.match(text)) and (kind != "int" or abs(int(text)) < 2**31) and (kind != "timestamp" or bool(dt.datetime.fromisoformat(text)))
    except ValueError:
        return False


KIND = {"integer": "int", "double": "double", "boolean": "boolean", "timestamp_ntz": "timestamp", "string": "string"}
KINDS = [KIND[t.typeName()] for _, t in RAW_FIELDS]


@pytest.mark.parametrize("folder", FOLDERS)
def test_faults_of_quarantined_lines(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = set()
    for at, fields in data_lines(spark, tables).items():
        if fields is None or len(fields) != 46:
            expected.add((*at, 0, None, "field_count", str(len(fields))) if fields else (*at, 0, None, "quoting", None))
            continue
        for i, (name, kind, text) in enumerate(zip(RAW_COLUMNS, KINDS, fields)):
            if text is None:
                fault = "missing" if name in ("ID", "Severity", "Start_Time") else None
            elif not reads(text, kind):
                fault = "type"
            else:
                fault = "range" if name == "Severity" and not 1 <= int(text) <= 4 else None
            if fault:
                expected.add((*at, i + 1, name, fault, text))
    got = deliveries.explain_quarantined_lines(spark, tables)
    assert got.columns == ["file_name", "line_no", "position", "column_name", "fault", "value"]
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == expected and len(rows) == len(expected)
    bad = parse_report_lines(spark.read.parquet(os.path.join(tables, "report_lines.parquet"))).bad
    assert {(r.file_name, r.line_no) for r in bad.collect()} == {r[:2] for r in expected}


def test_all_faults_of_a_made_up_line(spark):
    fields = {"ID": "", "Severity": "5", "Start_Time": "2020-02-30 10:00:00", "End_Time": "soon", "Bump": "yes", "City": '"a ""b"", c"'}
    line = ",".join(fields.get(name, "") for name in RAW_COLUMNS)
    lines = spark.createDataFrame([("f", 1, line), ("f", 2, 'a,b"c'), ("f", 3, "a,b"), ("f", 4, line.replace(",5,", ",99999999999,"))], "file_name string, line_no long, line string")
    got = sorted((r.line_no, r.position, r.fault, r.value) for r in explain_bad_lines(lines).collect())
    of_line = lambda n, fault, value: [(n, 1, "missing", None), (n, 3, fault, value), (n, 4, "type", "2020-02-30 10:00:00"), (n, 5, "type", "soon"), (n, 31, "type", "yes")]
    assert got == [*of_line(1, "range", "5"), (2, 0, "quoting", None), (3, 0, "field_count", "2"), *of_line(4, "type", "99999999999")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_time_coverage_and_inferred_types(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    columns = defaultdict(list)
    for (file, _), fields in data_lines(spark, tables).items():
        if fields and len(fields) == 46:
            for i, text in enumerate(fields):
                columns[file, i].append(text)
    times, types = set(), set()
    for (file, i), texts in columns.items():
        some = [t for t in texts if t is not None]
        fits = next(k for k in ("int", "double", "boolean", "timestamp", "string") if some and all(reads(t, k) for t in some) or k == "string")
        types.add((file, i + 1, RAW_COLUMNS[i], len(some), fits, KINDS[i]))
        if KINDS[i] == "timestamp":
            read = [dt.datetime.fromisoformat(t) for t in some if reads(t, "timestamp")]
            times.add((file, RAW_COLUMNS[i], len(read), len(texts) - len(some), len(some) - len(read), min(read, default=None), max(read, default=None)))
    assert {tuple(r) for r in deliveries.delivery_time_coverage(spark, tables).collect()} == times
    assert {tuple(r) for r in deliveries.delivery_inferred_types(spark, tables).collect()} == types


def test_times_are_read_without_raising(spark):
    texts = {"2020-02-29 23:59:59": dt.datetime(2020, 2, 29, 23, 59, 59), "2020-01-01 00:00:00.5": dt.datetime(2020, 1, 1, microsecond=500000),
             "2021-02-29 00:00:00": None, "2020-01-01T00:00:00": None, "2020-01-01": None, " 2020-01-01 00:00:00": None, "2020-01-01 24:00:00": None,
             "2020-01-01 00:00:00Z": None, "2020-01-01 00:00:00\n": None, "": None, None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_timestamp("t")).collect()] == list(texts.values())
    spring = spark.sql("SELECT timestamp_ntz'2020-03-08 01:00:00' AS a, timestamp_ntz'2020-03-08 04:00:00.25' AS b")
    assert float(spring.select(seconds_between("a", "b")).first()[0]) == 10800.25


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_export_comes_back_unchanged(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(deliveries.report_csv_roundtrip(spark, tables), duck(tables), deliveries.REPORT_CSV_ROUNDTRIP_SQL)


def test_csv_export_keeps_odd_values(spark, tmp_path):
    texts = [None, "", " ", "  both ends  ", "a,b", 'say "hi"', '"', '""', "\\", '\\"', "ends in \\", "two\nlines", "cr\ronly", "cr\r\nlf", "\n", " é 漢字 🎉 ", "NaN", "null", "#", "007", "x" * 100_000, "﻿f"]
    numbers = [None, math.inf, -math.inf, -0.0, 0.1 + 0.2, 5e-324, 1.7976931348623157e308]
    rows = [(t, numbers[k % len(numbers)], dt.datetime(2020, 3, 8, 2, 30, 0, k)) for k, t in enumerate(texts)] + [(None, None, None)] * 2
    df = spark.createDataFrame(rows, "a string, b double, c timestamp_ntz")
    path = str(tmp_path / "csv")
    for _ in range(2):  # a rerun replaces the files
        csv_sink(df, path, rows_per_file=3)
    assert Counter(map(repr, exported_csv_scan(spark, path, df.schema).collect())) == Counter(map(repr, df.collect()))
    header = {open(os.path.join(path, f), encoding="utf-8").readline() for f in os.listdir(path) if f.endswith(".csv")}
    assert header == {"a,b,c\n"}
    csv_sink(df.limit(0), path)
    assert exported_csv_scan(spark, path, df.schema).count() == 0
    none = spark.createDataFrame([], RAW_SCHEMA)
    csv_sink(none, path)
    assert exported_csv_scan(spark, path).where(F.col("ID").isNull()).count() == 0
