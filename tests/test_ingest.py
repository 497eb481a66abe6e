import os
from collections import Counter

import pytest

from crashlens.plans.ingest import ingest_lines
from crashlens.schema import RAW_SCHEMA
from tests import plain_csv


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_plain_python_parser(spark, scratch_dir, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lines = spark.read.parquet(os.path.join(d, "report_lines.parquet"))
    out = os.path.join(scratch_dir, f"ingest-{folder}")
    good, bad = ingest_lines(lines, out, out + "_q")
    exp_good, exp_bad = Counter(), set()
    for r in lines.collect():
        kind, row = plain_csv.parse(r.line)
        if kind == "good":
            exp_good[plain_csv.norm(row)] += 1
        elif kind == "bad":
            exp_bad.add((r.file_name, r.line_no))
    assert good.schema == RAW_SCHEMA or [f.dataType for f in good.schema] == [f.dataType for f in RAW_SCHEMA]
    assert Counter(plain_csv.norm(tuple(r)) for r in good.collect()) == exp_good
    assert {(r.file_name, r.line_no) for r in bad.collect()} == exp_bad


def test_ingest_handles_made_up_edge_lines(spark, scratch_dir):
    # made-up lines for the test: a quoted description with commas and doubled quotes,
    # a BOM header, a CR ending, an empty line, a short line and a bad severity
    good_fields = ["A-1", "Src", "2", "2020-01-01 10:00:00", "", "1.5", "-2.5", "", "", "0.1",
                   '"Crash, ""big"" one"', "Main St", "Town", "County", "CA", "01234", "US", "US/Pacific",
                   "KABC", "2020-01-01 09:55:00.5", "NaN", "", "50", "29.9", "10", "N", "5", "", "Fair",
                   "False", "True", "False", "False", "False", "False", "False", "False", "False", "False",
                   "False", "False", "False", "Day", "Day", "Day", "Day"]
    good_line = ",".join(good_fields)
    bad_sev = good_line.replace("A-1,Src,2,", "A-2,Src,7,", 1)
    rows = [("f.csv", 1, "﻿" + plain_csv.HEADER), ("f.csv", 2, good_line + "\r"), ("f.csv", 3, ""),
            ("f.csv", 4, "A-3,Src,2"), ("f.csv", 5, bad_sev), ("f.csv", 6, plain_csv.HEADER)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    out = os.path.join(scratch_dir, "ingest-edge")
    good, bad = ingest_lines(lines, out, out + "_q")
    g = good.collect()
    assert len(g) == 1 and g[0].Description == 'Crash, "big" one' and g[0].Zipcode == "01234"
    assert g[0].End_Time is None and g[0].Weather_Timestamp.microsecond == 500000
    assert sorted(r.line_no for r in bad.collect()) == [4, 5]


def test_quoted_empty_fields_and_stray_carriage_returns(spark, scratch_dir):
    # made-up lines: quoted empty fields count as empty, and only one trailing \r is cut
    def line(**fields):
        row = {"ID": "A-1", "Severity": "2", "Start_Time": "2020-01-01 10:00:00"} | fields
        return ",".join(row.get(name, "") for name in RAW_SCHEMA.names)

    texts = [line(City='""', End_Time='""', Temperature_F='""'), line(ID='""'), line(Start_Time='""'),
             line(Bump="True\r"), line(Astronomical_Twilight="Day") + "\r\r", line(Astronomical_Twilight="Day") + "\r"]
    lines = spark.createDataFrame([("f", k, t) for k, t in enumerate(texts)], "file_name string, line_no bigint, line string")
    out = os.path.join(scratch_dir, "ingest-empty")
    good, bad = ingest_lines(lines, out, out + "_q")
    assert sorted(r.line_no for r in bad.collect()) == [1, 2, 3]
    assert good.where("City is null and End_Time is null and Temperature_F is null").count() == 3
    assert {r[0] for r in good.select("Astronomical_Twilight").collect()} == {None, "Day\r", "Day"}


def test_csv_files_keep_quotes_and_wall_clock_times(spark, scratch_dir):
    from crashlens.sources.tables import csv_scan
    path = os.path.join(scratch_dir, "quotes.csv")
    with open(path, "w") as file:  # made-up row: doubled quotes, and a quoted text that ends in a backslash
        file.write('a,b,t\n"say ""hi"", \\",2,2020-01-01 10:00:00\n')
    row = csv_scan(spark, path, schema=None)
    assert dict(row.dtypes)["t"] == "timestamp_ntz" and row.first()["a"] == 'say "hi", \\' and row.first()["b"] == 2
