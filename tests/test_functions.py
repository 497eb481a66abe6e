import datetime as dt

from crashlens.functions.keys import keyed_uniform
from crashlens.functions.text import category_key
from crashlens.functions.timeparts import clock_parts, hour_start, weekday, weekend_flag


def test_time_parts_of_leap_second_edge_and_null(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 2, 29, 23, 59, 59, 999999),), (None,)], "ts timestamp_ntz")
    parts = clock_parts("ts", "T")
    rows = df.select(*[c.alias(n) for n, c in parts.items()], weekday("ts").alias("wd"),
                     weekend_flag("ts").alias("we"), hour_start("ts").alias("h")).collect()
    assert (rows[0].T_Hour, rows[0].T_Mins, rows[0].T_seconds, rows[0].wd, rows[0].we) == (23, 59, 59, 5, True)
    assert rows[0].h == dt.datetime(2020, 2, 29, 23, 0)
    assert (rows[1].wd, rows[1].we) == (None, False)


def test_category_key_merges_case_and_spacing(spark):
    df = spark.createDataFrame([(v,) for v in ["fair", "FAIR", "Fair ", " Mostly  Cloudy", "\tmostly cloudy\r\n", "  ", None]],
                               "c string")
    assert [r[0] for r in df.select(category_key("c")).collect()] == [
        "fair", "fair", "fair", "mostly cloudy", "mostly cloudy", None, None]


def test_keyed_draw_matches_md5_definition(spark):
    import hashlib
    ids = ["A-1", "A-10", "A-2", "Ä-ü"]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "ID string")
           .select(keyed_uniform("ID", "sample", 42)).collect()]
    want = [int(hashlib.md5(f"sample:42:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32 for i in ids]
    assert got == want
    assert all(0 <= g < 1 for g in got)
