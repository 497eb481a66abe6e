"""Incident jobs against all pairs, on the tables and on crowded made-up accidents."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from crashlens.operators.hotspots import density_clusters
from crashlens.operators.nearby import split_crowded, started_near_ongoing, touched_cells
from crashlens.plans import incidents
from tests.oracle import assert_matches, duck

START = dt.datetime(2020, 3, 1)


def miles(a, b):
    half = lambda x, y: math.sin(math.radians(y - x) / 2) ** 2
    h = half(a[0], b[0]) + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * half(a[1], b[1])
    return 2 * 3958.8 * math.asin(min(1.0, math.sqrt(h)))


def made_up_accidents():
    """Accidents around towns, the date line and a pole, with short, long, missing and reversed durations."""
    draw, rows = random.Random(4), []
    for lat, lng, spread in ((40.0, -100.0, 0.05), (60.0, 179.99, 0.1), (-89.98, 10.0, 40.0), (0.0, 0.0, 0.02), (40.0, -100.0, 0.0)):
        for _ in range(60):
            start = START + dt.timedelta(seconds=draw.randint(0, 40_000), microseconds=draw.randint(0, 999_999))
            length = draw.choice((600, 3600, 20_000, 9_000_000, 0, -50))
            place = (lat + draw.uniform(-0.03, 0.03) * bool(spread), (lng + draw.uniform(-spread, spread) + 180) % 360 - 180)
            rows.append((f"A-{len(rows)}", start, start + dt.timedelta(seconds=length) if draw.random() > 0.1 else None, *place))
    return rows + [("A-nan", START, None, math.nan, 0.0), ("A-null", START, None, None, 0.0)]


@pytest.mark.parametrize("radius, key_rows", [(0.5, 50_000), (2.0, 3), (60.0, 20)])
def test_follow_up_accidents_equal_all_pairs(spark, radius, key_rows):
    rows = made_up_accidents()
    expected = {}
    for b in rows[:-2]:
        for a in rows[:-2]:
            if a[2] and a[1] < b[1] < a[2] and (d := miles(a[3:], b[3:])) <= radius:
                expected[b[0], a[0]] = (round(d, 6), round((b[1] - a[1]).total_seconds(), 6))
    events = spark.createDataFrame(rows, "ID string, Start_Time timestamp_ntz, End_Time timestamp_ntz, Start_Lat double, Start_Lng double")
    got = started_near_ongoing(events, radius, key_rows=key_rows).collect()
    assert len(got) == len(expected) > 100
    assert {(r.later, r.earlier): (round(r.distance_mi, 6), float(r.seconds_after)) for r in got} == expected
    assert started_near_ongoing(events.limit(0), radius).count() == 0


def test_events_are_copied_to_few_cells(spark):
    places = spark.range(2000).select((F.col("id") % 50 + 0.013 * F.col("id") % 1).alias("lat"), (F.col("id") * 0.0871 - 90).alias("lng"))
    assert places.agg(F.avg(F.size(touched_cells(F.col("lat"), F.col("lng"), 2.0)))).first()[0] < 4


def test_keys_are_listed_only_if_some_are_crowded(spark):
    many, few = spark.range(1000).select((F.col("id") % 10).alias("k"), "id"), spark.range(10).select(F.col("id").alias("k"))
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert not any("Join" in plan(side) for side in split_crowded(many, few, ["k"], key_rows=100))
    dealt, copied = split_crowded(many, few, ["k"], key_rows=30)
    assert dealt.join(copied, ["k", "_part"]).count() == 1000 and copied.count() == 40


@pytest.mark.parametrize("radius", [2, 150])
def test_secondary_accidents_match_sql(spark, radius):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sql = incidents.SECONDARY_ACCIDENTS_SQL.replace("distance_mi <= 2", f"distance_mi <= {radius}")
    assert_matches(incidents.secondary_accidents(spark, tables, radius), duck(tables), sql)


def plain_clusters(rows, radius, least):
    """Clusters by comparing all pairs."""
    near = {a[0]: [b[0] for b in rows if miles(a[1:], b[1:]) <= radius] for a in rows}
    core = {k for k, found in near.items() if len(found) >= least}
    name = {}
    for start in sorted(core):
        reached = [start] if start not in name else []
        while reached:
            one = reached.pop()
            if one not in name:
                name[one] = start
                reached += [b for b in near[one] if b in core]
    edge = {k: min(name[b] for b in found if b in core) for k, found in near.items() if k not in core and core & set(found)}
    return {(k, v, True) for k, v in name.items()} | {(k, v, False) for k, v in edge.items()}


def made_up_places():
    """Rings, lines, clumps and single points, also across the date line and a pole, with many at one place."""
    draw, places = random.Random(9), [(40.0, -100.0)] * 40
    for k in range(150):
        turn = 2 * math.pi * k / 150
        places.append((30 + 0.1 * math.sin(turn), -90 + 0.1 * math.cos(turn)))
        places.append((30 + 0.16 * math.sin(turn), -90 + 0.16 * math.cos(turn)))
        places.append((10 + 0.005 * k * draw.random(), (179.8 + 0.004 * k + 180) % 360 - 180))
        places.append((89.99 - 0.1 * draw.random(), draw.uniform(-180, 180)))
        places.append((40 + draw.gauss(0, 0.03), -100 + draw.gauss(0, 0.03)))
    return [(f"A-{k}", *place) for k, place in enumerate(draw.sample(places, len(places)))]


@pytest.mark.parametrize("radius, least, key_rows, box_pairs", [(0.8, 4, 50_000, 10_000), (2.0, 10, 20, 4), (4.1, 12, 20, 1), (300.0, 5, 50_000, 1)])
def test_hotspots_equal_all_pairs(spark, radius, least, key_rows, box_pairs):
    rows = made_up_places()
    events = spark.createDataFrame([*rows, ("A-nan", math.nan, 0.0), ("A-null", None, 0.0)], "ID string, Start_Lat double, Start_Lng double")
    got = [tuple(r) for r in density_clusters(events, radius, least, key_rows=key_rows, box_pairs=box_pairs).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == plain_clusters(rows, radius, least)


def test_no_events_give_no_hotspots(spark):
    assert density_clusters(spark.createDataFrame([], "ID string, Start_Lat double, Start_Lng double"), 2.0, 10).count() == 0
    with pytest.raises(ValueError):
        density_clusters(spark.createDataFrame([("A", 1.0, 1.0)], "ID string, Start_Lat double, Start_Lng double"), 0.0, 10)


@pytest.mark.parametrize("radius, least", [(2, 10), (40, 4)])
def test_accident_hotspots_match_sql(spark, radius, least):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sql = incidents.ACCIDENT_HOTSPOTS_SQL.replace("<= 2\n", f"<= {radius}\n").replace("< 2 / 69.0", f"< {radius} / 69.0").replace(">= 10", f">= {least}")
    assert_matches(incidents.accident_hotspots(spark, tables, radius, least), duck(tables), sql)
