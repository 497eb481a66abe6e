"""Joins of points on the globe that lie within a distance of each other.

Points are dealt into cells: bands of latitude a few times as high as the distance, each cut into as many
cells as keep a cell at least as wide as high. One side stays in its own cell and the other is copied to
the cells that its circle touches, two or three on average, also across the date line and at the poles. So
an equality join on the cell brings all near pairs together and an exact great-circle test decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.timeparts import seconds_between
from crashlens.session import saved

EARTH_RADIUS_MI = 3958.8
# Added to a circle's reach in degrees, so that rounding never hides a point on its rim.
_SLACK = 1e-7
# Height of a cell, in distances. Larger cells mean fewer copies and more pairs to test.
_CELL_HEIGHT = 3
# Rows of one join key that a task takes before the key is split.
KEY_ROWS = 50_000
# Keys are first counted in so many groups, so that only those of large groups are counted one by one.
_KEY_GROUPS = 1 << 16
# At most so many keys can hold more than their share of the rows; their list is sent to all tasks.
_CROWDED_KEYS = 10_000
# The shortest time slice, in seconds, and how many times as long the slices of each further level are.
_SLICE, _LONGER = 7200.0, 4.0


def great_circle_mi(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance in miles of two points given in degrees, on a sphere (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2.0))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_RADIUS_MI * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _reach(radius_mi: float) -> float:
    return math.degrees(radius_mi / EARTH_RADIUS_MI) + _SLACK


def _cells_of_band(band: Column, height: float) -> Column:
    """How many cells a band of latitude has: as wide as high at its end nearer to a pole."""
    far = F.least(F.greatest(F.abs(band * height), F.abs((band + 1) * height)), F.lit(90.0))
    return F.greatest(F.floor(360.0 * F.cos(F.radians(far)) / height), F.lit(1))


def _cell(band: Column, x: Column) -> Column:
    return F.struct(band.alias("band"), x.alias("x"))


def own_cell(lat: Column, lng: Column, radius_mi: float) -> Column:
    """The cell in which a point lies."""
    height = _CELL_HEIGHT * _reach(radius_mi)
    band = F.floor(lat / height)
    n = _cells_of_band(band, height)
    return _cell(band, F.pmod(F.floor((lng + 180.0) / 360.0 * n), n))


def touched_cells(lat: Column, lng: Column, radius_mi: float) -> Column:
    """All cells that hold points within ``radius_mi`` of a point, as an array without repeats."""
    reach = _reach(radius_mi)
    height = _CELL_HEIGHT * reach
    turn = F.sin(F.radians(F.lit(reach))) / F.cos(F.radians(lat))
    aside = F.when(F.abs(lat) + reach >= 90.0, 180.0).otherwise(F.degrees(F.asin(F.least(turn, F.lit(1.0)))) + _SLACK)

    def of_band(band: Column) -> Column:
        n = _cells_of_band(band, height)
        first, last = (F.floor((lng + side + 180.0) / 360.0 * n) for side in (-aside, aside))
        return F.transform(F.sequence(first, F.least(last, first + n - 1)), lambda x: _cell(band, F.pmod(x, n)))

    bands = F.sequence(F.floor((lat - reach) / height), F.floor((lat + reach) / height))
    return F.flatten(F.transform(bands, of_band))


def on_globe(lat: str, lng: str) -> Column:
    """Whether both coordinates are there and numbers."""
    return F.coalesce(~F.isnan(lat) & ~F.isnan(lng), F.lit(False))


def split_crowded(many: DataFrame, few: DataFrame, keys: list[str], key_rows: int = KEY_ROWS) -> tuple[DataFrame, DataFrame]:
    """Add ``_part`` to both sides of a join on ``keys`` so that no task gets a whole crowded key.

    The rows of ``many`` that share a key are dealt by their hash to parts of about ``key_rows`` rows, and those of
    ``few`` are copied to each part. Only keys with more than 1 / 10,000 of all rows are split, so there
    are fewer than 10,000 and their list can be broadcast.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(_KEY_GROUPS)).cast("int")
    sizes = many.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_n")).collect()
    limit = max(key_rows, (sum(r["_n"] for r in sizes) + _CROWDED_KEYS - 1) // _CROWDED_KEYS)
    large = [r["_group"] for r in sizes if r["_n"] > limit]
    if not large:
        return many.withColumn("_part", F.lit(0)), few.withColumn("_part", F.lit(0))
    counts = many.where(group.isin(large)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    crowded = F.broadcast(counts.where(F.col("_n") > limit).select(*keys, F.ceil(F.col("_n") / limit).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = many.join(crowded, keys, "left").withColumn("_part", F.pmod(F.xxhash64(*many.columns), parts).cast("int"))
    copied = few.join(crowded, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("_parts"), copied.drop("_parts")


def started_near_ongoing(events: DataFrame, radius_mi: float, key: str = "ID", start: str = "Start_Time", end: str = "End_Time",
                         lat: str = "Start_Lat", lng: str = "Start_Lng", key_rows: int = KEY_ROWS) -> DataFrame:
    """Pairs of events of which one began while the other was in progress, at most ``radius_mi`` away.

    ``events`` has one row per key. Returns ``later`` and ``earlier`` (keys), ``distance_mi`` and
    ``seconds_after``. An event without an end after its start can be the later one only.

    Besides the cell, pairs share a slice of time. An event's slices are at least as long as the event: two
    hours, eight, and so on, so it lies in two at most however long it lasts; a start is looked up once for
    each length that occurs.
    """
    clock = lambda time: seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time).cast("double")
    points = events.where(on_globe(lat, lng) & F.col(start).isNotNull()).select(
        F.col(key).alias("key"), F.col(start).alias("start"), F.col(end).alias("end"), F.col(lat).alias("lat"), F.col(lng).alias("lng"))
    points = saved(points, "located-events")
    lasting = points.where(F.col("end") > F.col("start")).withColumn(
        "level", F.greatest(F.ceil(F.log(_LONGER, (clock(F.col("end")) - clock(F.col("start"))) / _SLICE)), F.lit(0)).cast("int"))
    levels = sorted(r[0] for r in lasting.select("level").distinct().collect())
    slice_of = lambda time, level: F.floor(clock(time) / (_SLICE * F.pow(F.lit(_LONGER), level)))
    ongoing = lasting.select(
        F.col("key").alias("earlier"), F.col("start").alias("since"), F.col("end").alias("until"), F.col("lat").alias("lat_a"), F.col("lng").alias("lng_a"),
        "level", F.explode(F.sequence(slice_of(F.col("start"), F.col("level")), slice_of(F.col("end"), F.col("level")))).alias("slice"),
    ).withColumn("cell", F.explode(touched_cells(F.col("lat_a"), F.col("lng_a"), radius_mi)))
    began = points.select(
        F.col("key").alias("later"), "start", "lat", "lng", own_cell(F.col("lat"), F.col("lng"), radius_mi).alias("cell"),
        F.explode(F.array(*[F.lit(n) for n in levels]).cast("array<int>")).alias("level"),
    ).withColumn("slice", slice_of(F.col("start"), F.col("level")))
    keys = ["cell", "level", "slice"]
    began, ongoing = split_crowded(began, ongoing, keys, key_rows)
    distance = great_circle_mi(F.col("lat_a"), F.col("lng_a"), F.col("lat"), F.col("lng"))
    pairs = began.join(ongoing, [*keys, "_part"]).where((F.col("since") < F.col("start")) & (F.col("start") < F.col("until")))
    return pairs.select("later", "earlier", distance.alias("distance_mi"), seconds_between("since", "start").alias("seconds_after")).where(
        F.col("distance_mi") <= radius_mi)
