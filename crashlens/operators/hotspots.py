"""Density clusters of points on the globe, of any shape and size.

Points become places on the unit sphere, in cubes so small that all places of a cube are near each
other. A cube with enough points is dense as a whole, and its core points belong together, so most of
the work is done on cubes. Between two cubes, boxes around their places tell in most cases whether
any two places are near. Where they don't, the boxes are halved until few enough places are left to
be compared one by one. No crowded place is ever compared with all of another one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.operators.nearby import EARTH_RADIUS_MI, KEY_ROWS, great_circle_mi, split_crowded
from crashlens.session import saved

_AXES = ("x", "y", "z")
# Cubes are numbered with 21 bits for each axis, which is enough for this radius and larger ones.
_AXIS = 1 << 21
MIN_RADIUS_MI, MAX_RADIUS_MI = 0.01, 5000.0
# Distances this close to the limit, relative to it, are never decided by boxes.
_SLACK = 1e-6
# How far from 1 the squared length of a place's vector may be.
_ROUNDING = 1e-9
# Two boxes with at most so many pairs of places are compared place by place.
BOX_PAIRS = 10_000
# Boxes are halved this often at most; they are a millionth of a cube then.
_HALVINGS = 20


class _Sphere:
    """Cubes and distance limits for one radius; distances are squares of straight lines through the unit sphere."""

    def __init__(self, radius_mi: float):
        if not MIN_RADIUS_MI <= radius_mi <= MAX_RADIUS_MI:
            raise ValueError(f"radius_mi must be from {MIN_RADIUS_MI} to {MAX_RADIUS_MI}")
        line = 2 * math.sin(radius_mi / EARTH_RADIUS_MI / 2)
        self.radius_mi = radius_mi
        self.side = line * (1 - _SLACK) / math.sqrt(3)
        self.surely_near, self.maybe_near = line**2 * (1 - _SLACK), line**2 * (1 + _SLACK)

    def steps(self, axis: str) -> Column:
        return (F.col(axis) + 1) / self.side

    def cube(self) -> Column:
        x, y, z = (F.floor(self.steps(axis)) for axis in _AXES)
        return (x * _AXIS + y) * _AXIS + z

    def piece(self, halvings: int) -> Column:
        """The part of its cube in which a place lies, after so many halvings of each side."""
        parts = 1 << halvings
        x, y, z = (F.floor((self.steps(axis) - F.floor(self.steps(axis))) * parts) for axis in _AXES)
        return (x * parts + y) * parts + z

    def near(self) -> Column:
        return great_circle_mi(F.col("lat_a"), F.col("lng_a"), F.col("lat"), F.col("lng")) <= self.radius_mi


def _box() -> Column:
    """The smallest box around a group of places."""
    return F.struct(*[f(axis).alias(f"{axis}{k}") for axis in _AXES for k, f in enumerate((F.min, F.max))]).alias("box")


def _point_box() -> Column:
    return F.struct(*[F.col(axis).alias(f"{axis}{k}") for axis in _AXES for k in (0, 1)]).alias("box")


def _closest(a: str, b: str) -> Column:
    """Square of the least distance that places of two boxes can have."""
    gaps = [F.greatest(F.col(f"{a}.{x}0") - F.col(f"{b}.{x}1"), F.col(f"{b}.{x}0") - F.col(f"{a}.{x}1"), F.lit(0.0)) for x in _AXES]
    return sum((gap * gap for gap in gaps[1:]), gaps[0] * gaps[0])


def _farthest(a: str, b: str) -> Column:
    spans = [F.greatest(F.col(f"{a}.{x}1") - F.col(f"{b}.{x}0"), F.col(f"{b}.{x}1") - F.col(f"{a}.{x}0")) for x in _AXES]
    return sum((span * span for span in spans[1:]), spans[0] * spans[0])


def _touching_cubes(cubes: DataFrame, sphere: _Sphere) -> DataFrame:
    """Pairs of cubes (cube, other) whose places may be near each other, in both directions and each with itself.

    Of the 125 cubes around one, only those that the sphere's surface passes within reach of its places are looked up.
    """
    def layers(axis: str) -> Column:
        """The five layers of cubes around one along an axis: squares of their gap to its places and of their ends' distance from the centre."""
        own = F.floor((F.col(f"box.{axis}0") + 1) / sphere.side)
        begins = F.transform(F.array(*[F.lit(k) for k in range(-2, 3)]), lambda k: F.struct(k.alias("k"), ((own + k) * sphere.side - 1).alias("low")))

        def layer(begin: Column) -> Column:
            low, high = begin["low"], begin["low"] + sphere.side
            gap = F.greatest(low - F.col(f"box.{axis}1"), F.col(f"box.{axis}0") - high, F.lit(0.0))
            inner, outer = F.greatest(low, -high, F.lit(0.0)), F.greatest(-low, high)
            return F.struct(begin["k"].alias("k"), (gap * gap).alias("gap"), (inner * inner).alias("inner"), (outer * outer).alias("outer"))

        return F.transform(begins, layer)

    beside = cubes.select("cube", F.col("box").alias("from"), *[layers(axis).alias(f"{axis}s") for axis in _AXES])
    for axis in _AXES:
        beside = beside.withColumn(axis, F.explode(f"{axis}s")).drop(f"{axis}s")
    total = lambda part: F.col("x")[part] + F.col("y")[part] + F.col("z")[part]
    beside = beside.where((total("gap") <= sphere.maybe_near) & (total("inner") <= 1 + _ROUNDING) & (total("outer") >= 1 - _ROUNDING))
    offset = (F.col("x.k") * F.lit(_AXIS).cast("bigint") + F.col("y.k")) * _AXIS + F.col("z.k")
    beside = beside.select("cube", "from", (F.col("cube") + offset).alias("other")).where("cube <= other")
    found = beside.join(cubes.select(F.col("cube").alias("other"), "box"), "other").where(_closest("from", "box") <= sphere.maybe_near)
    found = saved(found.select("cube", "other"), "touching-cubes")
    return found.unionByName(found.where("cube != other").select(F.col("other").alias("cube"), F.col("cube").alias("other")))


def _lookup(many: DataFrame, few: DataFrame, keys: list[str], key_rows: int) -> DataFrame:
    """Inner join in which many rows of one key are dealt to several tasks."""
    many, few = split_crowded(many, few, keys, key_rows)
    return many.join(few, [*keys, "_part"]).drop("_part")


def _met(seekers: DataFrame, touching: DataFrame, cubes: DataFrame, places: DataFrame, sphere: _Sphere, key_rows: int) -> DataFrame:
    """What each seeker (lat_a, lng_a, cube, point) has near it: the value of a cube that lies near as a whole, else of its near places."""
    # Each cube gets its neighbours' boxes first, since seekers are many and would have to be sent to every neighbour.
    beside = touching.join(cubes.select(F.col("cube").alias("other"), "box", "value"), "other")
    looked = seekers.join(beside, "cube").select("lat_a", "lng_a", "point", F.col("other").alias("cube"), "box", "value")
    whole = _farthest("point", "box") <= sphere.surely_near
    partly = looked.where(~whole & (_closest("point", "box") <= sphere.maybe_near)).select("lat_a", "lng_a", "cube")
    near = _lookup(places, partly, ["cube"], key_rows).where(sphere.near())
    return looked.where(whole).select("lat_a", "lng_a", "value").unionByName(near.select("lat_a", "lng_a", "value"))


def _linked_cubes(core: DataFrame, touching: DataFrame, sphere: _Sphere, box_pairs: int) -> DataFrame:
    """Pairs of cubes (a, b) of which any two core places are near each other."""
    open_pairs = touching.where("cube < other").select(F.col("cube").alias("a"), F.col("other").alias("b"), *(F.lit(0).cast("bigint").alias(c) for c in ("in_a", "in_b")))
    links = []
    for halvings in range(_HALVINGS + 1):
        pieces = core.select("cube", "lat", "lng", *_AXES, sphere.piece(max(halvings - 1, 0)).alias("within"), sphere.piece(halvings).alias("piece"))
        boxes = pieces.groupBy("cube", "within", "piece").agg(_box(), F.count(F.lit(1)).cast("double").alias("n"))
        side = lambda s: boxes.select(F.col("cube").alias(s), F.col("within").alias(f"in_{s}"), F.col("piece").alias(f"piece_{s}"), F.col("box").alias(f"box_{s}"), F.col("n").alias(f"n_{s}"))
        judged = open_pairs.join(side("a"), ["a", "in_a"]).join(side("b"), ["b", "in_b"]).where(_closest("box_a", "box_b") <= sphere.maybe_near)
        few = F.lit(True) if halvings == _HALVINGS else F.col("n_a") * F.col("n_b") <= box_pairs
        judged = saved(judged.select("a", "b", "piece_a", "piece_b", (_farthest("box_a", "box_b") <= sphere.surely_near).alias("near"), few.alias("few")), "box-pairs")
        near = judged.where("near").select("a", "b").distinct()
        unsure = judged.where("not near").join(near, ["a", "b"], "left_anti")
        of_a = pieces.select(F.col("cube").alias("a"), F.col("piece").alias("piece_a"), F.col("lat").alias("lat_a"), F.col("lng").alias("lng_a"))
        of_b = pieces.select(F.col("cube").alias("b"), F.col("piece").alias("piece_b"), "lat", "lng")
        compared = unsure.where("few").join(of_a, ["a", "piece_a"]).join(of_b, ["b", "piece_b"]).where(sphere.near())
        links.append(saved(near.unionByName(compared.select("a", "b")).distinct(), "cube-links"))
        rest = unsure.where("not few").join(links[-1], ["a", "b"], "left_anti")
        open_pairs = saved(rest.select("a", "b", F.col("piece_a").alias("in_a"), F.col("piece_b").alias("in_b")), "open-pairs")
        if open_pairs.isEmpty():
            break
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    return found


def density_clusters(events: DataFrame, radius_mi: float, min_records: int, key: str = "ID", lat: str = "Start_Lat", lng: str = "Start_Lng",
                     key_rows: int = KEY_ROWS, box_pairs: int = BOX_PAIRS) -> DataFrame:
    """The events in clusters: ``key``, ``cluster`` and ``is_core``.

    ``events`` has one row per key. An event is core if at least ``min_records`` events, itself included,
    are at most ``radius_mi`` away. Core events near each other share a cluster, named by its least core
    key. Other events near a core one join its cluster, the one with the least name if there are several.
    Events without two finite coordinates take no part.
    """
    sphere = _Sphere(radius_mi)
    finite = lambda c: F.coalesce(F.abs(F.col(c)) < F.lit(math.inf), F.lit(False))
    points = events.where(finite(lat) & finite(lng)).select(F.col(key).alias("key"), F.col(lat).alias("lat"), F.col(lng).alias("lng"))
    a, b = F.radians("lat"), F.radians("lng")
    places = points.groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("value"), F.min("key").alias("first"))
    places = places.select("*", (F.cos(a) * F.cos(b)).alias("x"), (F.cos(a) * F.sin(b)).alias("y"), F.sin(a).alias("z"))
    places = saved(places.withColumn("cube", sphere.cube()), "places")
    cubes = saved(places.groupBy("cube").agg(_box(), F.sum("value").alias("value")), "cubes")
    touching = _touching_cubes(cubes, sphere)

    counted = _lookup(places, cubes.select("cube", F.col("value").alias("in_cube")), ["cube"], key_rows)
    seekers = counted.where(F.col("in_cube") < min_records).select(F.col("lat").alias("lat_a"), F.col("lng").alias("lng_a"), "cube", _point_box().alias("point"))
    around = _met(seekers, touching, cubes, places.select("cube", "lat", "lng", "value"), sphere, key_rows)
    around = saved(around.groupBy("lat_a", "lng_a").agg((F.sum("value") >= min_records).alias("is_core")), "thin-places")
    found = around.where("is_core").select(F.col("lat_a").alias("lat"), F.col("lng_a").alias("lng"))
    core = counted.where(F.col("in_cube") >= min_records).drop("in_cube").unionByName(places.join(found, ["lat", "lng"], "left_semi"))
    core = saved(core, "core-places")

    groups = connected_components(_linked_cubes(core, touching, sphere, box_pairs))
    named = core.groupBy("cube").agg(_box(), F.min("first").alias("first")).join(groups.withColumnRenamed("id", "cube"), "cube", "left")
    named = saved(named.select("cube", "box", "first", F.coalesce("component", "cube").alias("component")), "core-cubes")
    names = named.groupBy("component").agg(F.min("first").alias("value"))
    named = saved(_lookup(named.drop("first"), names, ["component"], key_rows).select("cube", "box", "value"), "named-cubes")
    core = _lookup(core.select("cube", "lat", "lng"), named.select("cube", "value"), ["cube"], key_rows)

    thin = seekers.join(around.where("not is_core"), ["lat_a", "lng_a"], "left_semi")
    edge = _met(thin, touching, named, core, sphere, key_rows).groupBy("lat_a", "lng_a").agg(F.min("value").alias("cluster"))
    clustered = core.select("lat", "lng", F.col("value").alias("cluster"), F.lit(True).alias("is_core")).unionByName(
        edge.select(F.col("lat_a").alias("lat"), F.col("lng_a").alias("lng"), "cluster", F.lit(False).alias("is_core")))
    return _lookup(points, saved(clustered, "clustered-places"), ["lat", "lng"], key_rows).select(F.col("key").alias(key), "cluster", "is_core")
