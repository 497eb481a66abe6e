"""Values taken over from the row nearest in time within a group, earlier or later.

A group may hold most of the rows, so it is cut into blocks of time, each several times as long as the farthest
allowed gap. Rows near the end of a block are also copied to the next one, where they can only give, not receive.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.missing import is_missing
from crashlens.functions.timeparts import seconds_between

# The length of a block in farthest allowed gaps: about a quarter of the rows are then copied.
BLOCK_GAPS = 8


def nearest_readings(df: DataFrame, group: str, time: str, key: str, measures: list[str], max_seconds: float) -> DataFrame:
    """For each row that lacks a measure its key and, for each measure, a struct ``value``, ``donor``, ``gap`` (in seconds).

    It is the reading of the row nearest in time, at most ``max_seconds`` away: ties go to the earlier
    moment, then to the smaller key. A struct is null where there is none, or where the row has the measure.
    Readings are the original ones. Rows without a group or time are left out.
    """
    types = {f.name: f.dataType for f in df.schema}
    limit = F.lit(timedelta(seconds=max_seconds))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    block = lambda t: F.floor(seconds_between(epoch, t).cast("double") / (BLOCK_GAPS * max_seconds))
    lacks = [f"_lacks_{m}" for m in measures]
    reading = lambda m: F.when(~is_missing(m, types[m]), F.struct(F.col(key).alias("donor"), F.col(m).alias("value"), F.col(time).alias("time")))
    rows = df.where(F.col(group).isNotNull() & F.col(time).isNotNull()).select(
        group, time, key, *measures, block(F.col(time)).alias("_own"),
        F.explode(F.sequence(block(F.col(time) - limit), block(F.col(time) + limit))).alias("_block"))
    rows = rows.repartition(group, "_block").select(
        group, time, key, "_own", "_block", *[is_missing(m, types[m]).alias(n) for m, n in zip(measures, lacks)], *[reading(m).alias(m) for m in measures])
    # All rows of a moment give the same reading, so the nearest row before or after has that of the nearest moment.
    moment = Window.partitionBy(group, "_block", time)
    given = rows.withColumns({m: F.min(m).over(moment) for m in measures})
    order = f"OVER (PARTITION BY `{group}`, _block ORDER BY `{time}`)"
    near = given.select("*", *[F.expr(f"{side}(`{m}`) IGNORE NULLS {order}").alias(f"{m}_{side}") for m in measures for side in ("lag", "lead")])

    def best(m: str, lack: str) -> Column:
        same, before, after = F.col(m), F.col(f"{m}_lag"), F.col(f"{m}_lead")
        earlier = after.isNull() | (F.col(time) - before["time"] <= after["time"] - F.col(time))
        found = F.when(same.isNotNull(), same).when(before.isNotNull() & earlier, before).otherwise(after)
        gap = F.when(found["time"] > F.col(time), found["time"] - F.col(time)).otherwise(F.col(time) - found["time"])
        return F.when(F.col(lack) & (gap <= limit), F.struct(found["value"].alias("value"), found["donor"].alias("donor"), F.abs(seconds_between(found["time"], time)).alias("gap")))

    wanting = reduce(lambda a, b: a | b, map(F.col, lacks))
    return near.where((F.col("_block") == F.col("_own")) & wanting).select(key, *[best(m, n).alias(m) for m, n in zip(measures, lacks)])
