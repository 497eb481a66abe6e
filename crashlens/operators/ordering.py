"""Global row order without a single-partition sort, and the offset gap fills built on it.

``Window.orderBy(...)`` with no partition key moves every row into one task.  Here rows are
instead range-partitioned on the order key (plus a per-row tie breaker, so even a key held by a
third of all rows is split across ranges), sorted within each range, and numbered by adding the
sizes of the earlier ranges.  The range-sorted table is written once to the checkpoint folder,
which fixes the sampled range boundaries and cuts the lineage, so every later use sees the same
positions.

Rows that are ``offset`` positions apart are then brought together with a window partitioned by
fixed-size position buckets.  Each bucket also receives copies of the ``offset`` rows on either
side of it (a halo, made in the same pass over the rows), so the whole exchange is one shuffle
of evenly sized groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import scratch_folder

POSITION = "_pos"
_TIE = "_tie"
_ROW_ID = "_rid"
_RANGE = "_range"
_BUCKET = "_bucket"
_HALO = "_halo"
# monotonically_increasing_id puts the partition index above bit 33.
_ID_BITS = 33
_LOCAL_MASK = (1 << _ID_BITS) - 1
# Rows per bucket of the neighbour window; each bucket is sorted within one task.
DEFAULT_BUCKET_ROWS = 1 << 18
# Rows per range of the global numbering.
RANGE_ROWS = 4_000_000


def _range_count(df: DataFrame, num_ranges: int | None) -> int:
    """Ranges for the numbering sort: one for each RANGE_ROWS rows, and for small inputs as many as
    keep the shuffle's tasks busy. The input's own partitions have no say."""
    if num_ranges:
        return int(num_ranges)
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = df.count()
    return max(1, -(-rows // RANGE_ROWS), min(width, -(-rows // 10_000)))


def with_global_position(
    df: DataFrame,
    order_cols: list[str | Column],
    num_ranges: int | None = None,
    pos_col: str = POSITION,
) -> DataFrame:
    """Add ``pos_col`` = 1..n in ascending ``order_cols`` order (ties in arbitrary order).

    The range-sorted rows are written once as Parquet under the session's checkpoint folder
    and read back, which fixes the sampled range boundaries, cuts the lineage and keeps later
    reads columnar.  Only one row per range (its size) reaches the driver.  Jobs that write their
    result delete the copy with ``session.releasing_scratch``.
    """
    spark = df.sparkSession
    keys = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = (
        df.withColumn(_TIE, F.monotonically_increasing_id())
        .repartitionByRange(_range_count(df, num_ranges), *keys, F.col(_TIE))
        .sortWithinPartitions(*keys, F.col(_TIE))
        .withColumn(_ROW_ID, F.monotonically_increasing_id())
        .drop(_TIE)
    )
    folder = scratch_folder(spark, "positions")
    ranged.write.parquet(folder)
    stored = spark.read.parquet(folder)
    sizes = sorted(
        (r[0], r[1])
        for r in stored.groupBy(F.shiftright(F.col(_ROW_ID), _ID_BITS)).agg(F.count(F.lit(1))).collect()
    )
    before, offsets = 0, []
    for rng, n in sizes:
        offsets.append((rng, before))
        before += n
    # One row per range: the number of rows in all earlier ranges.
    offsets_df = spark.createDataFrame(offsets, f"{_RANGE} bigint, _before bigint")
    return (
        stored.withColumn(_RANGE, F.shiftright(F.col(_ROW_ID), _ID_BITS))
        .join(F.broadcast(offsets_df), _RANGE)
        .withColumn(
            pos_col,
            F.col("_before") + F.col(_ROW_ID).bitwiseAND(F.lit(_LOCAL_MASK)) + F.lit(1),
        )
        .drop(_RANGE, _ROW_ID, "_before")
    )


def with_offset_neighbours(
    positioned: DataFrame,
    cols: list[str],
    offset: int,
    earlier: bool = True,
    later: bool = True,
    pos_col: str = POSITION,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """For each row at position i, add ``<c>__earlier`` (value at i - offset) and
    ``<c>__later`` (value at i + offset); absent positions give null."""
    if offset < 1:
        raise ValueError("offset must be positive")
    size = max(int(bucket_rows), offset)
    rank0 = F.col(pos_col) - 1
    bucket = F.floor(rank0 / F.lit(size))
    within = F.pmod(rank0, F.lit(size))

    def target(b, halo: bool) -> Column:
        return F.struct(b.alias("b"), F.lit(halo).alias("h"))

    targets = [target(bucket, False)]
    if later:
        # The first rows of a bucket are the later neighbours of the previous bucket's last rows.
        targets.append(F.when(within < offset, target(bucket - 1, True)))
    if earlier:
        # The last rows of a bucket are the earlier neighbours of the next bucket's first rows.
        targets.append(F.when(within >= size - offset, target(bucket + 1, True)))
    copies = positioned.withColumn(
        "_t", F.explode(F.filter(F.array(*targets), lambda t: t.isNotNull()))
    ).withColumn(_BUCKET, F.col("_t.b")).withColumn(_HALO, F.col("_t.h")).drop("_t")
    w = Window.partitionBy(_BUCKET).orderBy(pos_col)
    extra = []
    for c in cols:
        if earlier:
            extra.append(F.lag(F.col(c), offset).over(w).alias(f"{c}__earlier"))
        if later:
            extra.append(F.lead(F.col(c), offset).over(w).alias(f"{c}__later"))
    return copies.select("*", *extra).where(~F.col(_HALO)).drop(_BUCKET, _HALO)


def _fill(
    df: DataFrame,
    order_cols: list[str],
    offset: int,
    earlier: bool,
    later: bool,
    exclude: list[str],
    num_ranges: int | None,
) -> DataFrame:
    fill_cols = [c for c in df.columns if c not in set(order_cols) | set(exclude)]
    positioned = with_global_position(df, order_cols, num_ranges)
    near = with_offset_neighbours(positioned, fill_cols, offset, earlier, later)
    out = []
    for c in df.columns:
        if c in fill_cols:
            donors = [F.col(c)]
            if earlier:
                donors.append(F.col(f"{c}__earlier"))
            if later:
                donors.append(F.col(f"{c}__later"))
            out.append(F.coalesce(*donors).alias(c))
        else:
            out.append(F.col(c))
    return near.select(*out)


def lag_fill(df, order_cols, offset=5, exclude=(), num_ranges=None) -> DataFrame:
    """Replace each null (not NaN) with the original value exactly ``offset`` rows earlier."""
    return _fill(df, list(order_cols), offset, True, False, list(exclude), num_ranges)


def lead_fill(df, order_cols, offset=5, exclude=(), num_ranges=None) -> DataFrame:
    """Replace each null (not NaN) with the original value exactly ``offset`` rows later."""
    return _fill(df, list(order_cols), offset, False, True, list(exclude), num_ranges)


def offset_fill(df, order_cols, offset=5, exclude=(), num_ranges=None) -> DataFrame:
    """Replace each null with the original value ``offset`` rows earlier, else ``offset`` rows
    later, else leave it null.  Donors are original values, so fills never chain."""
    return _fill(df, list(order_cols), offset, True, True, list(exclude), num_ranges)


def fill_outcomes(df: DataFrame, order_cols: list[str], offset: int = 5,
                  num_ranges: int | None = None) -> DataFrame:
    """Per column, how ``offset_fill`` resolves its nulls: from the earlier row, from the later
    row, or not at all.  One row per filled column."""
    fill_cols = [c for c in df.columns if c not in set(order_cols)]
    positioned = with_global_position(df, order_cols, num_ranges)
    near = with_offset_neighbours(positioned, fill_cols, offset)
    aggs = []
    for c in fill_cols:
        null = F.col(c).isNull()
        e = F.col(f"{c}__earlier").isNotNull()
        later_ok = F.col(f"{c}__later").isNotNull()
        aggs += [
            F.count(F.when(null, 1)).alias(f"{c}__nulls"),
            F.count(F.when(null & e, 1)).alias(f"{c}__earlier"),
            F.count(F.when(null & ~e & later_ok, 1)).alias(f"{c}__later"),
            F.count(F.when(null & ~e & ~later_ok, 1)).alias(f"{c}__none"),
        ]
    wide = near.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__nulls`, `{c}__earlier`, `{c}__later`, `{c}__none`" for c in fill_cols
    )
    return wide.selectExpr(
        f"stack({len(fill_cols)}, {stack}) as "
        "(column_name, nulls_before, from_earlier, from_later, still_null)"
    )
