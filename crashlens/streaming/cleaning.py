"""Incremental cleaning of a stream of raw reports.

The batch cleaning job fills each gap from the row five positions away in ID order, so a newly
arrived report can only change rows within five positions of it.  The stream therefore keeps
its state in two Parquet tables partitioned by an order-preserving ID bucket (the first
``prefix_len`` characters of the ID: IDs sharing a prefix are contiguous in binary order):

* ``kept``: every received report that passes the present-value threshold, projected to the
  cleaned columns (partitioned by batch id and bucket, so a replayed batch replaces itself);
* ``filled``: every kept row after the gap fill, with ``survives`` marking the rows that pass
  the final drop (partitioned by bucket);
* ``layout``: the prefix length and the number of rows for which it was chosen.

Buckets split as they grow: once the kept rows have multiplied since the prefix length was chosen,
it is chosen anew and the tables are copied into a new ``generation`` folder, which also merges the
small files of past batches. As the rows multiply between copies, a row is copied only a few times.
The newest generation with a finished ``layout`` counts, so a copy that was cut short is made again;
earlier generations stay for readers that have them open and can be removed by hand.

For each micro-batch only the affected buckets are rebuilt: the buckets holding new rows, the
buckets holding the five rows on either side of them, and five more rows of read-only context
beyond those.  Rebuilt buckets are rewritten with dynamic partition overwrite.  Per-bucket row
counts (one small row per bucket and batch) locate the neighbours without scanning the data.
The cleaned table is ``filled`` where ``survives`` is true; it equals the batch job's output
over all reports received.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.missing import all_present
from crashlens.operators.filters import drop_sparse_rows, select_columns
from crashlens.operators.ordering import offset_fill
from crashlens.schema import CLEANED_COLUMNS, CLEANED_SCHEMA, FILL_OFFSET, KEY, MIN_PRESENT_VALUES, REQUIRED_READINGS
from crashlens.session import path_exists, releasing_scratch

BUCKET = "id_prefix"
BATCH = "batch_id"
SURVIVES = "survives"
# Rows a bucket should hold when the prefix length is chosen.
TARGET_BUCKET_ROWS = 1_000_000
# The prefix length is chosen anew once the rows are so many times those it was chosen for.
_GROWTH = 4
# Batch id of rows that are no longer told apart by batch.
_SETTLED = -1
_MAX_PREFIX = 24


def choose_prefix_len(kept: DataFrame, target_rows: int = TARGET_BUCKET_ROWS) -> int:
    """The shortest ID prefix with as many distinct values as leave about ``target_rows`` rows per
    bucket, estimated in one pass."""
    counts = kept.agg(F.count(F.lit(1)), *[
        F.approx_count_distinct(F.substring(KEY, 1, n)) for n in range(1, _MAX_PREFIX + 1)]).first()
    rows, distinct = counts[0], list(counts[1:])
    allowed = max(1, rows // max(1, target_rows))
    best, most = 1, 1
    for n, d in enumerate(distinct, start=1):
        if most < d <= allowed:
            best, most = n, d
    return best


@dataclass
class Layout:
    """Where the current generation of the state lies and how its IDs are cut into buckets."""

    root: str
    prefix_len: int
    rows: int


def _generation(state: str, k: int) -> str:
    return f"{state}/generation-{k}"


def _newest(spark: SparkSession, state: str) -> int:
    """Number of the newest finished generation; -1 if there is none."""
    k = -1
    while path_exists(spark, f"{_generation(state, k + 1)}/layout/_SUCCESS"):
        k += 1
    return k


def current_layout(spark: SparkSession, state: str) -> Layout | None:
    k = _newest(spark, state)
    return Layout(_generation(state, k), *spark.read.parquet(f"{_generation(state, k)}/layout").first()) if k >= 0 else None


def _bucketed(rows: DataFrame, prefix_len: int) -> DataFrame:
    return rows.withColumn(BUCKET, F.substring(KEY, 1, prefix_len))


def _copy_state(spark: SparkSession, old: Layout, new: Layout, batch_id: int) -> None:
    """Copy the state into new buckets. Rows of earlier batches become one batch; the current one, if it
    is replayed, is left out, as it is about to be written again."""
    settled = spark.read.parquet(f"{old.root}/kept").where(F.col(BATCH) != batch_id)
    kept = _bucketed(settled.select(*CLEANED_COLUMNS), new.prefix_len).withColumn(BATCH, F.lit(_SETTLED))
    kept.repartitionByRange(KEY).write.mode("overwrite").partitionBy(BATCH, BUCKET).parquet(f"{new.root}/kept")
    counts = kept.groupBy(BATCH, BUCKET).agg(F.count(F.lit(1)).alias("n"))
    counts.write.mode("overwrite").partitionBy(BATCH).parquet(f"{new.root}/counts")
    if path_exists(spark, f"{old.root}/filled"):
        filled = spark.read.parquet(f"{old.root}/filled").select(*CLEANED_COLUMNS, SURVIVES)
        _bucketed(filled, new.prefix_len).repartitionByRange(KEY).write.mode("overwrite").partitionBy(BUCKET).parquet(f"{new.root}/filled")


def _layout_for(spark: SparkSession, state: str, kept: DataFrame, batch_id: int, prefix_len: int | None, bucket_rows: int) -> Layout:
    """The layout to use for a batch: the current one, or a new one if the rows have outgrown it."""
    current, rows = current_layout(spark, state), kept.count()
    ids = kept.select(KEY)
    if current is not None:
        if prefix_len:
            return current
        counts = spark.read.schema(f"{BUCKET} string, n long, {BATCH} long").parquet(f"{current.root}/counts")
        earlier = counts.where(F.col(BATCH) != batch_id).agg(F.sum("n")).first()[0] or 0
        rows += earlier
        if rows < _GROWTH * max(current.rows, bucket_rows):
            return current
        if earlier:
            ids = ids.unionByName(spark.read.parquet(f"{current.root}/kept").where(F.col(BATCH) != batch_id).select(KEY))
    root = _generation(state, _newest(spark, state) + 1)
    layout = Layout(root, int(prefix_len) if prefix_len else choose_prefix_len(ids, bucket_rows), rows)
    if current is not None and earlier:
        _copy_state(spark, current, layout, batch_id)
    spark.createDataFrame([(layout.prefix_len, rows)], "prefix_len int, rows long").write.mode("overwrite").parquet(f"{root}/layout")
    return layout


def _spans(buckets: list[tuple[str, int]], touched: set[str], offset: int) -> list[tuple[int, int, int, int]]:
    """For the sorted (bucket, rows) list, the index ranges to rebuild and to read as context:
    (rebuild_lo, rebuild_hi, context_lo, context_hi), merged where they overlap."""
    counts = [n for _, n in buckets]

    def walk(start: int, step: int) -> int:
        """Index of the bucket holding the ``offset``-th row beyond ``start`` (or the end)."""
        seen, j, last = 0, start + step, start
        while 0 <= j < len(counts) and seen < offset:
            seen += counts[j]
            last = j
            j += step
        return last

    spans = []
    for i, (b, _) in enumerate(buckets):
        if b in touched:
            lo, hi = walk(i, -1), walk(i, 1)
            spans.append((lo, hi, walk(lo, -1), walk(hi, 1)))
    spans.sort()
    merged: list[list[int]] = []
    for s in spans:
        if merged and s[0] <= merged[-1][1] + 1:
            m = merged[-1]
            m[1], m[2], m[3] = max(m[1], s[1]), min(m[2], s[2]), max(m[3], s[3])
        else:
            merged.append(list(s))
    return [tuple(m) for m in merged]


def update_cleaned(batch: DataFrame, batch_id: int, state: str, prefix_len: int | None = None,
                   min_present: int = MIN_PRESENT_VALUES, offset: int = FILL_OFFSET,
                   bucket_rows: int = TARGET_BUCKET_ROWS) -> None:
    """Fold one micro-batch of raw reports into the cleaned state under ``state``.

    By default the ID bucketing follows the number of rows, so that buckets hold about ``bucket_rows``;
    ``prefix_len`` fixes it for good.
    """
    spark: SparkSession = batch.sparkSession
    kept = select_columns(drop_sparse_rows(batch, min_present), CLEANED_COLUMNS).persist()
    try:
        layout = _layout_for(spark, state, kept, batch_id, prefix_len, bucket_rows)
        kept_path, counts_path, filled_path = (f"{layout.root}/{name}" for name in ("kept", "counts", "filled"))
        new = _bucketed(kept, layout.prefix_len)
        (new.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH, BUCKET).parquet(kept_path))
        (new.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n")).withColumn(BATCH, F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH)
         .parquet(counts_path))
        touched = {r[0] for r in new.select(BUCKET).distinct().collect()}
    finally:
        kept.unpersist()
    if not touched:
        return
    # One row per bucket: how many kept rows it holds over all batches.
    totals = spark.read.parquet(counts_path).groupBy(BUCKET).agg(F.sum("n").alias("n")).collect()
    buckets = sorted(((r[0], int(r[1])) for r in totals if r[1]), key=lambda t: t[0].encode("utf-8"))
    spans = _spans(buckets, touched, offset)
    rebuild = sorted({buckets[i][0] for lo, hi, _, _ in spans for i in range(lo, hi + 1)})
    context = sorted({buckets[i][0] for _, _, clo, chi in spans for i in range(clo, chi + 1)})
    rows = spark.read.parquet(kept_path).where(F.col(BUCKET).isin(context)).drop(BATCH)
    with releasing_scratch(spark):
        filled = offset_fill(rows.select(*CLEANED_COLUMNS, BUCKET), [KEY], offset, exclude=[BUCKET])
        out = filled.where(F.col(BUCKET).isin(rebuild)).withColumn(
            SURVIVES, all_present(filled, REQUIRED_READINGS))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET)
         .parquet(filled_path))


def cleaned_view(spark: SparkSession, state: str) -> DataFrame:
    """The current cleaned table: filled rows that pass the final drop, in the 31 columns."""
    layout = current_layout(spark, state)
    filled = f"{layout.root}/filled" if layout else None
    if not filled or not path_exists(spark, filled):  # no report has passed the threshold yet
        return spark.createDataFrame([], CLEANED_SCHEMA)
    return spark.read.parquet(filled).where(F.col(SURVIVES)).select(*CLEANED_COLUMNS)
