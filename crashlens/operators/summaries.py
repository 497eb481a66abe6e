"""Counts, shares and cross tabulations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> int:
    return df.count()


def _copy_groups(df: DataFrame, key: str | None) -> DataFrame:
    """One row per distinct whole row with its number of copies ``_copies``.

    Grouping on every column treats null as equal to null and NaN as equal to NaN.  When the
    table guarantees that rows equal in ``key`` are copies, grouping on ``key`` alone gives the
    same groups while shuffling only the key instead of whole rows.
    """
    cols = [key] if key else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_report(df: DataFrame, key: str | None = None) -> DataFrame:
    """One row: total rows, distinct whole rows and the repeats (total - distinct).

    Copies are counted map-side before the shuffle.  See ``_copy_groups`` for ``key``.
    """
    groups = _copy_groups(df, key)
    return groups.agg(
        F.sum("_copies").cast("bigint").alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("distinct"),
    ).select(
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        "distinct",
        (F.coalesce("total", F.lit(0)) - F.col("distinct")).cast("bigint").alias("duplicates"),
    )


def repeated_rows(df: DataFrame, key: str, key_identifies_row: bool = False) -> DataFrame:
    """Each distinct whole row that occurs more than once, named by ``key``, with its copies."""
    groups = _copy_groups(df, key if key_identifies_row else None)
    return groups.where(F.col("_copies") > 1).select(key, F.col("_copies").alias("copies"))


def value_shares(df: DataFrame, col: str, pct_col: str = "share_pct") -> DataFrame:
    """Rows per non-null value and each value's percentage of the rows that have a value.

    The total is one number taken from a cheap one-column pass and applied as a literal.
    """
    kept = df.where(F.col(col).isNotNull())
    total = kept.count()
    counts = kept.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn(pct_col, F.lit(100.0) * F.col("n") / F.lit(float(total or 1)))


def share_within_group(
    counts: DataFrame, group: str | list[str], n_col: str = "n", pct_col: str = "pct"
) -> DataFrame:
    """Add each row's percentage of its group's total; groups are windowed independently."""
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys)
    return counts.withColumn(pct_col, F.lit(100.0) * F.col(n_col) / F.sum(n_col).over(w))


def pivot_counts(
    df: DataFrame, row: Column | str, row_name: str, col: Column | str, values: list, prefix: str
) -> DataFrame:
    """One row per ``row`` value, one ``<prefix><v>`` count column per pivot value.

    Written as conditional sums in a single aggregate (what ``pivot`` with fixed values plans
    to), so a cell with no rows is null rather than 0, and no value list is computed first.
    """
    r = F.col(row) if isinstance(row, str) else row
    c = F.col(col) if isinstance(col, str) else col
    return (
        df.select(r.alias(row_name), c.alias("_pivot"))
        .where(F.col(row_name).isNotNull())
        .groupBy(row_name)
        .agg(*[F.sum(F.when(F.col("_pivot") == F.lit(v), F.lit(1).cast("bigint"))).alias(f"{prefix}{v}") for v in values])
    )
