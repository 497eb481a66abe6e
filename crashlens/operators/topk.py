"""Frequency rankings and membership filters against the most frequent values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Rows per non-null value of ``col`` (aggregated map-side before the shuffle)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def top_values(df: DataFrame, col: str, k: int = 3, rank_col: str = "rank") -> DataFrame:
    """The ``k`` most frequent non-null values: rank, value, n.

    Ties go to the smaller value in binary order.  Only ``k`` rows leave the aggregation
    (a take-ordered plan), so ranking the result in one task is bounded by ``k``.
    """
    top = value_counts(df, col).orderBy(F.desc("n"), F.asc(col)).limit(int(k))
    w = Window.orderBy(F.desc("n"), F.asc(col))
    return top.select(F.row_number().over(w).cast("int").alias(rank_col), col, "n")


def keep_top_groups(df: DataFrame, col: str, k: int = 3, ranking_input: DataFrame | None = None) -> DataFrame:
    """Rows whose ``col`` is among the ``k`` most frequent values (ranked on ``ranking_input``,
    the same rows by default).  The key list has at most ``k`` rows, so it is broadcast."""
    top = top_values(ranking_input if ranking_input is not None else df, col, k)
    keys = top.select(F.col(col).alias("_top_key"))
    return df.join(F.broadcast(keys), df[col] == F.col("_top_key"), "left_semi")


def exclude_top_groups(df: DataFrame, col: str, k: int = 3, ranking_input: DataFrame | None = None) -> DataFrame:
    """All other rows, including rows whose ``col`` is null."""
    top = top_values(ranking_input if ranking_input is not None else df, col, k)
    keys = top.select(F.col(col).alias("_top_key"))
    return df.join(F.broadcast(keys), df[col] == F.col("_top_key"), "left_anti")


def top_values_per_group(
    df: DataFrame, group: str, col: str, n: int = 10, rank_col: str = "rank"
) -> DataFrame:
    """Within each non-null ``group``, the ``n`` most frequent non-null values of ``col``.

    Counts are aggregated first; the per-group ranking then runs on one row per distinct
    (group, value), and Spark limits each group before the window's shuffle.
    """
    counts = (
        df.where(F.col(group).isNotNull() & F.col(col).isNotNull())
        .groupBy(group, col)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy(group).orderBy(F.desc("n"), F.asc(col))
    return (
        counts.withColumn(rank_col, F.row_number().over(w).cast("int"))
        .where(F.col(rank_col) <= int(n))
    )
