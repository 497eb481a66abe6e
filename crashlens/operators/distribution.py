"""Exact and approximate quantiles, box-plot statistics and outliers.

Exact quantiles are computed from a frequency table: one row per distinct (group, value) with its
count, aggregated map-side.  Sensor readings have few distinct values, so the table is small
however many rows there are, and the per-group windows over it stay cheap.  The approximate
variants use Spark's mergeable quantile sketch (``percentile_approx``) for continuous values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.missing import is_missing


def long_values(df: DataFrame, keys: list[str], measures: list[str],
                measure_col: str = "measure", value_col: str = "value") -> DataFrame:
    """Unpivot ``measures`` into (keys..., measure, value), dropping null and NaN values."""
    narrowed = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures])
    longer = narrowed.unpivot(keys, measures, measure_col, value_col)
    return longer.where(~is_missing(value_col, T.DoubleType()))


def value_frequencies(values: DataFrame, groups: list[str], value_col: str) -> DataFrame:
    """One row per distinct (groups..., value) with its count ``_cnt``, combined map-side."""
    return values.groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("_cnt"))


def quantiles_from_frequencies(freq: DataFrame, groups: list[str], value_col: str,
                               probs: dict[str, float]) -> DataFrame:
    """Linear-interpolation quantiles at position p(n - 1) of each group's sorted values, from a
    frequency table.  Returns groups, n and one column per entry of ``probs``."""
    w = Window.partitionBy(*groups).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    ranked = freq.withColumn("_end", F.sum("_cnt").over(w)).withColumn(
        "_start", F.col("_end") - F.col("_cnt")
    ).withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*groups)))
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.max(F.when((F.col("_start") <= lo) & (lo < F.col("_end")), F.col(value_col))).alias(f"{name}__lo"))
        aggs.append(F.max(F.when((F.col("_start") <= hi) & (hi < F.col("_end")), F.col(value_col))).alias(f"{name}__hi"))
        aggs.append(F.first(pos - lo).alias(f"{name}__frac"))
    out = ranked.groupBy(*groups).agg(*aggs)
    cols = [*groups, F.col("n").cast("bigint").alias("n")]
    for name in probs:
        lo_v, hi_v, frac = F.col(f"{name}__lo"), F.col(f"{name}__hi"), F.col(f"{name}__frac")
        cols.append(F.when(frac == 0, lo_v).otherwise(lo_v * (F.lit(1.0) - frac) + hi_v * frac).alias(name))
    return out.select(*cols)


def exact_quantiles(
    values: DataFrame, groups: list[str], value_col: str, probs: dict[str, float]
) -> DataFrame:
    """Exact quantiles of each group's values (see ``quantiles_from_frequencies``)."""
    return quantiles_from_frequencies(value_frequencies(values, groups, value_col), groups, value_col, probs)


def exact_quantiles_by_rank(
    values: DataFrame, groups: list[str], value_col: str, probs: dict[str, float]
) -> DataFrame:
    """Exact quantiles for near-continuous values, where a frequency table would be as large
    as the data and a dominant group would land in one task.

    Values are numbered in (groups, value) order with the distributed global numbering (range
    partitions split even a group holding a third of all rows); each group's rows then occupy
    one run of positions, so the two ranks around p(n - 1) are picked out by position.  Returns
    groups, n and one column per entry of ``probs``.
    """
    from crashlens.operators.ordering import POSITION, with_global_position

    keyed = values.select(*groups, value_col)
    sizes = keyed.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    # Groups in the same order as the numbering: the first position of each group's run.
    order = [F.asc_nulls_first(g) for g in groups]
    starts = sizes.withColumn("_start", F.sum("n").over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))).fillna(0, ["_start"])
    wanted = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            wanted.append(starts.select(*groups, F.lit(name).alias("_q"), F.lit(side).alias("_side"),
                                        (F.col("_start") + rank + 1).cast("bigint").alias(POSITION),
                                        (pos - F.floor(pos)).alias("_frac")))
    targets = wanted[0]
    for w in wanted[1:]:
        targets = targets.unionByName(w)
    positioned = with_global_position(keyed, [*groups, value_col])
    # Positions are unique, so the position alone matches each target row.
    picked = positioned.join(targets.drop(*groups), POSITION).groupBy(*groups).agg(
        *[F.max(F.when((F.col("_q") == k) & (F.col("_side") == s), F.col(value_col))).alias(f"{k}__{s}")
          for k in probs for s in ("lo", "hi")],
        *[F.max(F.when(F.col("_q") == k, F.col("_frac"))).alias(f"{k}__frac") for k in probs],
    )
    renamed = picked.select(*[F.col(g).alias(f"_k{i}") for i, g in enumerate(groups)],
                            *[c for c in picked.columns if c not in groups])
    cond = [sizes[g].eqNullSafe(renamed[f"_k{i}"]) for i, g in enumerate(groups)]
    out = sizes.join(renamed, cond, "left")
    cols = [*[sizes[g] for g in groups], F.col("n").cast("bigint").alias("n")]
    for k in probs:
        lo_v, hi_v, frac = F.col(f"{k}__lo"), F.col(f"{k}__hi"), F.col(f"{k}__frac")
        cols.append(F.when(frac == 0, lo_v).otherwise(lo_v * (F.lit(1.0) - frac) + hi_v * frac).alias(k))
    return out.select(*cols)


def box_stats(values: DataFrame, groups: list[str], value_col: str = "value", whis: float = 1.5) -> DataFrame:
    """Quartiles, fences at whis x IQR beyond the quartiles, and whiskers: the most extreme
    observed values inside the fences, never ending inside the box.

    Quartiles and whiskers both come from one frequency table of distinct values.
    """
    freq = value_frequencies(values, groups, value_col)
    q = quantiles_from_frequencies(freq, groups, value_col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fenced = q.withColumn("lower_fence", F.col("q1") - F.lit(whis) * iqr).withColumn(
        "upper_fence", F.col("q3") + F.lit(whis) * iqr
    )
    reach = (
        freq.join(fenced.select(*groups, "lower_fence", "upper_fence"), groups)
        .groupBy(*groups)
        .agg(
            F.min(F.when(F.col(value_col) >= F.col("lower_fence"), F.col(value_col))).alias("_wl"),
            F.max(F.when(F.col(value_col) <= F.col("upper_fence"), F.col(value_col))).alias("_wh"),
        )
    )
    return fenced.join(reach, groups).select(
        *groups, "n", "q1", "median", "q3", "lower_fence", "upper_fence",
        F.when(F.col("_wl") > F.col("q1"), F.col("q1")).otherwise(F.col("_wl")).alias("whisker_low"),
        F.when(F.col("_wh") < F.col("q3"), F.col("q3")).otherwise(F.col("_wh")).alias("whisker_high"),
    )


def box_outliers(values: DataFrame, groups: list[str], value_col: str = "value", whis: float = 1.5,
                 stats: DataFrame | None = None) -> DataFrame:
    """The rows whose value lies strictly outside its group's fences."""
    fences = (stats if stats is not None else box_stats(values, groups, value_col, whis)).select(
        *groups, "lower_fence", "upper_fence"
    )
    return values.join(fences, groups).where(
        (F.col(value_col) < F.col("lower_fence")) | (F.col(value_col) > F.col("upper_fence"))
    ).drop("lower_fence", "upper_fence")


def approx_quantiles(values: DataFrame, groups: list[str], value_col: str, probs: dict[str, float],
                     accuracy: int = 10000) -> DataFrame:
    """Quantiles from Spark's quantile sketch: rank error at most n / accuracy; n is exact."""
    names = list(probs)
    arr = F.percentile_approx(F.col(value_col), [float(probs[k]) for k in names], accuracy)
    agg = values.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"), arr.alias("_q"))
    return agg.select(*groups, F.col("n").cast("bigint").alias("n"),
                      *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
