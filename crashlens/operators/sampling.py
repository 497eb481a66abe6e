"""Repeatable sampling and splitting keyed on a row identifier.

Every decision depends on a per-key draw (``functions.keys``), never on partitioning, so reruns,
retries after a lost executor and other engines all pick the same rows.  Samples and splits use
different purposes, so a 50% sample does not fall wholly inside the 70% training range.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.keys import keyed_uint32, keyed_uniform
from crashlens.operators.ordering import POSITION, with_global_position

SAMPLE_PURPOSE = "sample"
SPLIT_PURPOSE = "split"
_U32 = "_u32"
_BIN = "_bin"
# The first of two passes groups draws by their top 16 bits.
_BIN_SHIFT = 16


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row whose key draw is below ``fraction``; copies share a draw."""
    return df.where(keyed_uniform(key, SAMPLE_PURPOSE, seed) < F.lit(float(fraction)))


def train_test_split(
    df: DataFrame,
    key: str,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 42,
    split_col: str = "split_set",
) -> DataFrame:
    """Label every row 'train' or 'test' by its key draw; the sets are disjoint and exhaustive."""
    w_train, w_test = (float(w) for w in weights)
    total = w_train + w_test
    threshold = w_train if abs(total - 1.0) < 1e-12 else w_train / total
    v = keyed_uniform(key, SPLIT_PURPOSE, seed)
    return df.withColumn(split_col, F.when(v < F.lit(threshold), "train").otherwise("test"))


def sample_size(fraction: float, rows: int) -> int:
    """round(fraction x rows), halves to even, computed in exact decimal arithmetic."""
    exact = Decimal(repr(float(fraction))) * Decimal(int(rows))
    return int(exact.quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def exact_sample(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly round(fraction x n) rows: the first ones in (draw, key) order.

    A small histogram of draws (at most 65,536 bins, aggregated map-side) finds the one bin in
    which the cut falls.  Rows in earlier bins are kept outright; only the rows of the cut bin
    are numbered, with the distributed global numbering, so no step sorts the whole table in one
    task, even when one key's copies hold a large share of the rows.
    """
    with_draw = df.withColumn(_U32, keyed_uint32(key, SAMPLE_PURPOSE, seed)).withColumn(
        _BIN, F.shiftright(F.col(_U32), _BIN_SHIFT)
    )
    hist = with_draw.groupBy(_BIN).agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in hist)
    target = sample_size(fraction, total)
    cols = df.columns
    if target <= 0:
        return df.limit(0)
    if target >= total:
        return df
    before = 0
    cut_bin = None
    for r in sorted(hist, key=lambda r: r[_BIN]):
        if before + r["n"] >= target:
            cut_bin = r[_BIN]
            break
        before += r["n"]
    need = target - before
    low = with_draw.where(F.col(_BIN) < F.lit(cut_bin)).select(*cols)
    cut = with_global_position(
        with_draw.where(F.col(_BIN) == F.lit(cut_bin)), [_U32, key]
    ).where(F.col(POSITION) <= F.lit(need))
    return low.unionByName(cut.select(*cols))
