"""Repeatable per-key random numbers.

A row's draw depends only on its key, a purpose and a seed, so samples and splits are the same
under any partitioning or row order, copies of a row always land together, and other engines
can reproduce the draw from the same text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^32: the first 8 hex digits of an MD5 digest read as an unsigned integer lie below this.
_TWO_POW_32 = 4294967296.0


def keyed_uint32(key: Column | str, purpose: str, seed: int) -> Column:
    """The first 8 hex digits of md5('<purpose>:<seed>:<key>') as an unsigned 32-bit integer."""
    text = F.concat(F.lit(f"{purpose}:{int(seed)}:"), F.col(key) if isinstance(key, str) else key)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_uniform(key: Column | str, purpose: str, seed: int) -> Column:
    """A draw in [0, 1): ``keyed_uint32`` divided by 2^32."""
    return keyed_uint32(key, purpose, seed) / F.lit(_TWO_POW_32)
