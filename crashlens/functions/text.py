"""Normalisation of free-text categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def category_key(text: Column | str) -> Column:
    """Trim white space (space, tab, CR, LF), collapse inner runs to one space and lower-case.

    Empty results become null, so case and spacing variants of a value share one key.
    """
    c = F.col(text) if isinstance(text, str) else text
    collapsed = F.regexp_replace(c, r"[ \t\r\n]+", " ")
    key = F.lower(F.trim(collapsed))
    return F.when(key != "", key)
