"""A plain-Python reading of delivered report lines, used to check the Spark parser."""

from __future__ import annotations

import datetime as dt
import math
import re

from crashlens.schema import RAW_COLUMNS, RAW_FIELDS

HEADER = ",".join(RAW_COLUMNS)
_TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
_DBL = re.compile(r"^([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN)$")
_INT = re.compile(r"^[+-]?\d+$")


def _split(text: str):
    """Strict split: None when quoting is malformed."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                buf.append(text[j:k])
                if k + 1 < n and text[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            fields.append(("q", "".join(buf)))
        else:
            k = i
            while k < n and text[k] not in ',"':
                k += 1
            if k < n and text[k] == '"':
                return None
            fields.append(("u", text[i:k]))
            i = k
        if i == n:
            return fields
        if text[i] != ",":
            return None
        i += 1


def parse(line: str):
    text = line[1:] if line.startswith("﻿") else line
    if text.endswith("\r"):
        text = text[:-1]
    if text == "" or text == HEADER:
        return "skip", None
    fields = _split(text)
    if fields is None or len(fields) != len(RAW_FIELDS):
        return "bad", None
    out = []
    for (kind, v), (name, t) in zip(fields, RAW_FIELDS):
        if kind == "u" and v == "":
            out.append(None)
            continue
        tn = t.typeName()
        try:
            if tn == "integer":
                if not _INT.match(v):
                    return "bad", None
                out.append(int(v))
            elif tn == "double":
                if not _DBL.match(v):
                    return "bad", None
                out.append(float(v))
            elif tn == "boolean":
                if v not in ("True", "False"):
                    return "bad", None
                out.append(v == "True")
            elif tn == "timestamp_ntz":
                if not _TS.match(v):
                    return "bad", None
                out.append(dt.datetime.fromisoformat(v))
            else:
                out.append(v)
        except ValueError:
            return "bad", None
    if out[0] is None or out[3] is None or out[2] is None or not 1 <= out[2] <= 4:
        return "bad", None
    return "good", tuple(out)


def norm(row):
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)
