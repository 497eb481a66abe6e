"""Find secrets in texts: by fixed patterns, and by how random a string looks.

Strings without spaces are read through a window that slides over them. The counts of its characters
change by one in and one out at each step, and so does the entropy they give. A string whose entropy
somewhere exceeds the limit of its character class is a secret, unless an allow-list knows its form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import bounded, column, starts_of

#: Patterns with the least length of the whole match or, for assignments, of the assigned value.
PATTERNS = {
    "assign": (re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
KINDS = (*PATTERNS, "entropy")
WINDOW = 24
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}+")
#: Character classes from narrow to wide, with the bits a character that random strings of the class exceed.
CLASSES = ((re.compile(r"[0-9A-Fa-f]+"), 3.0), (re.compile(r"[A-Za-z0-9]+"), 3.9), (re.compile(r"[A-Za-z0-9+/_=-]+"), 4.0))
#: Strings of these forms are no secrets: words, numbers, UUIDs, paths and names of words, placeholders.
ALLOWED = (
    r"[A-Za-z/_=+-]+",
    r"[0-9/_=+-]+",
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"([A-Za-z]*[0-9]{0,4}[/_=+-])+[A-Za-z]*[0-9]{0,4}",
    r"(?i:.*(example|placeholder|abcdefgh|12345678|xxxxxx).*)",
)
#: Texts without a match of this hold no secret of any kind; it is tested on whole columns.
_ANY = rf"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{{16}}|[A-Za-z0-9+/_=-]{{{WINDOW}}}"
_PIECE = 64
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def peak_entropy(strings: list[bytes], window: int = WINDOW) -> np.ndarray:
    """The highest Shannon entropy, in bits a character, of any window of each ASCII string.

    Long strings are read as pieces that overlap, so that each window lies in one of them.
    """
    step = _PIECE - window + 1
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    n_pieces = np.maximum(-(-(lengths - window + 1) // step), 0)
    owner = np.repeat(np.arange(len(strings)), n_pieces)
    offset = (np.arange(len(owner)) - np.repeat(starts_of(n_pieces), n_pieces)) * step
    first, n_windows = starts_of(lengths)[owner] + offset, lengths[owner] - offset - window + 1
    data = np.frombuffer(b"".join(strings) + bytes(_PIECE), np.uint8)
    sizes = np.arange(window + 2)
    weight = sizes * np.log2(np.maximum(sizes, 1))
    more = np.diff(weight)  # what the sum of n * log(n) gains when a count of n grows by one
    least = np.full(len(strings), weight[window])
    for at in range(0, len(owner), 1 << 15):
        begin, left = first[at : at + (1 << 15)], n_windows[at : at + (1 << 15)]
        row, counts, total, lowest = np.arange(len(begin)), np.zeros((len(begin), 128), np.uint8), np.zeros(len(begin)), np.full(len(begin), weight[window])
        for k in range(_PIECE):
            new = data[begin + k] & 127
            total += more[counts[row, new]]
            counts[row, new] += 1
            if k >= window:
                old = data[begin + k - window] & 127
                counts[row, old] -= 1
                total -= more[counts[row, old]]
            if k >= window - 1:
                lowest = np.where(k - window + 1 < left, np.minimum(lowest, total), lowest)
        np.minimum.at(least, owner[at : at + (1 << 15)], lowest)
    return np.log2(window) - least / window


def _by_pattern(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of each secret found by pattern."""
    return [(m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(PATTERNS.values()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def find_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id and spans, structs of kind, start and end in characters (end exclusive).

    Spans are ordered by start, then kind. Those of the kind entropy never overlap others. Null and empty
    texts have none; rows with a null or repeated id count each for itself; other columns are not read.
    """
    known = re.compile("|".join(f"(?:{form})" for form in allowed) or "(?!)")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col, 16 << 20):
            texts = column(batch, text_col)
            some = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _ANY), False).to_numpy(zero_copy_only=False))
            spans: list[list] = [[] for _ in range(len(texts))]
            strings, places, limits = [], [], []
            for row in some:
                text = texts[row].as_py()
                found = spans[row] = _by_pattern(text)
                for m in _CANDIDATE.finditer(text):
                    if any(start < m.end() and m.start() < end for start, _, end in found) or known.fullmatch(m[0]):
                        continue
                    strings.append(m[0].encode())
                    places.append((row, m.start(), m.end()))
                    limits.append(next(bits for chars, bits in CLASSES if chars.fullmatch(m[0])))
            for (row, start, end), random in zip(places, peak_entropy(strings) > np.array(limits), strict=True):
                if random:
                    spans[row].append((start, len(PATTERNS), end))
            rows = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(s)] for s in spans]
            yield pa.RecordBatch.from_arrays([column(batch, id_col), pa.array(rows, _SPANS)], ["id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(id_col, text_col).mapInArrow(scanned, f"id {kind}, spans array<struct<kind:string,start:int,end:int>>")
    return found.select(F.col("id").alias(id_col), "spans")
