"""Find and remove passages of test sets in training documents.

The test items' words go into a suffix automaton. Every document is read through it word by word,
which gives the longest run of test words that ends at each word; runs that hold a whole window
mark the document's words as test material. The documents are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import column, utf8
from .automaton import SuffixAutomaton

#: Words sent to every task at once. A larger test set is taken in several passes.
MAX_WORDS = 300_000

_LETTERS = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_WORD = re.compile(rb"[^ ]+")


def normal_words(text: bytes) -> list[bytes]:
    """Words of letters, digits and all non-ASCII characters, with A-Z in lower case."""
    return text.translate(_LETTERS).split()


def automata(benchmark: DataFrame, window: int, max_words: int = MAX_WORDS, id_col: str = "item_id", text_col: str = "text") -> Iterator[SuffixAutomaton]:
    """One automaton for each max_words words of the test items; none if they have no words."""
    items, size = [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        words = normal_words((row[1] or "").encode())
        if items and size + len(words) > max_words:
            yield SuffixAutomaton(items, window)
            items, size = [], 0
        if words:
            items.append((row[0], words))
            size += len(words)
    if items:
        yield SuffixAutomaton(items, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_words: int = MAX_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id, n_words, runs (flat begin and end word numbers) and items.

    A window is `window` consecutive words of an item, or all words of a shorter one. Null texts have
    no words; null items match nothing. Items without an id mark words but are not listed. Repeated
    documents and items count as they come; other columns are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.array().cast("array<int>").alias("runs"), F.array().cast("array<string>").alias("items"))
    passes = list(automata(benchmark, window, max_words)) or [None]
    for k, automaton in enumerate(passes):
        found = found.mapInArrow(_scan(automaton, last := k == len(passes) - 1), f"id {kind}, {'n_words long' if last else 'text string'}, runs array<int>, items array<string>")
    return found.withColumnRenamed("id", id_col)


def _scan(automaton: SuffixAutomaton | None, last: bool):
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, runs, items = [], column(batch, "runs").to_pylist(), column(batch, "items").to_pylist()
            for k, text in enumerate(utf8(column(batch, "text"))):
                words = normal_words(text)
                n.append(len(words))
                new, met = automaton.scan(words) if automaton else ((), ())
                if new:
                    runs[k] = _merged([*zip(runs[k][::2], runs[k][1::2], strict=True), *new])
                    items[k] = sorted({*items[k], *met} - {None})
            second = pa.array(n, pa.int64()) if last else column(batch, "text")
            yield pa.RecordBatch.from_arrays([column(batch, "id"), second, pa.array(runs, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))], ["id", "n_words" if last else "text", "runs", "items"])

    return scanned


def _merged(runs: list[tuple[int, int]]) -> list[int]:
    flat: list[int] = []
    for begin, end in sorted(runs):
        if flat and begin <= flat[-1]:
            flat[-1] = max(flat[-1], end)
        else:
            flat += [begin, end]
    return flat


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5, max_words: int = MAX_WORDS, text_col: str = "text") -> DataFrame:
    """docs without the test passages, all columns kept.

    The words of every occurring window are cut from the text. A document of which they make up more
    than max_coverage is left out whole. All other texts stay as they are, null and empty ones too.
    Every pass reads the uncut texts, and only the last one cuts, so their number changes nothing.
    """
    at, passes = docs.columns.index(text_col), list(automata(benchmark, window, max_words))
    if not passes:
        return docs
    runs = "_" + max(docs.columns, key=len)  # longer than any other name, so a new one
    found = docs.select("*", F.array().cast("array<int>").alias(runs))
    for automaton in passes[:-1]:
        found = found.mapInArrow(_cut(automaton, at, None), found.schema)
    return found.mapInArrow(_cut(passes[-1], at, max_coverage), docs.schema)


def _cut(automaton: SuffixAutomaton, at: int, max_coverage: float | None):
    """Add the automaton's runs to those in the last column or, given max_coverage, cut them all and drop that column."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *arrays, runs = batch.columns
            kind, runs = runs.type, runs.to_pylist()
            texts, keep, changed = arrays[at].to_pylist(), [], False
            for k, text in enumerate(texts):
                plain = (text or "").encode()
                new, _ = automaton.scan(words := normal_words(plain))
                if new:
                    runs[k] = _merged([*zip(runs[k][::2], runs[k][1::2], strict=True), *new])
                if max_coverage is not None:
                    pairs = [*zip(runs[k][::2], runs[k][1::2], strict=True)]
                    keep.append(sum(b - a for a, b in pairs) <= max_coverage * len(words))
                    if pairs and keep[-1]:
                        texts[k], changed = _without(plain, pairs), True
            if max_coverage is None:
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(runs, kind)], schema=batch.schema)
                continue
            if changed:
                arrays[at] = pa.array(texts, arrays[at].type)
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema([*batch.schema][:-1])).filter(pa.array(keep, pa.bool_()))

    return cut


def _without(text: bytes, runs: list[tuple[int, int]]) -> str:
    places = [m.span() for m in _WORD.finditer(text.translate(_LETTERS))]
    kept, at = [], 0
    for begin, end in runs:
        kept.append(text[at : places[begin][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]]).decode()
