"""Group documents whose sets of word shingles are nearly the same.

Documents with equal sets are one class from the start. Each class gets a MinHash signature, and an
LSH forest puts the classes into several sorted orders, each starting at another part of the
signature. In an order, classes with the longest common prefix lie side by side; where many share
one, the sorting goes deeper by itself. Neighbours with similar signatures form loose groups, and
in these the full sets decide which documents are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import bounded, column, gather_runs, starts_of, sum_runs, utf8
from .cells import MARKS, is_set, marks, merge
from .components import connected_components, saved
from .shingles import mixed, run_hashes, word_hashes

#: Each order has its own first 3 of the signature's values. A pair at 0.75 shares them in some
#: order with a chance of 1 - (1 - 0.75 ** 3) ** 24, which misses two in a million.
TREES, DEPTH = 24, 3
SIGNATURE = TREES * DEPTH
_DEEPER = 5  # further values by which an order is sorted
_LOOSE = 0.5  # signatures at least so similar put two classes into one loose group
_NEIGHBOURS = 48  # classes before it in the order with which each is compared
_BLOCK = 128  # classes of a loose group that one task takes, at least

_ID_BITS = 27  # cells that tell which documents may be in a loose group: 16 MB

_FACTORS = mixed(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, hashed and sorted, and their number.

    A text with fewer than `size` words has one shingle of all its words, an empty one has none.
    """
    words, n = word_hashes([t.lower() for t in texts])
    first = starts_of(n)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(n)), counts)
    hashes = np.empty(len(owner), np.uint64)
    for k in range(1, size + 1):
        mine = (n == k if k < size else n >= size)[owner]
        if mine.any():
            at = (np.arange(len(owner)) - starts_of(counts)[owner] + first[owner])[mine]
            hashes[mine] = run_hashes(words, k)[at]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(n)).astype(np.int64)


def _described(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's number of shingles, two sums that tell its set apart, and its signature."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            hashes, n = shingle_sets(utf8(column(batch, text_col)), size)
            some = np.flatnonzero(n)
            starts = starts_of(n)[some]
            signature, sums = np.zeros((len(n), SIGNATURE), ">u4"), np.zeros((2, len(n)), np.uint64)
            if len(some):
                for k, factor in enumerate(_FACTORS):
                    signature[some, k] = np.minimum.reduceat(hashes * factor, starts) >> np.uint64(32)
                sums[0][some] = np.add.reduceat(mixed(hashes), starts)
                sums[1][some] = np.add.reduceat(mixed(hashes ^ _FACTORS[0]), starts)
            flat = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * SIGNATURE), len(n), [None, pa.py_buffer(signature.tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([column(batch, id_col).cast(pa.int64()), pa.array(n), *(pa.array(s.view(np.int64)) for s in sums), flat], ["doc", "n", "sum1", "sum2", "signature"])

    return docs.select(id_col, text_col).mapInArrow(describe, "doc long, n long, sum1 long, sum2 long, signature binary")


def _forest(classes: DataFrame) -> DataFrame:
    """One row per class and order: its region (the first values), the next values, and the whole signature in 4-bit values."""

    def planted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(column(batch, "signature").to_pylist()), ">u4").reshape(-1, SIGNATURE)
            short = ((values[:, ::2] & 15) << 4 | values[:, 1::2] & 15).astype(np.uint8)
            short = pa.array([row.tobytes() for row in short], pa.binary())
            for tree in range(TREES):
                turned = np.roll(values, -DEPTH * tree, axis=1)
                region = np.full(len(values), tree + 1, np.uint64)
                for k in range(DEPTH):
                    region = mixed(region * np.uint64(0x9E3779B97F4A7C15) + turned[:, k])
                deeper = np.ascontiguousarray(turned[:, DEPTH : DEPTH + _DEEPER])
                yield pa.RecordBatch.from_arrays([pa.array(region.view(np.int64)), pa.array([r.tobytes() for r in deeper], pa.binary()), column(batch, "doc"), short], ["region", "deeper", "doc", "short"])

    return classes.select("doc", "signature").mapInArrow(planted, "region long, deeper binary, doc long, short binary")


def _loose_links(forest: DataFrame) -> DataFrame:
    """Neighbours in an order with similar signatures; a class is linked once to each loose group it joins."""
    least = _LOOSE + (1 - _LOOSE) / 16  # 4-bit values agree by chance, too

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = (column(batch, "region").to_numpy(), column(batch, "doc").to_numpy(), np.frombuffer(b"".join(column(batch, "short").to_pylist()), np.uint8).reshape(-1, SIGNATURE // 2))
            fresh = 0
            if rest is not None:
                fresh = len(rest[0])
                rows = tuple(np.concatenate(x) for x in zip(rest, rows, strict=True))
            region, doc, short = rows
            joined = [np.zeros((2, 0), np.int64)]
            group = np.arange(len(doc))
            for back in range(1, min(_NEIGHBOURS, len(doc) - 1) + 1):
                at = np.flatnonzero(region[back:] == region[:-back]) + back
                at = at[at >= fresh]
                at = at[group[at] != group[at - back]]
                if not len(at):
                    if back > 1 and not (region[back:] == region[:-back]).any():
                        break
                    continue
                differ = short[at] ^ short[at - back]
                same = ((differ & 15) == 0).sum(axis=1) + ((differ & 240) == 0).sum(axis=1)
                at = at[same >= least * SIGNATURE]
                joined.append(np.stack([doc[at], doc[at - back]]))
                group[at] = group[at - back]
            yield _stars(np.concatenate(joined, axis=1))
            rest = tuple(x[-_NEIGHBOURS:] for x in rows)

    return forest.repartition("region").sortWithinPartitions("region", "deeper", "doc").mapInArrow(linked, "a long, b long")


def _stars(links: np.ndarray) -> pa.RecordBatch:
    """The same groups with fewer links: each id is linked to the least one of its group only."""
    over: dict[int, int] = {}

    def top(one: int) -> int:
        while (up := over.get(one, one)) != one:
            over[one] = one = over.get(up, up)
        return one

    for a, b in zip(*links.tolist(), strict=True):
        a, b = top(a), top(b)
        over[max(a, b)] = over[min(a, b)] = min(a, b)
    found = [(one, top(one)) for one in over if top(one) != one]
    return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _exact_links(docs: DataFrame, loose: DataFrame, size: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Links by full sets within each loose group: enough of them to connect all that is linked.

    Large groups are dealt out as pairs of blocks, so that any two of their classes meet in a task.
    """
    members = loose.unionByName(loose.select(F.col("component").alias("id"), "component").distinct())
    sizes = members.groupBy("component").count()
    block = F.greatest(F.lit(_BLOCK), F.least(F.ceil(F.col("count") / 24), F.lit(20_000)))
    members = members.join(sizes, "component").select("id", "component", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    members = saved(members, "loose-groups")
    texts = _only(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), members)
    found = texts.join(members, "id").dropDuplicates(["id"])

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            hashes, n = shingle_sets(utf8(column(batch, "text")), size)
            offsets = pa.py_buffer((np.append(0, np.cumsum(n)) * 8).astype(np.int32))
            sets = pa.BinaryArray.from_buffers(pa.binary(), len(n), [None, offsets, pa.py_buffer(hashes)])
            yield pa.RecordBatch.from_arrays([column(batch, "id"), column(batch, "component"), column(batch, "blocks"), sets], ["id", "component", "blocks", "shingles"])

    sets = found.mapInArrow(with_sets, "id long, component long, blocks int, shingles binary")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != own))
    dealt = sets.select("id", "component", "shingles", own.alias("own"), F.explode(others).alias("other"))
    dealt = dealt.select("id", "shingles", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("task"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            tasks = rows["task"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(tasks)) + 1)] if len(tasks) else [0]
            yield _links(rows, edges, percent)
            rest = rows.slice(edges[-1])
        if rest is not None:
            yield _links(rest, [0, rest.num_rows], percent)

    return dealt.repartition("task").sortWithinPartitions("task", "id").mapInArrow(compared, "a long, b long")


def _only(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Leave out most texts that are no members before they are shuffled, by a bit for each hashed id."""

    def cells(ids: pa.Array) -> np.ndarray:
        return (mixed(ids.fill_null(0).to_numpy().view(np.uint64)) & np.uint64((1 << _ID_BITS) - 1)).astype(np.uint32)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield marks(cells(column(batch, "id")))

    wanted = merge(members.select("id").mapInArrow(marked, MARKS), _ID_BITS, least=1)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(is_set(wanted, cells(column(batch, "id")))))

    return texts.mapInArrow(kept, texts.schema)


def _links(rows: pa.Table, edges: list[int], percent: int) -> pa.RecordBatch:
    found: list[tuple[int, int]] = []
    ids = rows["id"].to_numpy()  # in ascending order, so a group's links start at its least id
    for a, b in zip(edges, edges[1:], strict=False):
        if b - a > 1:
            found += [(int(ids[a + i]), int(ids[a + j])) for i, j in linked_sets([np.frombuffer(s, np.uint64) for s in rows["shingles"].slice(a, b - a).to_pylist()], percent)]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*found, strict=True) if found else ([], []))], ["a", "b"])


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """All sets that a chain of pairs at or above the similarity connects, linked to the first of them.

    Each set reached is compared with those not reached yet, so a group of like sets costs little more than reading it.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts, marked = starts_of(sizes), np.zeros(codes.max() + 1, bool)
    left, flat, found = np.arange(len(sets)), codes, []
    reached: list[int] = []
    first = 0
    while len(left):
        if not reached:
            first = int(left[0])
            reached, flat, left = [int(left[0])], flat[sizes[left[0]] :], left[1:]
            continue
        one = reached.pop()
        own = codes[starts[one] : starts[one] + sizes[one]]
        marked[own] = True
        shared = sum_runs(marked[flat], sizes[left])
        marked[own] = False
        close = 100 * shared >= percent * (sizes[one] + sizes[left] - shared)
        if close.any():
            found += [(first, int(x)) for x in left[close]]
            reached += left[close].tolist()
            left = left[~close]
            flat = gather_runs(codes, starts, sizes, left)
    return found


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: its id, n_shingles and component_id, the least id that links lead to.

    Two documents are linked if their shingle sets' intersection is at least `percent` of their union.
    Documents without words link with nothing. Repeated rows are one document. A row without an id
    takes no part and has no component.
    """
    described = saved(_described(docs, size, id_col, text_col), "shingle-signatures")
    usable = described.where("n > 0 and doc is not null")
    equal = ["n", "sum1", "sum2"]
    classes = saved(usable.groupBy(*equal).agg(F.min("doc").alias("doc"), F.min("signature").alias("signature")), "shingle-classes")
    loose = connected_components(_loose_links(_forest(classes)))
    exact = connected_components(_exact_links(docs, loose, size, percent, id_col, text_col))
    named = classes.drop("signature").join(exact, classes["doc"] == exact["id"], "left").select(*equal, F.coalesce("component", "doc").alias("component"))
    found = described.select("doc", *equal).join(named, equal, "left")
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc"))
    return found.select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def _with_text_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """docs with _key, a number for each text: the id, but for ids that stand at several texts, where only one text keeps it."""
    texts = docs.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.min(F.xxhash64(text_col)).alias("_first"), F.max(F.xxhash64(text_col)).alias("_last"))
    clashing = saved(texts.where("_first != _last").select("_id", "_first"), "clashing-ids")
    own = F.xxhash64(F.col(id_col), F.col(text_col))
    return docs.join(clashing, docs[id_col] == clashing["_id"], "left").withColumn(
        "_key", F.when(F.col("_first") != F.xxhash64(text_col), own).otherwise(F.col(id_col).cast("long"))).drop("_id", "_first")


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with one row for each group of near duplicates; all columns stay.

    It is the row of the least id. Rows without an id stay. Of rows that repeat an id and text, one stays;
    different texts with the same id are different documents.
    """
    names = docs.columns
    # Columns get plain names meanwhile, so that none clashes with an inner one.
    keyed = _with_text_keys(docs.toDF(*(f"column{k}" for k in range(len(names)))), f"column{names.index(id_col)}", text := f"column{names.index(text_col)}")
    found = group_near_duplicates(keyed, size, percent, "_key", text)
    gone = saved(found.where("component_id != _key").select(F.col("_key").alias("_gone")).distinct(), "near-duplicates")
    kept = keyed.join(gone, keyed["_key"] == gone["_gone"], "left_anti")
    kept = kept.where("_key is not null").dropDuplicates(["_key"]).unionByName(keyed.where("_key is null"))
    return kept.drop("_key").toDF(*names)
