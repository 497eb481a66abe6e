"""Exact top-k search by inner product with two cover trees.

A node covers its rows within a radius of its centre. For a node of queries and a node of data this
bounds every score between them, so the pair is skipped when the bound is below the worst k-th score
of the query node. What is left is compared as blocks. Rows that lie about equally far from each other
can't be covered by smaller nodes; they stay one leaf, as comparing them costs less than a tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a leaf of the data, and the most rows of either side that are compared at once.
_LEAF = 2048
#: Rows of a leaf of the queries: small, as one bound has to hold for all of them.
_QUERY_LEAF = 64
#: Sums of products below this are exact in 64-bit floats, also when multiplied by a block's rows.
_EXACT = 2.0**52 / _LEAF
_LONG = 2**63 - 1


@dataclass
class Node:
    """Rows within radius of centre; a leaf has no children."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node]

    @classmethod
    def build(cls, points: np.ndarray, rows: np.ndarray, leaf: int) -> Node:
        centre = points[rows].mean(axis=0)
        node = cls(rows, centre, float(np.linalg.norm(points[rows] - centre, axis=1).max()), [])
        if len(rows) <= leaf:
            return node
        groups, left = [], rows
        while len(left) and len(groups) <= 4 * len(rows) // leaf:
            near = np.linalg.norm(points[left] - points[left[0]], axis=1) <= node.radius / 2
            groups.append(left[near])
            left = left[~near]
        if not len(left) and len(groups) > 1:
            node.children = [cls.build(points, group, leaf) for group in groups]
        return node


def _best_of_block(queries: np.ndarray, data: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best scores of each query and the rows of data that have them, ties to the first row.

    own is the row of data that is the query itself, or -1. Scores are exact below 2 ** 63.
    """
    most = np.abs(queries).max() * np.abs(data).max() * queries.shape[1]
    found = queries @ data.T if most < _EXACT else queries.astype(np.longdouble) @ data.T.astype(np.longdouble)
    itself = np.flatnonzero(own >= 0)
    found[itself, own[itself]] = -np.inf
    if most < _EXACT and len(data) > k:
        # Each score and row as one number: a partial selection then keeps the order of ties.
        order = found * len(data) - np.arange(len(data))
        rows = np.argpartition(order, len(data) - k, axis=1)[:, -k:]
    else:
        rows = np.argsort(-found, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(found, rows, 1), rows


def top_k(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each query and their ids, ties to the smaller id; a query doesn't find itself.

    Components are whole numbers. Where there are fewer rows than k, the rest has the id -1.
    """
    scores, ids = np.full((len(queries), k), -np.inf, np.longdouble), np.full((len(queries), k), -1, np.int64)
    if not len(queries) or not len(data):
        return scores, ids
    order = np.argsort(data_ids, kind="stable")
    data, data_ids = data[order], data_ids[order]

    def bound(q: Node, d: Node) -> float:
        reach = float(q.centre @ d.centre + np.linalg.norm(q.centre) * d.radius + np.linalg.norm(d.centre) * q.radius + q.radius * d.radius)
        return reach + 1e-6 + 1e-9 * abs(reach)

    def compare(q_rows: np.ndarray, d_rows: np.ndarray) -> None:
        at = np.minimum(np.searchsorted(data_ids[d_rows], query_ids[q_rows]), len(d_rows) - 1)
        own = np.where(data_ids[d_rows][at] == query_ids[q_rows], at, -1)
        found, rows = _best_of_block(queries[q_rows], data[d_rows], own, k)
        both = np.concatenate([scores[q_rows], found], axis=1)
        names = np.concatenate([ids[q_rows], data_ids[d_rows][rows]], axis=1)
        best = np.lexsort((names, -both), axis=1)[:, :k]
        scores[q_rows], ids[q_rows] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)

    def blocks(rows: np.ndarray) -> list[np.ndarray]:
        return [rows[at : at + _LEAF] for at in range(0, len(rows), _LEAF)]

    # Rows with large components are compared apart, as few need the slower exact sums.
    limit = (_EXACT / data.shape[1]) ** 0.5
    split = lambda points: [rows for large in (False, True) if len(rows := np.flatnonzero((np.abs(points).max(axis=1) > limit) == large))]
    trees = [[Node.build(points, rows, leaf) for rows in split(points)] for points, leaf in ((queries, _QUERY_LEAF), (data, _LEAF))]
    pairs = [(q, d) for q in trees[0] for d in trees[1]]
    while pairs:
        q, d = pairs.pop()
        if bound(q, d) < scores[q.rows, -1].min():
            continue
        if q.children and (q.radius >= d.radius or not d.children):
            pairs += [(child, d) for child in q.children]
        elif d.children:
            pairs += sorted(((q, child) for child in d.children), key=lambda pair: bound(*pair))  # the best is taken first
        else:
            for q_rows in blocks(q.rows):
                for d_rows in blocks(np.sort(d.rows)):
                    compare(q_rows, d_rows)
    ids[np.isneginf(scores)] = -1
    return scores, ids


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row of vectors where is_query holds: its k best partners among all other rows.

    Returns query_id, rank (from 1), vec_id and score, the inner product of the vectors rounded down
    to steps of 1 / scale; scores beyond 64 bits count as the largest such number. Vectors that are null,
    empty or hold null or non-finite values take no part, nor do rows without an id; only vectors of equal
    length are compared. Of rows that repeat an id, the one with the least vector counts.

    Queries and data are dealt into blocks, and each pair of blocks is searched by a task of its own.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & F.coalesce(finite, F.lit(False)))
    rows = usable.select(F.col(id_col).cast("long").alias("id"), is_query.alias("query"), F.col(vector_col).alias("vector")).groupBy("id").agg(F.max("query").alias("query"), F.min("vector").alias("vector"))
    n, n_queries = usable.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    data_blocks = max(-(-n // 65_536), min(16, -(-n // 1024)), 1)
    query_blocks = max(-(-n_queries // 16_384), 1)
    block = lambda salt, blocks: F.pmod(F.xxhash64(F.lit(salt), "id"), F.lit(blocks)).cast("int")
    task = lambda q, d: F.struct(F.size("vector").alias("length"), q.alias("q"), d.alias("d")).alias("task")
    all_of = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    data = rows.select("id", "vector", all_of(query_blocks).alias("q")).select(F.lit(False).alias("query"), "id", "vector", task(F.col("q"), block("data", data_blocks)))
    asked = rows.where("query").select("id", "vector", all_of(data_blocks).alias("d")).select(F.lit(True).alias("query"), "id", "vector", task(block("query", query_blocks), F.col("d")))

    def searched(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        is_q, ids = table["query"].to_numpy(), table["id"].to_numpy()
        points = np.floor(table["vector"].combine_chunks().flatten().to_numpy().astype(float) * scale).reshape(len(ids), -1)
        scores, found = top_k(points[is_q], ids[is_q], points[~is_q], ids[~is_q], k)
        some = found >= 0
        return pa.table({"query_id": np.repeat(ids[is_q], k)[some.ravel()], "vec_id": found[some], "score": np.clip(scores[some], -_LONG, _LONG).astype(np.int64)})

    best = data.unionByName(asked).groupBy("task").applyInArrow(searched, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
