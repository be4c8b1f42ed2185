"""Exact search for the vectors with the highest inner products, in KD-trees.

The vectors are dealt over shards of bounded size. Each shard builds a KD-tree: the vectors are
halved at the median of their widest component until few are left, and every node keeps the
tightest box around its vectors. No vector in a box can score higher than the box's best corner, so a
query visits nodes in the order of that bound and stops where it falls below the k-th score found.

Every query first searches one shard. The k-th score from there goes with it to all others, where most
of the tree then needs no visit.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.workspace import materialize

LOWEST = np.iinfo(np.int64).min


def whole_components(vector: Column, scale: float = 1024) -> Column:
    """``floor(scale * x)`` of every component, as longs. NULL for a vector that is NULL, has a NULL or
    non-finite component, or is so long that its scores might not fit a long."""
    scaled = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    doubles = F.transform(vector, lambda x: F.lit(float(scale)) * x.cast("double"))
    norm = F.aggregate(doubles, F.lit(0.0), lambda total, x: total + x * x)
    return F.when(norm < 2.0**61, scaled)  # NULL, NaN and infinite sums fail


class Tree(NamedTuple):
    """``first`` and ``last`` delimit each node's rows in ``ids`` and ``vectors``; ``right`` is the second
    child (the first one follows its parent), or 0 at a leaf."""

    ids: np.ndarray
    vectors: np.ndarray
    first: list[int]
    last: list[int]
    right: list[int]
    low: np.ndarray
    high: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> Tree:
    order = np.arange(len(ids))
    first, last, right, low, high = [], [], [], [], []
    waiting = [(0, len(ids), -1)]
    while waiting:
        start, end, parent = waiting.pop()
        if parent >= 0:
            right[parent] = len(first)
        rows = vectors[order[start:end]]
        low.append(rows.min(axis=0))
        high.append(rows.max(axis=0))
        widest = int(np.argmax(high[-1] - low[-1])) if rows.shape[1] else 0
        if end - start > leaf_rows and rows.shape[1] and high[-1][widest] > low[-1][widest]:
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(rows[:, widest], middle)]
            waiting += [(start + middle, end, len(first)), (start, start + middle, -1)]
        first.append(start)
        last.append(end)
        right.append(0)
    return Tree(ids[order], vectors[order], first, last, right, np.array(low), np.array(high))


def search(tree: Tree, query_id: int, query: np.ndarray, bounds: list[float], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows with at least the score ``floor``, ties to smaller ids."""
    ids, scores = np.zeros(0, np.int64), np.zeros(0, tree.vectors.dtype)
    waiting = [(-bounds[0], 0)]
    while waiting and -waiting[0][0] >= floor:
        node = heapq.heappop(waiting)[1]
        if tree.right[node]:
            for child in (node + 1, tree.right[node]):
                if bounds[child] >= floor:
                    heapq.heappush(waiting, (-bounds[child], child))
            continue
        rows = slice(tree.first[node], tree.last[node])
        found = tree.vectors[rows] @ query
        good = np.flatnonzero(found >= floor)
        good = good[tree.ids[rows][good] != query_id]
        if not len(good):
            continue
        ids, scores = np.concatenate([ids, tree.ids[rows][good]]), np.concatenate([scores, found[good]])
        if len(ids) >= k:
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            floor = max(floor, int(scores[-1]))
    return ids, scores


def components(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows; shorter ones are filled up with zeros."""
    column = batch["vector"]
    sizes = np.diff(column.offsets.to_numpy())
    width = int(sizes.max(initial=0))
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def search_shards(batches: Iterator[pa.RecordBatch], k: int, leaf_rows: int) -> Iterator[pa.RecordBatch]:
    """Answers the queries of each shard; the rows come sorted by shard, vectors before queries."""
    shard, tree, held = None, None, []

    def widen(rows: np.ndarray, width: int) -> np.ndarray:
        return np.pad(rows, ((0, 0), (0, width - rows.shape[1]))) if rows.shape[1] < width else rows[:, :width]

    for batch in batches:
        shards, asks = batch["shard"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((shards[1:] != shards[:-1]) | (asks[1:] != asks[:-1])) + 1
        for start, end in zip([0, *edges], [*edges, len(batch)], strict=True):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if shards[start] != shard:
                shard, tree, held = shards[start], None, []
            ids, rows = part["id"].to_numpy(), components(part)
            if not asks[start]:
                held.append((ids, rows))
                continue
            if held:
                width = max(block.shape[1] for _, block in held)
                vectors = np.vstack([widen(block, width) for _, block in held])
                # products of doubles are exact up to 2^53; beyond that whole numbers are used
                kind = np.float64 if (vectors.astype(np.float64) ** 2).sum(axis=1).max() < 2.0**52 else np.int64
                tree, held = build_tree(np.concatenate([block for block, _ in held]), vectors.astype(kind), leaf_rows), []
            if tree is None:
                continue
            asked = widen(rows, tree.vectors.shape[1])
            if tree.vectors.dtype == np.float64 and (asked.astype(np.float64) ** 2).sum(axis=1).max() < 2.0**52:
                asked = asked.astype(np.float64)
            for block in range(0, len(asked), 256):
                some = asked[block : block + 256]
                bounds = np.maximum(some, 0) @ tree.high.T + np.minimum(some, 0) @ tree.low.T
                queries = zip(ids[block : block + 256].tolist(), some, bounds.tolist(), part["floor"][block : block + 256].to_pylist(), strict=True)
                answers = [(query_id, *search(tree, query_id, query, bound, k, floor)) for query_id, query, bound, floor in queries]
                columns = [np.repeat([a[0] for a in answers], [len(a[1]) for a in answers]), np.concatenate([a[1] for a in answers]), np.concatenate([a[2] for a in answers])]
                yield pa.record_batch([pa.array(column.astype(np.int64)) for column in columns], ["query_id", "vec_id", "score"])


def best_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 1024,
    shard_rows: int = 16_384,
    leaf_rows: int = 512,
) -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the highest scores:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer if there are no more.

    The score is the inner product of the vectors' components times ``scale``, rounded down. Ties go to the
    smaller id. A row with the query's own id is no match. Vectors that are NULL or hold a NULL or
    non-finite component take no part, nor do rows without an id or vectors so long (2^30 after
    scaling) that a score might not fit a long. Of vectors that differ in length, the shorter
    counts as filled up with zeros. Of queries that share an id, the smallest vector counts. Other
    columns don't matter, and an empty table on either side gives no rows.
    """
    whole = lambda table: table.select(F.col(f"`{id_col}`").cast("long").alias("id"), whole_components(F.col(f"`{vector_col}`"), scale).alias("vector")).dropna()
    rows = materialize(whole(vectors), "nearest")
    asked = materialize(whole(queries).groupBy("id").agg(F.min("vector").alias("vector")), "nearest")
    shards = max(1, -(-rows.count() // shard_rows))
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    stored = rows.select(home.alias("shard"), F.lit(False).alias("is_query"), "id", "vector", F.lit(LOWEST).alias("floor"))

    def ask(sent: DataFrame) -> DataFrame:
        both = stored.unionByName(sent.select("shard", F.lit(True).alias("is_query"), "id", "vector", "floor"))
        dealt = both.repartition(shards, "shard").sortWithinPartitions("shard", "is_query")
        return materialize(dealt.mapInArrow(lambda batches: search_shards(batches, k, leaf_rows), "query_id long, vec_id long, score long"), "nearest")

    found = ask(asked.select(home.alias("shard"), "id", "vector", F.lit(LOWEST).alias("floor")))
    if shards > 1:
        full = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: shard != home)
        sent = asked.join(full, F.col("id") == F.col("query_id"), "left").select("id", "vector", F.coalesce("floor", F.lit(LOWEST)).alias("floor"), F.explode(others).alias("shard"))
        found = found.unionByName(ask(sent))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
