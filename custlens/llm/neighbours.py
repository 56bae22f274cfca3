"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLES = 4
HASHES = 4
WIDTH = 1.5
VISITED = 0.3
BLOCK_ROWS = 4096
QUERY_ROWS = 1024


def bucket_order(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each projected query, how unlikely each bucket is to hold its neighbours.

    A neighbour's projection lies around the query's own, so a bucket's estimate is the sum,
    over the hashes, of the squared distance from the query to the nearest edge of the
    bucket's interval; 0 for the query's own bucket.
    """
    low = codes[None, :, :] - points[:, None, :]
    return (np.maximum(np.maximum(low, -1 - low), 0) ** 2).sum(2)


def search(queries: np.ndarray, rows: np.ndarray, count: int, visited: float = VISITED, seed: int = 23) -> np.ndarray:
    """Inner products of each query with the rows of the buckets it visits; minus infinity elsewhere.

    Each table cuts a few random projections into intervals. A query visits the table's
    buckets in the order of ``bucket_order`` until they hold the share ``visited`` of the rows,
    and at least ``count`` rows and one more, as the query itself may be among them.
    """
    rng = np.random.default_rng(seed)
    scores = np.full((len(queries), len(rows)), -np.inf)
    scale = WIDTH * max(1e-300, float(np.sqrt(np.median((rows ** 2).sum(1)))))
    unit = queries * (scale / WIDTH / np.maximum(np.sqrt((queries ** 2).sum(1)), 1e-300))[:, None]
    for _ in range(TABLES):
        projection, shift = rng.standard_normal((rows.shape[1], HASHES)), rng.random(HASHES)
        codes, bucket, held = np.unique(np.floor(rows @ projection / scale + shift), axis=0, return_inverse=True, return_counts=True)
        order = np.argsort(bucket_order(unit @ projection / scale + shift, codes), 1, kind="stable")
        before = np.cumsum(held[order], 1) - held[order]
        visits = np.zeros(order.shape, bool)
        np.put_along_axis(visits, order, before < max(visited * len(rows), count + 1), 1)
        by_bucket = np.split(np.argsort(bucket.reshape(-1), kind="stable"), np.cumsum(held)[:-1])
        for members, who in zip(by_bucket, visits.T):
            asking = np.flatnonzero(who)
            scores[np.ix_(asking, members)] = queries[asking] @ rows[members].T
    return scores


def nearest(scores: np.ndarray, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(ids, inner products) of the ``count`` best rows of each query, ties to the smaller id.

    The products of the best are computed again row by row, so that equal vectors tie exactly.
    """
    if len(ids) > count:
        least = np.partition(scores, len(ids) - count, 1)[:, len(ids) - count]
    else:
        least = np.full(len(queries), -np.inf)
    found = []
    for query, own, floor in zip(queries, scores, least):
        at = np.flatnonzero((own >= floor - 1e-9 * max(1.0, abs(floor)) if np.isfinite(floor) else True) & np.isfinite(own))
        exact = (rows[at] * query).sum(1)
        best = np.lexsort((ids[at], -exact))[:count]
        found.append((ids[at][best], exact[best]))
    return found


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and not only zeros."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 20, visited: float = VISITED,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The rows with the largest inner products with each query, among those its probes visit.

    Rows are dealt by a hash of their key into blocks of about 4,096, so that a crowd of
    equal vectors fills no single block. Each block of queries meets each block of rows once;
    there ``search`` hashes the rows, visits buckets and scores their rows exactly. The best
    of all blocks are merged for each query.

    Returns (query_id, rank, id, score), rank from 1, nearest first, ties to the smaller
    key. A query's own key is no candidate. Null keys, and vectors that are null, empty, zero
    or hold null or non-finite components take no part. Of rows that share a key the
    smallest vector counts. Vectors are compared with those of their own length only. An
    empty table gives an empty result.
    """
    rows = (vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
            .where(F.col("id").isNotNull() & usable(F.col("v"))))
    rows = rows.groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")).withColumn("size", F.size("v"))
    total, asking = vectors.select(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    blocks, parts = max(1, -(-total // BLOCK_ROWS)), max(1, -(-asking // QUERY_ROWS))
    deal = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    targets = rows.select("id", "v", "size", deal(1, blocks).alias("block"), each(parts).alias("part"))
    queries = rows.where("asks").select("id", "v", "size", each(blocks).alias("block"), deal(2, parts).alias("part"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = table["v"].combine_chunks()
        return table["id"].to_numpy(), column.flatten().to_numpy().reshape(len(column), -1)

    def best(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(held):
            (query_ids, q), (ids, x) = matrix(asked), matrix(held)
            scores = search(q, x, count, visited)
            scores[query_ids[:, None] == ids[None, :]] = -np.inf
            out = [(i, a, s) for i, (a, s) in zip(query_ids.tolist(), nearest(scores, q, x, ids, count)) if len(a)]
        return pa.table({"query_id": pa.array([x[0] for x in out], pa.int64()), "ids": pa.array([x[1] for x in out], pa.list_(pa.int64())),
                         "scores": pa.array([x[2] for x in out], pa.list_(pa.float64()))})

    by = ["size", "block", "part"]
    found = queries.groupBy(*by).cogroup(targets.groupBy(*by)).applyInArrow(best, "query_id long, ids array<long>, scores array<double>")
    pairs = found.select("query_id", F.inline(F.arrays_zip(F.col("ids").alias("id"), F.col("scores").alias("score"))))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "id", "score")
