"""Exact search for the nearest binary codes by multi-index hashing.

A code is cut into segments of one byte, and a table per segment finds the
codes that have a given byte there. A search first looks up the query's own
bytes, then those that differ in one bit, in two, and so on. Once all bytes
within radius r have been looked up, a code not yet seen differs by r + 1 or
more in every segment; the search ends when the k-th best distance is
smaller than what that leaves possible. So it is exact for any codes.

The queries and the codes are cut into blocks, and each pair of blocks is
searched by a task of its own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.sources.tables import load

BITS = 64
NEAREST = 10
CODE_BLOCK, QUERY_BLOCK = 8192, 2048
_ONES = np.array([bin(byte).count("1") for byte in range(256)], np.uint8)
# The bytes that change r bits of a segment, by r.
_FLIPS = [np.array([sum(1 << bit for bit in chosen) for chosen in combinations(range(8), r)], np.uint8) for r in range(9)]


def sign_codes(vectors: DataFrame, key: str, vector: str, bits: int = BITS) -> DataFrame:
    """``id`` and binary ``code`` of each vector: one bit per number, set if it is positive.

    Missing and null numbers count as zero, numbers beyond ``bits`` are not
    read, and rows without an id are left out. Equal rows count once.
    """

    @F.pandas_udf("binary")
    def pack(signs: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(np.frombuffer(s.encode("ascii"), np.uint8) == 49).tobytes() for s in signs])

    signs = F.transform(F.sequence(F.lit(0), F.lit(bits - 1)), lambda i: F.when(F.get(F.col(vector), i) > 0, "1").otherwise("0"))
    rows = vectors.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.array_join(signs, "").alias("signs"))
    return rows.distinct().select("id", pack("signs").alias("code"))


def nearest_codes(ids: np.ndarray, codes: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, id and distance of the ``k`` codes nearest to each query.

    ``codes`` and ``queries`` hold one byte per segment in each row. Among
    equal distances the smaller id wins.
    """
    segments = codes.shape[1]
    orders = [np.argsort(codes[:, s], kind="stable") for s in range(segments)]
    starts = [np.searchsorted(codes[order, s], np.arange(257)) for s, order in enumerate(orders)]
    # whole codes as 64-bit numbers, for the distances
    padded = lambda rows: np.ascontiguousarray(np.pad(rows, ((0, 0), (0, -segments % 8)))).view(np.uint64)
    whole, asked = padded(codes), padded(queries)
    bound = np.full(len(queries), 8 * segments, np.int64)
    best = [np.zeros(0, np.int64)] * 3
    done = []
    active = np.arange(len(queries))
    for radius in range(9):
        found = [best]
        for s in range(segments):
            bytes_ = (queries[active, s][:, None] ^ _FLIPS[radius][None, :]).ravel()
            first, count = starts[s][bytes_], starts[s][bytes_.astype(int) + 1] - starts[s][bytes_]
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
            item, query = orders[s][place], np.repeat(np.repeat(active, len(_FLIPS[radius])), count)
            distance = np.bitwise_count(whole[item] ^ asked[query]).sum(1, dtype=np.int64)
            near = distance <= bound[query]
            item, query, distance = item[near], query[near], distance[near]
            # a code is new unless an earlier radius or segment has shown it
            apart = _ONES[codes[item] ^ queries[query]]
            new = (apart.min(1) == radius) & (apart.argmin(1) == s)
            found.append([query[new], ids[item[new]], distance[new]])
        query, item, distance = (np.concatenate(column) for column in zip(*found))
        order = np.lexsort((item, distance, query))
        query, item, distance = query[order], item[order], distance[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        query, item, distance, rank = (x[rank < k] for x in (query, item, distance, rank))
        bound[query[rank == k - 1]] = distance[rank == k - 1]
        covered = np.zeros(len(queries), bool)
        covered[query[(rank == k - 1) & (distance < segments * (radius + 1))]] = True
        done.append([query[covered[query]], item[covered[query]], distance[covered[query]]])
        best = [x[~covered[query]] for x in (query, item, distance)]
        active = active[~covered[active]]
        if not len(active):
            break
    query, item, distance = (np.concatenate(column) for column in zip(*done, best))
    return query, item, distance


def search(codes: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` nearest codes of every query, by Hamming distance.

    Both take ``id`` and ``code`` (binary, of one length). Returns query_id,
    neighbour_id, distance and rank from 1; ties go to the smaller id. A query
    that is among the codes finds itself. Fewer codes than ``k`` are all
    returned.
    """
    blocks = lambda rows, size: max(1, -(-rows.count() // size))
    n_codes, n_queries = blocks(codes, CODE_BLOCK), blocks(queries, QUERY_BLOCK)
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = codes.select("id", "code", block(n_codes).alias("c"), every(n_queries).alias("q"))
    right = queries.select("id", "code", every(n_codes).alias("c"), block(n_queries).alias("q"))

    def pair(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if index.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "neighbour_id": [], "distance": []})
        rows = lambda column: np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1)
        query, item, distance = nearest_codes(index["id"].to_numpy(), rows(index["code"]), rows(asked["code"]), k)
        return pd.DataFrame({"query_id": asked["id"].to_numpy()[query], "neighbour_id": item, "distance": distance})

    found = left.groupBy("c", "q").cogroup(right.groupBy("c", "q")).applyInPandas(pair, "query_id long, neighbour_id long, distance int")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth embedding, among all of them."""
    codes = sign_codes(load(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return search(codes, codes.filter(F.col("id") % 20 == 0))
