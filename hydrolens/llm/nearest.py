"""Nearest neighbours by inner product over randomly rotated one-bit codes.

A vector is turned by a random rotation and kept as the signs of its
components, packed into bits, with two correction scalars: its length and how
well the signs stand for it. From these the inner product with a query is
estimated, with a bound on the error. Only vectors that may still be among the
nearest by that bound are measured exactly.

Queries and candidates meet in blocks of bounded size; each pair of blocks
returns the nearest few per query, which are then merged.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEAREST = 20
#: Width of the error bound in standard deviations of the estimate.
SURE = 1.9
CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 8192
FOUND = "query_id long, vec_id long, score double"


@cache
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same for every vector of one size."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, lengths, and the inner product of each direction with its signs."""
    length = np.linalg.norm(vectors, axis=1)
    turned = vectors @ rotation(vectors.shape[1]) / length[:, None]
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def estimate(codes: tuple[np.ndarray, np.ndarray, np.ndarray], queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (queries x vectors) and the error bound of each
    vector for a query of length 1."""
    packed, length, fit = codes
    size = queries.shape[1]
    signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = (queries @ rotation(size)).astype(np.float32)
    scale = length / (fit * np.sqrt(size))
    error = length * np.sqrt(np.maximum(0.0, 1 - fit**2)) / fit * SURE / np.sqrt(max(1, size - 1))
    return turned @ signs.T * scale.astype(np.float32), error


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest vectors of one block for each query of another, by exact score.

    The k best estimates are measured first; the k-th exact score then rules out
    every other vector whose estimate plus error bound stays below it.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    codes, out = encode(vectors), []
    for start in range(0, len(queries), 256):
        block = queries[start:start + 256]
        guesses, error = estimate(codes, block)
        for query_id, query, guess in zip(query_ids[start:start + 256], block, guesses):
            other = ids != query_id
            guess = np.where(other, guess, -np.inf)
            near = np.argpartition(-guess, min(k, len(ids)) - 1)[:k] if len(ids) > k else np.arange(len(ids))
            near = near[other[near]]
            if len(near) == k:
                floor = (vectors[near] @ query).min()
                possible = guess + error * np.linalg.norm(query) >= floor - 1e-6 * abs(floor)
                least = guess[near].min()  # copies of a measured vector share its estimate
                possible |= guess >= least - 1e-6 * abs(least)
                near = np.flatnonzero(possible)
            score = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -score))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": score[best]}))
    return pd.concat(out, ignore_index=True)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEAREST) -> DataFrame:
    """The k vectors with the largest inner product for each query, itself left out.

    Both tables have ``vec_id`` and ``embedding``. Returns query_id, rank (from
    1), vec_id and score in double precision, ties to the smaller vec_id. Rows
    with a null id, and vectors that are null, empty, zero or hold a null or
    non-finite component, take no part. Vectors are compared with those of
    their own size only. Repeated rows count as one candidate each.
    """
    usable = (
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )

    def blocks(df: DataFrame, rows: int) -> tuple[DataFrame, int]:
        df = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
        df = df.where(usable).withColumn("size", F.size("vector"))
        n = -(-max(1, df.count()) // rows)
        return df.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")), n

    def search_blocks(keys: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(
            left["vec_id"].to_numpy(), np.stack(left["vector"]), right["vec_id"].to_numpy(), np.stack(right["vector"]), k
        )

    asked, asked_blocks = blocks(queries, QUERIES_PER_BLOCK)
    stored, stored_blocks = blocks(vectors, CANDIDATES_PER_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumnRenamed("block", "asked").withColumn("stored", every(stored_blocks))
    stored = stored.withColumnRenamed("block", "stored").withColumn("asked", every(asked_blocks))
    keys = ["size", "asked", "stored"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(search_blocks, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
