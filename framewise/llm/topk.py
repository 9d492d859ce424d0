"""Exact top-k inner-product search with MaxScore over sharded postings.

A vector is a document whose terms are its dimensions.  In each shard, a query's
terms are ordered by the most they can add to a score.  The essential ones are
traversed for every vector; the others, whose bounds together cannot lift a
vector past the k-th best score, are probed only for vectors still in reach.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.llm.workers import prepare_workers

#: Vectors in a shard, and queries that meet a shard at once, about.
SHARD_ROWS = 4096
QUERY_ROWS = 2048
#: Non-essential terms probed between two checks of the bound.
PROBES = 8


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` for each component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of doubles (exact for whole numbers below 2**53); missing components are 0."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def search_shard(query: np.ndarray, terms: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the k best vectors of a shard, ties to the smaller id.

    ``terms`` has one row per dimension: that term's postings over the shard.
    """
    rows = np.flatnonzero(ids != own)
    bounds = np.maximum(query * terms.max(axis=1), query * terms.min(axis=1))
    order = np.argsort(-bounds, kind="stable")
    query, rest = query[order], np.append(np.cumsum(bounds[order][::-1])[::-1], 0.0)
    first = rows[: 8 * k]  # their full scores give a first threshold
    floor = np.partition(query @ terms[np.ix_(order, first)], -k)[-k] if len(first) >= k else -np.inf
    # Essential: the terms before the point where the remaining bounds fall below half the threshold.
    done = int(np.searchsorted(-rest, -max(floor, 0.0) / 2)) if floor > 0 else len(query)
    done = min(len(query), max(done, 1)) if len(query) else 0
    scores = (query[:done] @ terms[order[:done]])[rows]
    while done < len(query):
        near = scores + rest[done] >= floor
        rows, scores = rows[near], scores[near]
        step = order[done: done + PROBES]
        scores = scores + query[done: done + PROBES] @ terms[np.ix_(step, rows)]
        done += PROBES
    if len(rows) > k:
        near = scores >= np.partition(scores, -k)[-k]
        rows, scores = rows[near], scores[near]
    best = np.lexsort((ids[rows], -scores))[:k]
    return rows[best], scores[best]


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """For each query its k best vectors by inner product: query_id, rank, vec_id, score.

    Both inputs have ``vec_id`` and ``vector`` (whole numbers); rows where either
    is null take no part.  A query never finds rows with its own id.  If an id is
    repeated among the queries, its smallest vector asks.  Every row is searched:
    queries in blocks meet shards of vectors, and the shards' best are merged.
    """
    prepare_workers(vectors.sparkSession)
    vectors = vectors.select("vec_id", "vector").dropna()
    queries = queries.select("vec_id", "vector").dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))
    shards = 1 + vectors.count() // SHARD_ROWS
    blocks = 1 + queries.count() // QUERY_ROWS

    def spread(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        dealt = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(asked) and len(shard):
            width = max(map(len, [*asked["vector"], *shard["vector"]]))
            terms = np.ascontiguousarray(_matrix(shard["vector"], width).T)
            ids = shard["vec_id"].to_numpy()
            for own, query in zip(asked["vec_id"], _matrix(asked["vector"], width)):
                rows, scores = search_shard(query, terms, ids, own, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[rows], "score": scores.astype("int64")}))
        return pd.concat(found)

    keys = ["block", "shard"]
    best = spread(queries, "block", blocks, "shard", shards).groupBy(*keys).cogroup(
        spread(vectors, "shard", shards, "block", blocks).groupBy(*keys)
    ).applyInPandas(search, "query_id long, vec_id long, score long")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(embeddings: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The k best matches among all embeddings for each one whose id is divisible by ``every``."""
    whole = embeddings.select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(whole.where(F.col("vec_id") % every == 0), whole, k)
