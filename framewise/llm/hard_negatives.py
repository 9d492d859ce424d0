"""Hard negatives for embedding training: rows of another label that score close to a positive.

Every vector is summarised by the mean and the deviation of its segments.  Two
segments' inner product is the product of their means times their length, give
or take the product of their deviations, so summaries bound a score from both
sides.  Rows that the bounds of long segments cannot rule out meet those of
shorter segments, and only what is left is scored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.llm.topk import whole_numbers
from framewise.llm.workers import prepare_workers
from framewise.session import cut_lineage

#: Vectors in a shard and anchors in a block, about: what one task holds at a time.
SHARD_ROWS, BLOCK_ROWS = 16_384, 16_384
#: Segments per vector, from coarse to fine.
LEVELS = (1, 4, 16)
#: Anchors whose coarse bounds are computed together.
TOGETHER = 64


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's mean (times the root of its length) and deviation (the norm of what is left).

    With these scales, inner products of means plus or minus those of deviations bound the score.
    """
    cuts = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))[:-1]
    lengths = np.diff(np.append(cuts, vectors.shape[1]))
    means = np.add.reduceat(vectors, cuts, axis=1) / lengths
    rest = vectors - np.repeat(means, lengths, axis=1)
    return means * np.sqrt(lengths), np.sqrt(np.add.reduceat(rest * rest, cuts, axis=1))


@dataclass
class Shard:
    """Rows of one task: ids, labels, vectors and their summaries by level."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: pd.DataFrame, width: int) -> Shard:
        vectors = np.zeros((len(rows), width))
        for own, given in zip(vectors, rows["vector"]):
            own[: len(given)] = given
        return cls(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors,
                   [summaries(vectors, n) for n in LEVELS] if width else [])


def _kth(values: np.ndarray, k: int) -> float:
    """The k-th greatest value, or minus infinity if there are fewer."""
    return float(np.partition(values, -k)[-k]) if len(values) >= k else -np.inf


def search(asked: Shard, shard: Shard, allowed, ranges: list[list[tuple[float, float]]], k: int):
    """For each anchor and each of its score ranges, the k best allowed rows of the shard within it.

    ``allowed(n)`` masks the rows that anchor n may find.  Yields (anchor, range
    number, rows, scores), higher scores first and ties by smaller id.
    """
    for start in range(0, len(asked.ids), TOGETHER):
        own = slice(start, start + TOGETHER)
        (means, deviations), (other, others) = asked.levels[0], shard.levels[0]
        centre, reach = means[own] @ other.T, deviations[own] @ others.T
        for n in range(start, min(start + TOGETHER, len(asked.ids))):
            if not ranges[n]:
                continue
            rows = np.flatnonzero(allowed(n))
            middle, spread = centre[n - start, rows], reach[n - start, rows]
            slack = 1e-9 * (1 + np.abs(middle) + spread)  # rounding must not rule out a row on the edge
            for level in range(len(LEVELS)):
                low, high = middle - spread - slack, middle + spread + slack
                near = np.zeros(len(rows), dtype=bool)
                for least, most in ranges[n]:
                    # k rows are sure to lie in the range and to reach this score.
                    floor = max(least, _kth(low[(low >= least) & (high <= most)], k))
                    near |= (high >= floor) & (low <= most)
                rows = rows[near]
                if level + 1 == len(LEVELS) or len(rows) <= k:
                    break
                (means, deviations), (other, others) = asked.levels[level + 1], shard.levels[level + 1]
                middle, spread = other[rows] @ means[n], others[rows] @ deviations[n]
                slack = 1e-9 * (1 + np.abs(middle) + spread)
            scores = shard.vectors[rows] @ asked.vectors[n]
            for number, (least, most) in enumerate(ranges[n]):
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                inside = inside[scores[inside] >= _kth(scores[inside], k)]
                best = inside[np.lexsort((shard.ids[rows[inside]], -scores[inside]))[:k]]
                yield n, number, rows[best], scores[best]


def _meet(anchors: DataFrame, vectors: DataFrame, find, schema: str) -> DataFrame:
    """Run ``find`` on every block of anchors with every shard of vectors."""
    shards, blocks = 1 + vectors.count() // SHARD_ROWS, 1 + anchors.count() // BLOCK_ROWS

    def spread(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        dealt = df.withColumn(own, F.pmod(F.xxhash64(df.columns[0]), F.lit(parts)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    # Both sides may stem from one table; a name of its own keeps the anchors' ids apart from the others'.
    anchors, keys = anchors.withColumnRenamed("vec_id", "anchor"), ["block", "shard"]
    return spread(anchors, "block", blocks, "shard", shards).groupBy(*keys).cogroup(
        spread(vectors, "shard", shards, "block", blocks).groupBy(*keys)).applyInPandas(find, schema)


def _shards(asked: pd.DataFrame, rows: pd.DataFrame) -> tuple[Shard, Shard] | None:
    asked = asked.rename(columns={"anchor": "vec_id"})
    width = max(map(len, [*asked["vector"], *rows["vector"]]), default=0)
    return (Shard.of(asked, width), Shard.of(rows, width)) if width and len(asked) and len(rows) else None


def positives(anchors: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Each anchor's k best other rows of its own label: anchor_id, positive_id, positive_score."""
    schema = "anchor_id long, positive_id long, positive_score long"

    def find(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")]
        if both := _shards(asked, rows):
            own, shard = both
            anywhere = [[(-np.inf, np.inf)]] * len(own.ids)
            for n, _, at, scores in search(
                    own, shard, lambda n: (shard.labels == own.labels[n]) & (shard.ids != own.ids[n]), anywhere, k):
                found.append(pd.DataFrame({"anchor_id": own.ids[n], "positive_id": shard.ids[at],
                                           "positive_score": scores.astype("int64")}))
        return pd.concat(found)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = _meet(anchors, vectors, find, schema).withColumn("n", F.row_number().over(order))
    return best.where(F.col("n") <= k).drop("n")


def hard_negatives(anchors: DataFrame, vectors: DataFrame, n_positives: int = 5, n_negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """The best rows of another label whose score is a given share of a positive's, per anchor and positive.

    Both inputs have ``vec_id``, ``label`` and ``vector`` (whole numbers); rows with a
    null in any of them take no part, and a repeated id counts once, with its
    smallest label and vector.  Scores are inner products; higher ones come first,
    ties by smaller id.  A negative n and a positive p satisfy
    ``least_percent * p <= 100 * n <= most_percent * p``, so a positive with a
    negative score has none.  Every anchor is compared with every row.
    """
    prepare_workers(vectors.sparkSession)

    def one_each(df: DataFrame) -> DataFrame:
        best = F.min(F.struct("label", "vector")).alias("best")
        return df.select("vec_id", "label", "vector").dropna().groupBy("vec_id").agg(best).select("vec_id", "best.*")

    anchors, vectors = one_each(anchors), one_each(vectors)
    pairs = positives(anchors, vectors, n_positives)
    given = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))  # n_positives at most
    wanted = cut_lineage(anchors.join(given, "vec_id"))  # else each later step would look for the positives anew
    columns = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]

    def find(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c: [] for c in columns}, dtype="int64")]
        if both := _shards(asked, rows):
            own, shard = both
            given = [[(p["positive_id"], p["positive_score"]) for p in one] for one in asked["positives"]]
            ranges = [[(-(-least_percent * p // 100), most_percent * p // 100) for _, p in one] for one in given]
            for n, number, at, scores in search(
                    own, shard, lambda n: shard.labels != own.labels[n], ranges, n_negatives):
                positive, score = given[n][number]
                found.append(pd.DataFrame({
                    "anchor_id": own.ids[n], "positive_id": positive, "negative_id": shard.ids[at],
                    "positive_score": score, "negative_score": scores.astype("int64")}))
        return pd.concat(found)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    met = _meet(wanted, vectors, find, ", ".join(f"{c} long" for c in columns))
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_embeddings(embeddings: DataFrame, every: int = 100, scale: int = 256) -> DataFrame:
    """Hard negatives of each embedding whose id is divisible by ``every``, among all of them.

    Components become ``floor(scale * x)``.  A vector that is null, or that holds a
    null or non-finite component, takes no part.
    """
    whole = embeddings.select(F.col("vec_id").cast("long"), "label",
                              whole_numbers(F.col("embedding"), scale).alias("vector"))
    return hard_negatives(whole.where(F.col("vec_id") % every == 0), whole)
