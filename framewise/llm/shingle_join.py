"""Near duplicates: documents whose word shingles have a Jaccard similarity above a threshold.

Shingles are hashed into groups.  Two sets above the threshold differ in few
shingles, so they agree in whole groups; only sets that share one are compared.
Among those, the numbers of shingles per group are points in an R-tree.  The sum
of the smaller coordinates bounds the overlap of two sets, and pairs that the
bound lets through are verified on the shingles themselves.

Equal sets count as one from the start, and only the links that join groups of
documents are kept, so many copies of a text cost little.  A large neighbourhood
is dealt out to many tasks as pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.llm.shingles import mix, shingle_sets
from framewise.operators.tracks import connected_components
from framewise.llm.workers import prepare_workers
from framewise.session import cut_lineage, run_dir

#: Coordinates of a point, and points in a leaf of the R-tree.
AXES = 32
LEAF = 32
#: Shingles in a block of sets that one task compares with another block.
BLOCK_SHINGLES = 2_000_000
#: Frequent shingles that every task knows; 8 bytes each.
COMMON = 200_000
#: A size class spans this ratio of set sizes.
CLASS_RATIO = 2


def size_classes() -> np.ndarray:
    """Smallest set size of each size class."""
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * CLASS_RATIO)))
    return np.array(starts)


_CLASSES = size_classes()


def _differing(size: int, partner: int, percent: int) -> int:
    """Most shingles by which two linked sets of these sizes differ.

    Linked sets have at least ``percent`` hundredths of their union in common, so
    (100 - percent) / (100 + percent) of their summed sizes bounds the difference.
    """
    return (100 - percent) * (size + partner) // (100 + percent)


def signatures(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Keys of a set; sets of at least ``percent`` % similarity have one in common.

    Sets that differ in d shingles disagree on at most d groups of shingles.  So
    when all sets rank their groups by the same rule, two linked sets agree on one
    among their first d + 1.  There are twice as many groups to choose from.  Those with the most shingles outside
    ``common`` (a sorted array) come first, as chance or a shared passage seldom
    makes those agree.  If a set has too few groups that are not empty, its first
    shingles are keys too: linked sets share one of those.
    """
    size, keys = len(shingles), []
    own = int(np.searchsorted(_CLASSES, size, side="right")) - 1
    # A larger partner may be in the next class; this set is then looked up there as well.
    reach = int(np.searchsorted(_CLASSES, size * 100 // percent, side="right")) - 1
    rare = np.ones(size, bool)
    if len(common):
        rare = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles
    sums, rares = np.zeros(size + 1, np.uint64), np.zeros(size + 1, np.int64)
    np.cumsum(mix(shingles), out=sums[1:])
    np.cumsum(rare, out=rares[1:])
    for size_class in range(own, reach + 1):
        largest = int(_CLASSES[size_class + 1]) - 1
        groups = 2 * _differing(largest, largest, percent) + 1
        differing = _differing(size, min(largest, size * 100 // percent), percent)
        edges = (np.arange(1, groups, dtype=np.uint64) * np.uint64((2**64 - 1) // groups))
        bounds = np.concatenate(([0], np.searchsorted(shingles, edges), [size]))
        filled = np.flatnonzero(bounds[1:] > bounds[:-1])
        first, last = bounds[filled], bounds[filled + 1]
        named = filled.astype(np.uint64) + np.uint64(size_class << 40)
        key = mix(sums[last] - sums[first] + mix(named))
        keys.append(key[np.lexsort((key, rares[first] - rares[last]))[: differing + 1]])
        if len(filled) <= differing:
            prefix = shingles[np.argsort(~rare, kind="stable")[: size - -(-size * percent // 100) + 1]]
            keys.append(mix(prefix ^ np.uint64(0x5851F42D4C957F2D)))
    return np.concatenate(keys).view(np.int64)


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit number for each set; equal sets have equal ones, and few others do."""
    return np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)


def set_ids(sets: list[np.ndarray]) -> list[str | None]:
    """An id for each distinct set (128 bits of hash and the size); none for empty sets."""
    return [f"{int(mix(s).sum(dtype=np.uint64)):016x}{int(mix(s ^ np.uint64(7919)).sum(dtype=np.uint64)):016x}{len(s):x}"
            if len(s) else None for s in sets]


class CountTree:
    """An R-tree over points of counts: leaves of neighbouring points with the largest count on each axis."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((*points[:, :4].T, sizes))
        self.points, self.sizes = points[self.order], sizes[self.order]
        starts = np.arange(0, len(points), LEAF)
        self.corners = np.maximum.reduceat(self.points, starts) if len(points) else points
        self.smallest, self.largest = self.sizes[starts], self.sizes[np.minimum(starts + LEAF, len(points)) - 1]

    def within_reach(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Positions of all points whose overlap with ``point`` may reach the threshold."""
        def reachable(corners: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return np.minimum(corners, point).sum(axis=1) * (100 + percent) >= percent * (size + sizes)

        near = (self.largest * 100 >= size * percent) & (self.smallest * percent <= size * 100)
        leaves = np.flatnonzero(near)
        leaves = leaves[reachable(self.corners[leaves], self.smallest[leaves])]
        rows = (leaves[:, None] * LEAF + np.arange(LEAF)).ravel()
        rows = rows[rows < len(self.points)]
        return self.order[rows[reachable(self.points[rows], self.sizes[rows])]]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least ``percent`` hundredths of their union in common."""
    at = np.searchsorted(a, b)
    common = int((a[np.minimum(at, len(a) - 1)] == b).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets which a chain of similar sets connects.

    A set that is already joined is not looked for again, so each search only
    compares with sets outside the group.
    """
    sizes = np.array([len(s) for s in sets])
    edges = np.arange(1, AXES, dtype=np.uint64) * np.uint64(2**64 // AXES)
    points = np.array([np.diff(np.concatenate(([0], np.searchsorted(s, edges), [len(s)]))) for s in sets])
    tree, waiting, links = CountTree(points, sizes), np.ones(len(sets), bool), []
    for first in range(len(sets)):
        reached = [first] if waiting[first] else []
        waiting[first] = False
        while reached:
            one = reached.pop()
            found = tree.within_reach(points[one], sizes[one], percent)
            for other in found[waiting[found]]:
                if similar(sets[one], sets[other], percent):
                    waiting[other] = False
                    links.append((one, int(other)))
                    reached.append(int(other))
    return links


def identify_sets(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, set_id, set_key and n_shingles of every document; set_id is null without words."""
    prepare_workers(documents.sparkSession)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(set_ids(sets), pa.string()), pa.array(set_keys(sets)),
                 pa.array(list(map(len, sets)), pa.int64())],
                names=["doc_id", "set_id", "set_key", "n_shingles"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, set_id string, set_key long, n_shingles long")


def common_shingles(documents: DataFrame, width: int) -> np.ndarray:
    """The most frequent shingles of all documents, sorted; at most ``COMMON`` of them.

    Every document is counted, but a shingle only where a batch of documents has
    it more than once.  The result decides which signatures a set prefers, never
    which sets link.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(0), width)
            distinct = dict(zip(set_keys(sets).tolist(), sets))
            found, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *distinct.values()]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[times > 1].view(np.int64)), pa.array(times[times > 1])], names=["shingle", "times"])

    counted = documents.select("text").mapInArrow(count, "shingle long, times long")
    most = counted.groupBy("shingle").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "shingle").limit(COMMON)
    return np.sort(most.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def tie_within(signed: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures and set keys that connect the same sets with fewer rows.

    Each signature stays with one set only.  The other sets that had it are tied to
    that set once, by a signature that only the two have.
    """
    signed, at, back = np.unique(signed, return_index=True, return_inverse=True)
    kept = owners[at]
    pairs = np.unique(np.stack([kept[back], owners], axis=1), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    own = mix(mix(pairs[:, 0].view(np.uint64)) ^ pairs[:, 1].view(np.uint64)).view(np.int64)
    return np.concatenate([signed, own, own]), np.concatenate([kept, pairs[:, 0], pairs[:, 1]])


def neighbourhoods(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """set_key and neighbourhood of every set that shares a signature with another one.

    Linked sets share a neighbourhood.  Sets go by their keys here: two that had
    the same key by chance would only be compared with more sets than needed.
    """
    prepare_workers(documents.sparkSession)
    common = common_shingles(documents, width)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column(0), width) if len(s)]
            distinct = dict(zip(set_keys(sets).tolist(), sets))
            found = [signatures(s, percent, common) for s in distinct.values()]
            owners = np.repeat(np.array(list(distinct), dtype=np.int64), list(map(len, found)))
            signed, owners = tie_within(np.concatenate([np.zeros(0, np.int64), *found]), owners)
            yield pa.RecordBatch.from_arrays([pa.array(signed), pa.array(owners)], names=["signature", "set_key"])

    signed = documents.select("text").mapInArrow(sign, "signature long, set_key long")
    # Every set of a signature is tied to the one with the smallest key, in a single shuffle.
    least = F.first("set_key").over(Window.partitionBy("signature").orderBy("set_key"))
    ties = signed.select(F.col("set_key").alias("src"), least.alias("dst")).where("src <> dst")
    ties = cut_lineage(ties.distinct())
    sets = ties.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(sets, ties).select(F.col("id").alias("set_key"), F.col("component").alias("neighbourhood"))


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written once to the shared folder; a checkpoint would compute them twice."""
    path = f"{run_dir(rows.sparkSession, 'near_duplicates')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id.

    Documents link when at least ``percent`` hundredths of the union of their
    shingles are common.  ``component_id`` is the smallest id that a chain of links
    reaches.  Documents without words link with nothing.  Repeated rows stay; a
    repeated id whose rows fall into different groups has a row for each.  Rows
    without an id only link with texts whose shingles are the same.
    """
    spark = documents.sparkSession
    known = stored(identify_sets(documents, width))
    firsts = known.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("set_key").alias("set_key"), F.first("n_shingles").alias("n_shingles"))
    near = cut_lineage(neighbourhoods(documents, width, percent))
    sized = near.join(firsts, "set_key")
    # Linked sets have similar sizes: they are in the same step of a scale or in neighbouring ones.
    step = F.floor(F.log(F.col("n_shingles")) / math.log(1.01 * 100 / percent))
    sized = sized.withColumn("scale", F.explode(F.array(step, step + 1)))
    near_size = ["neighbourhood", "scale"]
    blocks = sized.groupBy(*near_size).agg(
        F.count("*").alias("sets"), (1 + F.floor(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    asked = sized.join(blocks.where("sets > 1"), near_size).withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        wanted, found = set(rows["set_id"]), {}
        for at in range(0, len(rows), 500):
            sets = shingle_sets(pa.array(rows["text"].iloc[at: at + 500], pa.large_string()), width)
            found |= {i: s for i, s in zip(set_ids(sets), sets) if i in wanted}
        ids, sets = list(found), list(found.values())
        return pd.DataFrame([(ids[a], ids[b]) for a, b in link_sets(sets, percent)], columns=["src", "dst"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(asked, "doc_id")
    pairs = texts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = pairs.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    links = stored(pairs.groupBy(*near_size, "low", "high").applyInPandas(compare, "src string, dst string"))
    groups = connected_components(firsts.select(F.col("set_id").alias("id")), links)
    named = firsts.join(groups.withColumnRenamed("id", "set_id"), "set_id")
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = named.join(least, "component").select("set_id", "component_id")
    return known.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_each(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with its own columns.

    Documents without words or without an id are kept.  Of repeated rows with the
    same id and text one stays.
    """
    groups = near_duplicates(documents, width, percent)
    first = groups.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(F.col("doc_id").alias("first")).distinct()
    row = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", F.xxhash64("text").alias("same"))
    kept = row.join(first, F.col("doc_id").eqNullSafe(F.col("first")), "left_semi")
    return kept.dropDuplicates(["doc_id", "same"]).select("row.*")
