"""Object tracks: detections of one class linked across adjacent sampled frames.

Two detections link when they share video and class, sit in consecutive
frames of that video's sampled sequence, and their boxes overlap with
intersection over union of at least 0.5.  A track is a connected component of
ids under these links.

Scale notes.
* The successor of each frame comes from a two-level ``lead``: frames are
  first cut into fixed-width numeric buckets per video, so even a video holding
  a large share of all frames is spread over many window partitions; only the
  per-bucket minima (one row per bucket) are ordered per video.
* Candidate pairs come from an equi-join on (video, class, frame, next
  frame): a pair is only formed between boxes of one class in two adjacent
  frames, which the detector's per-frame box limit bounds.
* Components use the alternating large-star / small-star algorithm
  (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014),
  which needs a logarithmic number of rounds; each round's edges are
  checkpointed to the shared folder to keep plans short and recoverable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.session import cut_lineage

CORNERS = ["x_min", "y_min", "x_max", "y_max"]
TRACK_COLUMNS = ["source_id", "frame_number", "class_name", *CORNERS]
FRAME_BUCKET = 4096
MIN_IOU = 0.5
MAX_ROUNDS = 64


def trackable(det: DataFrame) -> DataFrame:
    """Video rows with every column tracking needs."""
    cond = F.col("source_type") == F.lit("video")
    for c in TRACK_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return det.filter(cond)


def frame_successors(rows: DataFrame, bucket: int = FRAME_BUCKET) -> DataFrame:
    """(source_id, frame_number, next_frame): the next distinct frame of the same video."""
    frames = rows.select("source_id", "frame_number").distinct().withColumn(
        "_bucket", F.floor(F.col("frame_number") / F.lit(bucket))
    )
    inside = Window.partitionBy("source_id", "_bucket").orderBy("frame_number")
    local = frames.withColumn("_next", F.lead("frame_number").over(inside))
    firsts = frames.groupBy("source_id", "_bucket").agg(F.min("frame_number").alias("_first"))
    later = Window.partitionBy("source_id").orderBy("_bucket")
    carry = firsts.withColumn("_carry", F.lead("_first").over(later)).select("source_id", "_bucket", "_carry")
    joined = local.join(carry, ["source_id", "_bucket"], "left")
    return joined.select(
        "source_id", "frame_number", F.coalesce("_next", "_carry").alias("next_frame")
    ).filter(F.col("next_frame").isNotNull())


def _scale(size: Column) -> Column:
    """ceil(log2(size)) for a positive whole size, kept clear of rounding at powers of two."""
    return (F.floor(F.log2(size.cast("double") - F.lit(0.5))) + F.lit(1)).cast("int")


def overlapping_boxes(one: DataFrame, other: DataFrame, keys: list[str], min_iou: float = MIN_IOU) -> DataFrame:
    """Pairs of boxes, equal in ``keys``, whose shared area is at least ``min_iou`` (0.5 or more) of their union.

    Returns the columns of ``one``, those of ``other`` with the prefix ``b_``, and the
    share as ``iou``.

    IoU >= 0.5 means the intersection covers at least half of each box along
    each axis, so each box's centre lies inside the other and their widths and
    heights are within a factor of 2.  Candidate pairs therefore meet on a
    grid: the other box is indexed at its own power-of-two scale (at most
    2 x 2 cells), and a box probes with its centre at that scale and the two
    around it.  Only spatially close boxes are paired, never every pair in a
    crowded frame.
    """
    width, height = F.col("x_max") - F.col("x_min"), F.col("y_max") - F.col("y_min")

    def sized(boxes: DataFrame) -> DataFrame:
        return boxes.filter((width > 0) & (height > 0)).withColumn("_level", _scale(F.greatest(width, height)))

    left = sized(one).withColumn(
        "_lvl", F.explode(F.array(F.col("_level") - 1, F.col("_level"), F.col("_level") + 1))
    ).filter(F.col("_lvl") >= 0).drop("_level")
    cell = F.pow(F.lit(2.0), F.col("_lvl"))
    left = left.withColumn("_cx", F.floor((F.col("x_min") + F.col("x_max")) / (F.lit(2.0) * cell))).withColumn(
        "_cy", F.floor((F.col("y_min") + F.col("y_max")) / (F.lit(2.0) * cell))
    )
    b_cell = F.pow(F.lit(2.0), F.col("_level"))
    right = sized(other).select(
        *keys, F.col("_level").alias("_lvl"), *[F.col(c).alias(f"b_{c}") for c in other.columns if c not in keys],
        F.explode(F.sequence(F.floor(F.col("x_min") / b_cell), F.floor(F.col("x_max") / b_cell))).alias("_cx"),
        F.sequence(F.floor(F.col("y_min") / b_cell), F.floor(F.col("y_max") / b_cell)).alias("_cys"),
    ).withColumn("_cy", F.explode("_cys")).drop("_cys")
    pairs = left.join(right, [*keys, "_lvl", "_cx", "_cy"]).drop("_lvl", "_cx", "_cy")
    return pairs.withColumn("iou", _iou()).filter(F.col("iou") >= min_iou)


def _iou() -> Column:
    """Shared area over union of a box and the one with the prefix ``b_``, both with an area."""
    c = F.col

    def area(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
        return F.greatest(F.lit(0), x1 - x0).cast("long") * F.greatest(F.lit(0), y1 - y0).cast("long")

    shared = area(F.greatest(c("x_min"), c("b_x_min")), F.greatest(c("y_min"), c("b_y_min")),
                  F.least(c("x_max"), c("b_x_max")), F.least(c("y_max"), c("b_y_max")))
    both = area(*[c(n) for n in CORNERS]) + area(*[c(f"b_{n}") for n in CORNERS])
    return shared / (both - shared)


def track_links(rows: DataFrame, min_iou: float = MIN_IOU) -> DataFrame:
    """Edges (src, dst) between ids of one class whose boxes in adjacent frames overlap enough."""
    boxes = rows.select("detection_id", *TRACK_COLUMNS).distinct()
    left = boxes.join(frame_successors(boxes), ["source_id", "frame_number"])
    right = boxes.withColumnRenamed("frame_number", "next_frame")
    pairs = overlapping_boxes(left, right, ["source_id", "class_name", "next_frame"], min_iou)
    return pairs.select(F.col("detection_id").alias("src"), F.col("b_detection_id").alias("dst"))


def _undirected(edges: DataFrame) -> DataFrame:
    e = edges.filter(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    out = e.join(m, "src").filter(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    lower = e.filter(F.col("dst") < F.col("src"))
    m = lower.groupBy("src").agg(F.min("dst").alias("m"))
    moved = lower.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centre = m.select("src", F.col("m").alias("dst"))
    # Edges to larger neighbours are left to those neighbours' own step.
    return _undirected(moved.unionByName(centre))


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Whether two edge sets (each without duplicates) are equal, in one pass over both."""
    both = a.withColumn("_a", F.lit(1)).join(b.withColumn("_b", F.lit(1)), ["src", "dst"], "full")
    return both.filter(F.col("_a").isNull() | F.col("_b").isNull()).isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(id, component): each node labelled with the smallest id of its component.

    ``nodes`` has one column ``id``; ``edges`` has ``src`` and ``dst``.
    """
    e = cut_lineage(_undirected(edges))
    for _ in range(max_rounds):
        nxt = cut_lineage(_small_star(cut_lineage(_large_star(e))))
        if _same(nxt, e):
            break
        e = nxt
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    label = e.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("component"))
    return nodes.join(label.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def object_tracks(det: DataFrame) -> DataFrame:
    """(detection_id, track_id, track_size) for every trackable id."""
    rows = trackable(det)
    nodes = rows.select(F.col("detection_id").alias("id")).distinct()
    comp = connected_components(nodes, track_links(rows))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("track_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("detection_id"), F.col("component").alias("track_id"), "track_size"
    )


def track_dwell_times(det: DataFrame) -> DataFrame:
    """Per track of two or more ids: video, class, first and last offset, dwell, size.

    Values come from every stored row of the track's ids, including copies of
    an id that could not take part in tracking themselves.
    """
    tracks = object_tracks(det).filter(F.col("track_size") >= 2)
    joined = det.join(tracks, "detection_id")
    return joined.groupBy("track_id").agg(
        F.min("source_id").alias("source_id"),
        F.min("class_name").alias("class_name"),
        F.min("timestamp_sec").alias("first_seen"),
        F.max("timestamp_sec").alias("last_seen"),
        F.first("track_size").alias("detections"),
    ).select(
        "track_id", "source_id", "class_name", "first_seen", "last_seen",
        (F.col("last_seen") - F.col("first_seen")).alias("dwell_seconds"), "detections",
    )


def track_summary_by_class(det: DataFrame) -> DataFrame:
    """Tracks of two or more ids per video and class, with their mean and longest dwell."""
    return track_dwell_times(det).groupBy("source_id", "class_name").agg(
        F.count("*").alias("tracks"), F.avg("dwell_seconds").alias("mean_dwell"),
        F.max("dwell_seconds").alias("longest_dwell"))
