"""Questions over a stored detection table (final or staging layout).

Every query is one or two aggregations with map-side partial aggregation, so
the shuffle carries at most one row per group per task, hot sources included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.identity import annotation_label

VIDEO = "video"
PERSON = "person"


def objects_by_class(det: DataFrame) -> DataFrame:
    """Detections per class, largest first; repeated ids count each time."""
    return (
        det.groupBy("class_name")
        .agg(F.count(F.lit(1)).alias("total_objects"))
        .orderBy(F.desc("total_objects"), F.asc("class_name"))
    )


def persons_by_video(det: DataFrame) -> DataFrame:
    """Person detections per video source (detections, not distinct people)."""
    return (
        det.filter((F.col("source_type") == VIDEO) & (F.col("class_name") == PERSON))
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("total_persons"))
        .orderBy(F.desc("total_persons"), F.asc("source_id"))
    )


def avg_area_by_class(det: DataFrame) -> DataFrame:
    """Mean box area per class, rounded half away from zero to 2 places."""
    return (
        det.groupBy("class_name")
        .agg(F.round(F.avg("area_pixels"), 2).alias("avg_bbox_area"))
        .orderBy(F.desc_nulls_last("avg_bbox_area"), F.asc("class_name"))
    )


def colors_by_class(det: DataFrame) -> DataFrame:
    """Rows per (class, dominant colour); null colour is its own group."""
    return (
        det.groupBy("class_name", "dominant_color_name")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.asc("class_name"), F.desc("total"), F.asc("dominant_color_name"))
    )


def objects_by_window(det: DataFrame) -> DataFrame:
    """Video detections per source and stored 10-second window."""
    return (
        det.filter(F.col("source_type") == VIDEO)
        .groupBy("source_id", "batch_window_start", "batch_window_end")
        .agg(F.count(F.lit(1)).alias("total_objects"))
        .orderBy("source_id", "batch_window_start", "batch_window_end")
    )


def preview_rows(det: DataFrame, n: int = 20) -> DataFrame:
    """Up to n stored (source_id, class_name, confidence) rows, in no set order."""
    return det.select("source_id", "class_name", "confidence").limit(n)


def objects_by_region(det: DataFrame) -> DataFrame:
    """Rows per (class, 3x3 region) and their share of the class's rows."""
    counts = det.groupBy("class_name", "position_region").agg(F.count(F.lit(1)).alias("total"))
    # The window runs over the aggregate (classes x 9 regions), not over detections.
    per_class = Window.partitionBy("class_name")
    return counts.withColumn("share", F.col("total") / F.sum("total").over(per_class))


def class_cooccurrence(det: DataFrame) -> DataFrame:
    """Frames in which two different classes are both detected.

    Each frame is first reduced to its set of distinct classes, which is
    bounded by the class vocabulary however many boxes the frame holds; pairs
    come from that sorted set with array functions, so no join or row pairing
    over detections happens.
    """
    frame = ["source_type", "source_id", "frame_number"]
    classes = (
        det.filter(F.col("source_type").isNotNull() & F.col("source_id").isNotNull()
                   & F.col("frame_number").isNotNull() & F.col("class_name").isNotNull())
        .groupBy(*frame)
        .agg(F.array_sort(F.collect_set("class_name")).alias("classes"))
        .filter(F.size("classes") >= 2)
    )
    pairs = classes.select(
        F.explode(
            F.flatten(
                F.transform(
                    "classes",
                    lambda a, i: F.transform(
                        F.slice("classes", i + 2, F.size("classes")),
                        lambda b: F.struct(a.alias("class_a"), b.alias("class_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.class_a").alias("class_a"), F.col("p.class_b").alias("class_b")).agg(
        F.count(F.lit(1)).alias("frames")
    )


def peak_persons_per_window(det: DataFrame) -> DataFrame:
    """Most distinct person ids in one frame, per video source and window."""
    persons = det.filter(
        (F.col("source_type") == VIDEO) & (F.col("class_name") == PERSON)
        & F.col("frame_number").isNotNull()
    )
    per_frame = persons.groupBy("source_id", "batch_window_start", "frame_number").agg(
        F.count_distinct("detection_id").alias("persons")
    )
    return per_frame.groupBy("source_id", "batch_window_start").agg(
        F.max("persons").alias("peak_persons"),
        F.count(F.lit(1)).alias("frames"),
    )


def class_first_last_seen(det: DataFrame) -> DataFrame:
    """First and last offset (seconds) of each class in each video, and its rows."""
    return (
        det.filter(F.col("source_type") == VIDEO)
        .groupBy("source_id", "class_name")
        .agg(
            F.min("timestamp_sec").alias("first_seen"),
            F.max("timestamp_sec").alias("last_seen"),
            F.count(F.lit(1)).alias("detections"),
        )
    )


def annotation_labels(det: DataFrame) -> DataFrame:
    """Label text and anchor drawn beside each stored box."""
    return det.select(
        "detection_id",
        annotation_label(F.col("class_name"), F.col("confidence")).alias("label"),
        F.col("x_min").alias("label_x"),
        F.when(F.col("y_min").isNull() | F.col("x_min").isNull(), F.lit(None).cast("int"))
        .otherwise(F.greatest(F.lit(20), F.col("y_min") - F.lit(8)))
        .alias("label_y"),
    ).withColumn("label_x", F.when(F.col("label_y").isNull(), F.lit(None).cast("int")).otherwise(F.col("label_x")))
