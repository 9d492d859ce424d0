"""Repair of detections that flicker: objects lost, or taken for another class, in a single frame.

An object seen in the frames before and after, but not in between, was missed
there.  If a box of another class stands in its place, that box was misread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.operators.tracks import CORNERS, TRACK_COLUMNS, frame_successors, overlapping_boxes, trackable
from framewise.session import cut_lineage


def flickering_pairs(boxes: DataFrame, links: DataFrame) -> DataFrame:
    """Boxes of one class that match across a frame in which nothing of that class overlaps either.

    ``links`` holds the overlaps of boxes in adjacent frames.  Returns the frames
    ``before``, ``middle`` and ``after``, the class, and the boxes ``box`` and ``b_box``.
    Two boxes match if neither overlaps another of their class in the other's frame more.
    """
    steps = frame_successors(boxes)
    skips = steps.select("source_id", F.col("frame_number").alias("before"), F.col("next_frame").alias("middle")).join(
        steps.select("source_id", F.col("frame_number").alias("middle"), F.col("next_frame").alias("after")),
        ["source_id", "middle"])
    pairs = overlapping_boxes(
        boxes.withColumnRenamed("frame_number", "before").join(skips, ["source_id", "before"]),
        boxes.withColumnRenamed("frame_number", "after"), ["source_id", "class_name", "after"])
    for frame, box in (("before", "box"), ("after", "b_box")):
        most = F.max("iou").over(Window.partitionBy("source_id", frame, box))
        pairs = pairs.withColumn("most", most).where("iou = most")
    same = links.where("box.class_name = b_box.class_name")
    goes_on = same.select("source_id", F.col("frame_number").alias("before"), "box")
    was_there = same.select("source_id", F.col("next_frame").alias("after"), "b_box")
    return pairs.join(goes_on, ["source_id", "before", "box"], "left_anti").join(
        was_there, ["source_id", "after", "b_box"], "left_anti").select(
        "source_id", "before", "middle", "after", "class_name", "box", "b_box")


def repair_flickering_objects(det: DataFrame) -> DataFrame:
    """All trackable detections, with misread classes put right and missed objects added.

    ``repair`` is 'class' for a box that stands in the place of an object of another
    class, seen right before and after, and that has no box of its own class there; it takes that
    object's class (the first by name, if several).  It is 'missed' for an added row,
    which has no id and lies between the object's boxes before and after, and 'none' for all others.
    Repeated rows stay; every repair is found in the detections as they came.
    """
    rows = trackable(det).select(
        "detection_id", *TRACK_COLUMNS, F.struct("class_name", *CORNERS).alias("box"))
    boxes = rows.drop("detection_id").distinct()
    links = cut_lineage(overlapping_boxes(
        boxes.join(frame_successors(boxes), ["source_id", "frame_number"]),
        boxes.withColumnRenamed("frame_number", "next_frame"), ["source_id", "next_frame"]).select(
        "source_id", "frame_number", "next_frame", "box", "b_box"))
    broken = cut_lineage(flickering_pairs(boxes, links))

    same = links.where("box.class_name = b_box.class_name")
    known = same.select("source_id", F.col("frame_number").alias("middle"), F.col("box").alias("stand_in")).unionByName(
        same.select("source_id", F.col("next_frame").alias("middle"), F.col("b_box").alias("stand_in")))
    enters = links.select("source_id", F.col("frame_number").alias("before"), "box", F.col("b_box").alias("stand_in"))
    leaves = links.select("source_id", F.col("next_frame").alias("after"), F.col("box").alias("stand_in"), "b_box")
    misread = broken.join(enters, ["source_id", "before", "box"]).join(
        leaves, ["source_id", "after", "stand_in", "b_box"]).join(known, ["source_id", "middle", "stand_in"], "left_anti")

    classes = misread.groupBy("source_id", F.col("middle").alias("frame_number"), F.col("stand_in").alias("box")).agg(
        F.min("class_name").alias("right_class"))
    judged = rows.join(classes, ["source_id", "frame_number", "box"], "left").select(
        "detection_id", "source_id", "frame_number", F.coalesce("right_class", "class_name").alias("class_name"),
        *[F.col(c).cast("double").alias(c) for c in CORNERS],
        F.when(F.col("right_class").isNull(), "none").otherwise("class").alias("repair"))

    def between(corner: str) -> Column:
        """Whole numbers up to the one division, so that equal places are equal numbers."""
        first, last = F.col(f"box.{corner}").cast("long"), F.col(f"b_box.{corner}").cast("long")
        place = first * (F.col("after") - F.col("middle")) + last * (F.col("middle") - F.col("before"))
        return (place / (F.col("after") - F.col("before"))).alias(corner)

    missed = broken.join(misread, ["source_id", "before", "box", "b_box"], "left_anti").select(
        F.lit(None).cast("string").alias("detection_id"), "source_id", F.col("middle").alias("frame_number"),
        "class_name", *[between(c) for c in CORNERS], F.lit("missed").alias("repair")).distinct()
    return judged.unionByName(missed)
