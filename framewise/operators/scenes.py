"""What happens in filmed scenes: when classes are in view, and which objects touch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.operators.tracks import object_tracks, trackable

SESSION_GAP_SECONDS = 10.0
#: Seconds of video whose detections one task orders.
SPAN_SECONDS = 3600.0
FRAME = ["source_type", "source_id", "frame_number"]


def presence_sessions(det: DataFrame, gap: float = SESSION_GAP_SECONDS, span: float = SPAN_SECONDS) -> DataFrame:
    """Sessions in which a class is in view of a video, with the number of distinct objects.

    A session ends where the next detection is more than ``gap`` seconds later.
    Detections are ordered within spans of a video, so a long one is spread over
    many tasks; only the runs found there are then ordered per video and class.
    Rows without a finite time take no part.
    """
    key, t = ["source_id", "class_name"], F.col("timestamp_sec")
    seen = det.where((F.col("source_type") == "video") & (F.abs(t) < float("inf"))).select(
        *key, "detection_id", t, F.floor(t / span).alias("span"))
    inside = Window.partitionBy(*key, "span").orderBy(t)
    opens = F.when(t - F.lag(t).over(inside) <= gap, 0).otherwise(1)
    seen = seen.withColumn("opens", opens).withColumn("run", F.sum("opens").over(inside))
    runs = seen.groupBy(*key, "span", "run").agg(F.min(t).alias("start"), F.max(t).alias("end"))
    in_order = Window.partitionBy(*key).orderBy("start")
    continues = F.col("start") - F.lag("end").over(in_order) <= gap
    runs = runs.withColumn("first", F.when(continues, None).otherwise(F.col("start")))
    runs = runs.withColumn("session_start", F.last("first", ignorenulls=True).over(in_order))
    objects = seen.join(runs, [*key, "span", "run"]).groupBy(*key, "session_start", "detection_id").agg(
        F.max("end").alias("end"))
    return objects.groupBy(*key, "session_start").agg(
        F.max("end").alias("session_end"), F.count("detection_id").alias("objects"))


def touching_boxes(boxes: DataFrame) -> DataFrame:
    """Every ordered pair of boxes with different ids that share a pixel of a frame.

    ``boxes`` has detection_id, the frame columns, class_name and whole-number corners.
    Returns detection_id with the other box's other_detection_id and other_class_name.

    Boxes meet in the cells of a grid instead of all boxes of their frame.  A box stands in
    the cells of the grid as wide as itself, four at most, and looks for others in its own
    grid and in all coarser ones, where larger boxes stand.
    """
    wide = F.greatest(F.col("x_max").cast("long") - F.col("x_min"), F.col("y_max").cast("long") - F.col("y_min"))
    sized = boxes.withColumn("level", F.ceil(F.log2(wide.cast("double"))).cast("int"))
    coarsest = sized.agg(F.max("level")).first()[0] or 0

    def cells(df: DataFrame) -> DataFrame:
        for low, high, cell in (("x_min", "x_max", "column"), ("y_min", "y_max", "line")):
            step = F.expr("shiftleft(1L, level)")
            df = df.withColumn(cell, F.explode(F.sequence(
                F.floor(F.col(low) / step), F.floor((F.col(high).cast("long") - 1) / step))))
        return df

    stand = cells(sized).select(*FRAME, "level", "column", "line", *[
        F.col(c).alias(f"other_{c}") for c in boxes.columns if c not in FRAME])
    look = cells(sized.withColumn("level", F.explode(F.sequence("level", F.lit(coarsest)))))
    met = look.join(stand, [*FRAME, "level", "column", "line"]).where(
        "detection_id <> other_detection_id and x_min < other_x_max and other_x_min < x_max "
        "and y_min < other_y_max and other_y_min < y_max")
    one, other = ("detection_id", "class_name"), ("other_detection_id", "other_class_name")
    both = F.array(*[F.struct(F.col(a[0]).alias("detection_id"), F.col(b[0]).alias("other_detection_id"),
                              F.col(b[1]).alias("other_class_name")) for a, b in ((one, other), (other, one))])
    return met.select(F.inline(both))


def related_objects(det: DataFrame) -> DataFrame:
    """Per detection: whether a backpack or a cell phone touches it, and how many others do.

    Boxes of one frame touch when they share a pixel.  Rows without a frame number or a
    corner touch nothing; repeated rows change nothing.
    """
    boxes = det.where("x_min < x_max and y_min < y_max").select(
        "detection_id", *FRAME, "class_name", "x_min", "y_min", "x_max", "y_max").distinct()
    pairs = touching_boxes(boxes).groupBy("detection_id", "other_detection_id").agg(
        F.bool_or(F.col("other_class_name") == "backpack").alias("backpack"),
        F.bool_or(F.col("other_class_name") == "cell phone").alias("cellphone"))
    related = pairs.groupBy("detection_id").agg(
        F.bool_or("backpack").alias("backpack"), F.bool_or("cellphone").alias("cellphone"), F.count("*").alias("n"))
    return det.select("detection_id").distinct().join(related, "detection_id", "left").select(
        "detection_id", F.coalesce("backpack", F.lit(False)).alias("has_backpack"),
        F.coalesce("cellphone", F.lit(False)).alias("has_cellphone"),
        F.coalesce("n", F.lit(0)).cast("int").alias("nearby_objects_count"))


BAGS = ["backpack", "handbag", "suitcase"]


def unattended_bags(det: DataFrame, bags: list[str] | None = None) -> DataFrame:
    """Per tracked bag: when it was seen, how often with a person at it, and its longest stretch alone.

    A moment is a time at which the track's bag is seen; it is attended if the bag's box
    shares a pixel with a person's.  A stretch alone is a run of moments without a person,
    as long as the time from its first to its last.  Bags always attended have none.
    """
    finite = F.abs("timestamp_sec") < float("inf")  # neither null nor NaN
    seen = trackable(det).where(F.col("class_name").isin(bags or BAGS) & finite & ~F.isnan("timestamp_sec"))
    box = [*FRAME, "class_name", "x_min", "y_min", "x_max", "y_max"]
    row = F.to_json(F.struct(*box)).alias("detection_id")  # equal boxes are one
    solid = "frame_number is not null and x_min < x_max and y_min < y_max"
    boxes = seen.select(row, *box).unionByName(det.where("class_name = 'person'").select(row, *box)).where(solid).distinct()
    attended = touching_boxes(boxes).where("other_class_name = 'person'").select(
        F.col("detection_id").alias("box"), F.lit(1).alias("attended")).distinct()
    tracks = object_tracks(det).select("detection_id", "track_id")
    moments = seen.withColumn("box", row).join(attended, "box", "left").join(tracks, "detection_id").groupBy(
        "track_id", "timestamp_sec").agg(
        F.coalesce(F.max("attended"), F.lit(0)).alias("attended"), F.min("source_id").alias("source_id"),
        F.min("class_name").alias("class_name"))
    before = Window.partitionBy("track_id").orderBy("timestamp_sec")
    stretches = moments.withColumn("stretch", F.sum("attended").over(before)).groupBy("track_id", "stretch").agg(
        F.count(F.lit(1)).alias("moments"), F.sum("attended").alias("attended"),
        F.min("source_id").alias("source_id"), F.min("class_name").alias("class_name"),
        F.min(F.when(F.col("attended") == 0, F.col("timestamp_sec"))).alias("start"), F.max("timestamp_sec").alias("end"))
    length = F.col("end") - F.col("start")
    best = F.max(F.when(F.col("start").isNotNull(), F.struct(length.alias("length"), (-F.col("start")).alias("back"))))
    return stretches.groupBy("track_id").agg(
        F.min("source_id").alias("source_id"), F.min("class_name").alias("class_name"),
        F.sum("moments").alias("moments"), F.sum("attended").alias("attended_moments"), best.alias("best")).select(
        "track_id", "source_id", "class_name", "moments", "attended_moments",
        (-F.col("best.back")).alias("alone_from"), F.col("best.length").alias("alone_seconds"))
