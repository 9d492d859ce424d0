"""Frames and detector boxes: sampling, numbering, box colour and enrichment.

Pixels only ever travel with their own frame row.  Boxes are grouped per frame
into one array (a frame holds at most the detector's box limit), that small
array meets the frame once, and an Arrow-batched UDF returns one mean colour
per box.  Everything else (clamping, rounding, names, ids) is native.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.functions.color import UNKNOWN_COLOR, nearest_color
from framewise.functions.geometry import (
    area_ratio,
    box_size,
    clamp_box,
    normalised,
    position_region,
    round_even,
)
from framewise.functions.identity import detection_id, frame_timestamp, ingestion_stamp, source_basename
from framewise.schemas import BOX_COLUMNS, DETECTION_COLUMNS
from framewise.session import ship_package

DEFAULT_EVERY_N = 5
DEFAULT_MIN_CONFIDENCE = 0.35
DEFAULT_THRESHOLDS = [0.25, 0.35, 0.5, 0.75, 0.9]
FRAME_OF_BOX = ["source_path", "frame_number"]
HOT_FRAME_BOXES = 10_000


def sample_frames(frames: DataFrame, every_n: int = DEFAULT_EVERY_N) -> DataFrame:
    """Frames whose number is a multiple of every_n (images are frame 0)."""
    if every_n < 1:
        raise ValueError("every_n must be at least 1")
    return frames.filter(F.col("frame_number") % F.lit(every_n) == 0)


def confident(boxes: DataFrame, min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Boxes at or above the confidence threshold."""
    return boxes.filter(F.col("confidence") >= F.lit(min_confidence))


def number_boxes(boxes: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """local_object_id = rank - 1 within a frame, by confidence descending, then corners and class.

    A frame with very many boxes is numbered across several tasks
    (``row_numbers``); ``hot_rows`` sets what counts as very many.
    """
    from framewise.operators.ordered import HOT_GROUP_ROWS, row_numbers

    order = [F.desc("confidence"), F.asc("x1"), F.asc("y1"), F.asc("x2"), F.asc("y2"), F.asc("class_id")]
    ranked = row_numbers(boxes, ["source_type", "source_path", "frame_number"], order, "_rank",
                         min_rows=hot_rows or HOT_GROUP_ROWS)
    return ranked.withColumn("local_object_id", (F.col("_rank") - 1).cast("int")).select(*BOX_COLUMNS)


def detections_per_source(frames: DataFrame, boxes: DataFrame, every_n: int = DEFAULT_EVERY_N,
                          min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Frames read, frames sampled and confident boxes per image or video, zero included."""
    key = ["source_type", "source_path"]
    read = frames.groupBy(*key).agg(
        F.count(F.lit(1)).alias("frames_read"),
        F.count_if(F.col("frame_number") % F.lit(every_n) == 0).alias("sampled_frames"),
    )
    kept = confident(boxes, min_confidence).groupBy(*key).agg(F.count(F.lit(1)).alias("detections"))
    return read.join(kept, key, "left").select(
        *key, "frames_read", "sampled_frames", F.coalesce("detections", F.lit(0)).cast("long").alias("detections")
    )


def confidence_threshold_sweep(boxes: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """Boxes and distinct frames kept per class at each threshold.

    One aggregation per (class, frame) counts boxes at every threshold at once;
    a second per class sums them and counts frames with any; no row is copied
    per threshold.
    """
    ts = thresholds or DEFAULT_THRESHOLDS
    per_frame = boxes.groupBy("class_name", "source_path", "frame_number").agg(
        *[F.count_if(F.col("confidence") >= F.lit(t)).alias(f"b{i}") for i, t in enumerate(ts)]
    )
    per_class = per_frame.groupBy("class_name").agg(
        *[F.sum(f"b{i}").alias(f"boxes{i}") for i in range(len(ts))],
        *[F.count_if(F.col(f"b{i}") > 0).alias(f"frames{i}") for i in range(len(ts))],
    )
    stacked = ", ".join(f"CAST({t!r} AS DOUBLE), boxes{i}, frames{i}" for i, t in enumerate(ts))
    long_form = per_class.selectExpr(
        "class_name", f"stack({len(ts)}, {stacked}) AS (threshold, boxes, frames)"
    )
    return long_form.filter(F.col("boxes") > 0).select(
        "threshold", "class_name", F.col("boxes").cast("long"), F.col("frames").cast("long")
    )


# ---------------------------------------------------------------- colour

MEANS = T.StructType([
    T.StructField("r", T.ArrayType(T.DoubleType())),
    T.StructField("g", T.ArrayType(T.DoubleType())),
    T.StructField("b", T.ArrayType(T.DoubleType())),
])


def region_means(pixels: bytes, width: int, height: int, x0s, y0s, x1s, y1s):
    """Mean R, G, B inside each box [x0, x1) x [y0, y1) of a BGR frame; NaN if empty."""
    count = len(x0s)
    r = np.full(count, np.nan)
    g = np.full(count, np.nan)
    b = np.full(count, np.nan)
    if pixels is None or width is None or height is None or len(pixels) < width * height * 3:
        return r, g, b
    img = np.frombuffer(pixels, dtype=np.uint8, count=width * height * 3).reshape(height, width, 3)
    for i in range(count):
        xa, ya = max(0, int(x0s[i])), max(0, int(y0s[i]))
        xb, yb = min(width, int(x1s[i])), min(height, int(y1s[i]))
        if xb <= xa or yb <= ya:
            continue
        mean = img[ya:yb, xa:xb].reshape(-1, 3).mean(axis=0)
        b[i], g[i], r[i] = mean[0], mean[1], mean[2]
    return r, g, b


@F.pandas_udf(MEANS)
def _box_means(pixels: pd.Series, width: pd.Series, height: pd.Series, x0: pd.Series,
               y0: pd.Series, x1: pd.Series, y1: pd.Series) -> pd.DataFrame:
    rs, gs, bs = [], [], []
    for p, w, h, a, b_, c, d in zip(pixels, width, height, x0, y0, x1, y1):
        r, g, b = region_means(p, w, h, a, b_, c, d)
        rs.append(r.tolist())
        gs.append(g.tolist())
        bs.append(b.tolist())
    return pd.DataFrame({"r": rs, "g": gs, "b": bs})


def clamped(boxes: DataFrame) -> DataFrame:
    """Boxes with whole-pixel, frame-clamped corners and non-negative extents."""
    box = clamp_box(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"),
                    F.col("frame_width"), F.col("frame_height"))
    out = boxes.select("*", *[v.alias(k) for k, v in box.items()])
    return out.withColumn("width", box_size(F.col("x_min"), F.col("x_max"))).withColumn(
        "height", box_size(F.col("y_min"), F.col("y_max"))
    )


def color_columns(r: Column, g: Column, b: Column, has_mean: Column) -> list[Column]:
    """dominant_color_name, dom_r, dom_g, dom_b from unrounded mean channels (half to even)."""
    rr, gg, bb = F.rint(r).cast("int"), F.rint(g).cast("int"), F.rint(b).cast("int")
    return [
        F.when(has_mean, nearest_color(rr, gg, bb)).otherwise(F.lit(UNKNOWN_COLOR)).alias("dominant_color_name"),
        F.when(has_mean, rr).otherwise(F.lit(0)).alias("dom_r"),
        F.when(has_mean, gg).otherwise(F.lit(0)).alias("dom_g"),
        F.when(has_mean, bb).otherwise(F.lit(0)).alias("dom_b"),
    ]


def with_box_color(boxes: DataFrame, frames: DataFrame) -> DataFrame:
    """Each clamped box with its mean colour: dominant_color_name, dom_r, dom_g, dom_b.

    Boxes without a frame, or with an empty clamped region, are 'unknown', 0, 0, 0.
    """
    from framewise.operators.ordered import group_key, hot_group_sizes

    ship_package(boxes.sparkSession)
    cols = boxes.columns
    # A frame holds at most the detector's box limit; should one hold far more,
    # its boxes are split into several arrays, each meeting the frame once.
    hot = hot_group_sizes(boxes, FRAME_OF_BOX, min_rows=HOT_FRAME_BOXES)
    part = F.lit(0)
    if hot:
        parts = F.create_map(*[x for k, n in hot.items() for x in (F.lit(k), F.lit(-(-n // HOT_FRAME_BOXES)))])
        n_parts = parts[group_key(FRAME_OF_BOX)]
        part = F.when(n_parts.isNotNull(), F.pmod(F.xxhash64(*[F.col(c) for c in cols]), n_parts)).otherwise(0)
    per_frame = boxes.groupBy(*FRAME_OF_BOX, part.alias("_part")).agg(
        F.collect_list(F.struct(*cols)).alias("boxes")
    ).drop("_part")
    pix = frames.select(*FRAME_OF_BOX, F.col("frame_width").alias("_w"),
                        F.col("frame_height").alias("_h"), "pixels")
    matched = per_frame.join(pix, FRAME_OF_BOX, "inner")
    means = _box_means(
        F.col("pixels"), F.col("_w"), F.col("_h"),
        F.col("boxes.x_min"), F.col("boxes.y_min"), F.col("boxes.x_max"), F.col("boxes.y_max"),
    )
    with_means = matched.select("boxes", means.alias("m"))
    exploded = with_means.select(
        F.inline(F.arrays_zip(F.col("boxes").alias("box"), F.col("m.r").alias("r"),
                              F.col("m.g").alias("g"), F.col("m.b").alias("b")))
    )
    has_mean = F.col("r").isNotNull() & ~F.isnan(F.col("r"))
    colored = exploded.select("box.*", *color_columns(F.col("r"), F.col("g"), F.col("b"), has_mean))
    frame_keys = frames.select(*FRAME_OF_BOX)
    orphans = boxes.join(frame_keys, FRAME_OF_BOX, "left_anti").select(
        *cols, *color_columns(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(False))
    )
    return colored.unionByName(orphans)


def box_mean_color(boxes: DataFrame, frames: DataFrame) -> DataFrame:
    """Mean colour and its palette name for every detector box."""
    return with_box_color(clamped(boxes), frames).select(
        "source_path", "frame_number", "local_object_id",
        "dominant_color_name", "dom_r", "dom_g", "dom_b",
    )


def enrich_columns(stamp: Column) -> list[Column]:
    """The 33 detection columns from a clamped, coloured box row."""
    c = F.col
    area = (c("width") * c("height")).cast("int")
    cx = c("x_min") + c("width") / 2.0
    cy = c("y_min") + c("height") / 2.0
    cx_norm = normalised(cx, c("frame_width"))
    cy_norm = normalised(cy, c("frame_height"))
    out = {
        "detection_id": detection_id(c("source_path"), c("frame_number"), c("local_object_id"), c("class_id")),
        "source_type": c("source_type"),
        "source_id": source_basename(c("source_path")),
        "frame_number": c("frame_number"),
        "local_object_id": c("local_object_id"),
        "class_id": c("class_id"),
        "class_name": c("class_name"),
        "confidence": round_even(c("confidence"), 6),
        "x_min": c("x_min"), "y_min": c("y_min"), "x_max": c("x_max"), "y_max": c("y_max"),
        "width": c("width"), "height": c("height"),
        "area_pixels": area,
        "frame_width": c("frame_width"), "frame_height": c("frame_height"),
        "bbox_area_ratio": area_ratio(area, c("frame_width"), c("frame_height")),
        "center_x": round_even(cx, 4),
        "center_y": round_even(cy, 4),
        "center_x_norm": round_even(cx_norm, 8),
        "center_y_norm": round_even(cy_norm, 8),
        "position_region": position_region(cx_norm, cy_norm),
        "dominant_color_name": c("dominant_color_name"),
        "dom_r": c("dom_r"), "dom_g": c("dom_g"), "dom_b": c("dom_b"),
        "timestamp_sec": frame_timestamp(c("frame_number"), c("fps")),
        "fps": round_even(c("fps"), 4),
        "ingestion_date": stamp,
        "has_backpack": F.lit(False),
        "has_cellphone": F.lit(False),
        "nearby_objects_count": F.lit(0),
    }
    return [out[name].alias(name) for name in DETECTION_COLUMNS]


def enrich_boxes(boxes: DataFrame, frames: DataFrame, ingestion_date: str | None = None,
                 min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """One 33-column detection per confident box: geometry, region, colour, id, time."""
    stamp = F.lit(ingestion_date) if ingestion_date is not None else ingestion_stamp()
    kept = clamped(confident(boxes, min_confidence))
    return with_box_color(kept, frames).select(*enrich_columns(stamp))
