"""Detector inference and frame annotation as Spark jobs around caller-supplied models.

The detector network and the video codec are per-row libraries the caller
brings.  These jobs spread frames over tasks, build each model once per task,
run it on Arrow batches of frames, and hand boxes back to native expressions.

A model is any object with ``predict(frame_bgr) -> iterable of (class_id,
confidence, x1, y1, x2, y2)`` in detector order and a ``names`` mapping from
class id to class name; an id missing from ``names`` is named by its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.functions.identity import annotation_label
from framewise.operators.frames import DEFAULT_EVERY_N, DEFAULT_MIN_CONFIDENCE, color_columns, enrich_columns
from framewise.schemas import FRAME_SCHEMA
from framewise.session import ship_package
from framewise.sources.media import frame_batches, record_batch

DETECTED_SCHEMA = T.StructType([
    T.StructField("source_type", T.StringType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("frame_number", T.IntegerType()),
    T.StructField("fps", T.DoubleType()),
    T.StructField("frame_width", T.IntegerType()),
    T.StructField("frame_height", T.IntegerType()),
    T.StructField("local_object_id", T.IntegerType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("x1", T.DoubleType()),
    T.StructField("y1", T.DoubleType()),
    T.StructField("x2", T.DoubleType()),
    T.StructField("y2", T.DoubleType()),
    T.StructField("x_min", T.IntegerType()),
    T.StructField("y_min", T.IntegerType()),
    T.StructField("x_max", T.IntegerType()),
    T.StructField("y_max", T.IntegerType()),
    T.StructField("mean_r", T.DoubleType()),
    T.StructField("mean_g", T.DoubleType()),
    T.StructField("mean_b", T.DoubleType()),
])

DEFAULT_FPS = 30.0


def _rint(v: float) -> int:
    return int(np.rint(v))


def _detect_batches(model_factory: Callable, min_confidence: float, default_fps: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_factory()
        names = getattr(model, "names", {}) or {}
        for batch in batches:
            out = []
            for frame in zip(*batch.columns):
                source_type, path, number, fps, w, h, pixels = (value.as_py() for value in frame)
                img = np.frombuffer(pixels, dtype=np.uint8, count=w * h * 3).reshape(h, w, 3)
                fps = fps if fps and fps > 0 else (0.0 if source_type == "image" else default_fps)
                kept = [b for b in model.predict(img) if float(b[1]) >= min_confidence]
                for i, (cls, conf, x1, y1, x2, y2) in enumerate(kept):
                    xa, ya = max(0, _rint(x1)), max(0, _rint(y1))
                    xb, yb = min(w, _rint(x2)), min(h, _rint(y2))
                    mean = (None, None, None)
                    if xb > xa and yb > ya:
                        m = img[ya:yb, xa:xb].reshape(-1, 3).mean(axis=0)
                        mean = (m[2], m[1], m[0])
                    out.append((source_type, path, number, fps, w, h, i, int(cls),
                                str(names.get(int(cls), int(cls))), float(conf), float(x1), float(y1), float(x2),
                                float(y2), xa, ya, xb, yb) + mean)
            yield record_batch(out, DETECTED_SCHEMA)
    return run


def detect_objects(frames: DataFrame, model_factory: Callable, min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                   default_fps: float = DEFAULT_FPS) -> DataFrame:
    """Boxes per frame from a supplied model, numbered in detector order.

    Each box also carries its clamped corners and the unrounded mean colour of
    its region, measured while the frame is at hand, so enrichment needs no
    second pass over the pixels.  Video frames without fps get ``default_fps``.
    """
    ship_package(frames.sparkSession)
    cols = [f.name for f in FRAME_SCHEMA.fields]
    return frames.select(*cols).mapInArrow(
        _detect_batches(model_factory, min_confidence, default_fps), DETECTED_SCHEMA
    )


def enrich_detected(detected: DataFrame, ingestion_date: str | None = None) -> DataFrame:
    """The 33 detection columns for boxes from ``detect_objects``."""
    from framewise.functions.geometry import box_size
    from framewise.functions.identity import ingestion_stamp

    stamp = F.lit(ingestion_date) if ingestion_date is not None else ingestion_stamp()
    has_mean = F.col("mean_r").isNotNull() & ~F.isnan(F.col("mean_r"))
    named = detected.select(
        "*",
        box_size(F.col("x_min"), F.col("x_max")).alias("width"),
        box_size(F.col("y_min"), F.col("y_max")).alias("height"),
        *color_columns(F.col("mean_r"), F.col("mean_g"), F.col("mean_b"), has_mean),
    )
    return named.select(*enrich_columns(stamp))


def media_to_detections(frames: DataFrame, model_factory: Callable, every_n: int = DEFAULT_EVERY_N,
                        min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                        ingestion_date: str | None = None) -> DataFrame:
    """Frames to 33-column detections: sample, detect, threshold, clamp, colour, enrich.

    Images and videos are kept together; pixels never leave the task that
    decoded them, and only detection rows continue.
    """
    from framewise.operators.frames import sample_frames

    return enrich_detected(detect_objects(sample_frames(frames, every_n), model_factory, min_confidence),
                           ingestion_date)


# ---------------------------------------------------------------- video frames

def _explode(decoder: Callable, every_n: int, default_fps: float, default_size: tuple[int, int]):
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                frames = iter(())
                try:
                    frames = iter(decoder(content.as_py()))
                    first = next(frames, None)
                except Exception:
                    first = None  # a video that does not open is skipped
                if first is None:
                    continue
                for number, fps, width, height, pixels in _chain_first(first, frames):
                    if number % every_n == 0:
                        yield ("video", path.as_py(), int(number), float(fps) if fps else default_fps,
                               int(width) if width else default_size[0], int(height) if height else default_size[1],
                               bytes(pixels))
    return lambda batches: frame_batches(sampled(batches))


def _chain_first(first, rest):
    yield first
    try:
        yield from rest
    except Exception:
        return  # a stream that breaks off keeps the frames decoded so far


def explode_video_frames(videos: DataFrame, decoder: Callable, every_n: int = 1,
                         default_fps: float = DEFAULT_FPS, default_size: tuple[int, int] = (640, 480)) -> DataFrame:
    """One row per decoded frame of each video (numbered from 0), keeping every n-th.

    ``decoder(content_bytes)`` yields ``(frame_number, fps, width, height,
    bgr_bytes)``.  Frames are emitted in small batches so one long video never
    has to fit in memory; sampling happens before a frame leaves the decoder.
    """
    if every_n < 1:
        raise ValueError("every_n must be at least 1")
    ship_package(videos.sparkSession)
    return videos.select("path", "content").mapInArrow(
        _explode(decoder, every_n, default_fps, default_size), FRAME_SCHEMA
    )


# ---------------------------------------------------------------- annotation

ANNOTATED_SCHEMA = T.StructType(FRAME_SCHEMA.fields + [T.StructField("labels", T.ArrayType(T.StringType()))])


def _outline(img: np.ndarray, x0: int, y0: int, x1: int, y1: int, thickness: int = 2) -> None:
    h, w = img.shape[:2]
    green = np.array([0, 255, 0], dtype=np.uint8)
    xa, xb = max(0, min(x0, x1)), min(w - 1, max(x0, x1))
    ya, yb = max(0, min(y0, y1)), min(h - 1, max(y0, y1))
    if xa > xb or ya > yb:
        return
    img[ya:min(ya + thickness, yb + 1), xa:xb + 1] = green
    img[max(yb - thickness + 1, ya):yb + 1, xa:xb + 1] = green
    img[ya:yb + 1, xa:min(xa + thickness, xb + 1)] = green
    img[ya:yb + 1, max(xb - thickness + 1, xa):xb + 1] = green


@F.pandas_udf(T.BinaryType())
def _draw(pixels: pd.Series, width: pd.Series, height: pd.Series, x0: pd.Series, y0: pd.Series,
          x1: pd.Series, y1: pd.Series) -> pd.Series:
    out = []
    for p, w, h, a, b, c, d in zip(pixels, width, height, x0, y0, x1, y1):
        img = np.frombuffer(p, dtype=np.uint8, count=w * h * 3).reshape(h, w, 3).copy()
        if a is not None:
            for i in range(len(a)):
                corners = (a[i], b[i], c[i], d[i])
                if any(v is None for v in corners):
                    continue
                _outline(img, *(int(v) for v in corners))
        out.append(img.tobytes())
    return pd.Series(out)


def annotate_frames(frames: DataFrame, detections: DataFrame, every_n: int = DEFAULT_EVERY_N) -> DataFrame:
    """Frames with 2-pixel green outlines around their detections and the label texts.

    ``detections`` has the stored detection columns with ``source_path``.
    Frames without detections pass through unchanged; videos keep only
    sampled frames.  Boxes are grouped per frame (bounded by the detector's box
    limit) before meeting the frame, so pixels are never shuffled to the boxes.
    """
    from framewise.operators.frames import sample_frames

    ship_package(frames.sparkSession)
    label = annotation_label(F.col("class_name"), F.col("confidence"))
    per_frame = detections.groupBy("source_path", "frame_number").agg(
        F.collect_list(F.struct(label.alias("label"), "x_min", "y_min", "x_max", "y_max")).alias("boxes")
    )
    kept = sample_frames(frames, every_n)
    joined = kept.join(per_frame, ["source_path", "frame_number"], "left")
    drawn = _draw(F.col("pixels"), F.col("frame_width"), F.col("frame_height"), F.col("boxes.x_min"),
                  F.col("boxes.y_min"), F.col("boxes.x_max"), F.col("boxes.y_max"))
    return joined.select(
        *[c for c in FRAME_SCHEMA.fieldNames() if c != "pixels"],
        F.when(F.col("boxes").isNull(), F.col("pixels")).otherwise(drawn).alias("pixels"),
        F.coalesce(F.col("boxes.label"), F.array().cast("array<string>")).alias("labels"),
    ).select(*ANNOTATED_SCHEMA.fieldNames())

