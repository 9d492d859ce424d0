"""Motion that the detector did not explain: changed pixels outside every box.

Pixels are shuffled once.  Each stretch of a video goes to one task, ordered by
frame, with the boxes behind their frame; the task holds two frames at a time.
The first and last frame of every stretch are kept and compared afterwards, so a
long video is spread over many tasks without losing a step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.operators.frames import DEFAULT_EVERY_N, DEFAULT_MIN_CONFIDENCE, clamped, confident, sample_frames
from framewise.session import cut_lineage, ship_package

#: A colour value that differs by more than this between two frames has moved.
MOVED_BY = 30
#: Frame numbers in a stretch.
STRETCH = 1000

FOUND = pa.schema([
    ("source_path", pa.string()), ("stretch", pa.int64()), ("frame_number", pa.int32()),
    ("moved_pixels", pa.int64()), ("unexplained_pixels", pa.int64()),
    ("edge", pa.string()), ("frame_width", pa.int32()), ("frame_height", pa.int32()),
    ("pixels", pa.binary()), ("boxed", pa.binary()),
])
FOUND_COLUMNS = ("source_path string, stretch long, frame_number int, moved_pixels long, unexplained_pixels long, "
                 "edge string, frame_width int, frame_height int, pixels binary, boxed binary")


def count_motion(before: np.ndarray, after: np.ndarray, boxed: np.ndarray, moved_by: int = MOVED_BY) -> tuple[int, int]:
    """Pixels (rows of three bytes) that moved between two frames, and those of them not ``boxed``."""
    moved = (np.maximum(before, after) - np.minimum(before, after) > moved_by).any(axis=1)
    return int(moved.sum()), int((moved & ~boxed).sum())


class _Frame:
    """A frame and the pixels that its boxes hold."""

    def __init__(self, row: dict) -> None:
        self.place = row["source_path"], row["stretch"]
        self.number, self.repeated = row["frame_number"], False
        self.size = row["frame_width"], row["frame_height"]
        self.pixels = np.frombuffer(row["pixels"], np.uint8).reshape(-1, 3)
        self.boxed = np.zeros(self.size[::-1], bool)

    def edge(self, which: str) -> tuple:
        return (*self.place, self.number, None, None, which, *self.size,
                self.pixels.tobytes(), np.packbits(self.boxed).tobytes())


def _follow(batches: Iterator[pa.RecordBatch], moved_by: int) -> Iterator[pa.RecordBatch]:
    """Compare each frame with the one before it in its stretch; also give out the stretch's first and last."""
    before: _Frame | None = None
    now: _Frame | None = None

    def finish(more: bool) -> list[tuple]:
        """Close the newest frame, and the stretch too unless it has ``more`` frames."""
        nonlocal before
        found = []
        if now and not now.repeated:
            if before is None:
                found.append(now.edge("first"))
            elif before.size == now.size:
                counts = count_motion(before.pixels, now.pixels, (before.boxed | now.boxed).ravel(), moved_by)
                found.append((*now.place, now.number, *counts, None, None, None, None, None))
            before = now
        if before and not more:
            found.append(before.edge("last"))
            before = None
        return found

    def table(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*found), FOUND)], schema=FOUND)

    for batch in batches:
        found = []
        for n in range(batch.num_rows):
            row = {name: batch.column(name)[n].as_py() for name in batch.schema.names}
            same = now is not None and now.place == (row["source_path"], row["stretch"])
            if row["pixels"] is None:
                if same and now.number == row["frame_number"]:
                    x0, y0, x1, y1 = (max(0, row[c]) for c in ("x_min", "y_min", "x_max", "y_max"))
                    now.boxed[y0:y1, x0:x1] = True
            elif same and now.number == row["frame_number"]:
                now.repeated = True
            else:
                found += finish(more=same)
                now = _Frame(row)
        if found:
            yield table(found)
    if found := finish(more=False):
        yield table(found)


def unexplained_motion(frames: DataFrame, boxes: DataFrame, every_n: int = DEFAULT_EVERY_N,
                       min_confidence: float = DEFAULT_MIN_CONFIDENCE, moved_by: int = MOVED_BY,
                       stretch: int = STRETCH) -> DataFrame:
    """Per sampled video frame: pixels that moved since the sampled frame before, and those in no box of either.

    Frames stored more than once are left out, as nobody knows which one is right.
    A frame gets no row if it is its video's first, or differs in size from the one before.
    """
    ship_package(frames.sparkSession)
    place = F.floor(F.col("frame_number") / F.lit(stretch)).alias("stretch")
    key, corners = ["source_path", "frame_number"], ["x_min", "y_min", "x_max", "y_max"]
    sampled = sample_frames(frames.where("source_type = 'video'"), every_n).select(
        *key, place, "frame_width", "frame_height", "pixels")
    seen = sample_frames(clamped(confident(boxes, min_confidence)), every_n).select(*key, place, *corners)
    rows = sampled.unionByName(seen, allowMissingColumns=True).withColumn("is_box", F.col("pixels").isNull())
    ordered = rows.repartition("source_path", "stretch").sortWithinPartitions(
        "source_path", "stretch", "frame_number", "is_box")
    found = cut_lineage(ordered.mapInArrow(lambda batches: _follow(batches, moved_by), FOUND_COLUMNS))

    last = found.where("edge = 'last'").select("source_path", "stretch", *[
        F.col(c).alias(f"b_{c}") for c in ("frame_width", "frame_height", "pixels", "boxed")])
    first = found.where("edge = 'first'")
    steps = first.select("source_path", F.col("stretch").alias("after"), F.lag("stretch").over(
        Window.partitionBy("source_path").orderBy("stretch")).alias("stretch"))
    pairs = last.join(steps, ["source_path", "stretch"]).drop("stretch").withColumnRenamed("after", "stretch").join(
        first, ["source_path", "stretch"]).where("frame_width = b_frame_width and frame_height = b_frame_height")

    @F.pandas_udf("moved long, unexplained long")
    def compare(before: pd.Series, after: pd.Series, boxed: pd.Series, also_boxed: pd.Series) -> pd.DataFrame:
        counts = []
        for a, b, c, d in zip(before, after, boxed, also_boxed):
            one, other = (np.frombuffer(p, np.uint8).reshape(-1, 3) for p in (a, b))
            held = np.unpackbits(np.frombuffer(c, np.uint8) | np.frombuffer(d, np.uint8), count=len(one)).astype(bool)
            counts.append(count_motion(one, other, held, moved_by))
        return pd.DataFrame(counts, columns=["moved", "unexplained"])

    across = pairs.select(*key, compare("b_pixels", "pixels", "b_boxed", "boxed").alias("n")).select(
        *key, F.col("n.moved").alias("moved_pixels"), F.col("n.unexplained").alias("unexplained_pixels"))
    return found.where("edge is null").select(*across.columns).unionByName(across)
