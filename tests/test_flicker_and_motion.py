"""Flickering detections on made-up scenes; unexplained motion against NumPy over whole frames."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from framewise.operators.flicker import repair_flickering_objects
from framewise.operators.motion import unexplained_motion
from framewise.plans import queries as q

SCENE = ("detection_id string, source_type string, source_id string, frame_number int, class_name string, "
         "x_min int, y_min int, x_max int, y_max int")


def test_lost_and_misread_objects_are_repaired(spark):
    # A made-up scene: a car lost in frame 5, a dog read as a cat in frame 5, and a person always there.
    rows = [("car0", 0, "car", 0), ("car10", 10, "car", 4), ("dog0", 0, "dog", 100), ("dog5", 5, "cat", 101),
            ("dog10", 10, "dog", 102), *[(f"p{f}", f, "person", 200) for f in (0, 5, 10, 30)], ("p5", 5, "person", 200)]
    det = spark.createDataFrame([(i, "video", "v", f, c, x, 0, x + 20, 20) for i, f, c, x in rows], SCENE)
    got = [(r.detection_id, r.frame_number, r.class_name, r.x_min, r.repair)
           for r in repair_flickering_objects(det).collect()]
    want = [(i, f, "dog" if i == "dog5" else c, float(x), "class" if i == "dog5" else "none") for i, f, c, x in rows]
    assert sorted(got, key=str) == sorted([*want, (None, 5, "car", 2.0, "missed")], key=str)
    assert repair_flickering_objects(det.limit(0)).count() == 0


def motion_by_numpy(frames: pd.DataFrame, boxes: pd.DataFrame) -> list[tuple]:
    frames = frames[(frames.source_type == "video") & (frames.frame_number % 5 == 0)]
    frames = frames.drop_duplicates(["source_path", "frame_number"], keep=False).sort_values("frame_number")
    held: dict[tuple, list] = {}
    for b in boxes[boxes.confidence >= 0.35].itertuples():
        x0, y0 = max(0, int(np.rint(b.x1))), max(0, int(np.rint(b.y1)))
        x1, y1 = max(0, min(b.frame_width, int(np.rint(b.x2)))), max(0, min(b.frame_height, int(np.rint(b.y2))))
        held.setdefault((b.source_path, b.frame_number), []).append((x0, y0, x1, y1))
    out = []
    for path, of in frames.groupby("source_path"):
        of = list(of.itertuples())
        for a, b in zip(of, of[1:]):
            if (a.frame_width, a.frame_height) != (b.frame_width, b.frame_height):
                continue
            one, other = (np.frombuffer(f.pixels, np.uint8).reshape(f.frame_height, f.frame_width, 3).astype(int)
                          for f in (a, b))
            moved = (abs(one - other) > 30).any(axis=2)
            free = moved.copy()
            for f in (a, b):
                for x0, y0, x1, y1 in held.get((path, f.frame_number), []):
                    free[y0:y1, x0:x1] = False
            out.append((path, b.frame_number, int(moved.sum()), int(free.sum())))
    return sorted(out)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("stretch", [5, 20, 1000])
def test_motion_matches_numpy(spark, request, which, stretch):
    root = request.getfixturevalue(which)
    want = motion_by_numpy(*(pd.read_parquet(f"{root}/{t}.parquet") for t in ("video_frames", "raw_boxes")))
    got = unexplained_motion(q.frames(spark, root), q.boxes(spark, root), stretch=stretch)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert any(0 < free < moved for _, _, moved, free in want)


def test_repeated_and_resized_frames(spark):
    # Made-up frames of 2 x 1 pixels: frame 5 is stored twice, frame 20 has another size.
    def frame(number: int, value: int, width: int = 2) -> tuple:
        return "video", "v", number, width, 1, bytes([value] * 3 * width)

    frames = spark.createDataFrame([frame(0, 0), frame(5, 90), frame(5, 90), frame(10, 31), frame(15, 61),
                                    frame(20, 0, 3), frame(25, 200, 3)],
                                   "source_type string, source_path string, frame_number int, frame_width int, "
                                   "frame_height int, pixels binary")
    boxes = spark.createDataFrame([("v", 10, 2, 1, 0.9, 0.0, 0.0, 1.0, 1.0)],
                                  "source_path string, frame_number int, frame_width int, frame_height int, "
                                  "confidence double, x1 double, y1 double, x2 double, y2 double")
    for stretch in (5, 15, 1000):
        got = sorted(tuple(r) for r in unexplained_motion(frames, boxes, stretch=stretch).collect())
        assert got == [("v", 10, 2, 1), ("v", 15, 0, 0), ("v", 25, 3, 3)]
    assert unexplained_motion(frames.limit(0), boxes).count() == 0
