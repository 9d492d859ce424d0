"""Scene summaries, stored staging files and uncompressed videos, against plain Python."""

from __future__ import annotations

import math
import random
import struct
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from framewise.operators.color_regions import ColorRegions
from framewise.operators import scenes, tracks
from framewise.operators.scenes import presence_sessions
from framewise.plans import queries as q
from framewise.sources.raw_video import decode_raw_video
from framewise.sources.staging_files import staging_file_inventory

from compare import assert_same_rows


def test_sessions_run_on_across_spans(spark):
    rows = [("video", "v", "car", i, t) for i, t in [("a", 0.0), ("b", 10.0), ("a", 20.0), ("c", 30.5), ("d", float("nan"))]]
    det = spark.createDataFrame(rows, "source_type string, source_id string, class_name string, detection_id string, "
                                      "timestamp_sec double")
    for span in (1.0, 15.0, 3600.0):
        got = sorted(tuple(r) for r in presence_sessions(det, span=span).collect())
        assert got == [("v", "car", 0.0, 20.0, 2), ("v", "car", 30.5, 30.5, 1)]


def count_records(text: bytes) -> int:
    """Lines with text, where line breaks inside quotes do not count."""
    quoted, filled, records = False, False, 0
    for c in text:
        quoted ^= c == ord('"')
        if c == ord("\n") and not quoted:
            records, filled = records + filled, False
        else:
            filled = True
    return records + filled


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_staging_inventory_counts_records(spark, request, which):
    root = request.getfixturevalue(which)
    files = pd.read_parquet(f"{root}/staging_files.parquet").set_index("path").content
    got = q.run_staging_inventory(spark, root).collect()
    folder = "/data/warehouse/staging/"
    names = [p for p in files.index if p.startswith(folder) and "/" not in p[len(folder):] and p[len(folder)] not in "_."]
    assert sorted(r.path for r in got) == sorted(names)
    assert all(r.length == len(files[r.path]) and r.rows == count_records(files[r.path]) for r in got)


def test_records_of_cut_and_quoted_files(spark):
    # Contents made up for the test.
    contents = [b"", b"\n\n", b'a,"x\ny"\n\nb', b'a,"un\nclosed', b'""\n"a""\n""b"\n', "é".encode()[:1]]
    files = spark.createDataFrame([(f"/s/{i}", c) for i, c in enumerate(contents)], "path string, content binary")
    got = {r.path: r.rows for r in staging_file_inventory(files, "/s/").collect()}
    assert got == {f"/s/{i}": count_records(c) for i, c in enumerate(contents)}


def test_video_frames_equal_the_stored_bytes(spark, mid_dir):
    files = pd.read_parquet(f"{mid_dir}/video_files.parquet").set_index("path").content
    want = {}
    for path in (r.path for r in q.media.scan_media(q.read_table(spark, mid_dir, "video_files")).collect()):
        data = files[path]
        if data[:4] == b"BGRV" and len(data) >= 20:
            w, h, fps = struct.unpack("<IId", data[4:20])
            body = np.frombuffer(data[20:], np.uint8)
            for n in range(len(body) // (w * h * 3) if w * h else 0):
                want[path, n] = (fps or 30.0, w, h, body[n * w * h * 3: (n + 1) * w * h * 3].tobytes())
    got = {(r.source_path, r.frame_number): (r.fps, r.frame_width, r.frame_height, bytes(r.pixels))
           for r in q.run_explode_video_frames(spark, mid_dir).collect()}
    assert want and got == want
    assert list(decode_raw_video(b"BGRV")) == []


def test_solid_colours_are_detected():
    frame = np.zeros((8, 10, 3), np.uint8)
    frame[2:5, 3:7] = (0, 0, 255)  # red, stored as blue, green, red
    assert ColorRegions().predict(frame) == [(3, 1.0, 3, 2, 7, 5)]


def test_media_to_detections(spark, small_dir):
    got = q.run_media_to_detections(spark, small_dir).toPandas()
    assert {"image", "video"} == set(got.source_type) and got.detection_id.is_unique
    assert (got.confidence >= 0.35).all() and (got.frame_number % 5 == 0).all()
    assert (got.groupby(["source_id", "frame_number"]).local_object_id.max() + 1
            == got.groupby(["source_id", "frame_number"]).size()).all()


def test_track_summary_adds_up(spark, small_dir):
    dwell = q.tracks.track_dwell_times(q.scene_table(spark, small_dir)).toPandas()
    want = dwell.groupby(["source_id", "class_name"], as_index=False).agg(
        tracks=("track_id", "size"), mean_dwell=("dwell_seconds", "mean"), longest_dwell=("dwell_seconds", "max"))
    assert_same_rows(q.run_track_summary_by_class(spark, small_dir), want)


def test_a_crowded_frame_finds_every_touching_box(spark):
    """Made-up frames: thousands of small boxes, a few that cover them, and boxes off the frame's corner."""
    rng, boxes = random.Random(3), []
    for n in range(3_000):
        x, y, size = rng.randint(-50, 4_000), rng.randint(-50, 4_000), rng.choice([1, 2, 7, 30, 64, 65])
        boxes.append((f"b{n}", x, y, x + size, y + rng.randint(1, size)))
    boxes += [("wide", -50, 100, 4_100, 140), ("tall", 64, -9, 65, 4_000), ("same", *boxes[0][1:])]
    at = np.array([b[1:] for b in boxes])
    touch = ((at[:, None, 0] < at[None, :, 2]) & (at[None, :, 0] < at[:, None, 2])
             & (at[:, None, 1] < at[None, :, 3]) & (at[None, :, 1] < at[:, None, 3]))
    rows = [(b[0], "video", "v", 1, "person", *b[1:]) for b in boxes]
    columns = "detection_id string, source_type string, source_id string, frame_number int, class_name string"
    det = spark.createDataFrame(rows, f"{columns}, x_min int, y_min int, x_max int, y_max int")
    found = {r["detection_id"]: r["nearby_objects_count"] for r in scenes.related_objects(det).collect()}
    assert found == {b[0]: int(n) - 1 for b, n in zip(boxes, touch.sum(axis=1))}


def test_streamed_frames_give_the_detections_of_a_batch(spark, small_dir):
    from framewise.operators import detect
    from framewise.operators.color_regions import ColorRegions

    want = detect.media_to_detections(q.frames(spark, small_dir), ColorRegions, ingestion_date=q.FIXED_STAMP)
    got = q.run_stream_detections(spark, small_dir)
    assert got.count() > 0
    assert_same_rows(got, want.toPandas())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_unattended_bags_against_plain_python(spark, request, which):
    det = q.scene_table(spark, request.getfixturevalue(which))
    track = {r["detection_id"]: r["track_id"] for r in tracks.object_tracks(det).collect()}
    used = {tuple(r) for r in tracks.trackable(det).select(*(c for c in tracks.trackable(det).columns)).collect()}
    columns, persons = tracks.trackable(det).columns, defaultdict(list)
    corners = ("x_min", "y_min", "x_max", "y_max")
    for r in det.where("class_name = 'person'").collect():
        box = tuple(r[c] for c in corners)
        if r["frame_number"] is not None and None not in box and box[0] < box[2] and box[1] < box[3]:
            persons[r["source_type"], r["source_id"], r["frame_number"]].append(box)
    moments, names = defaultdict(dict), defaultdict(list)
    for r in (dict(zip(columns, u)) for u in used):
        time = r["timestamp_sec"]
        if r["class_name"] not in scenes.BAGS or time is None or not math.isfinite(time):
            continue
        a = tuple(r[c] for c in corners)
        near = a[0] < a[2] and a[1] < a[3] and any(
            a[0] < b[2] and b[0] < a[2] and a[1] < b[3] and b[1] < a[3]
            for b in persons[r["source_type"], r["source_id"], r["frame_number"]])
        own = moments[track[r["detection_id"]]]
        own[time] = own.get(time, False) or near
        names[track[r["detection_id"]]].append((r["source_id"], r["class_name"]))
    want = {}
    for name, own in moments.items():
        best, start = (None, None), None
        for time in sorted(own):
            start = None if own[time] else time if start is None else start
            if start is not None and (best[1] is None or time - start > best[1]):
                best = (start, time - start)
        want[name] = (min(n[0] for n in names[name]), min(n[1] for n in names[name]), len(own), sum(own.values()), *best)
    found = {r[0]: tuple(r)[1:] for r in scenes.unattended_bags(det).collect()}
    assert found == want and found
