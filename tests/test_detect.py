"""Detection, frame explosion, annotation and the camera stream with made-up models and frames."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from framewise.operators.detect import annotate_frames, detect_objects, explode_video_frames, media_to_detections
from framewise.plans import queries as q
from framewise.schemas import DETECTION_COLUMNS, FRAME_SCHEMA
from framewise.streaming.tables import stream_detections

from standin_models import decode_video, encode_video, frame_with, make_finder

RED, BLUE = (0, 0, 255), (255, 0, 0)


def frames_df(spark):
    rows = [("image", "/m/img.png", 0, 0.0, 40, 30, frame_with(40, 30, [(5, 5, 15, 25, RED)])),
            ("video", "/m/v.mp4", 0, 0.0, 40, 30, frame_with(40, 30, [(0, 0, 10, 10, BLUE), (20, 10, 40, 30, RED)])),
            ("video", "/m/v.mp4", 3, 0.0, 40, 30, frame_with(40, 30, [(1, 1, 2, 2, RED)])),
            ("video", "/m/v.mp4", 5, 25.0, 40, 30, frame_with(40, 30, []))]
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def test_detection_numbers_boxes_and_measures_colour(spark):
    boxes = {(r.source_path, r.frame_number, r.local_object_id): r
             for r in detect_objects(frames_df(spark), make_finder, min_confidence=0.0).collect()}
    img = boxes[("/m/img.png", 0, 0)]
    assert (img.x_min, img.y_min, img.x_max, img.y_max) == (5, 5, 15, 25)
    assert (img.mean_r, img.mean_g, img.mean_b) == (255.0, 0.0, 0.0)
    assert img.fps == 0.0 and img.class_name == "person"
    video = [boxes[("/m/v.mp4", 0, i)] for i in range(2)]
    assert video[0].confidence >= video[1].confidence
    assert video[0].fps == 30.0
    assert {b.class_name for b in video} == {"person", "3"}


def test_media_to_detections_samples_thresholds_and_enriches(spark):
    det = media_to_detections(frames_df(spark), make_finder, every_n=5, min_confidence=0.35,
                              ingestion_date="2026-05-01 00:00:00")
    assert det.columns == DETECTION_COLUMNS
    rows = det.collect()
    assert {r.frame_number for r in rows} == {0}
    red = [r for r in rows if r.source_id == "img.png"][0]
    assert (red.dominant_color_name, red.dom_r, red.dom_g, red.dom_b) == ("red", 255, 0, 0)
    assert (red.width, red.height, red.area_pixels) == (10, 20, 200)


def test_explode_video_frames_samples_and_skips_broken_files(spark):
    frames = [frame_with(8, 6, [(0, 0, i + 1, 1, RED)]) for i in range(7)]
    videos = spark.createDataFrame([("/v/a.mp4", encode_video(frames, 12.5, 8, 6)), ("/v/bad.mp4", b"junk")],
                                   "path string, content binary")
    out = explode_video_frames(videos, decode_video, every_n=3).orderBy("frame_number").collect()
    assert [r.frame_number for r in out] == [0, 3, 6]
    assert all(r.fps == 12.5 and r.source_path == "/v/a.mp4" for r in out)
    assert bytes(out[1].pixels) == frames[3]


def test_annotation_draws_green_outline_and_labels(spark):
    frames = frames_df(spark).filter(F.col("source_type") == "image")
    det = spark.createDataFrame([("/m/img.png", 0, "person", 0.125, 5, 5, 15, 25)],
                                "source_path string, frame_number int, class_name string, confidence double, "
                                "x_min int, y_min int, x_max int, y_max int")
    row = annotate_frames(frames, det).first()
    img = np.frombuffer(row.pixels, dtype=np.uint8).reshape(30, 40, 3)
    assert tuple(img[5, 10]) == (0, 255, 0) and tuple(img[6, 10]) == (0, 255, 0)
    assert tuple(img[10, 10]) == RED
    assert row.labels == ["person 0.12"]
    plain = annotate_frames(frames_df(spark).filter(F.col("frame_number") == 5), det).first()
    assert plain.labels == [] and bytes(plain.pixels) == frame_with(40, 30, [])


def test_camera_stream_appends_each_detection_once(spark, scratch):
    landing = f"{scratch}/frames"
    import os

    os.makedirs(landing)
    rows = [("video", "camera_0", i, 30.0, 40, 30, frame_with(40, 30, [(i, 0, i + 10, 10, RED)])) for i in range(12)]
    df = spark.createDataFrame(rows, FRAME_SCHEMA)
    pq.write_table(df.filter("frame_number < 6").toArrow(), f"{landing}/a.parquet")
    stream_detections(spark, landing, make_finder, f"{scratch}/out", f"{scratch}/ck",
                      ingestion_date="2026-05-01 00:00:00").awaitTermination()
    pq.write_table(df.filter("frame_number >= 6").toArrow(), f"{landing}/b.parquet")
    stream_detections(spark, landing, make_finder, f"{scratch}/out", f"{scratch}/ck",
                      ingestion_date="2026-05-01 00:00:00").awaitTermination()
    out = spark.read.parquet(f"{scratch}/out")
    assert sorted(r.frame_number for r in out.collect()) == [0, 5, 10]
    assert out.select("source_id").distinct().first()[0] == "camera_0"


def test_stored_frames_are_annotated_with_their_boxes(spark, small_dir):
    boxes, frames = (pd.read_parquet(f"{small_dir}/{t}.parquet") for t in ("raw_boxes", "video_frames"))
    labels = boxes[boxes.confidence >= 0.35].groupby(["source_path", "frame_number"]).size().to_dict()
    stored = {(f.source_path, f.frame_number): f.pixels for f in frames.itertuples() if f.frame_number % 5 == 0}
    got = {(r.source_path, r.frame_number): r for r in q.run_annotate_frames(spark, small_dir).collect()}
    assert got.keys() == stored.keys()
    for key, row in got.items():
        assert len(row.labels) == labels.get(key, 0) and len(row.pixels) == len(stored[key])
        assert row.labels or bytes(row.pixels) == stored[key]
    assert any(bytes(row.pixels) != stored[key] for key, row in got.items())
