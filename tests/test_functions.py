"""Column expressions: geometry, colour, ids, windows, parsing, labels."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from framewise.functions.color import nearest_color
from framewise.functions.geometry import area_ratio, clamp_box, position_region
from framewise.functions.identity import annotation_label, batch_name, detection_id, window_start
from framewise.functions.parsing import to_double, to_flag, to_int
from framewise.operators.frames import region_means


def test_window_of_sample_row(spark):
    df = spark.createDataFrame([(12.4, "video")], "t double, s string")
    assert df.select(window_start(F.col("t"), F.col("s"))).first()[0] == 10


@pytest.mark.parametrize("t, kind, start", [(9.9999, "video", 0), (10.0, "video", 10), (-0.1, "video", -10),
                                            (25.0, "image", 0), (1e12, "video", 0)])
def test_window_edges(spark, t, kind, start):
    df = spark.createDataFrame([(t, kind)], "t double, s string")
    assert df.select(window_start(F.col("t"), F.col("s"))).first()[0] == start


def test_zero_frame_area_gives_zero_ratio(spark):
    df = spark.createDataFrame([(200, 0, 480)], "a int, w int, h int")
    assert df.select(area_ratio(F.col("a"), F.col("w"), F.col("h"))).first()[0] == 0.0


@pytest.mark.parametrize("cx, cy, label", [(0.5, 0.5, "middle-center"), (1 / 3, 2 / 3, "bottom-center"),
                                           (0.0, 0.0, "top-left"), (0.99, 0.1, "top-right")])
def test_position_region(spark, cx, cy, label):
    df = spark.createDataFrame([(cx, cy)], "x double, y double")
    assert df.select(position_region(F.col("x"), F.col("y"))).first()[0] == label


def test_detection_id_is_sha256_prefix(spark):
    df = spark.createDataFrame([("video_01.mp4", 10, 2, 0)], "s string, f int, o int, c int")
    got = df.select(detection_id(F.col("s"), F.col("f"), F.col("o"), F.col("c"))).first()[0]
    assert got == hashlib.sha256(b"video_01.mp4|10|2|0").hexdigest()[:32]
    assert got == "35c6248c6bb575019a3af085c6209a33"
    assert len(got) == 32


def test_detection_id_uses_basename_and_is_null_safe(spark):
    df = spark.createDataFrame([("a/b/video_01.mp4", 10, 2, 0), ("x.mp4", None, 1, 1)], "s string, f int, o int, c int")
    rows = df.select(detection_id(F.col("s"), F.col("f"), F.col("o"), F.col("c")).alias("d")).collect()
    assert rows[0]["d"] == "35c6248c6bb575019a3af085c6209a33"
    assert rows[1]["d"] is None


@pytest.mark.parametrize("rgb, name", [((255, 0, 0), "red"), ((64, 0, 64), "black"), ((255, 210, 0), "yellow"),
                                       ((64, 64, 64), "brown"), ((0, 0, 0), "black"), ((250, 250, 250), "white")])
def test_nearest_color_ties_prefer_earlier(spark, rgb, name):
    df = spark.createDataFrame([rgb], "r int, g int, b int")
    assert df.select(nearest_color(F.col("r"), F.col("g"), F.col("b"))).first()[0] == name


def test_clamp_rounds_half_to_even_and_clamps_one_side(spark):
    df = spark.createDataFrame([(0.5, 1.5, 2.5, 3.5, 640, 480), (650.0, 0.0, 700.0, 10.0, 640, 480)],
                               "x1 double, y1 double, x2 double, y2 double, fw int, fh int")
    box = clamp_box(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"), F.col("fw"), F.col("fh"))
    rows = df.select(*[v.alias(k) for k, v in box.items()]).collect()
    assert tuple(rows[0]) == (0, 2, 2, 4)
    assert rows[1]["x_min"] == 650 and rows[1]["x_max"] == 640


@pytest.mark.parametrize("text, value", [("3.7", 3), ("-3.7", -3), ("x", 0), ("1d", 0), (None, 0), ("1e3", 1000),
                                         (" 12", 12), ("0,87", 0), ("NaN", 0), ("inf", 0), ("2147483648", 0),
                                         ("2147483647.9", 2147483647), ("-2147483648.5", -2147483648)])
def test_to_int(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(to_int(F.col("t"))).first()[0] == value


@pytest.mark.parametrize("text, value", [("0.87", 0.87), (".5", 0.5), ("5.", 5.0), ("NaN", 0.0), ("inf", 0.0),
                                         ("1e400", 0.0), (None, 0.0), ("-3.7", -3.7), ("1d", 0.0)])
def test_to_double(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(to_double(F.col("t"))).first()[0] == value


@pytest.mark.parametrize("text, value", [("TRUE", True), ("1", True), ("Yes", True), ("SÍ", True), ("sí", True),
                                         ("si", True), ("y", False), ("1.0", False), (None, False), (" true", False),
                                         ("no", False), ("0", False)])
def test_to_flag(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(to_flag(F.col("t"))).first()[0] is value


@pytest.mark.parametrize("conf, text", [(0.125, "0.12"), (0.375, "0.38"), (1.005, "1.00"), (0.9, "0.90"),
                                        (12345.678, "12345.68")])
def test_annotation_label_rounds_half_even_on_binary_value(spark, conf, text):
    df = spark.createDataFrame([("person", conf)], "c string, p double")
    assert df.select(annotation_label(F.col("c"), F.col("p"))).first()[0] == f"person {text}"
    assert f"{conf:.2f}" == text


def test_batch_name_replaces_separators(spark):
    df = spark.createDataFrame([("video", "a b/c\\d.mp4", 10, 20)], "t string, s string, a int, b int")
    got = df.select(batch_name(F.col("t"), F.col("s"), F.col("a"), F.col("b"))).first()[0]
    assert got == "batch_video_a_b_c_d.mp4_10_20.csv"


def test_region_means_reads_bgr_and_excludes_upper_bounds():
    import numpy as np

    img = np.zeros((20, 20, 3), dtype=np.uint8)
    img[..., 2] = 255  # red in BGR order
    r, g, b = region_means(img.tobytes(), 20, 20, [0, 5], [0, 5], [20, 5], [20, 9])
    assert (r[0], g[0], b[0]) == (255.0, 0.0, 0.0)
    assert np.isnan(r[1])


def test_enriched_sample_record(spark):
    """Black 200x100 frame, one box (10,20,60,80) of class person at 0.9 in an image."""
    boxes = spark.createDataFrame(
        [("image", "imagen_01.jpg", 0, 0.0, 200, 100, 1, 0, "person", 0.9, 10.0, 20.0, 60.0, 80.0)],
        "source_type string, source_path string, frame_number int, fps double, frame_width int, "
        "frame_height int, local_object_id int, class_id int, class_name string, confidence double, "
        "x1 double, y1 double, x2 double, y2 double",
    )
    frames = spark.createDataFrame(
        [("image", "imagen_01.jpg", 0, 0.0, 200, 100, bytes(200 * 100 * 3))],
        "source_type string, source_path string, frame_number int, fps double, frame_width int, "
        "frame_height int, pixels binary",
    )
    from framewise.operators.frames import enrich_boxes

    row = enrich_boxes(boxes, frames, ingestion_date="2026-01-01 10:00:00").first()
    assert (row.width, row.height, row.area_pixels) == (50, 60, 3000)
    assert row.source_id == "imagen_01.jpg"
    assert row.detection_id == "77f1dc83654989e91fe0d0ca9715bd60"
    assert row.bbox_area_ratio == 0.15
    assert (row.center_x, row.center_y) == (35.0, 50.0)
    assert (row.center_x_norm, row.center_y_norm) == (0.175, 0.5)
    assert row.position_region == "middle-left"
    assert (row.dominant_color_name, row.dom_r, row.dom_g, row.dom_b) == ("black", 0, 0, 0)
    assert row.timestamp_sec == 0.0
    assert (row.has_backpack, row.has_cellphone, row.nearby_objects_count) == (False, False, 0)


def test_zero_area_box_is_unknown(spark):
    boxes = spark.createDataFrame(
        [("video", "v.mp4", 0, 30.0, 64, 48, 0, 0, "person", 0.9, 10.0, 10.0, 10.2, 30.0)],
        "source_type string, source_path string, frame_number int, fps double, frame_width int, "
        "frame_height int, local_object_id int, class_id int, class_name string, confidence double, "
        "x1 double, y1 double, x2 double, y2 double",
    )
    frames = spark.createDataFrame(
        [("video", "v.mp4", 0, 30.0, 64, 48, bytes([200]) * (64 * 48 * 3))],
        "source_type string, source_path string, frame_number int, fps double, frame_width int, "
        "frame_height int, pixels binary",
    )
    from framewise.operators.frames import box_mean_color

    row = box_mean_color(boxes, frames).first()
    assert (row.dominant_color_name, row.dom_r, row.dom_g, row.dom_b) == ("unknown", 0, 0, 0)


def test_sql_text_rules_agree_with_column_rules(spark):
    from framewise.functions.parsing import (
        NULL_TOKENS, double_of_parsed_sql, flag_sql, int_of_parsed_sql, null_if_token, null_if_token_sql,
        parse_number_sql, to_double, to_flag, to_int,
    )

    values = ["3.7", "-3.7", "x", "1d", None, "1e3", " 12", "0,87", "NaN", "inf", "2147483648", "2147483647.9",
              "-2147483648.5", ".5", "5.", "+5", "1e400", "TRUE", "sí", "Yes", "y", " true"] + NULL_TOKENS
    df = spark.createDataFrame([(v,) for v in values], "t string")
    by_sql = df.selectExpr(
        "t", f"{int_of_parsed_sql(parse_number_sql('t'))} AS i", f"{double_of_parsed_sql(parse_number_sql('t'))} AS d",
        f"{flag_sql('t')} AS f", f"{null_if_token_sql('t')} AS n",
    ).collect()
    by_col = df.select("t", to_int(F.col("t")).alias("i"), to_double(F.col("t")).alias("d"),
                       to_flag(F.col("t")).alias("f"), null_if_token(F.col("t")).alias("n")).collect()
    assert [tuple(r) for r in by_sql] == [tuple(r) for r in by_col]
