"""Plan shape: pruned scans, native expressions, map-side reduction, no pixels in shuffles."""

from __future__ import annotations

import re

from framewise.plans import queries as q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_clean_detections_is_native_with_map_side_top1(spark, small_dir):
    text = formatted(q.run_clean_detections(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_merge_reduces_each_id_before_the_shuffle(spark, small_dir):
    from framewise.plans import warehouse

    final = spark.read.parquet(f"{small_dir}/warehouse_objects.parquet")
    staged = spark.read.parquet(f"{small_dir}/stage_rows.parquet")
    text = formatted(warehouse.latest_per_id(final, staged))
    assert re.search(r"WindowGroupLimit.*Partial", text, re.S)


def test_scans_read_only_needed_columns(spark, small_dir):
    text = formatted(q.run_objects_by_class(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", text)
    assert schemas == ["struct<class_name:string>"]
    text = formatted(q.run_persons_by_video(spark, small_dir))
    assert "PushedFilters: [IsNotNull(source_type), IsNotNull(class_name), EqualTo(source_type,video)" in text


def test_pixels_never_cross_a_shuffle(spark, small_dir):
    for df in (q.run_enrich_boxes(spark, small_dir), q.run_box_mean_color(spark, small_dir)):
        text = formatted(df)
        sections = re.split(r"\n\(\d+\) ", text)
        for sec in sections:
            if sec.startswith("Exchange") or sec.startswith("ShuffleExchange"):
                assert "pixels" not in sec


def test_geometry_and_cleaning_use_no_python(spark, small_dir):
    for df in (q.run_clean_detections(spark, small_dir), q.run_derived_column_audit(spark, small_dir),
               q.run_annotation_labels(spark, small_dir), q.run_class_cooccurrence(spark, small_dir)):
        text = formatted(df)
        assert "EvalPython" not in text


def test_merge_into_published_table_does_not_shuffle_final_rows(spark, small_dir):
    from framewise.plans.warehouse import merge_into_unique

    final = spark.read.parquet(f"{small_dir}/warehouse_objects.parquet")
    staged = spark.read.parquet(f"{small_dir}/stage_rows.parquet")
    text = formatted(merge_into_unique(final, staged))
    assert "BroadcastHashJoin LeftAnti" in text
    head = text.split("\n\n")[0]
    anti = head.split("BroadcastHashJoin LeftAnti")[1].split("\n")[1]
    assert "Scan parquet" in anti


def test_hot_frames_are_numbered_across_tasks(spark):
    from pyspark.sql import functions as F

    from framewise.operators.frames import number_boxes

    # Made-up boxes: one frame holds most rows, with tied confidences and repeated rows.
    rows = [("video", "hot.mp4", 0, 30.0, 64, 48, 0, i % 3, "car", round((i * 37 % 100) / 100, 2),
             float(i % 7), float(i % 5), 10.0, 10.0) for i in range(600)]
    rows += [("video", "hot.mp4", 0, 30.0, 64, 48, 0, 1, "car", 0.5, 1.0, 1.0, 10.0, 10.0)] * 3
    rows += [("image", f"img{k}.png", 0, 0.0, 64, 48, 0, 1, "cup", 0.1 * j, 0.0, 0.0, 5.0, 5.0)
             for k in range(5) for j in range(4)]
    schema = ("source_type string, source_path string, frame_number int, fps double, frame_width int, "
              "frame_height int, local_object_id int, class_id int, class_name string, confidence double, "
              "x1 double, y1 double, x2 double, y2 double")
    boxes = spark.createDataFrame(rows, schema)
    split = number_boxes(boxes, hot_rows=100)
    plain = number_boxes(boxes, hot_rows=10**9)
    key = ["source_path", "local_object_id", "confidence", "x1", "y1", "class_id"]
    assert sorted(map(tuple, split.select(*key).collect())) == sorted(map(tuple, plain.select(*key).collect()))
    hot = split.filter(F.col("source_path") == "hot.mp4").select("local_object_id").collect()
    assert sorted(r[0] for r in hot) == list(range(603))


def test_frames_with_very_many_boxes_are_split(spark, monkeypatch):
    import framewise.operators.frames as frames_mod

    # Made-up frame with 300 boxes over a flat grey image; the split limit is lowered to 50.
    monkeypatch.setattr(frames_mod, "HOT_FRAME_BOXES", 50)
    boxes = spark.createDataFrame(
        [("video", "v.mp4", 0, 30.0, 32, 32, i, 0, "person", 0.9, float(i % 30), 0.0, float(i % 30) + 2, 2.0)
         for i in range(300)],
        "source_type string, source_path string, frame_number int, fps double, frame_width int, "
        "frame_height int, local_object_id int, class_id int, class_name string, confidence double, "
        "x1 double, y1 double, x2 double, y2 double")
    frames = spark.createDataFrame([("video", "v.mp4", 0, 30.0, 32, 32, bytes([128]) * (32 * 32 * 3))],
                                   "source_type string, source_path string, frame_number int, fps double, "
                                   "frame_width int, frame_height int, pixels binary")
    rows = frames_mod.box_mean_color(boxes, frames).collect()
    assert len(rows) == 300
    assert {(r.dominant_color_name, r.dom_r) for r in rows} == {("gray", 128)}
