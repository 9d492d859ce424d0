"""Values and rows that storage, windows and numbering must not change."""

from __future__ import annotations

from pyspark.sql import functions as F

from framewise.functions.identity import window_start
from framewise.operators.ordered import row_numbers
from framewise.plans import exports, loading
from framewise.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, DETECTION_COLUMNS, DETECTION_SCHEMA


def clean_rows(spark, names):
    """Clean rows made up for the test, one per class name."""
    rows = []
    for n, name in enumerate(names):
        row = dict.fromkeys(CLEAN_COLUMNS)
        row |= {"detection_id": f"id{n}", "source_type": "video", "source_id": "v", "class_name": name,
                "batch_window_start": 10 * n, "batch_window_end": 10 * n + 10}
        rows.append(tuple(row[c] for c in CLEAN_COLUMNS))
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


ODD_TEXTS = ["carriage\rreturn", "both\r\nends", "two\nlines", "\\N", "", None, ' "quoted", padded ', "plain"]


def test_staged_text_reads_back_unchanged(spark, scratch):
    loading.write_window_batches(clean_rows(spark, ODD_TEXTS), f"{scratch}/b", mode="overwrite")
    back = {r["detection_id"]: r["class_name"] for r in loading.read_batches(spark, f"{scratch}/b").collect()}
    assert back == {f"id{n}": t for n, t in enumerate(ODD_TEXTS)}


def test_overwriting_batches_removes_earlier_ones(spark, scratch):
    for names in (["a", "b", "c"], ["z"]):
        loading.write_window_batches(clean_rows(spark, names), f"{scratch}/b", mode="overwrite")
    assert [r["class_name"] for r in loading.read_batches(spark, f"{scratch}/b").collect()] == ["z"]


def test_export_keeps_text_and_clears_on_overwrite(spark, scratch):
    det = clean_rows(spark, ODD_TEXTS).select(*DETECTION_COLUMNS)
    assert exports.export_detections_csv(det, f"{scratch}/e")
    back = {r["detection_id"]: r["class_name"] for r in exports.read_detections_export(spark, f"{scratch}/e").collect()}
    assert back == {f"id{n}": t for n, t in enumerate(ODD_TEXTS)}
    assert not exports.export_detections_csv(spark.createDataFrame([], DETECTION_SCHEMA), f"{scratch}/e")
    assert exports.read_detections_export(spark, f"{scratch}/e").isEmpty()


def test_window_of_times_beyond_any_range(spark):
    times = spark.createDataFrame([(1e20,), (-1e20,), (25.0,), (float("nan"),), (None,)], "t double")
    got = [r[0] for r in times.select(window_start(F.col("t"), F.lit("video"))).collect()]
    assert got == [0, 0, 20, 0, 0]


def test_numbers_of_a_large_group_have_no_gaps(spark):
    rows = spark.range(60_000).select(F.lit("g").alias("g"), F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 40).alias("pad"))
    numbered = row_numbers(rows, ["g"], [F.col("v")], "n", min_rows=1_000)
    got = [r["n"] for r in numbered.orderBy("v").collect()]
    assert got == list(range(1, 60_001))
