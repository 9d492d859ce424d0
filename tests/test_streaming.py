"""Streams split into several files and restarts give the batch result."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from framewise.operators import analytics, cleaning
from framewise.operators.frames import enrich_boxes
from framewise.plans import loading, warehouse
from framewise.plans.storage import read_ids
from framewise.schemas import CLEAN_COLUMNS, DETECTION_SCHEMA, RAW_TEXT_SCHEMA
from framewise.sources.detections import detection_text
from framewise.streaming import feeds
from framewise.streaming import tables as stream_tables

from compare import assert_same_rows


def split_by_seq(df, parts, order="ingest_seq"):
    """Rows cut into ``parts`` consecutive ranges of the order column."""
    cuts = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + cuts + [None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order) > lo)
        if hi is not None:
            cond = cond & (F.col(order) <= hi)
        out.append(df.filter(cond))
    return out


def land(parts, folder, start, stop):
    """Drop parts start..stop-1 into the landing folder, one Parquet file each, in order."""
    import os

    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        pq.write_table(parts[i].toArrow(), f"{folder}/part-{i:03d}.parquet")


def test_dedup_stream_with_restart_equals_batch(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/detection_feed.parquet")
    parts = split_by_seq(raw, 4)
    landing = f"{scratch}/landing"
    land(parts, landing, 0, 1)
    feeds.dedup_feed(spark, landing, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1).awaitTermination()
    land(parts, landing, 1, 4)
    feeds.dedup_feed(spark, landing, f"{scratch}/out", f"{scratch}/ck", files_per_batch=1).awaitTermination()
    got = feeds.read_batch_outputs(spark, f"{scratch}/out", RAW_TEXT_SCHEMA)
    w = Window.partitionBy("detection_id").orderBy("ingest_seq")
    want = raw.filter(F.col("detection_id").isNotNull()).withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")
    assert_same_rows(got, want)


def test_incremental_stream_with_restart_equals_batch(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/detection_feed.parquet")
    ledger = spark.read.parquet(f"{odd_dir}/loaded_ids.parquet")
    parts = split_by_seq(raw, 3)
    landing = f"{scratch}/landing"
    args = (ledger, f"{scratch}/staging", f"{scratch}/ledger", f"{scratch}/ck")
    land(parts, landing, 0, 2)
    feeds.incremental_load_stream(spark, landing, *args, files_per_batch=1).awaitTermination()
    land(parts, landing, 2, 3)
    feeds.incremental_load_stream(spark, landing, *args, files_per_batch=1).awaitTermination()
    feeds.incremental_load_stream(spark, landing, *args).awaitTermination()  # nothing new: nothing changes
    got = loading.read_batches(spark, f"{scratch}/staging")
    want = loading.new_rows(cleaning.clean_detections(detection_text(raw)), ledger)
    assert_same_rows(got, want)
    assert_same_rows(read_ids(spark, f"{scratch}/ledger"), want.select("detection_id"))


def test_running_counts_with_restart_equal_batch(spark, odd_dir, scratch):
    raw = spark.read.parquet(f"{odd_dir}/detection_feed.parquet")
    parts = split_by_seq(raw, 3)
    landing = f"{scratch}/landing"
    clean = cleaning.clean_detections(detection_text(raw))
    keys = ["source_id", "batch_window_start", "batch_window_end"]
    land(parts, landing, 0, 1)
    feeds.running_counts(spark, landing, keys, f"{scratch}/w", f"{scratch}/ckw", video_only=True,
                         files_per_batch=1).awaitTermination()
    feeds.running_counts(spark, landing, ["class_name"], f"{scratch}/c", f"{scratch}/ckc",
                         files_per_batch=1).awaitTermination()
    land(parts, landing, 1, 3)
    feeds.running_counts(spark, landing, keys, f"{scratch}/w", f"{scratch}/ckw", video_only=True,
                         files_per_batch=1).awaitTermination()
    feeds.running_counts(spark, landing, ["class_name"], f"{scratch}/c", f"{scratch}/ckc",
                         files_per_batch=1).awaitTermination()
    window_schema = "source_id string, batch_window_start int, batch_window_end int, total_objects bigint"
    from pyspark.sql.types import StructType

    got_w = feeds.current_counts(spark, f"{scratch}/w", keys, StructType.fromDDL(window_schema))
    assert_same_rows(got_w, analytics.objects_by_window(clean))
    got_c = feeds.current_counts(spark, f"{scratch}/c", ["class_name"],
                                 StructType.fromDDL("class_name string, total_objects bigint"))
    assert_same_rows(got_c, analytics.objects_by_class(clean))


def test_merge_stream_with_restart_equals_batch_merge(spark, odd_dir, scratch):
    final_path = f"{odd_dir}/warehouse_objects.parquet"
    staged = spark.read.parquet(f"{odd_dir}/stage_rows.parquet").withColumn("_k", F.xxhash64("detection_id"))
    parts = split_by_seq(staged, 3, order="_k")
    parts = [p.drop("_k") for p in parts]
    landing = f"{scratch}/landing"
    db = "s_" + scratch.rstrip("/").rsplit("-", 1)[-1].replace("-", "_")
    warehouse.create_database(spark, db, f"{scratch}/_db")
    warehouse.register_parquet(spark, f"{db}.final", final_path)
    land(parts, landing, 0, 1)
    stream_tables.merge_stream(spark, landing, f"{db}.final", f"{scratch}/final", f"{scratch}/ck",
                               files_per_batch=1).awaitTermination()
    land(parts, landing, 1, 3)
    stream_tables.merge_stream(spark, landing, f"{db}.final", f"{scratch}/final", f"{scratch}/ck",
                               files_per_batch=1).awaitTermination()
    got = spark.table(f"{db}.final").select("detection_id", "ingestion_date")
    want = warehouse.latest_per_id(spark.read.parquet(final_path),
                                   spark.read.parquet(f"{odd_dir}/stage_rows.parquet")).select("detection_id", "ingestion_date")
    assert_same_rows(got, want)
    assert spark.table(f"{db}.final").columns == CLEAN_COLUMNS


def test_enrich_stream_with_restart_equals_batch(spark, odd_dir, scratch):
    boxes = spark.read.parquet(f"{odd_dir}/raw_boxes.parquet").withColumn("_k", F.monotonically_increasing_id())
    parts = [p.drop("_k") for p in split_by_seq(boxes, 2, order="_k")]
    frames = spark.read.parquet(f"{odd_dir}/video_frames.parquet")
    landing = f"{scratch}/landing"
    stamp = "2026-05-01 00:00:00"
    land(parts, landing, 0, 1)
    stream_tables.enrich_stream(spark, landing, frames, f"{scratch}/out", f"{scratch}/ck", ingestion_date=stamp,
                                schema=parts[0].schema, files_per_batch=1).awaitTermination()
    land(parts, landing, 1, 2)
    stream_tables.enrich_stream(spark, landing, frames, f"{scratch}/out", f"{scratch}/ck", ingestion_date=stamp,
                                schema=parts[0].schema, files_per_batch=1).awaitTermination()
    got = feeds.read_batch_outputs(spark, f"{scratch}/out", DETECTION_SCHEMA)
    want = enrich_boxes(spark.read.parquet(f"{odd_dir}/raw_boxes.parquet"), frames, ingestion_date=stamp)
    assert_same_rows(got, want)
