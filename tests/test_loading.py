"""Loads, batches, merges, table definitions and exports: the properties they promise."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from framewise.operators import cleaning
from framewise.plans import exports, loading, queries as q, warehouse
from framewise.plans.storage import read_ids
from framewise.schemas import BATCH_KEY, CLEAN_COLUMNS, DETECTION_COLUMNS

from compare import assert_same_rows


def _db(spark, scratch):
    name = "t_" + uuid.uuid4().hex[:10]
    warehouse.create_database(spark, name, f"{scratch}/_db")
    return name


def test_second_load_adds_nothing_and_ledger_grows_by_loaded_ids(spark, small_dir, scratch):
    text = q.feed_text(spark, small_dir)
    staging, ledger = f"{scratch}/staging", f"{scratch}/ledger"
    q.ledger(spark, small_dir).write.parquet(f"{ledger}/load=initial")
    before = read_ids(spark, ledger).count()
    first = loading.incremental_load(spark, text, staging, ledger)
    loaded = first.rows.count()
    assert first.written and loaded > 0
    assert read_ids(spark, ledger).count() == before + loaded
    assert_same_rows(loading.read_batches(spark, staging), first.rows)
    second = loading.incremental_load(spark, text, staging, ledger)
    assert not second.written and second.rows.count() == 0
    assert len([n for n in os.listdir(staging) if n.startswith("load=")]) == 1
    assert loading.read_batches(spark, staging).count() == loaded


def test_dry_run_writes_nothing(spark, small_dir, scratch):
    result = loading.incremental_load(spark, q.feed_text(spark, small_dir), f"{scratch}/s", f"{scratch}/l", dry_run=True)
    assert result.rows.count() > 0
    assert not os.path.exists(f"{scratch}/s") and not os.path.exists(f"{scratch}/l")


def test_crash_between_data_and_ledger_is_recovered(spark, small_dir, scratch):
    text = q.feed_text(spark, small_dir)
    staging, ledger = f"{scratch}/staging", f"{scratch}/ledger"
    rows = cleaning.clean_detections(text)
    # A load whose ledger part never got written.
    loading.write_window_batches(rows, f"{staging}/load=crashed")
    again = loading.incremental_load(spark, text, staging, ledger)
    assert not again.written
    assert read_ids(spark, ledger).count() == rows.count()


def test_batches_keep_similar_names_apart_and_read_back_intact(spark, scratch):
    # Made-up rows for sources whose names differ only by a separator.
    base = ("x", "video", None, 1, 0, 0, "person", 0.5, 0, 0, 10, 10, 10, 10, 100, 64, 48, 0.03, 5.0, 5.0,
            0.1, 0.1, "top-left", "black", 0, 0, 0, 1.0, 30.0, "2026-03-01 00:00:00", False, True, 0, 0, 10)
    names = ["a b.mp4", "a_b.mp4", "a,b.mp4", 'q"uote.mp4', " padded .mp4", "cámara/x.mp4", "n" * 230 + ".mp4"]
    rows = [tuple([f"id{i}"] + list(base[1:2]) + [n] + list(base[3:])) for i, n in enumerate(names)]
    rows.append(tuple(["idnull"] + list(base[1:2]) + ["a b.mp4"] + list(base[3:22]) + [None, ""] + list(base[24:])))
    from framewise.schemas import CLEAN_SCHEMA

    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    loading.write_window_batches(df, f"{scratch}/b")
    back = loading.read_batches(spark, f"{scratch}/b")
    assert_same_rows(back, df)
    manifest = loading.batch_manifest(spark, f"{scratch}/b")
    assert manifest.count() == len(names)
    assert manifest.filter(F.col("batch_name") == "batch_video_a_b.mp4_0_10.csv").count() == 2


def test_files_follow_rows_and_each_batch_is_read_alone(spark, small_dir, scratch):
    rows = cleaning.clean_detections(q.feed_text(spark, small_dir)).checkpoint()
    total, batches = rows.count(), rows.groupBy(*BATCH_KEY).count().collect()
    largest = max(batches, key=lambda b: b["count"])
    for file_rows, most in ((10**6, 1), (-(-total // 3), 3), (max(1, largest["count"] // 2), total)):
        folder = f"{scratch}/{file_rows}"
        loading.write_window_batches(rows, folder, file_rows=file_rows)
        files = [f for _, _, names in os.walk(folder) for f in names if f.endswith(".csv")]
        assert len(files) <= most
        index = loading.batch_index(spark, folder)
        assert index.agg(F.sum("row_count")).first()[0] == total
        for b in [largest, *batches[:3]]:
            alone = loading.read_batch(spark, folder, b["source_type"], b["source_id"], b["batch_window_start"])
            assert alone.count() == b["count"]
        parts = index.where(F.col("source_id") == largest["source_id"]).where(
            F.col("batch_window_start") == largest["batch_window_start"]).count()
        assert parts > 1 if file_rows < largest["count"] else parts == 1
    assert loading.read_batch(spark, folder, "video", "no such source", 0).count() == 0


def test_small_and_large_loads_find_the_same_new_rows(spark, small_dir):
    clean, ids = cleaning.clean_detections(q.feed_text(spark, small_dir)), q.ledger(spark, small_dir)
    few, many = (loading.fixed_new_rows(clean, ids, few_rows=n) for n in (10**6, 0))
    assert few.count() > 0
    assert_same_rows(few, many)


def test_full_refresh_twice_equals_once(spark, small_dir, scratch):
    text = q.feed_text(spark, small_dir)
    s1, l1, r1 = loading.full_refresh(spark, text, f"{scratch}/s", f"{scratch}/l")
    s2, l2, r2 = loading.full_refresh(spark, text, f"{scratch}/s", f"{scratch}/l")
    assert s1 != s2
    assert_same_rows(loading.read_batches(spark, s1), loading.read_batches(spark, s2))
    assert_same_rows(read_ids(spark, l1), read_ids(spark, l2))
    assert_same_rows(loading.read_batches(spark, s2), cleaning.clean_detections(text))


def test_merge_is_idempotent_and_keeps_staging(spark, odd_dir, scratch):
    db = _db(spark, scratch)
    warehouse.register_parquet(spark, f"{db}.final", f"{odd_dir}/warehouse_objects.parquet")
    warehouse.register_parquet(spark, f"{db}.staging", f"{odd_dir}/stage_rows.parquet")
    once = warehouse.merge_latest(spark, f"{db}.final", f"{db}.staging", f"{scratch}/final")
    first = once.collect()
    assert once.count() == once.select("detection_id").distinct().count()
    twice = warehouse.merge_latest(spark, f"{db}.final", f"{db}.staging", f"{scratch}/final")
    assert sorted(map(tuple, twice.select("detection_id", "ingestion_date").collect())) == sorted(
        (r.detection_id, r.ingestion_date) for r in first
    )
    assert spark.table(f"{db}.staging").count() == spark.read.parquet(f"{odd_dir}/stage_rows.parquet").count()


def test_merge_prefers_staging_on_equal_stamps(spark, scratch):
    from framewise.schemas import CLEAN_SCHEMA

    row = ["d1", "video", "s.mp4", 1, 0, 0, "person", 0.5, 0, 0, 10, 10, 10, 10, 100, 64, 48, 0.03, 5.0, 5.0,
           0.1, 0.1, "top-left", "black", 0, 0, 0, 1.0, 30.0, "2026-03-01 00:00:00", False, False, 0, 0, 10]
    final = spark.createDataFrame([tuple(row), tuple(["d2"] + row[1:29] + [None] + row[30:])], CLEAN_SCHEMA)
    staged = spark.createDataFrame([tuple(row[:7] + [0.9] + row[8:]),
                                    tuple(["d2"] + row[1:7] + [0.1] + row[8:29] + ["2020-01-01 00:00:00"] + row[30:])],
                                   CLEAN_SCHEMA)
    merged = {r.detection_id: r.confidence for r in warehouse.latest_per_id(final, staged).collect()}
    assert merged == {"d1": 0.9, "d2": 0.1}


def test_failed_merge_leaves_final_readable(spark, small_dir, scratch):
    db = _db(spark, scratch)
    warehouse.register_parquet(spark, f"{db}.final", f"{small_dir}/warehouse_objects.parquet")
    spark.createDataFrame([("x",)], "detection_id string").write.parquet(f"{scratch}/bad")
    warehouse.register_parquet(spark, f"{db}.staging", f"{scratch}/bad")
    with pytest.raises(Exception):
        warehouse.merge_latest(spark, f"{db}.final", f"{db}.staging", f"{scratch}/final")
    assert spark.table(f"{db}.final").count() == spark.read.parquet(f"{small_dir}/warehouse_objects.parquet").count()


def test_expose_staging_as_final_copies_nothing(spark, small_dir, scratch):
    db = _db(spark, scratch)
    warehouse.register_parquet(spark, f"{db}.final", f"{small_dir}/warehouse_objects.parquet")
    warehouse.register_parquet(spark, f"{db}.staging", f"{small_dir}/stage_rows.parquet")
    exposed = warehouse.expose_staging_as_final(spark, f"{db}.final", f"{db}.staging")
    assert exposed.columns == CLEAN_COLUMNS
    assert_same_rows(exposed, spark.read.parquet(f"{small_dir}/stage_rows.parquet").select(*CLEAN_COLUMNS))
    assert os.path.exists(f"{small_dir}/warehouse_objects.parquet")
    again = warehouse.expose_staging_as_final(spark, f"{db}.final", f"{db}.staging")
    assert again.count() == exposed.count()


def test_export_round_trip_overwrite_and_append(spark, odd_dir, scratch):
    det = spark.read.parquet(f"{odd_dir}/warehouse_objects.parquet")
    path = f"{scratch}/export"
    assert exports.export_detections_csv(det, path, "overwrite")
    assert_same_rows(exports.read_detections_export(spark, path), det.select(*DETECTION_COLUMNS))
    exports.export_detections_csv(det, path, "append")
    assert exports.read_detections_export(spark, path).count() == 2 * det.count()
    exports.export_detections_csv(det, path, "overwrite")
    assert exports.read_detections_export(spark, path).count() == det.count()
    assert not exports.export_detections_csv(det.limit(0), f"{scratch}/empty", "overwrite")
    assert not os.path.exists(f"{scratch}/empty")


def test_ledger_compaction_keeps_membership(spark, odd_dir, scratch):
    led = spark.read.parquet(f"{odd_dir}/loaded_ids.parquet")
    folder = exports.compact_ledger(spark, led, f"{scratch}/ledger")
    out = spark.read.parquet(folder)
    assert out.count() == out.distinct().count()
    assert_same_rows(out, led.filter(F.col("detection_id").isNotNull()).distinct())


def test_quarantine_counts_match_funnel(spark, odd_dir, scratch):
    text = q.feed_text(spark, odd_dir)
    stored = exports.write_quarantine(text, f"{scratch}/q")
    funnel = cleaning.cleaning_funnel(text).first()
    counts = {r["reason"]: r["count"] for r in stored.groupBy("reason").count().collect()}
    assert counts.get("missing_key", 0) == funnel.null_keys
    assert counts.get("duplicate", 0) == funnel.duplicates
    assert counts.get("rule", 0) == funnel.rule_rejects
    assert funnel.null_keys + funnel.duplicates + funnel.rule_rejects + funnel.valid == funnel.initial
    assert set(stored.columns) >= set(DETECTION_COLUMNS)
    raw = q.raw_feed(spark, odd_dir)
    kept = exports.write_quarantine(raw, f"{scratch}/raw")  # cells stay as they arrived, missing-value tokens too
    assert kept.drop("reason").exceptAll(raw.select("ingest_seq", *DETECTION_COLUMNS)).isEmpty()
    assert kept.where("class_name in ('', 'NA', 'null', 'None')").count() > 0


def test_invalid_first_copy_removes_id(spark):
    # Made-up feed rows: the first copy of 'dup' has width 0, the later copy is valid.
    cols = ["ingest_seq"] + DETECTION_COLUMNS
    good = {c: "1" for c in DETECTION_COLUMNS}
    good.update(detection_id="dup", source_type="video", source_id="v.mp4", class_name="person", confidence="0.5",
                x_min="0", y_min="0", x_max="10", y_max="10", width="10", height="10", timestamp_sec="3.0",
                ingestion_date="2026-03-01 00:00:00", position_region="top-left", dominant_color_name="black")
    bad = dict(good, width="0")
    rows = [tuple([1] + [bad[c] for c in DETECTION_COLUMNS]), tuple([2] + [good[c] for c in DETECTION_COLUMNS])]
    text = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'ingest_seq' else 'string'}" for c in cols))
    assert cleaning.clean_detections(text).count() == 0
    f = cleaning.cleaning_funnel(text).first()
    assert (f.duplicates, f.rule_rejects, f.valid) == (1, 1, 0)


def test_sales_job_requires_columns_and_writes_three_results(spark, small_dir, scratch):
    bad = spark.createDataFrame([(1.0, "x", 2.0)], "ventas double, region string, revenue double")
    with pytest.raises(ValueError, match="COUNTRY, DEALSIZE, ORDERNUMBER, PRODUCTLINE, SALES, STATUS, YEAR_ID"):
        exports.write_sales_results(bad, f"{scratch}/bad")
    assert not os.path.exists(f"{scratch}/bad")
    orders = spark.read.parquet(f"{small_dir}/dealer_orders.parquet")
    audit = exports.write_sales_results(orders, f"{scratch}/sales").first()
    assert audit.rows_read == orders.count()
    assert audit.rows_read - audit.rows_kept == audit.rows_discarded
    for name in ("sales_by_product", "sales_by_country_year", "sales_by_dealsize"):
        assert spark.read.parquet(f"{scratch}/sales/{name}").count() > 0


def test_merge_into_published_table_touches_only_staged_ids(spark, odd_dir, scratch):
    from framewise.plans.warehouse import has_unique_ids, latest_per_id

    db = _db(spark, scratch)
    final_path = f"{odd_dir}/warehouse_objects.parquet"
    staged = spark.read.parquet(f"{odd_dir}/stage_rows.parquet")
    first, second = staged.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{scratch}/s1")
    second.write.parquet(f"{scratch}/s2")
    warehouse.register_parquet(spark, f"{db}.final", final_path)
    assert not has_unique_ids(spark, f"{db}.final")
    warehouse.register_parquet(spark, f"{db}.one", f"{scratch}/s1")
    warehouse.register_parquet(spark, f"{db}.two", f"{scratch}/s2")
    warehouse.merge_latest(spark, f"{db}.final", f"{db}.one", f"{scratch}/final")
    assert has_unique_ids(spark, f"{db}.final")
    got = warehouse.merge_latest(spark, f"{db}.final", f"{db}.two", f"{scratch}/final")
    want = latest_per_id(spark.read.parquet(final_path), staged)
    assert_same_rows(got.select("detection_id", "ingestion_date"), want.select("detection_id", "ingestion_date"))
