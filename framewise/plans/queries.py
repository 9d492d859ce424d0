"""Runnable jobs: each takes a session and the folder holding the input tables.

Input tables are Parquet files named ``<table>.parquet`` under ``root``.
Jobs that write place their output in a new run folder under the cluster's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.operators import analytics, approx, audits, cleaning, detect, flicker, motion, sales, scenes, tracks
from framewise.operators import frames as frame_ops
from framewise.operators.color_regions import ColorRegions
from framewise.functions.parsing import null_if_token
from framewise.sources import media
from framewise import schemas
from framewise.plans import exports, loading, reports, store, warehouse
from framewise.streaming import feeds
from framewise.streaming import tables as stream_tables
from framewise.session import read_table, run_dir, table_path
from framewise.sources.detections import detection_text, read_detections_csv
from framewise.sources.raw_video import decode_raw_video
from framewise.sources.staging_files import staging_file_inventory


# ---------------------------------------------------------------- inputs

def final_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored final detection table (35 columns)."""
    return read_table(spark, root, "warehouse_objects")


def staging_table(spark: SparkSession, root: str) -> DataFrame:
    """The staging detection table (35 columns)."""
    return read_table(spark, root, "stage_rows")


def feed_text(spark: SparkSession, root: str) -> DataFrame:
    """The raw detection feed as ingest_seq plus 33 text columns, null tokens mapped."""
    return detection_text(read_table(spark, root, "detection_feed"))


def dealer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Dealer order lines, checked for the columns the sales job needs."""
    return sales.validate_sales(read_table(spark, root, "dealer_orders"))


# ---------------------------------------------------------------- final-table questions

def run_objects_by_class(spark: SparkSession, root: str) -> DataFrame:
    return analytics.objects_by_class(final_table(spark, root))


def run_persons_by_video(spark: SparkSession, root: str) -> DataFrame:
    return analytics.persons_by_video(final_table(spark, root))


def run_avg_area_by_class(spark: SparkSession, root: str) -> DataFrame:
    return analytics.avg_area_by_class(final_table(spark, root))


def run_colors_by_class(spark: SparkSession, root: str) -> DataFrame:
    return analytics.colors_by_class(final_table(spark, root))


def run_objects_by_window(spark: SparkSession, root: str) -> DataFrame:
    return analytics.objects_by_window(final_table(spark, root))


def run_preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return analytics.preview_rows(final_table(spark, root))


def run_objects_by_region(spark: SparkSession, root: str) -> DataFrame:
    return analytics.objects_by_region(final_table(spark, root))


def run_class_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return analytics.class_cooccurrence(final_table(spark, root))


def run_peak_persons_per_window(spark: SparkSession, root: str) -> DataFrame:
    return analytics.peak_persons_per_window(final_table(spark, root))


def run_class_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return analytics.class_first_last_seen(final_table(spark, root))


def run_annotation_labels(spark: SparkSession, root: str) -> DataFrame:
    return analytics.annotation_labels(final_table(spark, root))


# ---------------------------------------------------------------- cleaning

def run_scan_detections_text(spark: SparkSession, root: str) -> DataFrame:
    return feed_text(spark, root)


def run_clean_detections(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_detections(feed_text(spark, root))


def run_cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cleaning_funnel(feed_text(spark, root))


def run_source_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.source_quality_scores(feed_text(spark, root))


# ---------------------------------------------------------------- sales

def run_sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_product(sales.shipped_sales(dealer_orders(spark, root)))


def run_sales_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_country_year(sales.shipped_sales(dealer_orders(spark, root)))


def run_sales_by_dealsize(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_by_dealsize(sales.shipped_sales(dealer_orders(spark, root)))


# ---------------------------------------------------------------- more inputs

def raw_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw detection feed exactly as stored (no null-token mapping)."""
    return read_table(spark, root, "detection_feed")


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of loaded detection ids."""
    return read_table(spark, root, "loaded_ids")


def frames(spark: SparkSession, root: str) -> DataFrame:
    """Decoded frames (BGR pixels)."""
    return read_table(spark, root, "video_frames")


def boxes(spark: SparkSession, root: str) -> DataFrame:
    """Detector output, one row per box."""
    return read_table(spark, root, "raw_boxes")


def media_table(spark: SparkSession, root: str) -> DataFrame:
    """Media file listing with contents."""
    return read_table(spark, root, "media_files")


# ---------------------------------------------------------------- audits

def run_verify_detection_ids(spark: SparkSession, root: str) -> DataFrame:
    return audits.verify_detection_ids({"final": final_table(spark, root), "staging": staging_table(spark, root)})


def run_ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return audits.ledger_reconciliation(ledger(spark, root), [staging_table(spark, root), final_table(spark, root)])


def run_merge_change_summary(spark: SparkSession, root: str) -> DataFrame:
    return audits.merge_change_summary(final_table(spark, root), staging_table(spark, root))


def run_duplicate_id_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_id_report(raw_feed(spark, root))


def run_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_arrivals(raw_feed(spark, root))


def run_ingestion_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return audits.ingestion_volume_by_hour(raw_feed(spark, root))


def run_derived_column_audit(spark: SparkSession, root: str) -> DataFrame:
    return audits.derived_column_audit(final_table(spark, root))


# ---------------------------------------------------------------- frames and boxes

def run_sample_frames(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.sample_frames(frames(spark, root))


def run_number_boxes(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.number_boxes(boxes(spark, root))


def run_detections_per_source(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.detections_per_source(frames(spark, root), boxes(spark, root))


def run_confidence_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.confidence_threshold_sweep(boxes(spark, root))


def run_box_mean_color(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.box_mean_color(boxes(spark, root), frames(spark, root))


FIXED_STAMP = "2026-05-01 00:00:00"


def run_enrich_boxes(spark: SparkSession, root: str) -> DataFrame:
    return frame_ops.enrich_boxes(boxes(spark, root), frames(spark, root), ingestion_date=FIXED_STAMP)


def run_annotate_frames(spark: SparkSession, root: str) -> DataFrame:
    """Sampled frames with the outlines and label texts of their confident boxes."""
    found = frame_ops.clamped(frame_ops.confident(boxes(spark, root)))
    return detect.annotate_frames(frames(spark, root), found)


# ---------------------------------------------------------------- media

def run_scan_media(spark: SparkSession, root: str) -> DataFrame:
    return media.scan_media(media_table(spark, root))


def run_decode_images(spark: SparkSession, root: str) -> DataFrame:
    return media.decode_images(media.scan_media(media_table(spark, root), keep_content=True))


def run_sample_media_per_kind(spark: SparkSession, root: str) -> DataFrame:
    return media.sample_media_per_kind(media.scan_media(media_table(spark, root)))


def run_latest_artifact(spark: SparkSession, root: str) -> DataFrame:
    return media.latest_artifact(media_table(spark, root))


# ---------------------------------------------------------------- tracks and estimates

def run_object_tracks(spark: SparkSession, root: str) -> DataFrame:
    return tracks.object_tracks(final_table(spark, root))


def run_track_dwell_times(spark: SparkSession, root: str) -> DataFrame:
    return tracks.track_dwell_times(final_table(spark, root))


def run_approx_distinct_sources_by_class(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_sources_by_class(final_table(spark, root))


def run_approx_confidence_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_confidence_quantiles(final_table(spark, root))


def run_approx_heavy_sources(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_sources(final_table(spark, root))


def run_approx_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_ids(raw_feed(spark, root))


# ---------------------------------------------------------------- filmed scenes

def scene_table(spark: SparkSession, root: str) -> DataFrame:
    """Final detections of scenes filmed without a break."""
    return read_table(spark, root, "scene_objects")


def run_presence_sessions(spark: SparkSession, root: str) -> DataFrame:
    return scenes.presence_sessions(scene_table(spark, root))


def run_related_objects(spark: SparkSession, root: str) -> DataFrame:
    return scenes.related_objects(scene_table(spark, root))


def run_unattended_bags(spark: SparkSession, root: str) -> DataFrame:
    return scenes.unattended_bags(scene_table(spark, root))


def run_repair_flickering_objects(spark: SparkSession, root: str) -> DataFrame:
    return flicker.repair_flickering_objects(scene_table(spark, root))


def run_unexplained_motion(spark: SparkSession, root: str) -> DataFrame:
    return motion.unexplained_motion(frames(spark, root), boxes(spark, root))


def run_track_summary_by_class(spark: SparkSession, root: str) -> DataFrame:
    return tracks.track_summary_by_class(scene_table(spark, root))


# ---------------------------------------------------------------- stored staging and videos

def run_stale_staging_batches(spark: SparkSession, root: str) -> DataFrame:
    return audits.stale_staging_batches(staging_table(spark, root), final_table(spark, root))


def run_staging_inventory(spark: SparkSession, root: str) -> DataFrame:
    return staging_file_inventory(read_table(spark, root, "staging_files"))


def run_recover_staging(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the staging table from its stored files, broken records set aside."""
    run = run_dir(spark, "recover_staging")
    return loading.recover_staging(read_table(spark, root, "staging_files"), f"{run}/staging", f"{run}/quarantine")


def video_frames(spark: SparkSession, root: str, every_n: int = 1) -> DataFrame:
    """Every n-th frame of the stored uncompressed videos."""
    listed = media.scan_media(read_table(spark, root, "video_files"), keep_content=True)
    return detect.explode_video_frames(listed.where("source_type = 'video'"), decode_raw_video, every_n)


def run_explode_video_frames(spark: SparkSession, root: str) -> DataFrame:
    return video_frames(spark, root)


# ---------------------------------------------------------------- jobs that write

def _workspace(spark: SparkSession, job: str) -> tuple[str, str]:
    """A new run folder under the shared folder, and a catalog database inside it."""
    run = run_dir(spark, job)
    database = "fw_" + run.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    warehouse.create_database(spark, database, f"{run}/_db")
    return run, database


def media_detections(spark: SparkSession, root: str) -> DataFrame:
    """Solid colours detected in the stored images and videos."""
    found = run_decode_images(spark, root).unionByName(video_frames(spark, root, frame_ops.DEFAULT_EVERY_N))
    return detect.media_to_detections(found, ColorRegions, ingestion_date=FIXED_STAMP)


def run_media_to_detections(spark: SparkSession, root: str) -> DataFrame:
    """Detect solid colours in stored images and videos, export the detections as CSV and read them back."""
    detections = media_detections(spark, root)
    folder = f"{run_dir(spark, 'media_to_detections')}/detections"
    exports.export_detections_csv(detections, folder, mode="overwrite")
    return exports.read_detections_export(spark, folder)


def run_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Load new clean rows into an empty staging folder, starting from the given ledger."""
    run = run_dir(spark, "incremental_load")
    result = loading.incremental_load(spark, feed_text(spark, root), f"{run}/staging", f"{run}/ledger",
                                      base_ledgers=[table_path(root, "loaded_ids")])
    return result.rows


def stored_tables(spark: SparkSession, root: str, job: str) -> store.Store:
    """A new store that begins with the staging, ledger and final tables of a folder."""
    own = store.Store(spark, f"{run_dir(spark, job)}/store")
    own.start(*[table_path(root, name) for name in ("stage_rows", "loaded_ids", "warehouse_objects")])
    return own


def run_publish_new_detections(spark: SparkSession, root: str) -> DataFrame:
    """Load the feed's new rows and merge all of staging into the final table, in one step for readers."""
    own = stored_tables(spark, root, "publish_new_detections")
    store.publish_new_detections(own, feed_text(spark, root))
    return own.final()


def run_replace_redetected_sources(spark: SparkSession, root: str) -> DataFrame:
    """Replace everything stored about the sources that the feed covers anew."""
    own = stored_tables(spark, root, "replace_redetected_sources")
    store.replace_redetected_sources(own, feed_text(spark, root))
    return own.final()


def run_media_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Detect in stored images and videos, and publish what is new in the final table."""
    run = run_dir(spark, "media_to_warehouse")
    exports.export_detections_csv(media_detections(spark, root), f"{run}/detections")
    own = stored_tables(spark, root, "media_to_warehouse")
    store.publish_new_detections(own, detection_text(read_detections_csv(spark, f"{run}/detections")))
    return own.final()


def run_backfill_daily_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the feed as one CSV file per day and load these files in order; one row of counts for each."""
    run = run_dir(spark, "backfill_daily_files")
    own = store.Store(spark, f"{run}/store")
    own.commit(store.Version(ledger=(table_path(root, "loaded_ids"),)))
    breaks = store.write_deliveries(raw_feed(spark, root), f"{run}/deliveries")
    return store.backfill(own, store.read_deliveries(spark, f"{run}/deliveries", breaks))


def run_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild staging and ledger from the whole feed and repoint both tables."""
    run, db = _workspace(spark, "full_refresh")
    warehouse.register_staging(spark, f"{db}.staging", f"{run}/staging/v-initial")
    warehouse.register_parquet(spark, f"{db}.ledger", f"{run}/ledger/v-initial", "detection_id string")
    staging_dir, ledger_dir, _ = loading.full_refresh(spark, feed_text(spark, root), f"{run}/staging", f"{run}/ledger")
    warehouse.repoint(spark, f"{db}.staging", staging_dir)
    warehouse.repoint(spark, f"{db}.ledger", ledger_dir)
    return spark.table(f"{db}.staging")


def run_merge_latest(spark: SparkSession, root: str) -> DataFrame:
    """Publish final + staging as a new final version, latest row per id."""
    run, db = _workspace(spark, "merge_latest")
    warehouse.register_parquet(spark, f"{db}.final", table_path(root, "warehouse_objects"))
    warehouse.register_parquet(spark, f"{db}.staging", table_path(root, "stage_rows"))
    return warehouse.merge_latest(spark, f"{db}.final", f"{db}.staging", f"{run}/final")


def run_expose_staging_as_final(spark: SparkSession, root: str) -> DataFrame:
    """Redefine the final table over the staging rows, copying nothing."""
    run, db = _workspace(spark, "expose_staging_as_final")
    warehouse.register_parquet(spark, f"{db}.final", table_path(root, "warehouse_objects"))
    warehouse.register_parquet(spark, f"{db}.staging", table_path(root, "stage_rows"))
    return warehouse.expose_staging_as_final(spark, f"{db}.final", f"{db}.staging")


def run_sales_etl(spark: SparkSession, root: str) -> DataFrame:
    """Write the three sales aggregates and return the filter audit."""
    run = run_dir(spark, "sales_etl")
    return exports.write_sales_results(read_table(spark, root, "dealer_orders"), f"{run}/sales")


def run_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Summarise the run and write it, with a 20-row final-table preview, as Markdown."""
    run = run_dir(spark, "run_report")
    summary = reports.run_summary(raw_feed(spark, root), media_table(spark, root), staging_table(spark, root))
    preview = analytics.preview_rows(final_table(spark, root))
    reports.write_report(spark, reports.render_markdown(summary, preview), f"{run}/report")
    return summary


def run_validate_detections(spark: SparkSession, root: str) -> DataFrame:
    return reports.validate_detections(spark, table_path(root, "detection_feed"))


def run_reject_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table and return its (ingest_seq, detection_id, reason)."""
    run = run_dir(spark, "reject_quarantine")
    stored = exports.write_quarantine(raw_feed(spark, root), f"{run}/quarantine")
    return stored.select("ingest_seq", null_if_token(F.col("detection_id")).alias("detection_id"), "reason")


def run_load_summary(spark: SparkSession, root: str) -> DataFrame:
    return loading.load_summary(feed_text(spark, root), ledger(spark, root))


def run_window_batch_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Write window batches of the clean feed and list them from what was written."""
    run = run_dir(spark, "window_batch_manifest")
    rows = cleaning.clean_detections(feed_text(spark, root)).checkpoint(eager=True)
    loading.write_window_batches(rows, f"{run}/batches", mode="overwrite")
    return loading.batch_manifest(spark, f"{run}/batches")


def run_export_detections_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the final table as CSV and return it read back with its types."""
    run = run_dir(spark, "export_detections_csv")
    exports.export_detections_csv(final_table(spark, root), f"{run}/export", mode="overwrite")
    return exports.read_detections_export(spark, f"{run}/export")


def run_ledger_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the ledger as one row per id and switch the ledger table once the copy is complete."""
    run, db = _workspace(spark, "ledger_compaction")
    warehouse.register_parquet(spark, f"{db}.ledger", table_path(root, "loaded_ids"))
    folder = exports.compact_ledger(spark, spark.table(f"{db}.ledger"), f"{run}/ledger")
    warehouse.repoint(spark, f"{db}.ledger", folder)
    return spark.table(f"{db}.ledger")


# ---------------------------------------------------------------- streams

def table_glob(root: str, name: str) -> str:
    """A path pattern matching exactly one table file, usable as a stream source."""
    path = table_path(root, name)
    return path[:-1] + "[" + path[-1] + "]"


def run_stream_dedup_feed(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed; keep each id's first arrival."""
    run = run_dir(spark, "stream_dedup_feed")
    feeds.dedup_feed(spark, table_glob(root, "detection_feed"), f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return feeds.read_batch_outputs(spark, f"{run}/out", schemas.RAW_TEXT_SCHEMA)


def run_stream_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Stream the feed into staging, each id at most once; return the staged rows."""
    run = run_dir(spark, "stream_incremental_load")
    feeds.incremental_load_stream(
        spark, table_glob(root, "detection_feed"), ledger(spark, root),
        f"{run}/staging", f"{run}/ledger", f"{run}/checkpoint",
    ).awaitTermination()
    return loading.read_batches(spark, f"{run}/staging")


def run_stream_class_counts(spark: SparkSession, root: str) -> DataFrame:
    run = run_dir(spark, "stream_class_counts")
    keys = ["class_name"]
    feeds.running_counts(spark, table_glob(root, "detection_feed"), keys, f"{run}/counts", f"{run}/checkpoint").awaitTermination()
    return feeds.current_counts(spark, f"{run}/counts", keys, schemas_of(CLASS_COUNTS))


def run_stream_objects_by_window(spark: SparkSession, root: str) -> DataFrame:
    run = run_dir(spark, "stream_objects_by_window")
    keys = ["source_id", "batch_window_start", "batch_window_end"]
    feeds.running_counts(spark, table_glob(root, "detection_feed"), keys, f"{run}/counts", f"{run}/checkpoint",
                         video_only=True).awaitTermination()
    return feeds.current_counts(spark, f"{run}/counts", keys, schemas_of(WINDOW_COUNTS))


def run_stream_merge_latest(spark: SparkSession, root: str) -> DataFrame:
    """Stream staging rows into a final table that starts as the stored one."""
    run, db = _workspace(spark, "stream_merge_latest")
    warehouse.register_parquet(spark, f"{db}.final", table_path(root, "warehouse_objects"))
    stream_tables.merge_stream(spark, table_glob(root, "stage_rows"), f"{db}.final", f"{run}/final",
                               f"{run}/checkpoint").awaitTermination()
    return spark.table(f"{db}.final")


def run_stream_detections(spark: SparkSession, root: str) -> DataFrame:
    """Stream frames through the detector of solid colours; return the detections appended."""
    run = run_dir(spark, "stream_detections")
    stream_tables.stream_detections(spark, table_glob(root, "video_frames"), ColorRegions, f"{run}/out",
                                    f"{run}/checkpoint", ingestion_date=FIXED_STAMP).awaitTermination()
    return spark.read.schema(schemas.DETECTION_SCHEMA).parquet(f"{run}/out")


def run_stream_enrich_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Stream detector boxes through enrichment against the stored frames."""
    run = run_dir(spark, "stream_enrich_boxes")
    stream_tables.enrich_stream(spark, table_glob(root, "raw_boxes"), frames(spark, root), f"{run}/out",
                                f"{run}/checkpoint", ingestion_date=FIXED_STAMP).awaitTermination()
    return feeds.read_batch_outputs(spark, f"{run}/out", schemas.DETECTION_SCHEMA)


CLASS_COUNTS = "class_name string, total_objects bigint"
WINDOW_COUNTS = "source_id string, batch_window_start int, batch_window_end int, total_objects bigint"


def schemas_of(ddl_text: str):
    """Struct schema of a DDL column list."""
    from pyspark.sql.types import StructType

    return StructType.fromDDL(ddl_text)
