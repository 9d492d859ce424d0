"""Streaming jobs that keep tables current: latest-wins merge and box enrichment.

Both run each micro-batch as an ordinary batch job inside ``foreachBatch``.
A merge batch publishes a whole new version of the final table and switches
the catalog to it only after the write succeeded, so readers never see half a
batch; replaying a batch merges the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from framewise.operators.frames import enrich_boxes
from framewise.plans.storage import new_id
from framewise.plans.warehouse import has_unique_ids, publish_merge
from framewise.schemas import CLEAN_SCHEMA
from framewise.streaming.feeds import _start, batch_folder


def merge_stream(spark: SparkSession, staging_source: str, final_name: str, versions_root: str,
                 checkpoint: str, files_per_batch: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Upsert staging rows into the final table as they arrive, latest row per id winning.

    A final table that may hold ids more than once is cleaned first, so that it is
    right even if no staging row ever arrives.
    """
    if not has_unique_ids(spark, final_name):
        publish_merge(spark, final_name, spark.createDataFrame([], CLEAN_SCHEMA), versions_root)
    reader = spark.readStream.schema(CLEAN_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    staged = reader.parquet(staging_source)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.checkpoint(eager=True)
        if rows.isEmpty():
            return
        publish_merge(spark, final_name, rows, versions_root, version=f"{batch_id:012d}-{new_id()}")

    return _start(staged, checkpoint, sink, available_now=available_now)


def enrich_stream(spark: SparkSession, boxes_source: str, frames: DataFrame, output: str,
                  checkpoint: str, ingestion_date: str | None = None, schema=None,
                  files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Enrich detector boxes into detections as they arrive; frames are a fixed table."""
    reader = spark.readStream.schema(schema or spark.read.parquet(boxes_source).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    boxes = reader.parquet(boxes_source)

    def sink(batch: DataFrame, batch_id: int) -> None:
        enrich_boxes(batch, frames, ingestion_date=ingestion_date).write.mode("overwrite").parquet(
            batch_folder(output, batch_id)
        )

    return _start(boxes, checkpoint, sink, available_now=available_now)


def stream_detections(spark: SparkSession, frames_source: str, model_factory, output: str, checkpoint: str,
                      every_n: int = 5, min_confidence: float = 0.35, ingestion_date: str | None = None,
                      files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Sample, detect, enrich and append an unbounded feed of frames (for example a camera).

    Frames arrive as Parquet files with the frame columns; detection runs in
    the task holding each frame, and the Parquet file sink with its checkpoint
    appends every detection exactly once across restarts.
    """
    from framewise.operators.detect import detect_objects, enrich_detected
    from framewise.operators.frames import sample_frames
    from framewise.schemas import FRAME_SCHEMA

    reader = spark.readStream.schema(FRAME_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    frames = sample_frames(reader.parquet(frames_source), every_n)
    rows = enrich_detected(detect_objects(frames, model_factory, min_confidence), ingestion_date)
    w = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(output)
