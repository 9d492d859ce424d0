"""Streaming jobs over a raw detection feed arriving as files.

The feed arrives in ``ingest_seq`` order, split into any number of
micro-batches, with stops and restarts.  Results equal the batch jobs over the
whole feed, whatever the split:

* ``first_arrival_updates`` is a native streaming aggregation keeping, per
  detection_id, the copy with the lowest ``ingest_seq``.  Keys live in the
  state store of the query's checkpoint, so they survive restarts, and never
  expire, as the feed promises no bound on how late a copy can arrive.  An id
  is passed on only in the micro-batch where it first appears.
* Sinks are ``foreachBatch`` writes into folders named by the batch id,
  overwritten when Spark replays a batch after a failure, so a replay writes
  the same rows again instead of adding them twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from framewise.operators.cleaning import has_keys, passes_rules, typed, with_windows
from framewise.plans.loading import new_rows, write_window_batches
from framewise.plans.storage import path_exists
from framewise.schemas import CLEAN_COLUMNS, DETECTION_COLUMNS, RAW_TEXT_SCHEMA
from framewise.sources.detections import detection_text

RAW_COLUMNS = ["ingest_seq"] + DETECTION_COLUMNS


def feed_stream(spark: SparkSession, path: str, schema=RAW_TEXT_SCHEMA,
                files_per_batch: int | None = None) -> DataFrame:
    """The raw feed (Parquet files under path, or a glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def first_arrival_updates(stream: DataFrame, key_filter=None) -> DataFrame:
    """Streaming aggregation per detection_id: its lowest-ingest_seq row so far.

    The state store keeps one row per id.  ``first_ts`` is the timestamp of
    the micro-batch in which the id first appeared and ``batch_ts`` that of the
    current one, so ``first_ts == batch_ts`` marks an id's first batch.  Rows
    with a null detection_id, or failing ``key_filter``, never take part.
    """
    rows = stream.filter(F.col("detection_id").isNotNull())
    if key_filter is not None:
        rows = rows.filter(key_filter)
    row = F.struct(*[F.col(c) for c in rows.columns])
    stamped = rows.select("detection_id", "ingest_seq", row.alias("_row"),
                          F.current_timestamp().alias("_batch_ts"))
    return stamped.groupBy("detection_id").agg(
        F.min_by(F.col("_row"), F.col("ingest_seq")).alias("first"),
        F.min("_batch_ts").alias("first_ts"),
        F.max("_batch_ts").alias("batch_ts"),
    )


def new_arrivals(updates: DataFrame, columns: list[str]) -> DataFrame:
    """From one micro-batch of updates, the first rows of ids first seen in it."""
    return updates.filter(F.col("first_ts") == F.col("batch_ts")).select(
        *[F.col(f"first.{c}").alias(c) for c in columns]
    )


def check_batch_clock(spark: SparkSession, updates: DataFrame, log_dir: str, batch_id: int) -> None:
    """Record this batch's timestamp; fail if it does not follow the previous batch's.

    First batches are told apart by timestamp, so two batches sharing one
    could pass an id on twice; this turns that into an error instead.
    """
    ts = updates.agg(F.max("batch_ts").alias("ts")).first()["ts"]
    if ts is None:
        return
    if batch_id > 0 and path_exists(spark, log_dir):
        earlier = spark.read.parquet(log_dir).filter(F.col("batch_id") < batch_id)
        last = earlier.agg(F.max("ts").alias("ts")).first()["ts"]
        if last is not None and last >= ts:
            raise RuntimeError(f"micro-batch {batch_id} has timestamp {ts}, not after {last}")
    spark.createDataFrame([(ts,)], "ts timestamp").write.mode("overwrite").parquet(
        f"{log_dir}/batch_id={batch_id}"
    )


def clean_new_arrivals(updates: DataFrame) -> DataFrame:
    """Cleaned detections of the ids first seen in a micro-batch (first copy must be valid)."""
    firsts = new_arrivals(updates, RAW_COLUMNS)
    valid = typed(firsts).filter(passes_rules())
    return with_windows(valid).select(*CLEAN_COLUMNS)


def _start(df: DataFrame, checkpoint: str, sink, name: str | None = None,
           available_now: bool = True, output_mode: str = "append") -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).foreachBatch(sink)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _updates_sink(spark: SparkSession, checkpoint: str, handle):
    """foreachBatch function: fix the batch once, check its clock, then handle it."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.checkpoint(eager=True)
        check_batch_clock(spark, rows, f"{checkpoint}/batch_clock", batch_id)
        handle(rows, batch_id)

    return sink


def dedup_feed(spark: SparkSession, source: str, output: str, checkpoint: str,
               files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream the feed's first arrival of each id, raw columns unchanged, into output."""
    updates = first_arrival_updates(feed_stream(spark, source, files_per_batch=files_per_batch))

    def handle(rows: DataFrame, batch_id: int) -> None:
        new_arrivals(rows, RAW_COLUMNS).write.mode("overwrite").parquet(batch_folder(output, batch_id))

    return _start(updates, checkpoint, _updates_sink(spark, checkpoint, handle),
                  available_now=available_now, output_mode="update")


def read_batch_outputs(spark: SparkSession, output: str, schema) -> DataFrame:
    """Rows written by a per-batch sink, without the batch folder column."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(output).select(*[f.name for f in schema.fields])


def incremental_load_stream(spark: SparkSession, source: str, ledger: DataFrame, staging_dir: str,
                            ledger_dir: str, checkpoint: str, files_per_batch: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Load each id at most once into staging as feed files arrive; record loaded ids.

    ``ledger`` is the ledger at start.  Every id seen is remembered in the
    query's state, loaded or not, so a later valid copy never loads an id whose
    first copy failed.  Each micro-batch writes its window batches to
    ``load=stream-<batch id>`` of staging, then its ids to the same name in the
    ledger folder; a replayed batch overwrites both with the same rows.
    """
    text = detection_text(feed_stream(spark, source, files_per_batch=files_per_batch))
    updates = first_arrival_updates(text, has_keys())

    def handle(rows: DataFrame, batch_id: int) -> None:
        fresh = new_rows(clean_new_arrivals(rows), ledger).checkpoint(eager=True)
        if fresh.isEmpty():
            return
        name = f"load=stream-{batch_id:012d}"
        write_window_batches(fresh, f"{staging_dir}/{name}", mode="overwrite")
        fresh.select("detection_id").write.mode("overwrite").parquet(f"{ledger_dir}/{name}")

    return _start(updates, checkpoint, _updates_sink(spark, checkpoint, handle),
                  available_now=available_now, output_mode="update")


def running_counts(spark: SparkSession, source: str, keys: list[str], output: str, checkpoint: str,
                   video_only: bool = False, files_per_batch: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Running detection counts per key over the cleaned stream.

    Each micro-batch writes the counts of the ids it saw first, tagged by its
    batch id; a group's running count is the sum over batches.  A replayed
    batch overwrites its own partial counts, so nothing is counted twice.
    """
    text = detection_text(feed_stream(spark, source, files_per_batch=files_per_batch))
    updates = first_arrival_updates(text, has_keys())

    def handle(rows: DataFrame, batch_id: int) -> None:
        clean = clean_new_arrivals(rows)
        if video_only:
            clean = clean.filter(F.col("source_type") == "video")
        partial = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_objects"))
        partial.write.mode("overwrite").parquet(batch_folder(output, batch_id))

    return _start(updates, checkpoint, _updates_sink(spark, checkpoint, handle),
                  available_now=available_now, output_mode="update")


def current_counts(spark: SparkSession, output: str, keys: list[str], schema) -> DataFrame:
    """The running count of every group written by ``running_counts``."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(output)
    summed = rows.groupBy(*keys).agg(F.sum("total_objects").cast("long").alias("total_objects"))
    return summed.select(*[f.name for f in schema.fields])
