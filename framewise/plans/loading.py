"""Loading cleaned detections into staging in window batches, exactly once per id.

A load works in four steps:

1. clean the feed and keep rows whose id is not in the ledger (anti join);
2. fix those rows, so that they are never looked up again in a ledger that
   already holds them;
3. write them as window batches into a new ``load=<id>`` folder of staging, with
   an index from each (source_type, source_id, window) to its file;
4. only then append their ids to the ledger under the same load id.

A crash between 3 and 4 leaves a load folder with no ledger part; the next
load first records the ids of such folders (``recover_ledger``), so nothing
is loaded twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.functions.identity import batch_name
from framewise.operators.cleaning import clean_detections
from framewise.plans.storage import (
    child_folders,
    csv_reader,
    csv_writer,
    new_id,
    path_exists,
    read_ids,
)
from framewise.schemas import BATCH_KEY, CLEAN_COLUMNS, CLEAN_SCHEMA
from framewise.session import cut_lineage
from framewise.sources.staging_files import broken_records, recovered_rows, staging_records

#: Rows in a staged file, about (some 150 MB of text).
FILE_ROWS = 500_000
#: Cleaned rows up to which a load takes their ids to the ledger instead of shuffling the ledger.
FEW_ROWS = 1_000_000
#: Folder of a load's batch index; readers of the staged rows pass over names that start with '_'.
INDEX = "_batches"


def batch_digest() -> Column:
    """A digest of the exact batch key, so that keys which differ only by a separator stay apart."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in BATCH_KEY])), 256)


def write_window_batches(rows: DataFrame, folder: str, mode: str = "errorifexists",
                         file_rows: int = FILE_ROWS) -> None:
    """Write clean rows as headerless 35-column CSV with an index of the batches in each file.

    The number of files follows the number of rows, not that of batches: a batch goes
    whole into one file, next to others, and only one of more than ``file_rows`` rows is
    spread over several.  Within a file the rows of a batch stand together.
    """
    spark = rows.sparkSession
    keyed = rows.select(*CLEAN_COLUMNS, batch_digest().alias("_batch"))
    sizes = keyed.groupBy("_batch").agg(F.count(F.lit(1)).alias("_rows"))
    total, largest = sizes.agg(F.sum("_rows"), F.max("_rows")).first()
    files = max(1, -(-(total or 0) // file_rows))
    salt = F.lit(0)
    if (largest or 0) > file_rows:
        # At most one entry for every file_rows rows.
        large = sizes.where(F.col("_rows") > file_rows).select("_batch", F.ceil(F.col("_rows") / file_rows).alias("_files"))
        keyed = keyed.join(F.broadcast(large), "_batch", "left")
        salt = F.pmod(F.xxhash64("detection_id"), F.coalesce("_files", F.lit(1)))
    keyed = keyed.withColumn("_salt", salt)
    # The number that hash partitioning gives, so that every task writes one file.
    spread = keyed.repartition(files, "_batch", "_salt").withColumn(
        "file", F.pmod(F.hash("_batch", "_salt"), F.lit(files))).sortWithinPartitions("file", *BATCH_KEY)
    # Static: overwriting removes all earlier batches, not only those that occur again.
    writer = csv_writer(spread.select(*CLEAN_COLUMNS, "file")).option("partitionOverwriteMode", "static")
    writer.mode(mode).partitionBy("file").csv(folder)
    index = spread.groupBy(*BATCH_KEY, "file").agg(F.count(F.lit(1)).alias("row_count"))
    index.write.mode("overwrite").parquet(f"{folder}/{INDEX}")


def batch_index(spark: SparkSession, folder: str) -> DataFrame:
    """The batches of one load: their key, the file that holds them and their rows in it."""
    return spark.read.parquet(f"{folder}/{INDEX}")


def read_batch(spark: SparkSession, folder: str, source_type: str, source_id: str, window_start: int) -> DataFrame:
    """The rows of one batch of a load, from the files that hold it and no others."""
    key = dict(zip(BATCH_KEY, (source_type, source_id, window_start)))

    def own(df: DataFrame) -> DataFrame:
        for name, value in key.items():
            df = df.where(F.col(name).eqNullSafe(F.lit(value)))
        return df

    files = [f"{folder}/file={r['file']}" for r in own(batch_index(spark, folder)).select("file").collect()]
    if not files:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return own(csv_reader(spark).csv(files)).select(*CLEAN_COLUMNS)


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of a folder of window batches (any depth), with their 35 columns."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return csv_reader(spark).csv(folder).select(*CLEAN_COLUMNS)


def batch_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per batch of a load with its name and row count, as its index lists them."""
    return batch_index(spark, folder).groupBy(*BATCH_KEY).agg(F.sum("row_count").alias("row_count")).select(
        *BATCH_KEY,
        batch_name(*[F.col(c) for c in BATCH_KEY]).alias("batch_name"),
        "row_count",
    )


def new_rows(clean: DataFrame, ledger_ids: DataFrame) -> DataFrame:
    """Clean rows whose id is not recorded; null or repeated ledger ids change nothing."""
    recorded = ledger_ids.select("detection_id").filter(F.col("detection_id").isNotNull())
    return clean.join(recorded, "detection_id", "left_anti").select(*clean.columns)


def fixed_new_rows(clean: DataFrame, ledger_ids: DataFrame, few_rows: int = FEW_ROWS) -> DataFrame:
    """The new rows among clean ones, fixed before the ledger may change.

    A load is small beside a ledger of all ids ever loaded.  Its ids are then sent to
    the ledger, which is read where it lies; only what they find there is shuffled.
    """
    clean = clean.checkpoint(eager=True)
    if clean.count() > few_rows:
        return new_rows(clean, ledger_ids).checkpoint(eager=True)
    asked = F.broadcast(clean.select("detection_id"))  # at most few_rows ids
    found = ledger_ids.select("detection_id").join(asked, "detection_id", "left_semi")
    return new_rows(clean, found.distinct().checkpoint(eager=True))


@dataclass
class LoadResult:
    """Outcome of one load: its id, the loaded rows (read back) and whether anything was written."""

    load_id: str
    rows: DataFrame
    written: bool


def recover_ledger(spark: SparkSession, staging_dir: str, ledger_dir: str) -> list[str]:
    """Record ids of staged loads that crashed before their ledger part was written."""
    staged = {n for n in child_folders(spark, staging_dir) if n.startswith("load=")}
    recorded = {n for n in child_folders(spark, ledger_dir) if n.startswith("load=")}
    missing = sorted(staged - recorded)
    for name in missing:
        ids = read_batches(spark, f"{staging_dir}/{name}").select("detection_id")
        ids.write.mode("overwrite").parquet(f"{ledger_dir}/{name}")
    return missing


def incremental_load(spark: SparkSession, text: DataFrame, staging_dir: str, ledger_dir: str,
                     dry_run: bool = False, load_id: str | None = None,
                     base_ledgers: list[str] | None = None) -> LoadResult:
    """Load the feed's new clean rows into staging and record their ids.

    ``text`` is the raw feed as text (ingest_seq plus 33 columns).  The ledger
    is ``ledger_dir`` (written here) plus any read-only ``base_ledgers``.  A
    dry run returns the rows it would load and writes nothing.
    """
    load_id = load_id or new_id()
    if not dry_run:
        recover_ledger(spark, staging_dir, ledger_dir)
    clean, recorded = clean_detections(text), read_ids(spark, ledger_dir, base_ledgers)
    if dry_run:
        return LoadResult(load_id, new_rows(clean, recorded), False)
    fixed = fixed_new_rows(clean, recorded)
    if fixed.isEmpty():
        return LoadResult(load_id, spark.createDataFrame([], CLEAN_SCHEMA), False)
    write_window_batches(fixed, f"{staging_dir}/load={load_id}")
    fixed.select("detection_id").write.mode("errorifexists").parquet(f"{ledger_dir}/load={load_id}")
    return LoadResult(load_id, read_batches(spark, f"{staging_dir}/load={load_id}"), True)


def load_summary(text: DataFrame, ledger_ids: DataFrame) -> DataFrame:
    """One row: rows read, valid, already loaded, new, and batches among the new rows."""
    clean = clean_detections(text)
    recorded = ledger_ids.select("detection_id").filter(F.col("detection_id").isNotNull()).distinct()
    marked = clean.join(recorded.withColumn("_seen", F.lit(True)), "detection_id", "left")
    key = F.when(F.col("_seen").isNull(), F.to_json(F.struct(*[F.col(c) for c in BATCH_KEY])))
    counts = marked.agg(
        F.count(F.lit(1)).alias("valid"),
        F.count_if(F.col("_seen").isNotNull()).alias("already_loaded"),
        F.count_distinct(key).alias("batches"),
    )
    read = text.agg(F.count(F.lit(1)).alias("rows_read"))
    # Two one-row results put side by side with a union and one aggregate, not a join.
    none = F.lit(None).cast("long")
    both = read.select("rows_read", none.alias("valid"), none.alias("already_loaded"), none.alias("batches")).unionByName(
        counts.select(none.alias("rows_read"), "valid", "already_loaded", "batches")
    ).agg(*[F.max(c).alias(c) for c in ("rows_read", "valid", "already_loaded", "batches")])
    return both.select(
        "rows_read", "valid", "already_loaded",
        (F.col("valid") - F.col("already_loaded")).alias("new_rows"), "batches",
    )


def full_refresh(spark: SparkSession, text: DataFrame, staging_root: str, ledger_root: str) -> tuple[str, str, DataFrame]:
    """Rebuild staging and ledger from the whole feed into new version folders.

    Earlier staged data and ids are not read.  Returns (staging folder, ledger
    folder, staged rows); callers repoint their tables to the two folders.
    """
    version = new_id()
    staging_dir = f"{staging_root}/v-{version}"
    ledger_dir = f"{ledger_root}/v-{version}"
    rows = clean_detections(text).checkpoint(eager=True)
    write_window_batches(rows, f"{staging_dir}/load={version}")
    rows.select("detection_id").write.mode("errorifexists").parquet(f"{ledger_dir}/load={version}")
    return staging_dir, ledger_dir, read_batches(spark, staging_dir)


def recover_staging(files: DataFrame, staging_dir: str, quarantine_dir: str) -> DataFrame:
    """Rebuild staging from its stored files; records with missing or extra fields go to a quarantine table.

    ``files`` has path and content.  Returns the staging rows as written.
    """
    spark = files.sparkSession
    records = cut_lineage(staging_records(files))
    broken_records(records).write.mode("errorifexists").parquet(quarantine_dir)
    write_window_batches(recovered_rows(records), f"{staging_dir}/load={new_id()}")
    return read_batches(spark, staging_dir)


def staging_inventory(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Files of a staging folder with their row counts (one row per file)."""
    if not path_exists(spark, staging_dir):
        return spark.createDataFrame([], "file string, rows bigint")
    rows = csv_reader(spark).csv(staging_dir).select(F.col("_metadata.file_path").alias("file"))
    return rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
