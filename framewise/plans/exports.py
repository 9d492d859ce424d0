"""Writing results: detection CSV exports, sales aggregates, quarantine, ledger copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.operators import sales
from framewise.operators.cleaning import reject_quarantine
from framewise.plans.storage import NO_TEXT, new_id, path_exists
from framewise.schemas import DETECTION_COLUMNS, DETECTION_SCHEMA
from framewise.sources.detections import detection_text

EXPORT_OPTIONS: dict[str, str] = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_detections_csv(det: DataFrame, path: str, mode: str = "overwrite") -> bool:
    """Write the 33 detection columns as CSV with a header line per file.

    Fields holding commas, quotes or line breaks are quoted with doubled inner
    quotes; nulls are empty fields.  ``mode`` is 'overwrite' or 'append'.  An
    empty input returns False and writes no rows; 'overwrite' still clears earlier ones.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    rows = det.select(*DETECTION_COLUMNS)
    filled = not rows.isEmpty()
    if not filled and (mode == "append" or not path_exists(det.sparkSession, path)):
        return False
    w = rows.write.mode(mode)
    for k, v in EXPORT_OPTIONS.items():
        w = w.option(k, v)
    w.csv(path)
    return filled


def read_detections_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the stored column types."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], DETECTION_SCHEMA)
    r = spark.read.schema(DETECTION_SCHEMA).option("multiLine", "true").option("nullValue", NO_TEXT)
    for k, v in EXPORT_OPTIONS.items():
        r = r.option(k, v)
    return r.csv(path)


def write_sales_results(orders: DataFrame, output: str) -> DataFrame:
    """Validate, filter once, write the three aggregates as Parquet; return the audit row.

    The kept rows are persisted so the filter runs once for the three writes.
    Each aggregate is small (one row per group), so it is written as one file.
    """
    orders = sales.validate_sales(orders)
    kept = sales.shipped_sales(orders).persist()
    try:
        results = {
            "sales_by_product": sales.sales_by_product(kept),
            "sales_by_country_year": sales.sales_by_country_year(kept),
            "sales_by_dealsize": sales.sales_by_dealsize(kept),
        }
        for name, df in results.items():
            df.coalesce(1).write.mode("overwrite").option("compression", "snappy").parquet(f"{output}/{name}")
    finally:
        kept.unpersist()
    return sales.sales_filter_audit(orders)


def write_quarantine(feed: DataFrame, folder: str) -> DataFrame:
    """Write every row of a raw feed that cleaning drops, its columns as they arrived and the reason, as Parquet.

    Returns the table read back.
    """
    spark = feed.sparkSession
    reasons = reject_quarantine(detection_text(feed)).select("ingest_seq", "reason")
    feed.join(reasons, "ingest_seq").select("ingest_seq", *DETECTION_COLUMNS, "reason").write.mode(
        "errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def compact_ledger(spark: SparkSession, ledger: DataFrame, ledger_root: str) -> str:
    """Write one row per distinct non-null id into a new ledger version; return its folder.

    Callers switch to the new folder only after this returns, so readers never
    see a half-written ledger.
    """
    folder = f"{ledger_root}/v-{new_id()}"
    ids = ledger.select("detection_id").filter(F.col("detection_id").isNotNull()).distinct()
    ids.write.mode("errorifexists").parquet(folder)
    return folder
