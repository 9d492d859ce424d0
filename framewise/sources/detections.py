"""Raw detection feeds: CSV files or tables whose detection columns are text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.functions.parsing import null_if_token_sql, quoted
from framewise.schemas import DETECTION_COLUMNS, require_columns


def detection_text(raw: DataFrame, seq_column: str = "ingest_seq", also: Sequence[str] = ()) -> DataFrame:
    """Project a raw feed to ``ingest_seq`` plus the 33 detection columns as text.

    Missing-value tokens become null; every other value is kept byte for byte.
    Extra columns other than those in ``also`` are dropped; a missing detection column raises ValueError.
    """
    require_columns(raw.columns, DETECTION_COLUMNS + [seq_column], "detection feed")
    exprs = [f"CAST({quoted(seq_column)} AS BIGINT) AS ingest_seq"]
    exprs += [f"{null_if_token_sql(f'CAST({quoted(c)} AS STRING)')} AS {quoted(c)}" for c in DETECTION_COLUMNS]
    return raw.selectExpr(*exprs, *[quoted(c) for c in also])


def read_detections_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read detection CSV files with a header, every column as text.

    Quoted fields use doubled quotes.  ``ingest_seq`` numbers rows in arrival
    order (file path, then position in the file) from 0, so "first copy" is well
    defined.  Offsets come from a per-split row count, a table with one row per
    file split, so no step sorts the feed itself.  A missing path raises.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_block_start").alias("_block"))
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    splits = raw.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first_pos")
    )
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(order), F.lit(0)))
    numbered = raw.join(offsets.drop("_rows"), ["_file", "_block"]).withColumn(
        "ingest_seq", F.col("_offset") + F.col("_pos") - F.col("_first_pos")
    )
    return numbered.drop("_file", "_block", "_pos", "_offset", "_first_pos")


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a dealer order CSV with a header, inferring column types from the data."""
    return spark.read.option("header", True).option("inferSchema", True).option("escape", '"').csv(path)
