"""Consistency checks over feeds, stored tables and the ledger of loaded ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framewise.functions.color import UNKNOWN_COLOR, nearest_color
from framewise.functions.geometry import position_region
from framewise.functions.identity import detection_id, stamp_hour, stamp_seconds
from framewise.operators.ordered import max_before
from framewise.schemas import BATCH_KEY, DETECTION_COLUMNS

LATE_AFTER_SECONDS = 3600


def verify_detection_ids(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored rows whose id differs from the one recomputed from its parts.

    ``tables`` maps a label (such as 'final', 'staging') to a stored table.
    """
    parts = []
    for label, det in tables.items():
        expected = detection_id(F.col("source_id"), F.col("frame_number"),
                                F.col("local_object_id"), F.col("class_id"))
        parts.append(det.select(F.lit(label).alias("table"), "detection_id", expected.alias("expected_id")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.filter(F.col("expected_id").isNull() | (F.col("expected_id") != F.col("detection_id")))


def ledger_reconciliation(ledger: DataFrame, stored: list[DataFrame]) -> DataFrame:
    """Ids in the ledger but in no table ('orphan'), or stored but unrecorded."""
    recorded = ledger.select("detection_id").filter(F.col("detection_id").isNotNull()).distinct()
    tables = stored[0].select("detection_id")
    for s in stored[1:]:
        tables = tables.unionByName(s.select("detection_id"))
    held = tables.filter(F.col("detection_id").isNotNull()).distinct()
    both = recorded.withColumn("_l", F.lit(True)).join(held.withColumn("_t", F.lit(True)), "detection_id", "full")
    status = F.when(F.col("_t").isNull(), F.lit("orphan")).when(F.col("_l").isNull(), F.lit("unrecorded"))
    return both.select("detection_id", status.alias("status")).filter(F.col("status").isNotNull())


def merge_rank(stamp: Column, from_staging: Column) -> Column:
    """Ordering of rows competing for one id: latest stamp, null lowest, staging on ties."""
    return F.struct(stamp.isNotNull().alias("has_stamp"), F.coalesce(stamp, F.lit("")).alias("stamp"),
                    from_staging.cast("int").alias("staging"))


def merge_change_summary(final: DataFrame, staging: DataFrame) -> DataFrame:
    """How a latest-wins merge treats each id: insert, untouched, replace or keep."""
    rows = final.select("detection_id", "ingestion_date", F.lit(False).alias("_s")).unionByName(
        staging.select("detection_id", "ingestion_date", F.lit(True).alias("_s"))
    )
    per_id = rows.groupBy("detection_id").agg(
        F.max(F.col("_s").cast("int")).alias("in_staging"),
        F.min(F.col("_s").cast("int")).alias("only_staging"),
        F.max(merge_rank(F.col("ingestion_date"), F.col("_s"))).alias("best"),
    )
    outcome = (
        F.when(F.col("only_staging") == 1, F.lit("insert"))
        .when(F.col("in_staging") == 0, F.lit("untouched"))
        .when(F.col("best.staging") == 1, F.lit("replace"))
        .otherwise(F.lit("keep"))
    )
    return per_id.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("ids"))


def duplicate_id_report(feed: DataFrame) -> DataFrame:
    """Ids arriving more than once in the raw feed: copies, versions, first and last seq."""
    version = F.struct(*[F.col(c) for c in DETECTION_COLUMNS])
    return (
        feed.filter(F.col("detection_id").isNotNull())
        .groupBy("detection_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
        )
        .filter(F.col("copies") >= 2)
    )


def late_arrivals(feed: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Rows whose stamp is more than ``late_after`` seconds older than an earlier arrival's."""
    stamped = feed.select("ingest_seq", "detection_id", "ingestion_date",
                          stamp_seconds(F.col("ingestion_date")).alias("_sec"))
    with_high = max_before(stamped, "ingest_seq", "_sec", "_high")
    lag = F.col("_high") - F.col("_sec")
    return with_high.filter(F.col("_sec").isNotNull() & (lag > late_after)).select(
        "ingest_seq", "detection_id", "ingestion_date", lag.cast("long").alias("lag_seconds")
    )


def ingestion_volume_by_hour(feed: DataFrame) -> DataFrame:
    """Rows and distinct ids per hour of the ingestion stamp."""
    return (
        feed.select(stamp_hour(F.col("ingestion_date")).alias("hour"), "detection_id")
        .filter(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("detection_id").alias("distinct_ids"))
    )


def _check(name: str, inputs: list[str], ok: Column) -> tuple[str, Column, Column]:
    any_null = F.lit(False)
    for c in inputs:
        any_null = any_null | F.col(c).isNull()
    return name, any_null, ok


def derived_column_audit(det: DataFrame) -> DataFrame:
    """Per derived column, how many rows agree with the values they come from."""
    c = F.col
    frame_area = c("frame_width").cast("long") * c("frame_height").cast("long")
    want_ratio = F.when(frame_area > 0, c("area_pixels").cast("double") / frame_area).otherwise(F.lit(0.0))
    start = F.when(c("source_type") == "image", F.lit(0.0)).otherwise(F.floor(c("timestamp_sec") / 10.0) * 10.0)
    empty = (c("width") == 0) | (c("height") == 0)
    color_ok = F.when(
        empty,
        (c("dominant_color_name") == UNKNOWN_COLOR) & (c("dom_r") == 0) & (c("dom_g") == 0) & (c("dom_b") == 0),
    ).otherwise(c("dominant_color_name") == nearest_color(c("dom_r"), c("dom_g"), c("dom_b")))
    checks = [
        _check("width", ["width", "x_min", "x_max"], c("width") == F.greatest(F.lit(0), c("x_max") - c("x_min"))),
        _check("height", ["height", "y_min", "y_max"], c("height") == F.greatest(F.lit(0), c("y_max") - c("y_min"))),
        _check("area", ["area_pixels", "width", "height"],
               c("area_pixels").cast("long") == c("width").cast("long") * c("height").cast("long")),
        _check("ratio", ["bbox_area_ratio", "area_pixels", "frame_width", "frame_height"],
               F.abs(c("bbox_area_ratio") - want_ratio) <= 1e-8),
        _check("center", ["center_x", "center_y", "x_min", "y_min", "width", "height"],
               (F.abs(c("center_x") - (c("x_min") + c("width") / 2.0)) <= 1e-4)
               & (F.abs(c("center_y") - (c("y_min") + c("height") / 2.0)) <= 1e-4)),
        _check("region", ["position_region", "center_x_norm", "center_y_norm"],
               c("position_region") == position_region(c("center_x_norm"), c("center_y_norm"))),
        _check("color", ["dominant_color_name", "dom_r", "dom_g", "dom_b", "width", "height"], color_ok),
        _check("window", ["batch_window_start", "batch_window_end", "source_type", "timestamp_sec"],
               (c("batch_window_start").cast("double") == start)
               & (c("batch_window_end").cast("long") == start.cast("long") + 10)),
    ]
    aggs = []
    for name, null, ok in checks:
        aggs += [
            F.count_if(null).alias(f"{name}__null"),
            F.count_if(~null).alias(f"{name}__checked"),
            F.count_if(~null & ~F.coalesce(ok, F.lit(False))).alias(f"{name}__bad"),
        ]
    wide = det.agg(*aggs)
    stacked = ", ".join(
        f"'{n}', `{n}__checked`, `{n}__bad`, `{n}__null`" for n, _, _ in checks
    )
    return wide.selectExpr(
        f"stack({len(checks)}, {stacked}) AS (check, rows_checked, rows_mismatched, rows_null)"
    )


def stale_staging_batches(staging: DataFrame, final: DataFrame) -> DataFrame:
    """Staged window batches with ids that the final table lacks, and how many."""
    staged = staging.groupBy(*BATCH_KEY, "detection_id").agg(F.max("ingestion_date").alias("stamp"))
    published = final.select("detection_id").distinct().withColumn("published", F.lit(True))
    return staged.join(published, "detection_id", "left").groupBy(*BATCH_KEY).agg(
        F.count("detection_id").alias("staged_ids"),
        F.count_if(F.col("published").isNull()).alias("missing_ids"),
        F.max("stamp").alias("last_staged"),
    ).where("missing_ids > 0")
