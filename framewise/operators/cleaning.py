"""Cleaning raw detection text into typed, deduplicated, rule-checked rows.

Steps, in order: drop rows missing a key; keep each id's first arrival (lowest
``ingest_seq``); coerce numbers and flags; drop rows breaking the box and
confidence rules; add 10-second window bounds.  Because deduplication comes
before the rules, an invalid first copy removes its id even when a later copy
would pass.

Scale notes.  Keeping the first copy is a top-1-per-key window, which Spark
plans as a partial ``WindowGroupLimit`` before the shuffle: every map task
reduces a hot id to one row before anything moves.  Tagging every row with
its fate instead joins on ``(detection_id, ingest_seq)``; since ``ingest_seq``
is unique, rows of a hot id hash to many partitions rather than one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.functions.identity import window_start, WINDOW_SECONDS
from framewise.functions.parsing import (
    double_of_parsed_sql,
    flag_sql,
    int_of_parsed_sql,
    parse_number_sql,
    quoted,
)
from framewise.schemas import (
    CLEAN_COLUMNS,
    DETECTION_COLUMNS,
    DOUBLE_COLUMNS,
    FLAG_COLUMNS,
    INT_COLUMNS,
    KEY_COLUMNS,
)

REASON_MISSING_KEY = "missing_key"
REASON_DUPLICATE = "duplicate"
REASON_RULE = "rule"


def has_keys() -> Column:
    """True when none of the key columns is null."""
    cond = F.lit(True)
    for c in KEY_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


NUMERIC_COLUMNS = INT_COLUMNS + DOUBLE_COLUMNS


def typed_exprs(prefix: str = "") -> list[str]:
    """SQL for the coerced 33 detection columns, in column order.

    Numeric columns are read from ``_num_<name>``, the parsed double that
    ``with_parsed_numbers`` adds once per column, so the number pattern is
    matched once per value however often the result is used.
    """
    out = []
    for c in DETECTION_COLUMNS:
        if c in INT_COLUMNS:
            expr = int_of_parsed_sql(quoted(f"_num_{c}"))
        elif c in DOUBLE_COLUMNS:
            expr = double_of_parsed_sql(quoted(f"_num_{c}"))
        elif c in FLAG_COLUMNS:
            expr = flag_sql(quoted(c))
        else:
            expr = quoted(c)
        out.append(f"{expr} AS {quoted(prefix + c)}")
    return out


def with_parsed_numbers(text: DataFrame) -> DataFrame:
    """Add ``_num_<name>``: the double value of each numeric text column, or null."""
    return text.selectExpr("*", *[f"{parse_number_sql(quoted(c))} AS {quoted('_num_' + c)}" for c in NUMERIC_COLUMNS])


def typed(text: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Text rows coerced to the 33 stored types (plus any ``keep`` columns first)."""
    return with_parsed_numbers(text).selectExpr(*[quoted(k) for k in keep or []], *typed_exprs())


def passes_rules(df_typed_prefix: str = "") -> Column:
    """Confidence within [0, 1] and a box with positive extent in both axes."""
    p = df_typed_prefix
    conf = F.col(f"{p}confidence")
    return (
        conf.between(0.0, 1.0)
        & (F.col(f"{p}width") > 0)
        & (F.col(f"{p}height") > 0)
        & (F.col(f"{p}x_max") > F.col(f"{p}x_min"))
        & (F.col(f"{p}y_max") > F.col(f"{p}y_min"))
    )


def with_windows(typed: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Append batch_window_start and batch_window_end (start + window length)."""
    start = window_start(F.col("timestamp_sec"), F.col("source_type"), seconds)
    return typed.withColumn("batch_window_start", start).withColumn(
        "batch_window_end", F.col("batch_window_start") + F.lit(seconds)
    )


def first_copies(text: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rows with all keys present, one per detection_id (and ``within`` columns): its lowest ingest_seq."""
    keyed = text.filter(has_keys())
    w = Window.partitionBy("detection_id", *within).orderBy(F.col("ingest_seq").asc())
    return (
        keyed.withColumn("_copy", F.row_number().over(w))
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )


def clean_detections(text: DataFrame, seconds: int = WINDOW_SECONDS, within: Sequence[str] = ()) -> DataFrame:
    """The 35 clean columns for raw text rows (``ingest_seq`` plus 33 text columns).

    With ``within``, such as a delivery's name, each of its values is cleaned like a
    feed of its own; these columns are returned as well.
    """
    valid = typed(first_copies(text, within), keep=list(within)).filter(passes_rules())
    return with_windows(valid, seconds).select(*CLEAN_COLUMNS, *within)


def tag_drop_reason(text: DataFrame) -> DataFrame:
    """Every raw row with ``drop_reason``: the first cleaning step that drops it.

    Null for rows that survive.  The first copy of each id is found with a
    partially aggregated ``min`` and joined back on ``(detection_id, ingest_seq)``.
    """
    keyed = text.filter(has_keys())
    firsts = keyed.groupBy("detection_id").agg(F.min("ingest_seq").alias("ingest_seq"))
    firsts = firsts.withColumn("_first", F.lit(True))
    joined = with_parsed_numbers(text.join(firsts, ["detection_id", "ingest_seq"], "left"))
    checked = joined.selectExpr("ingest_seq", "_first", *[quoted(c) for c in DETECTION_COLUMNS], *typed_exprs("_t_"))
    reason = (
        F.when(~has_keys(), F.lit(REASON_MISSING_KEY))
        .when(F.col("_first").isNull(), F.lit(REASON_DUPLICATE))
        .when(~passes_rules("_t_"), F.lit(REASON_RULE))
    )
    return checked.select("ingest_seq", *DETECTION_COLUMNS, reason.alias("drop_reason"))


def cleaning_funnel(text: DataFrame) -> DataFrame:
    """One row: initial, null_keys, duplicates, rule_rejects, valid.

    A single aggregation over the tagged rows; every row counts at the first
    step that drops it, so the four outcome counts sum to ``initial``.
    """
    tagged = tag_drop_reason(text)
    r = F.col("drop_reason")
    return tagged.agg(
        F.count(F.lit(1)).alias("initial"),
        F.count_if(r == REASON_MISSING_KEY).alias("null_keys"),
        F.count_if(r == REASON_DUPLICATE).alias("duplicates"),
        F.count_if(r == REASON_RULE).alias("rule_rejects"),
        F.count_if(r.isNull()).alias("valid"),
    )


def reject_quarantine(text: DataFrame) -> DataFrame:
    """Every dropped raw row with its reason and all raw columns."""
    tagged = tag_drop_reason(text)
    return tagged.filter(F.col("drop_reason").isNotNull()).withColumnRenamed("drop_reason", "reason")


def source_quality_scores(text: DataFrame) -> DataFrame:
    """Per non-null source_id: rows, rejected rows and their share."""
    tagged = tag_drop_reason(text).filter(F.col("source_id").isNotNull())
    agg = tagged.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("drop_reason").isNotNull()).alias("rejected"),
    )
    return agg.withColumn("reject_share", F.col("rejected") / F.col("rows"))
