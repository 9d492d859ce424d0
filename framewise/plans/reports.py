"""Run reports: feed validation and a run summary as (section, item, value) rows.

Every figure is an aggregation that runs on the cluster; only the small summary
is collected, to render it as Markdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.schemas import BATCH_KEY, FEED_REQUIRED
from framewise.sources.media import media_inventory

EMPTY_LABEL = "SIN_VALOR"
FIRST_SOURCES = 30


def validate_detections(spark: SparkSession, path: str, reader=None) -> DataFrame:
    """Three checks of a detection feed: it exists, has the key columns, has rows.

    ``reader`` turns the path into a DataFrame (default: Parquet).
    """
    read = reader or (lambda p: spark.read.parquet(p))
    try:
        feed = read(path)
        exists = True
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        feed, exists = None, False
    rows = [("exists", exists, "")]
    if feed is None:
        rows += [("columns", False, ", ".join(sorted(FEED_REQUIRED))), ("rows", False, "0")]
        return spark.createDataFrame(rows, "check string, passed boolean, detail string")
    missing = sorted(c for c in FEED_REQUIRED if c not in feed.columns)
    rows.append(("columns", not missing, ", ".join(missing)))
    checks = spark.createDataFrame(rows, "check string, passed boolean, detail string")
    counted = feed.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("rows").alias("check"), (F.col("n") >= 1).alias("passed"), F.col("n").cast("string").alias("detail")
    )
    return checks.unionByName(counted)


def _value_counts(feed: DataFrame, column: str) -> DataFrame:
    label = F.when(F.col(column).isNull() | (F.col(column) == ""), F.lit(EMPTY_LABEL)).otherwise(F.col(column))
    return feed.groupBy(label.alias("item")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(column).alias("section"), "item", F.col("n").cast("string").alias("value")
    )


def run_summary(feed: DataFrame, media: DataFrame, staging: DataFrame) -> DataFrame:
    """(section, item, value) rows summarising one run over the raw, uncleaned feed."""
    spark = feed.sparkSession
    source = F.col("source_id")
    named = source.isNotNull() & (source != "")
    dataset = feed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(named, source)).alias("sources"),
    ).selectExpr("stack(2, 'rows', CAST(rows AS STRING), 'sources', CAST(sources AS STRING)) AS (item, value)")
    dataset = dataset.select(F.lit("dataset").alias("section"), "item", "value")
    firsts = (
        feed.select(source.alias("s")).filter(F.col("s").isNotNull() & (F.col("s") != "")).distinct()
        .orderBy(F.col("s").asc()).limit(FIRST_SOURCES)
    )
    order = Window.orderBy(F.col("s").asc())
    # The window sees at most FIRST_SOURCES rows (after the limit).
    firsts = firsts.select(
        F.lit("first_sources").alias("section"),
        F.row_number().over(order).cast("string").alias("item"),
        F.col("s").alias("value"),
    )
    inventory = media_inventory(media).selectExpr(
        "stack(2, 'images', CAST(images AS STRING), 'videos', CAST(videos AS STRING)) AS (item, value)"
    ).select(F.lit("media").alias("section"), "item", "value")
    batch = F.to_json(F.struct(*[F.col(c) for c in BATCH_KEY]))
    stage = staging.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(batch).alias("batches")).selectExpr(
        "stack(2, 'rows', CAST(rows AS STRING), 'batches', CAST(batches AS STRING)) AS (item, value)"
    ).select(F.lit("staging").alias("section"), "item", "value")
    parts = [dataset, _value_counts(feed, "source_type"), _value_counts(feed, "class_name"), firsts, inventory, stage]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def render_markdown(summary: DataFrame, preview: DataFrame | None = None, title: str = "Run report") -> str:
    """The summary (and an optional preview of the final table) as Markdown text."""
    lines = [f"# {title}", ""]
    rows = summary.collect()
    sections: dict[str, list] = {}
    for r in rows:
        sections.setdefault(r["section"], []).append((r["item"], r["value"]))
    for section, items in sections.items():
        lines += [f"## {section}", "", "| item | value |", "|---|---|"]
        if section in ("source_type", "class_name"):
            items = sorted(items, key=lambda kv: (-int(kv[1]), kv[0]))
        for k, v in items:
            lines.append(f"| {k} | {v} |")
        lines.append("")
    if preview is not None:
        cols = preview.columns
        lines += ["## preview", "", "| " + " | ".join(cols) + " |", "|" + "---|" * len(cols)]
        for r in preview.collect():
            lines.append("| " + " | ".join("" if v is None else str(v) for v in r) + " |")
        lines.append("")
    return "\n".join(lines)


def write_report(spark: SparkSession, text: str, path: str) -> None:
    """Write the report text as a single text file under path."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)
