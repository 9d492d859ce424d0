"""Estimates that avoid shuffling every distinct value.

Distinct counts use HyperLogLog++ sketches merged map-side; quantiles use
Spark's percentile sketch; heavy sources come from a frequent-items pass whose
candidate list is bounded by 1/support, then are recounted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT_BELOW = 1000


def approx_distinct_ids(feed: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct non-null detection ids (relative std. error rsd)."""
    return feed.agg(F.approx_count_distinct("detection_id", rsd).cast("double").alias("ids_estimate"))


def approx_distinct_sources_by_class(det: DataFrame, rsd: float = 0.01,
                                     exact_below: int = EXACT_BELOW) -> DataFrame:
    """Estimated distinct sources per class; classes with a small estimate are counted exactly.

    A sketch is exact for no cardinality, so classes whose estimate is under
    ``exact_below`` are recounted from their distinct (class, source) pairs,
    which by that bound are few per class.
    """
    est = det.groupBy("class_name").agg(
        F.approx_count_distinct("source_id", rsd).alias("_est")
    )
    small = est.filter(F.col("_est") < exact_below).select("class_name")
    pairs = (
        det.select("class_name", "source_id")
        .filter(F.col("source_id").isNotNull())
        .join(small, "class_name", "left_semi")
        .distinct()
    )
    exact = pairs.groupBy("class_name").agg(F.count(F.lit(1)).alias("_exact"))
    joined = est.join(exact, "class_name", "left")
    value = F.when(F.col("_est") < exact_below, F.coalesce(F.col("_exact"), F.lit(0))).otherwise(F.col("_est"))
    return joined.select("class_name", value.cast("double").alias("sources_estimate"))


def approx_confidence_quantiles(det: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of confidence per class (actual values)."""
    q = F.percentile_approx("confidence", [0.5, 0.9, 0.99], accuracy)
    return (
        det.filter(F.col("confidence").isNotNull())
        .groupBy("class_name")
        .agg(q.alias("q"))
        .select("class_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_heavy_sources(det: DataFrame, share: float = 0.01) -> DataFrame:
    """Sources holding at least ``share`` of all rows, with their row counts.

    A frequent-items pass (merged without a shuffle) proposes at most about
    1/support candidates at a slightly lower support; each is then recounted
    exactly, so the reported counts carry no error.  Null is a source too.
    """
    support = share * 0.9
    candidates = det.stat.freqItems(["source_id"], support)
    cand = candidates.select(F.explode("source_id_freqItems").alias("source_id")).filter(
        F.col("source_id").isNotNull()
    )
    totals = det.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("source_id").isNull()).alias("nulls")).first()
    bar = share * totals["n"]
    # The candidate list holds at most ~1/support values, so it is safe to broadcast.
    counted = (
        det.select("source_id")
        .join(F.broadcast(cand), "source_id", "left_semi")
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    spark = det.sparkSession
    nulls = spark.createDataFrame([(None, totals["nulls"])], "source_id string, _c long")
    every = counted.unionByName(nulls)
    return every.filter((F.col("_c") > 0) & (F.col("_c") >= F.lit(bar))).select(
        "source_id", F.col("_c").cast("double").alias("detections_estimate")
    )
