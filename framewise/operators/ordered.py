"""Running aggregates in a global order without a single-task window.

A window with no partition key sorts the whole input in one task.  Instead the
order key is cut into contiguous blocks at approximate quantiles, each block
computes its own running value in parallel, and a table with one row per block
(its size is the block count, a parameter) carries the prefix from earlier
blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framewise.session import cut_lineage

DEFAULT_BLOCKS = 64


def block_of(df: DataFrame, order_col: str, blocks: int = DEFAULT_BLOCKS) -> Column:
    """Block number of each row: how many quantile cut points lie at or below it."""
    if blocks <= 1:
        return F.lit(0)
    probs = [i / blocks for i in range(1, blocks)]
    cuts = df.approxQuantile(order_col, probs, 0.001)
    cuts = sorted(set(c for c in cuts if c is not None))
    if not cuts:
        return F.lit(0)
    cut_array = F.array(*[F.lit(c).cast("double") for c in cuts])
    key = F.col(order_col).cast("double")
    return F.size(F.filter(cut_array, lambda c: c <= key))


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` among rows earlier in ``order_col``.

    Null for the first row, or when no earlier row has a value.  ``order_col``
    must be unique.
    """
    with_block = df.withColumn("_block", block_of(df, order_col, blocks))
    per_block = with_block.groupBy("_block").agg(F.max(value_col).alias("_block_max"))
    # One row per block: a window over it is bounded by the block count.
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("_block", F.max("_block_max").over(earlier).alias("_prefix"))
    inside = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = with_block.withColumn("_local", F.max(value_col).over(inside))
    joined = local.join(F.broadcast(prefix), "_block", "left")
    best = F.greatest(F.col("_local"), F.col("_prefix"))
    return joined.withColumn(out_col, best).drop("_block", "_local", "_prefix")


HOT_GROUP_ROWS = 1_000_000


def group_key(group_cols: list[str]) -> Column:
    """One text key for a group, exact and null-safe (JSON of the group columns)."""
    return F.to_json(F.struct(*[F.col(c) for c in group_cols]))


def hot_group_sizes(df: DataFrame, group_cols: list[str], min_rows: int = HOT_GROUP_ROWS) -> dict[str, int]:
    """Row counts of the groups holding more than ``min_rows`` rows, by ``group_key``.

    There is at most one such group for every ``min_rows`` rows.
    """
    counts = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > min_rows)
    return {r["_g"]: r["_n"] for r in counts.select(group_key(group_cols).alias("_g"), "_n").collect()}


def hot_groups(df: DataFrame, group_cols: list[str], min_rows: int = HOT_GROUP_ROWS) -> DataFrame | None:
    """Groups holding more than ``min_rows`` rows, as a small DataFrame of their keys (or None)."""
    big = hot_group_sizes(df, group_cols, min_rows)
    if not big:
        return None
    return df.sparkSession.createDataFrame([(g,) for g in big], "_g string")


def row_numbers(df: DataFrame, group_cols: list[str], order: list[Column], out_col: str,
                min_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Add ``out_col``: 1-based position of each row within its group in ``order``.

    Ordinary groups use one window.  Groups with more than ``min_rows`` rows
    are range-partitioned on (group, order) so their rows spread over many
    tasks; each task numbers its slice and adds the rows of the group held by
    earlier slices, taken from a table with one row per (group, slice).
    """
    hot = hot_groups(df, group_cols, min_rows)
    w = Window.partitionBy(*group_cols).orderBy(*order)
    if hot is None:
        return df.withColumn(out_col, F.row_number().over(w))
    tagged = df.withColumn("_g", group_key(group_cols))
    # One key for every min_rows rows at most, so the list is safe to broadcast.
    cold = tagged.join(F.broadcast(hot), "_g", "left_anti").withColumn(out_col, F.row_number().over(w))
    big = tagged.join(F.broadcast(hot), "_g", "left_semi")
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored once: a second range shuffle would sample other boundaries, and slices and offsets would differ.
    ranged = cut_lineage(big.repartitionByRange(n, F.col("_g"), *order).withColumn("_slice", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_g", "_slice").orderBy(*order)))
    sizes = local.groupBy("_g", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_g").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    ranked = local.join(offsets, ["_g", "_slice"]).withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int"))
    cols = df.columns + [out_col]
    return cold.select(*cols).unionByName(ranked.select(*cols))
