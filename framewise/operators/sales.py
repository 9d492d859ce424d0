"""Dealer sales: keep shipped positive order lines and total them three ways.

Money is summed as decimal so totals do not depend on how rows are split
across tasks; results are rounded half away from zero to 2 places and
returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.schemas import SALES_REQUIRED, require_columns

SHIPPED = "Shipped"
MONEY = "decimal(38,10)"


def validate_sales(orders: DataFrame) -> DataFrame:
    """The order rows, or ValueError naming the missing required columns (sorted)."""
    require_columns(orders.columns, SALES_REQUIRED, "sales input")
    return orders


def shipped_sales(orders: DataFrame) -> DataFrame:
    """Order lines with SALES > 0 and STATUS exactly 'Shipped'; nulls drop out."""
    return orders.filter((F.col("SALES") > 0) & (F.col("STATUS") == F.lit(SHIPPED)))


def _totals() -> list:
    money = F.col("SALES").cast(MONEY)
    return [
        F.round(F.sum(money), 2).cast("double").alias("total_sales"),
        F.round(F.avg(money), 2).cast("double").alias("avg_sales"),
        F.count("ORDERNUMBER").alias("total_orders"),
    ]


def sales_by_product(kept: DataFrame) -> DataFrame:
    """Total, mean and line count per product line, largest total first."""
    return (
        kept.groupBy("PRODUCTLINE").agg(*_totals())
        .select("PRODUCTLINE", "total_sales", "avg_sales", "total_orders")
        .orderBy(F.desc("total_sales"), F.asc("PRODUCTLINE"))
    )


def sales_by_country_year(kept: DataFrame) -> DataFrame:
    """Total and line count per (country, year); by year, then total descending."""
    return (
        kept.groupBy("COUNTRY", "YEAR_ID").agg(*_totals())
        .select("COUNTRY", "YEAR_ID", "total_sales", "total_orders")
        .orderBy(F.asc("YEAR_ID"), F.desc("total_sales"), F.asc("COUNTRY"))
    )


def sales_by_dealsize(kept: DataFrame) -> DataFrame:
    """Total, line count and mean per deal size, largest total first."""
    return (
        kept.groupBy("DEALSIZE").agg(*_totals())
        .select("DEALSIZE", "total_sales", "total_orders", "avg_sales")
        .orderBy(F.desc("total_sales"), F.asc("DEALSIZE"))
    )


def sales_filter_audit(orders: DataFrame) -> DataFrame:
    """One row: rows read, kept by the shipped filter, and discarded (the rest)."""
    kept = (F.col("SALES") > 0) & (F.col("STATUS") == F.lit(SHIPPED))
    return orders.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.coalesce(kept, F.lit(False))).alias("rows_kept"),
    ).withColumn("rows_discarded", F.col("rows_read") - F.col("rows_kept"))
