"""Staging and final tables in the Spark catalog, and latest-wins publishing.

Both tables are external: the catalog only points at folders, so dropping a
definition never deletes data.  A merge never overwrites the table it reads.
It writes the merged rows into a new version folder, and only when that write
has succeeded is the final table repointed (``ALTER TABLE ... SET LOCATION``).
A failed merge leaves the previous version in place and readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.operators.audits import merge_rank
from framewise.plans.storage import clean_ddl, csv_table_options, new_id
from framewise.schemas import CLEAN_COLUMNS


def _q(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database (its own folder) if absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def create_tables(spark: SparkSession, database: str, root: str) -> DataFrame:
    """Create the staging (CSV batches) and final (Parquet) tables if absent; list them.

    Loads write batch folders under ``<root>/staging`` by path; run
    ``REFRESH TABLE`` on the staging table afterwards so readers see them.
    """
    create_database(spark, database, f"{root}/_db")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`staging` ({clean_ddl()}) USING csv "
        f"OPTIONS ({csv_table_options()}) LOCATION '{root}/staging'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`final` ({clean_ddl()}) USING parquet "
        f"LOCATION '{root}/final/v-initial'"
    )
    return spark.sql(f"SHOW TABLES IN `{database}`")


def register_parquet(spark: SparkSession, name: str, location: str, schema: str | None = None) -> None:
    """Define an external Parquet table over a location (if absent).

    A schema (DDL column list) is needed when the location holds no files yet.
    """
    cols = f" ({schema})" if schema else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_q(name)}{cols} USING parquet LOCATION '{location}'")


def register_staging(spark: SparkSession, name: str, location: str) -> None:
    """Define an external staging table over a folder of CSV batches (if absent)."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_q(name)} ({clean_ddl()}) USING csv "
        f"OPTIONS ({csv_table_options()}) LOCATION '{location}'"
    )


def repoint(spark: SparkSession, name: str, location: str) -> None:
    """Switch a table to another folder of the same format and drop cached metadata."""
    spark.sql(f"ALTER TABLE {_q(name)} SET LOCATION '{location}'")
    spark.sql(f"REFRESH TABLE {_q(name)}")


def table_location(spark: SparkSession, name: str) -> str:
    """Current folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_q(name)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"{name} has no location")


def latest_per_id(final: DataFrame, staging: DataFrame) -> DataFrame:
    """One row per detection_id over both tables: latest stamp wins, staging on ties.

    A null stamp ranks below every stamp; among tied rows of one table any one
    is kept.  Spark plans the top-1 filter as a partial ``WindowGroupLimit``
    before the shuffle, so an id repeated many times is cut down map-side.
    """
    rows = final.select(*CLEAN_COLUMNS, F.lit(False).alias("_staging")).unionByName(
        staging.select(*CLEAN_COLUMNS, F.lit(True).alias("_staging"))
    )
    rank = merge_rank(F.col("ingestion_date"), F.col("_staging"))
    w = Window.partitionBy("detection_id").orderBy(rank.desc())
    return rows.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).select(*CLEAN_COLUMNS)


UNIQUE_IDS = "framewise.unique_ids"


def has_unique_ids(spark: SparkSession, name: str) -> bool:
    """Whether the table is marked as holding each detection_id at most once."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_q(name)}").collect()}
    return props.get(UNIQUE_IDS) == "true"


def merge_into_unique(final: DataFrame, staging: DataFrame) -> DataFrame:
    """Latest-wins merge when ``final`` already holds each id at most once.

    Only final rows whose id occurs in staging compete; the rest pass through
    an anti join that Spark can run map-side by broadcasting the staged ids
    when their size allows, so the final table is scanned but not shuffled.
    """
    ids = staging.select(F.col("detection_id").alias("_id")).distinct()
    key = F.col("detection_id").eqNullSafe(F.col("_id"))
    untouched = final.join(ids, key, "left_anti").select(*CLEAN_COLUMNS)
    touched = final.join(ids, key, "left_semi").select(*CLEAN_COLUMNS)
    return untouched.unionByName(latest_per_id(touched, staging))


def publish_merge(spark: SparkSession, final_name: str, staging: DataFrame, versions_root: str,
                  version: str | None = None) -> None:
    """Write the merge of ``staging`` into the final table as a new version and switch to it.

    A final table this job published holds each id once and is marked so; its
    next merge touches only the ids being staged.  Any other final table (for
    example one loaded without deduplication) is ranked in full.
    """
    final = spark.table(final_name)
    if has_unique_ids(spark, final_name):
        merged = merge_into_unique(final, staging)
    else:
        merged = latest_per_id(final, staging)
    path = f"{versions_root.rstrip('/')}/v-{version or new_id()}"
    merged.write.mode("errorifexists").parquet(path)
    repoint(spark, final_name, path)
    spark.sql(f"ALTER TABLE {_q(final_name)} SET TBLPROPERTIES ('{UNIQUE_IDS}' = 'true')")


def merge_latest(spark: SparkSession, final_name: str, staging_name: str, versions_root: str) -> DataFrame:
    """Publish latest-wins merged rows as a new version of the final table.

    Staging is read, never changed.  Returns the final table as now published.
    """
    publish_merge(spark, final_name, spark.table(staging_name), versions_root)
    return spark.table(final_name)


def expose_staging_as_final(spark: SparkSession, final_name: str, staging_name: str) -> DataFrame:
    """Redefine the final table as a view of every staging row, copying nothing.

    The old final definition is dropped; being external, its files stay.
    """
    if spark.catalog.tableExists(final_name):
        kind = spark.catalog.getTable(final_name).tableType
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {_q(final_name)}")
    cols = ", ".join(f"`{c}`" for c in CLEAN_COLUMNS)
    spark.sql(f"CREATE VIEW {_q(final_name)} AS SELECT {cols} FROM {_q(staging_name)}")
    return spark.table(final_name)
