"""File formats and folders for staged batches, versions and ledgers.

Staged batches are headerless CSV with the 35 clean columns.  Nulls are empty
fields and empty strings are quoted ones.  Fields are quoted with doubled quotes
where needed, may hold line breaks, and keep surrounding white space, so every
text reads back unchanged.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from framewise.schemas import CLEAN_SCHEMA, ddl

# No text equals this (it is no character), so only fields without any content read as null.
NO_TEXT = "\uffff"

CSV_OPTIONS: dict[str, str] = {
    "header": "false",
    "escape": '"',
    "quote": '"',
    "lineSep": "\n",  # else readers guess it from the data and change carriage returns
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS: dict[str, str] = {**CSV_OPTIONS, "nullValue": NO_TEXT, "multiLine": "true"}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Writer for staged batch files."""
    w = df.write
    for k, v in CSV_OPTIONS.items():
        w = w.option(k, v)
    return w


def csv_reader(spark: SparkSession, schema=CLEAN_SCHEMA) -> DataFrameReader:
    """Reader for staged batch files: fixed schema, every sub-folder included."""
    r = spark.read.schema(schema).option("recursiveFileLookup", "true")
    for k, v in READ_OPTIONS.items():
        r = r.option(k, v)
    return r


def csv_table_options() -> str:
    """OPTIONS clause for a catalog table over staged batch folders."""
    opts = {**READ_OPTIONS, "recursiveFileLookup": "true"}
    return ", ".join(f"'{k}' '{_sql_escape(v)}'" for k, v in opts.items())


def _sql_escape(v: str) -> str:
    return v.replace("\\", "\\\\").replace("'", "\\'")


def clean_ddl() -> str:
    return ddl(CLEAN_SCHEMA)


def new_id() -> str:
    """Sortable, unique name part for a load or a table version."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop-supported file system)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    return "\n".join(r["value"] for r in spark.read.text(path).collect())


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that must not exist yet; it appears under its name only when it is complete."""
    fs, target = _fs(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} exists: another job changed the store")
    half = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:8]}")
    out = fs.create(half, False)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(half, target):
        raise FileExistsError(f"{path} exists: another job changed the store")


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def read_ids(spark: SparkSession, path: str, base: list[str] | None = None) -> DataFrame:
    """Ids of a ledger: its own folder of Parquet parts plus read-only base ledgers.

    A missing ledger folder reads as empty; base ledgers (earlier id tables)
    are read in place rather than copied.
    """
    parts = [spark.read.parquet(b).select("detection_id") for b in base or []]
    if path_exists(spark, path):
        parts.append(spark.read.option("recursiveFileLookup", "true").parquet(path).select("detection_id"))
    if not parts:
        return spark.createDataFrame([], "detection_id string")
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    return ids
