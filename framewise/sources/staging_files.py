"""A staging table stored as headerless CSV files, read as files with their contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewise.functions.parsing import NUMBER_PATTERN, quoted, sql_string
from framewise.schemas import CLEAN_SCHEMA
from framewise.sources.csv_records import RANGE_BYTES, csv_records
from framewise.sources.media import directly_in

STAGING_DIR = "/data/warehouse/staging/"


def table_files(files: DataFrame, folder: str = STAGING_DIR) -> DataFrame:
    """The files that make up the staging table: directly in its folder, names not starting with '_' or '.'."""
    name = F.substring_index("path", "/", -1)
    return files.where(directly_in(F.col("path"), folder) & ~name.rlike("^[_.]"))


def staging_file_inventory(files: DataFrame, folder: str = STAGING_DIR) -> DataFrame:
    """path, length in bytes and number of records of every file of the staging table.

    Files in subfolders, and those whose name starts with '_' or '.', are not part
    of the table.  Line breaks in quoted fields end no record, empty lines are none,
    and a last record that is cut short counts.
    """
    listed = table_files(files, folder)
    # One character per byte, so that text cut off inside a character can be read too.
    text = F.decode("content", "ISO-8859-1")
    unquoted = F.regexp_replace(text, '"[^"]*+("|\\z)', "q")
    return listed.select("path", F.length("content").cast("long").alias("length"),
                         F.regexp_count(unquoted, F.lit("[^\\n]++")).cast("long").alias("rows"))


#: The fields of a record as text: quotes around a field removed, doubled ones inside made one, ``\\N`` made null.
_TEXTS = r"""transform(transform(fields, f -> make_valid_utf8(CAST(f AS STRING))), f -> nullif(
    CASE WHEN length(f) > 1 AND f LIKE '"%"' THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END,
    '\\N')) AS texts"""


def _typed_field(name: str, kind: str, nth: int) -> str:
    """SQL for one column: its text read as the column's type, null where the type cannot hold it."""
    text = f"texts[{nth}]"
    if kind == "int":
        text = f"CASE WHEN {text} RLIKE '^[+-]?[0-9]+\\\\z' THEN try_cast({text} AS INT) END"
    elif kind == "double":
        number = f"try_cast(trim({text}) AS DOUBLE)"
        text = f"CASE WHEN trim({text}) RLIKE {sql_string(NUMBER_PATTERN)} AND abs({number}) < double('infinity') THEN {number} END"
    elif kind == "boolean":
        text = f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    return f"{text} AS {quoted(name)}"


def recovered_rows(records: DataFrame) -> DataFrame:
    """The typed staging rows among records of ``csv_records``; a value that its column cannot hold is null."""
    fields = [_typed_field(f.name, f.dataType.simpleString(), n) for n, f in enumerate(CLEAN_SCHEMA)]
    return records.where("fields IS NOT NULL").selectExpr(_TEXTS).selectExpr(*fields)


def broken_records(records: DataFrame) -> DataFrame:
    """path and text of the records that do not have one field per column."""
    return records.where("fields IS NULL").selectExpr("path", "make_valid_utf8(CAST(record AS STRING)) AS record")


def staging_records(files: DataFrame, folder: str = STAGING_DIR, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of the staging table's files."""
    return csv_records(table_files(files, folder), len(CLEAN_SCHEMA), range_bytes)
