"""Records of comma-separated files, found in many byte ranges of a file at once.

A line feed ends a record only outside double quotes, which a range of bytes
cannot tell by itself.  So quotes are counted per range first, and each range
learns from the counts before it whether it starts inside a quoted field.  Then
every range finds its own records; the ends of a record that crosses a border
are put together and read like a range of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framewise.session import ship_package

#: Bytes of a file that one task reads at a time.
RANGE_BYTES = 8 * 1024 * 1024
QUOTE, COMMA, LINE_FEED = 34, 44, 10
_RECORDS = pa.schema([("path", pa.string()), ("fields", pa.list_(pa.binary())), ("record", pa.binary())])
_ENDS = pa.schema([("path", pa.string()), ("piece", pa.int64()), ("closes", pa.bool_()), ("content", pa.binary())])


def _cut(content: bytes, part: int, parts: int, inside: int) -> tuple[np.ndarray, np.ndarray, int, int, bool]:
    """Bytes, which of them stand in quotes, from where to where own records reach, and whether one ends here."""
    raw = np.frombuffer(content, np.uint8)
    quoted = (np.cumsum(raw == QUOTE) + inside) % 2 == 1
    breaks = np.flatnonzero((raw == LINE_FEED) & ~quoted)
    head = 0 if part == 0 else int(breaks[0]) + 1 if len(breaks) else len(raw)
    tail = len(raw) if part + 1 == parts else int(breaks[-1]) + 1 if len(breaks) else head
    return raw, quoted, head, tail, len(breaks) > 0


def split_records(raw: np.ndarray, quoted: np.ndarray, columns: int) -> tuple[pa.Array, pa.Array]:
    """The records of some bytes as lists of ``columns`` fields, and as text where they have another number.

    Empty lines are no records; a last record needs no line feed.
    """
    ends = np.append(np.flatnonzero((raw == LINE_FEED) & ~quoted), len(raw))
    starts = np.append(0, ends[:-1] + 1)
    starts, ends = starts[ends > starts], ends[ends > starts]
    commas = np.flatnonzero((raw == COMMA) & ~quoted)
    first = np.searchsorted(commas, starts)
    whole = np.searchsorted(commas, ends) - first == columns - 1
    cuts = commas[first[whole, None] + np.arange(columns - 1)]
    begin = np.column_stack([starts[whole], cuts + 1]).ravel()
    length = np.column_stack([cuts, ends[whole]]).ravel() - begin
    offsets = np.append(0, np.cumsum(length))
    text = raw[np.repeat(begin - offsets[:-1], length) + np.arange(offsets[-1])]
    fields = pa.Array.from_buffers(pa.binary(), len(length), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text.tobytes())])
    at = np.append(0, np.cumsum(whole)) * columns
    lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), fields, mask=pa.array(~whole))
    broken = [None if w else raw[a:b].tobytes() for w, a, b in zip(whole, starts, ends)]
    return lists, pa.array(broken, pa.binary())


def _records(columns: int):
    """Function over batches of (path, part, parts, inside, content): the records that lie within each range."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, *own in zip(*(c.to_pylist() for c in batch.columns)):
                part, parts, inside, content = own
                raw, quoted, head, tail, _ = _cut(content, part, parts, inside)
                fields, broken = split_records(raw[head:tail], quoted[head:tail], columns)
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(fields), pa.string()), fields, broken], schema=_RECORDS)

    return find


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each range holds of records that cross its borders, in order; ``closes``: such a record ends with it."""
    for batch in batches:
        found = []
        for path, part, parts, inside, content in zip(*(c.to_pylist() for c in batch.columns)):
            _, _, head, tail, closes = _cut(content, part, parts, inside)
            found.append((path, 2 * part, closes and part > 0, content[:head]))
            found.append((path, 2 * part + 1, False, content[tail:]))
        yield pa.RecordBatch.from_pylist([dict(zip(_ENDS.names, f)) for f in found], _ENDS)


def csv_records(files: DataFrame, columns: int, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every record of files (path, content): path, its raw fields, or the record's text if it has another number.

    ``fields`` is an array of ``columns`` byte strings, quotes included; exactly one of
    ``fields`` and ``record`` is null.  Files that stop inside a record or a quoted
    field give what they hold; null and empty files have no records.
    """
    ship_package(files.sparkSession)
    parts = F.ceil(F.length("content") / range_bytes).cast("int")
    cut = files.where(F.length("content") > 0).select("path", "content", parts.alias("parts")).select(
        "path", "parts", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "content")
    ranges = cut.select("path", "part", "parts", F.expr(f"substring(content, part * {range_bytes} + 1, {range_bytes})")
                        .alias("content"))
    text = F.decode("content", "ISO-8859-1")  # one character per byte
    quotes = ranges.where("parts > 1").select(
        "path", "part", (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))).alias("quotes"))
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = quotes.select("path", "part", (F.sum("quotes").over(before) % 2).alias("inside"))
    order = ["path", "part", "parts", F.coalesce("inside", F.lit(0)).cast("int").alias("inside"), "content"]
    # One large file spreads over many tasks here.
    known = ranges.repartition("path", "part").join(inside, ["path", "part"], "left").select(*order)
    ends = known.where("parts > 1").mapInArrow(_ends, "path string, piece long, closes boolean, content binary")
    crossing = ends.where(F.length("content") > 0).withColumn("nth", F.coalesce(F.sum(F.col("closes").cast("int")).over(
        Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    whole = crossing.groupBy("path", "nth").agg(F.array_sort(F.collect_list(F.struct("piece", "content"))).alias("ends"))
    joined = F.aggregate("ends", F.lit(b""), lambda a, b: F.concat(a, b["content"]))
    none = F.lit(0)
    known = known.unionByName(whole.select(
        "path", none.alias("part"), F.lit(1).alias("parts"), none.alias("inside"), joined.alias("content")))
    return known.mapInArrow(_records(columns), "path string, fields array<binary>, record binary")
