"""Stable detection ids, source names, stamps, windows and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from framewise.functions.geometry import round_even
from framewise.functions.parsing import INT_MAX, INT_MIN

STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
WINDOW_SECONDS = 10


def source_basename(path: Column) -> Column:
    """Last component of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def detection_id(source: Column, frame_number: Column, local_object_id: Column,
                 class_id: Column) -> Column:
    """First 32 hex digits of SHA-256 over 'basename|frame|object|class'.

    Null when any part is null (``concat_ws`` would silently skip it).
    """
    parts = [source_basename(source), frame_number.cast("string"),
             local_object_id.cast("string"), class_id.cast("string")]
    any_null = source.isNull() | frame_number.isNull() | local_object_id.isNull() | class_id.isNull()
    digest = F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 32)
    return F.when(any_null, F.lit(None).cast("string")).otherwise(digest)


def frame_timestamp(frame_number: Column, fps: Column) -> Column:
    """Offset of a frame within its video in seconds, 4 places; 0.0 without fps."""
    return F.when(fps > 0, round_even(frame_number.cast("double") / fps, 4)).otherwise(F.lit(0.0))


def ingestion_stamp(ts: Column | None = None) -> Column:
    """Processing time as 'yyyy-MM-dd HH:mm:ss' text (default: now)."""
    return F.date_format(ts if ts is not None else F.current_timestamp(), STAMP_FORMAT)


def valid_stamp(text: Column) -> Column:
    """True for exact 'yyyy-MM-dd HH:mm:ss' text naming a real date and time."""
    return text.rlike(STAMP_PATTERN) & F.try_to_timestamp(text, F.lit(STAMP_FORMAT)).isNotNull()


def stamp_seconds(text: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a valid stamp read without time zone, else null.

    Computed from the date and the clock digits, so the session time zone and
    its daylight-saving changes play no part.
    """
    days = F.datediff(F.to_date(F.substring(text, 1, 10)), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (F.substring(text, 12, 2).cast("long") * 3600 + F.substring(text, 15, 2).cast("long") * 60
             + F.substring(text, 18, 2).cast("long"))
    return F.when(valid_stamp(text), days * 86400 + clock)


def stamp_hour(text: Column) -> Column:
    """The hour of a valid stamp as a timestamp without time zone, else null."""
    parts = [F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2), F.substring(text, 12, 2)]
    ints = [p.cast("int") for p in parts]
    return F.when(valid_stamp(text), F.make_timestamp_ntz(*ints, F.lit(0), F.lit(0)))


def window_start(timestamp_sec: Column, source_type: Column,
                 seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the tumbling window holding timestamp_sec.

    Images always fall in the first window.  A start whose window would leave the
    32-bit range also becomes 0.
    """
    nth = timestamp_sec / F.lit(float(seconds))
    # Far outside the range, the exact start would not even fit 64 bits.
    start = F.when(F.abs(nth) < F.lit(float(INT_MAX)), F.floor(nth) * F.lit(seconds))
    fits = (start >= F.lit(INT_MIN)) & (start + F.lit(seconds) <= F.lit(INT_MAX))
    return (
        F.when(source_type == F.lit("image"), F.lit(0))
        .when(fits, start.cast("int"))
        .otherwise(F.lit(0))
    )


def batch_name(source_type: Column, source_id: Column, start: Column, end: Column) -> Column:
    """File name of a window batch; slashes, backslashes and spaces become '_'."""
    safe_source = F.translate(source_id, "/\\ ", "___")
    return F.concat(
        F.lit("batch_"), source_type, F.lit("_"), safe_source, F.lit("_"),
        start.cast("string"), F.lit("_"), end.cast("string"), F.lit(".csv"),
    )


def annotation_label(class_name: Column, confidence: Column) -> Column:
    """'class 0.87': confidence to 2 places, halves to even on the stored binary value.

    ``format_number`` rounds the exact binary value half to even (0.125 gives
    0.12, 1.005 gives 1.00), unlike ``%.2f`` in ``format_string``; its grouping
    commas are removed.
    """
    text = (
        F.when(F.isnan(confidence), F.lit("nan"))
        .when(confidence == F.lit(float("inf")), F.lit("inf"))
        .when(confidence == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.regexp_replace(F.format_number(confidence, 2), ",", ""))
    )
    return F.when(class_name.isNull() | confidence.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(class_name, F.lit(" "), text)
    )
