"""Column layouts for detections, frames, boxes and sales rows."""

from __future__ import annotations

from pyspark.sql import types as T

# The 33 columns of one detection row, in column order, with their stored types.
DETECTION_FIELDS: list[tuple[str, T.DataType]] = [
    ("detection_id", T.StringType()),
    ("source_type", T.StringType()),
    ("source_id", T.StringType()),
    ("frame_number", T.IntegerType()),
    ("local_object_id", T.IntegerType()),
    ("class_id", T.IntegerType()),
    ("class_name", T.StringType()),
    ("confidence", T.DoubleType()),
    ("x_min", T.IntegerType()),
    ("y_min", T.IntegerType()),
    ("x_max", T.IntegerType()),
    ("y_max", T.IntegerType()),
    ("width", T.IntegerType()),
    ("height", T.IntegerType()),
    ("area_pixels", T.IntegerType()),
    ("frame_width", T.IntegerType()),
    ("frame_height", T.IntegerType()),
    ("bbox_area_ratio", T.DoubleType()),
    ("center_x", T.DoubleType()),
    ("center_y", T.DoubleType()),
    ("center_x_norm", T.DoubleType()),
    ("center_y_norm", T.DoubleType()),
    ("position_region", T.StringType()),
    ("dominant_color_name", T.StringType()),
    ("dom_r", T.IntegerType()),
    ("dom_g", T.IntegerType()),
    ("dom_b", T.IntegerType()),
    ("timestamp_sec", T.DoubleType()),
    ("fps", T.DoubleType()),
    ("ingestion_date", T.StringType()),
    ("has_backpack", T.BooleanType()),
    ("has_cellphone", T.BooleanType()),
    ("nearby_objects_count", T.IntegerType()),
]

WINDOW_FIELDS: list[tuple[str, T.DataType]] = [
    ("batch_window_start", T.IntegerType()),
    ("batch_window_end", T.IntegerType()),
]

DETECTION_COLUMNS: list[str] = [name for name, _ in DETECTION_FIELDS]
CLEAN_COLUMNS: list[str] = DETECTION_COLUMNS + [name for name, _ in WINDOW_FIELDS]

INT_COLUMNS: list[str] = [n for n, t in DETECTION_FIELDS if isinstance(t, T.IntegerType)]
DOUBLE_COLUMNS: list[str] = [n for n, t in DETECTION_FIELDS if isinstance(t, T.DoubleType)]
FLAG_COLUMNS: list[str] = [n for n, t in DETECTION_FIELDS if isinstance(t, T.BooleanType)]

# Rows missing any of these cannot be identified or grouped and are dropped first.
KEY_COLUMNS: list[str] = ["detection_id", "source_type", "source_id", "class_name"]

# Batches of staged rows share one source and one 10-second window.
BATCH_KEY: list[str] = ["source_type", "source_id", "batch_window_start", "batch_window_end"]

DETECTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in DETECTION_FIELDS])
CLEAN_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in DETECTION_FIELDS + WINDOW_FIELDS]
)
RAW_TEXT_SCHEMA = T.StructType(
    [T.StructField("ingest_seq", T.LongType(), True)]
    + [T.StructField(n, T.StringType(), True) for n in DETECTION_COLUMNS]
)

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("source_type", T.StringType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("frame_number", T.IntegerType()),
        T.StructField("fps", T.DoubleType()),
        T.StructField("frame_width", T.IntegerType()),
        T.StructField("frame_height", T.IntegerType()),
        T.StructField("pixels", T.BinaryType()),
    ]
)
FRAME_KEY: list[str] = ["source_path", "frame_number"]

BOX_COLUMNS: list[str] = [
    "source_type", "source_path", "frame_number", "fps", "frame_width", "frame_height",
    "local_object_id", "class_id", "class_name", "confidence", "x1", "y1", "x2", "y2",
]

# Columns the sales job needs; anything else in the order file is carried along.
SALES_REQUIRED: list[str] = [
    "SALES", "STATUS", "PRODUCTLINE", "ORDERNUMBER", "COUNTRY", "YEAR_ID", "DEALSIZE",
]

# Columns a detection feed must carry to pass validation.
FEED_REQUIRED: list[str] = ["detection_id", "source_id", "class_name", "confidence"]


def ddl(schema: T.StructType) -> str:
    """DDL text for a struct schema, usable in CREATE TABLE and readers."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def require_columns(columns: list[str], required: list[str], what: str = "input") -> None:
    """Raise ValueError listing the sorted required names absent from columns."""
    present = set(columns)
    missing = sorted(c for c in required if c not in present)
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
