"""Media listings and image decoding.

A media table has ``path, modification_time, length, content`` rows, the
layout Spark's ``binaryFile`` source produces, so the same jobs run over a
stored listing or over files read straight from storage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framewise.schemas import FRAME_SCHEMA
from framewise.session import ship_package
from framewise.sources.png import decode_png

# Extensions the detector accepts, compared lower-cased.
IMAGE_EXTENSIONS = ["jpg", "jpeg", "png", "bmp", "webp"]
VIDEO_EXTENSIONS = ["mp4", "avi", "mov", "mkv", "webm"]

IMAGE_DIR = "/data/media/images/"
VIDEO_DIR = "/data/media/videos/"
MEDIA_ROOT = "/data/media/"
ANNOTATED_IMAGES = "/data/output/annotated/images/"
ANNOTATED_VIDEOS = "/data/output/annotated/videos/"


def read_media_folder(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Files of a folder as a media table (binaryFile source, pixels not decoded).

    Spark's file listing skips names starting with '_' or '.', and a missing
    folder gives an empty table here rather than an error.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    try:
        df = reader.load(folder)
    except Exception as exc:  # a missing folder is an empty listing
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            schema = "path string, modificationTime timestamp, length bigint, content binary"
            return spark.createDataFrame([], schema).withColumnRenamed("modificationTime", "modification_time")
        raise
    return df.withColumnRenamed("modificationTime", "modification_time")


def extension(path: Column) -> Column:
    """Lower-cased text after the last dot of the file name; null without a dot."""
    name = F.substring_index(path, "/", -1)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def directly_in(path: Column, folder: str) -> Column:
    """True for a path inside folder itself, not in a subfolder."""
    prefix = folder if folder.endswith("/") else folder + "/"
    rest = F.substring(path, len(prefix) + 1, 1 << 30)
    return path.startswith(prefix) & ~rest.contains("/") & (F.length(rest) > 0)


def under(path: Column, folder: str) -> Column:
    """True for a path anywhere below folder."""
    prefix = folder if folder.endswith("/") else folder + "/"
    return path.startswith(prefix) & (F.length(path) > len(prefix))


def scan_media(media: DataFrame, image_dir: str = IMAGE_DIR, video_dir: str = VIDEO_DIR,
               image_ext: list[str] | None = None, video_ext: list[str] | None = None,
               keep_content: bool = False) -> DataFrame:
    """Image and video files directly in their folders, by lower-cased extension."""
    path = F.col("path")
    ext = extension(path)
    kind = (
        F.when(directly_in(path, image_dir) & ext.isin(image_ext or IMAGE_EXTENSIONS), F.lit("image"))
        .when(directly_in(path, video_dir) & ext.isin(video_ext or VIDEO_EXTENSIONS), F.lit("video"))
    )
    cols = ["path", kind.alias("source_type"), "modification_time", "length"]
    if keep_content:
        cols.append("content")
    return media.select(*cols).filter(F.col("source_type").isNotNull())


#: Bytes of pixels, and frames, that a Python worker hands on at once.
PIXELS_AT_ONCE, FRAMES_AT_ONCE = 16 * 1024 * 1024, 1024

_ARROW = {"string": pa.string(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}


def record_batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    """Rows of texts, numbers and bytes as an Arrow batch."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, _ARROW[field.dataType.simpleString()]) for values, field in zip(columns, schema)],
        names=schema.fieldNames())


def frame_batches(frames: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Frame rows in batches of limited size, so that a worker never holds all frames that its files decode to."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += len(frame[-1])
        if size >= PIXELS_AT_ONCE or len(held) >= FRAMES_AT_ONCE:
            yield record_batch(held, FRAME_SCHEMA)
            held, size = [], 0
    if held:
        yield record_batch(held, FRAME_SCHEMA)


def _decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for path, content in zip(*batch.columns):
            if image := decode_png(content.as_py()):
                yield "image", path.as_py(), 0, 0.0, *image


def decode_images(listed: DataFrame) -> DataFrame:
    """Frames of listed images whose bytes decode as an image; others are skipped.

    ``listed`` is scan_media with its content kept.  Decoding runs in the task
    that read the file, so no content or pixels cross a shuffle.
    """
    ship_package(listed.sparkSession)
    images = listed.filter(F.col("source_type") == "image").select("path", "content")
    return images.mapInArrow(lambda batches: frame_batches(_decoded(batches)), FRAME_SCHEMA)


def sample_media_per_kind(listed: DataFrame, n: int = 2) -> DataFrame:
    """The n smallest paths of each kind, ranked; fails when a kind has fewer."""
    from pyspark.sql import Window

    if n < 1:
        raise ValueError("n must be at least 1")
    counts = {r["source_type"]: r["c"] for r in listed.groupBy("source_type").agg(F.count(F.lit(1)).alias("c")).collect()}
    for kind in ("image", "video"):
        if counts.get(kind, 0) < n:
            raise ValueError(f"not enough {kind} files: need {n}, found {counts.get(kind, 0)}")
    w = Window.partitionBy("source_type").orderBy(F.col("path").asc())
    return (
        listed.select("source_type", "path")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def latest_artifact(media: DataFrame, image_dir: str = ANNOTATED_IMAGES,
                    video_dir: str = ANNOTATED_VIDEOS) -> DataFrame:
    """Most recently modified annotated image and video (greatest path on ties)."""
    path = F.col("path")
    kind = F.when(under(path, image_dir), F.lit("image")).when(under(path, video_dir), F.lit("video"))
    ranked = media.select(kind.alias("kind"), "path", "modification_time").filter(F.col("kind").isNotNull())
    best = ranked.groupBy("kind").agg(F.max(F.struct("modification_time", "path")).alias("b"))
    return best.select("kind", F.col("b.path").alias("path"), F.col("b.modification_time").alias("modification_time"))


def media_inventory(media: DataFrame, root: str = MEDIA_ROOT) -> DataFrame:
    """Counts of image and video files under root at any depth, by extension."""
    ext = extension(F.col("path"))
    inside = under(F.col("path"), root)
    return media.agg(
        F.count_if(inside & ext.isin(IMAGE_EXTENSIONS)).alias("images"),
        F.count_if(inside & ext.isin(VIDEO_EXTENSIONS)).alias("videos"),
    )
