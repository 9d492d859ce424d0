"""Settings for Python workers that handle texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from framewise import session

#: Texts take several times their size as Python objects and arrays, so batches stay small.
TEXT_BATCH_BYTES = 4 * 1024 * 1024


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in Python workers and bound the texts that one handles at once."""
    session.ship_package(spark)
    if int(spark.conf.get(session.ARROW_BATCH_BYTES)) > TEXT_BATCH_BYTES:
        spark.conf.set(session.ARROW_BATCH_BYTES, str(TEXT_BATCH_BYTES))


def hashable_columns(rows: DataFrame) -> list[str]:
    """The columns that Spark can hash: all but those with maps or variants in them."""
    return [f.name for f in rows.schema if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
