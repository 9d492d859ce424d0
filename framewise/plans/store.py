"""Staging, ledger and final table as one store whose parts change together.

A store's log holds one small file per version, which names the folders that
make up each table.  A load writes its new folders first and then adds a version
that includes them, so a stop at any point leaves either the old tables or the
new ones, never a mixture; folders without a version are simply not part of it.

The final table is a base and changes to it.  A merge writes only the rows that
staging adds or replaces; readers put them in place of the base rows with the
same id, and after several merges the table is written anew.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from framewise.functions.identity import valid_stamp
from framewise.operators.audits import merge_rank
from framewise.operators.cleaning import clean_detections
from framewise.plans.exports import EXPORT_OPTIONS
from framewise.plans.loading import INDEX, fixed_new_rows, read_batches, write_window_batches
from framewise.plans.storage import new_id, path_exists, read_text, write_new_text
from framewise.schemas import BATCH_KEY, CLEAN_COLUMNS, CLEAN_SCHEMA, DETECTION_COLUMNS
from framewise.session import shared_dir
from framewise.sources.detections import detection_text

#: Merges after which the final table is written anew.
MERGES = 8


@dataclass(frozen=True)
class Version:
    """The folders of a store's tables.  Staging folders up to ``merged`` are already in the final table."""

    number: int = 0
    staging: tuple[str, ...] = ()
    merged: int = 0
    ledger: tuple[str, ...] = ()
    base: str | None = None
    single: bool = False  # whether the base holds each id once
    changes: tuple[str, ...] = ()


class Store:
    """A detection store in a folder.  One job at a time may change it; the second of two fails."""

    def __init__(self, spark: SparkSession, folder: str):
        shared_dir(spark)  # intermediate results are stored there
        self.spark, self.folder = spark, folder.rstrip("/")

    def _log(self, number: int) -> str:
        return f"{self.folder}/log/{number:012d}.json"

    def version(self) -> Version:
        """The newest version; an empty one where no store is."""
        number = 0
        step = 1
        while path_exists(self.spark, self._log(number + step)):  # versions are numbered without gaps
            number, step = number + step, 2 * step
        while step > 1:
            step //= 2
            number += step if path_exists(self.spark, self._log(number + step)) else 0
        if not number:
            return Version()
        known = json.loads(read_text(self.spark, self._log(number)))
        return Version(**{k: tuple(v) if isinstance(v, list) else v for k, v in known.items()})

    def commit(self, version: Version) -> Version:
        """Make a version the newest one, in a single step."""
        version = replace(version, number=version.number + 1)
        write_new_text(self.spark, self._log(version.number), json.dumps(asdict(version)))
        return version

    def start(self, staging: str, ledger: str, final: str) -> Version:
        """Begin a store with existing Parquet tables, which stay where they are."""
        return self.commit(Version(staging=(staging,), ledger=(ledger,), base=final))

    def _union(self, folders: tuple[str, ...], schema) -> DataFrame:
        rows = self.spark.createDataFrame([], schema)
        for folder in folders:
            own = read_batches(self.spark, folder) if path_exists(self.spark, f"{folder}/{INDEX}") else \
                self.spark.read.parquet(folder)
            rows = rows.unionByName(own.select(*rows.columns))
        return rows

    def staging(self, version: Version | None = None) -> DataFrame:
        """All staged rows."""
        return self._union((version or self.version()).staging, CLEAN_SCHEMA)

    def ledger(self, version: Version | None = None) -> DataFrame:
        """The ids ever loaded."""
        folders = (version or self.version()).ledger
        if not folders:
            return self.spark.createDataFrame([], "detection_id string")
        parts = [self.spark.read.parquet(f).select("detection_id") for f in folders]
        ids = parts.pop()
        for part in parts:
            ids = ids.unionByName(part)
        return ids

    def final(self, version: Version | None = None) -> DataFrame:
        """The final table: base rows without a change, and the newest change of each id."""
        version = version or self.version()
        base = self._union((version.base,) if version.base else (), CLEAN_SCHEMA)
        if not version.changes:
            return base
        changes = self._union((), CLEAN_SCHEMA).withColumn("_merge", F.lit(0))
        for n, folder in enumerate(version.changes):
            own = self.spark.read.schema(CLEAN_SCHEMA).parquet(folder)
            changes = changes.unionByName(own.withColumn("_merge", F.lit(n)))
        if len(version.changes) > 1:
            newest = Window.partitionBy("detection_id").orderBy(F.desc("_merge"))
            changes = changes.withColumn("_n", F.row_number().over(newest)).where("_n = 1")
        kept = base.join(changes.select("detection_id"), "detection_id", "left_anti")
        return kept.select(*CLEAN_COLUMNS).unionByName(changes.select(*CLEAN_COLUMNS))

    def stage(self, version: Version, rows: DataFrame) -> Version:
        """Write new rows to staging and then their ids to the ledger; the result is not committed yet."""
        load = new_id()
        staged, recorded = f"{self.folder}/staging/load={load}", f"{self.folder}/ledger/load={load}"
        write_window_batches(rows, staged)
        rows.select("detection_id").write.parquet(recorded)
        return replace(version, staging=(*version.staging, staged), ledger=(*version.ledger, recorded))

    def merge(self, version: Version) -> Version:
        """Write what unmerged staging changes in the final table; the result is not committed yet.

        The latest stamp of an id wins, a null one loses, and a staged row wins a tie.  A
        base that holds ids twice keeps its best row of each from then on.
        """
        if version.merged == len(version.staging) and version.single:
            return version
        staged = self._union(version.staging[version.merged:], CLEAN_SCHEMA)
        final = self.final(version)
        ids = staged.select("detection_id")
        if not version.single:
            ids = ids.unionByName(final.groupBy("detection_id").count().where("count > 1").select("detection_id"))
        met = final.join(ids.distinct(), "detection_id", "left_semi").withColumn("_staging", F.lit(False))
        rows = met.unionByName(staged.withColumn("_staging", F.lit(True)))
        own = Window.partitionBy("detection_id")
        best = own.orderBy(merge_rank(F.col("ingestion_date"), F.col("_staging")).desc())
        ranked = rows.withColumn("_n", F.row_number().over(best)).withColumn(
            "_stored", F.count_if(~F.col("_staging")).over(own))
        changed = ranked.where("_n = 1 AND (_staging OR _stored > 1)").select(*CLEAN_COLUMNS)
        folder = f"{self.folder}/final/changes-{new_id()}"
        changed.write.parquet(folder)
        return replace(version, merged=len(version.staging), single=True, changes=(*version.changes, folder))

    def compact(self, version: Version) -> Version:
        """Write the final table anew, without changes beside it; the result is not committed yet."""
        folder = f"{self.folder}/final/base-{new_id()}"
        self.final(version).write.parquet(folder)
        return replace(version, base=folder, changes=())


def publish_new_detections(store: Store, text: DataFrame) -> int:
    """Clean a feed, stage and record what was never loaded, and merge staging into the final table.

    All three tables switch together at the end.  Returns the number of new rows; a feed
    without any, and nothing left to merge, leaves the store as it is.
    """
    before = store.version()
    fresh = fixed_new_rows(clean_detections(text), store.ledger(before))
    found = fresh.count()
    after = store.merge(store.stage(before, fresh) if found else before)
    if len(after.changes) > MERGES:
        after = store.compact(after)
    if after != before:
        store.commit(after)
    return found


def replace_redetected_sources(store: Store, text: DataFrame) -> None:
    """Replace all rows of the sources that a new detection run covers; camera feeds go on and are left out.

    A source is covered if cleaning keeps a row of it.  Its old rows leave the final
    table and staging, its new rows enter the final table, and their ids the ledger.
    """
    before, folder, run = store.version(), store.folder, new_id()
    clean = clean_detections(text).where(~F.col("source_id").rlike(r"^camera_[0-9]+\z")).checkpoint(eager=True)
    redone = clean.select("source_id").distinct().checkpoint(eager=True)
    base, staged, recorded = f"{folder}/final/base-{run}", f"{folder}/staging/load={run}", f"{folder}/ledger/load={run}"
    store.final(before).join(redone, "source_id", "left_anti").select(*CLEAN_COLUMNS).unionByName(clean).write.parquet(base)
    write_window_batches(store.staging(before).join(redone, "source_id", "left_anti"), staged)
    fixed_new_rows(clean, store.ledger(before)).select("detection_id").write.parquet(recorded)
    store.commit(Version(before.number, (staged,), int(before.merged == len(before.staging)),
                         (*before.ledger, recorded), base))


UNDATED = "undated"


def write_deliveries(feed: DataFrame, folder: str) -> bool:
    """Write a raw feed as one CSV file with a header for each day of its ingestion stamps, or 'undated'.

    Returns whether any field holds a line break.
    """
    stamp = F.col("ingestion_date")
    day = F.when(valid_stamp(stamp), F.substring(stamp, 1, 10)).otherwise(F.lit(UNDATED))
    rows = feed.withColumn("delivery", day).repartition("delivery").sortWithinPartitions("delivery", "ingest_seq")
    rows.write.options(**EXPORT_OPTIONS).partitionBy("delivery").csv(folder)
    texts = F.array(*[F.col(c) for c in DETECTION_COLUMNS])
    return not feed.where(F.exists(texts, lambda t: t.contains("\n"))).isEmpty()


def read_deliveries(spark: SparkSession, folder: str, line_breaks: bool = True) -> DataFrame:
    """The deliveries of a folder as text with their names.  Files without line breaks in fields are read in parts."""
    schema = ", ".join(["ingest_seq long", *[f"`{c}` string" for c in DETECTION_COLUMNS], "delivery string"])
    rows = spark.read.schema(schema).options(**EXPORT_OPTIONS).option("multiLine", line_breaks).csv(folder)
    return detection_text(rows, also=["delivery"])


def backfill(store: Store, text: DataFrame, deliveries_at_once: int = 100) -> DataFrame:
    """Load a backlog of deliveries in the order of their names, each skipping what earlier ones loaded.

    ``text`` is a feed with a ``delivery`` column.  An id loads from the first delivery
    whose own first copy of it is valid, so many deliveries are cleaned and staged in one
    job; the store changes once for each ``deliveries_at_once`` of them, and a run that
    stops goes on from there.  Returns one row per delivery with the counts of its load.
    """
    spark = store.spark
    read = text.groupBy("delivery").agg(F.count(F.lit(1)).alias("rows_read"))
    names = sorted(r["delivery"] for r in read.select("delivery").collect())
    reports = []
    for at in range(0, len(names), deliveries_at_once):
        version = store.version()
        some = text.where(F.col("delivery").between(names[at], names[min(at + deliveries_at_once, len(names)) - 1]))
        clean = clean_detections(some, within=["delivery"]).checkpoint(eager=True)
        unknown = fixed_new_rows(clean, store.ledger(version))
        first = Window.partitionBy("detection_id").orderBy("delivery")
        fresh = unknown.withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n").checkpoint(eager=True)
        new = fresh.groupBy("delivery").agg(
            F.count(F.lit(1)).alias("new_rows"), F.count_distinct(F.struct(*BATCH_KEY)).alias("batches"))
        valid = clean.groupBy("delivery").agg(F.count(F.lit(1)).alias("valid"))
        reports.append(valid.join(new, "delivery", "left").checkpoint(eager=True))
        if not fresh.isEmpty():
            store.commit(store.stage(version, fresh))
    counts = spark.createDataFrame([], "delivery string, valid long, new_rows long, batches long")
    for report in reports:
        counts = counts.unionByName(report)
    none = F.lit(0)
    report = read.join(counts, "delivery", "left").select(
        "delivery", "rows_read", *[F.coalesce(c, none).alias(c) for c in ("valid", "new_rows", "batches")])
    already = (F.col("valid") - F.col("new_rows")).alias("already_loaded")
    return report.select("delivery", "rows_read", "valid", already, "new_rows", "batches")
