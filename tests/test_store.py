"""The store of staging, ledger and final table: whole loads against plain Python, and stops halfway."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from framewise.operators.cleaning import clean_detections
from framewise.plans import queries as q
from framewise.plans import store as stores
from framewise.plans.loading import load_summary
from framewise.schemas import CLEAN_COLUMNS
from framewise.session import table_path

from compare import _key, assert_same_rows


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return request.getfixturevalue("small_dir" if request.param == "sf0.001" else "odd_dir")


def begin(spark, folder, scratch):
    own = stores.Store(spark, f"{scratch}/store")
    own.start(*[table_path(folder, n) for n in ("stage_rows", "loaded_ids", "warehouse_objects")])
    return own


def new_rows(spark, folder):
    known = {r[0] for r in q.ledger(spark, folder).collect()}
    return [tuple(r) for r in clean_detections(q.feed_text(spark, folder)).collect() if r["detection_id"] not in known]


def test_published_table_against_plain_python(spark, folder, scratch):
    fresh = new_rows(spark, folder)
    staged = [tuple(r) for r in q.staging_table(spark, folder).select(*CLEAN_COLUMNS).collect()] + fresh
    stamp, best = CLEAN_COLUMNS.index("ingestion_date"), defaultdict(list)
    final = [tuple(r) for r in q.final_table(spark, folder).select(*CLEAN_COLUMNS).collect()]
    for from_staging, rows in ((0, final), (1, staged)):
        for r in rows:
            best[r[0]].append(((r[stamp] is not None, r[stamp] or "", from_staging), r))
    own = begin(spark, folder, scratch)
    assert stores.publish_new_detections(own, q.feed_text(spark, folder)) == len(fresh) > 0
    found = [tuple(r) for r in own.final().collect()]
    assert len(found) == len(best)
    for r in found:
        top = max(rank for rank, _ in best[r[0]])
        assert any(rank == top and _key(r) == _key(row) for rank, row in best[r[0]])
    assert Counter(r[0] for r in own.staging().select("detection_id").collect()) == Counter(r[0] for r in staged)
    assert own.ledger().count() == q.ledger(spark, folder).count() + len(fresh)
    # The same feed again changes nothing, and writes nothing.
    before = own.version()
    assert stores.publish_new_detections(own, q.feed_text(spark, folder)) == 0
    assert own.version() == before


@pytest.mark.parametrize("stop", ["stage", "merge", "commit"])
def test_a_stop_halfway_leaves_the_old_tables(spark, small_dir, scratch, monkeypatch, stop):
    own, text = begin(spark, small_dir, scratch), q.feed_text(spark, small_dir)
    before, real = own.version(), getattr(stores.Store, stop)

    def fail(self, version, *rest):
        if stop != "commit":
            real(self, version, *rest)  # the files are written, the version is not
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(stores.Store, stop, fail)
        with pytest.raises(RuntimeError, match="stopped"):
            stores.publish_new_detections(own, text)
    assert own.version() == before
    assert own.staging().count() == q.staging_table(spark, small_dir).count()
    assert own.final().count() == q.final_table(spark, small_dir).count()
    assert stores.publish_new_detections(own, text) == len(new_rows(spark, small_dir))


def test_a_merge_writes_only_changes_and_compaction_keeps_the_table(spark, small_dir, scratch):
    own, rows = begin(spark, small_dir, scratch), q.staging_table(spark, small_dir)
    version = own.commit(own.merge(own.version()))
    later = rows.limit(5).withColumn("ingestion_date", F.lit("2027-01-01 00:00:00")).checkpoint()
    later = later.dropDuplicates(["detection_id"]).checkpoint()
    version = own.commit(own.merge(own.stage(version, later)))
    assert spark.read.parquet(version.changes[-1]).count() == later.count()
    assert own.final().where("ingestion_date = '2027-01-01 00:00:00'").count() == later.count()
    compact = own.compact(version)
    assert not compact.changes
    assert_same_rows(own.final(compact), own.final(version).toPandas())


def test_the_second_of_two_writers_fails(spark, scratch):
    own = stores.Store(spark, f"{scratch}/store")
    assert own.version() == stores.Version() and own.final().isEmpty() and own.ledger().isEmpty()
    old = own.version()
    for n in range(1, 12):
        assert own.commit(own.version()).number == n == own.version().number
    with pytest.raises(FileExistsError):
        own.commit(old)


@pytest.mark.parametrize("at_once", [100, 7])
def test_backfill_equals_one_load_after_another(spark, odd_dir, scratch, at_once):
    feed = q.raw_feed(spark, odd_dir)
    breaks = stores.write_deliveries(feed, f"{scratch}/days")
    text = stores.read_deliveries(spark, f"{scratch}/days", breaks).checkpoint()
    assert_same_rows(text.drop("delivery"), q.feed_text(spark, odd_dir).toPandas())
    own = stores.Store(spark, f"{scratch}/store")
    own.commit(stores.Version(ledger=(table_path(odd_dir, "loaded_ids"),)))
    found = {r["delivery"]: r for r in stores.backfill(own, text, at_once).collect()}
    clean, known = defaultdict(list), {r[0] for r in q.ledger(spark, odd_dir).collect()}
    for r in clean_detections(text, within=["delivery"]).collect():
        clean[r["delivery"]].append(r)
    days = sorted({r[0] for r in text.select("delivery").distinct().collect()})
    assert days[-1] == stores.UNDATED and sorted(found) == days
    for day in days:
        new = [r for r in clean[day] if r["detection_id"] not in known]
        batches = {(r["source_type"], r["source_id"], r["batch_window_start"]) for r in new}
        known |= {r["detection_id"] for r in new}
        assert (found[day]["valid"], found[day]["new_rows"], found[day]["batches"]) == (len(clean[day]), len(new), len(batches))
        assert found[day]["already_loaded"] == len(clean[day]) - len(new)
    one = text.where(F.col("delivery") == days[0])  # the first delivery's counts are those of a single load
    assert tuple(load_summary(one, q.ledger(spark, odd_dir)).first()) == tuple(found[days[0]])[1:]
    assert all(r["new_rows"] == 0 for r in stores.backfill(own, text, at_once).collect())


def test_redetected_sources_are_replaced(spark, folder, scratch):
    own, text = begin(spark, folder, scratch), q.feed_text(spark, folder)
    clean = [tuple(r) for r in clean_detections(text).collect() if not r["source_id"].startswith("camera_")]
    source = CLEAN_COLUMNS.index("source_id")
    redone = {r[source] for r in clean}
    kept = [tuple(r) for r in q.final_table(spark, folder).select(*CLEAN_COLUMNS).collect() if r["source_id"] not in redone]
    for _ in range(2):  # a second run changes nothing
        stores.replace_redetected_sources(own, text)
        assert sorted(map(_key, own.final().collect())) == sorted(map(_key, kept + clean))
        assert {r[0] for r in own.staging().select("source_id").collect()}.isdisjoint(redone)
        known = {r[0] for r in q.ledger(spark, folder).collect()}
        assert {r[0] for r in own.ledger().collect()} == known | {r[0] for r in clean}


def test_command_line_continues_a_load_from_csv(spark, small_dir, scratch, capsys):
    from framewise.__main__ import main

    feed = q.raw_feed(spark, small_dir).coalesce(1).sortWithinPartitions("ingest_seq").drop("ingest_seq")
    feed.write.option("header", True).option("escape", '"').csv(f"{scratch}/feed")
    for expected in (clean_detections(q.feed_text(spark, small_dir)).count(), 0):
        assert main(["load", f"{scratch}/feed", "--store", f"{scratch}/own"]) == 0
        assert capsys.readouterr().out.strip().endswith(f"{expected} new detections")
    assert stores.Store(spark, f"{scratch}/own").final().count() > 0
