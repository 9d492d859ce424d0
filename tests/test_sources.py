"""Readers: CSV feeds with arrival order, inferred sales CSV, table creation, staging inventory."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from framewise.plans import loading, warehouse
from framewise.schemas import CLEAN_COLUMNS, DETECTION_COLUMNS
from framewise.sources.detections import detection_text, read_detections_csv, read_orders_csv


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_detection_csv_keeps_arrival_order_quotes_and_null_tokens(spark, scratch):
    folder = f"{scratch}/feed"
    os.makedirs(folder)
    header = ",".join(DETECTION_COLUMNS)
    blank = ["1"] * len(DETECTION_COLUMNS)

    def line(ident, source, conf):
        vals = list(blank)
        vals[0], vals[2], vals[7] = ident, source, conf
        return ",".join(vals)

    # Made-up feed rows in two files; a source name holds a comma and a quote.
    _write(f"{folder}/a.csv", "\n".join([header, line("d1", '"a,b ""x"".mp4"', "0.5"), line("d2", "v.mp4", "NA")]) + "\n")
    _write(f"{folder}/b.csv", "\n".join([header, line("d1", "later.mp4", "0.9")]) + "\n")
    raw = read_detections_csv(spark, folder)
    rows = detection_text(raw).orderBy("ingest_seq").collect()
    assert [r.ingest_seq for r in rows] == [0, 1, 2]
    assert [r.detection_id for r in rows] == ["d1", "d2", "d1"]
    assert rows[0].source_id == 'a,b "x".mp4'
    assert rows[1].confidence is None


def test_orders_csv_infers_types(spark, scratch):
    path = f"{scratch}/orders.csv"
    # Made-up order lines.
    _write(path, "ORDERNUMBER,SALES,STATUS,PRODUCTLINE,COUNTRY,YEAR_ID,DEALSIZE\n"
                 "10100,2871.5,Shipped,Classic Cars,France,2003,Small\n10101,-5,Shipped,Ships,USA,2004,Large\n")
    df = read_orders_csv(spark, path)
    types = dict(df.dtypes)
    assert types["SALES"] == "double" and types["YEAR_ID"] == "int" and types["ORDERNUMBER"] == "int"


def test_create_tables_and_staging_inventory(spark, small_dir, scratch):
    db = "c_" + os.path.basename(scratch).replace("-", "_")
    tables = {r.tableName for r in warehouse.create_tables(spark, db, scratch).collect()}
    assert tables == {"staging", "final"}
    assert spark.table(f"{db}.staging").columns == CLEAN_COLUMNS
    assert spark.table(f"{db}.final").count() == 0
    rows = spark.read.parquet(f"{small_dir}/stage_rows.parquet").select(*CLEAN_COLUMNS)
    loading.write_window_batches(rows, f"{scratch}/staging/load=one")
    spark.sql(f"REFRESH TABLE {db}.staging")
    assert spark.table(f"{db}.staging").count() == rows.count()
    inventory = loading.staging_inventory(spark, f"{scratch}/staging")
    assert inventory.agg(F.sum("rows")).first()[0] == rows.count()
    assert inventory.count() == 1  # all batches share a file of normal size


def test_media_folder_listing_and_decoding(spark, scratch):
    from framewise.sources.media import decode_images, read_media_folder, scan_media
    from test_pixels import _png

    images, videos = f"{scratch}/media/images", f"{scratch}/media/videos"
    os.makedirs(f"{images}/nested")
    os.makedirs(videos)
    png = _png(2, 1, 2, [bytes([1, 2, 3, 4, 5, 6])], [0])
    # Made-up media files: a PNG under a .JPG name, a corrupt image, a text note and a nested image.
    for name, data in [("a.JPG", png), ("broken.png", b"\x89PNG not really"), ("notes.txt", b"hello"),
                       ("nested/b.png", png)]:
        with open(f"{images}/{name}", "wb") as f:
            f.write(data)
    with open(f"{videos}/clip.MKV", "wb") as f:
        f.write(b"opaque")
    listing = read_media_folder(spark, f"{scratch}/media", recursive=True)
    scanned = scan_media(listing, image_dir=f"file:{images}", video_dir=f"file:{videos}")
    kinds = {r.path.rsplit("/", 1)[-1]: r.source_type for r in scanned.collect()}
    assert kinds == {"a.JPG": "image", "broken.png": "image", "clip.MKV": "video"}
    frames = decode_images(scan_media(listing, image_dir=f"file:{images}", video_dir=f"file:{videos}",
                                      keep_content=True)).collect()
    assert [(r.source_path.rsplit("/", 1)[-1], r.frame_width, r.frame_height, bytes(r.pixels)) for r in frames] == [
        ("a.JPG", 2, 1, bytes([3, 2, 1, 6, 5, 4]))]
    assert read_media_folder(spark, f"{scratch}/missing").count() == 0


def test_command_line_runs_a_job(spark, small_dir, scratch, capsys):
    from framewise.__main__ import jobs, main

    assert "clean_detections" in jobs() and len(jobs()) >= 59
    assert main(["--list"]) == 0
    assert "objects_by_class" in capsys.readouterr().out
    assert main(["objects_by_class", small_dir, "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
