"""Pixel jobs checked against a plain NumPy computation over the same tables."""

from __future__ import annotations

import hashlib
import struct
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from framewise.plans import queries as q
from framewise.sources.media import FRAMES_AT_ONCE, _decoded, frame_batches
from framewise.sources.png import decode_png

PALETTE = [("black", (0, 0, 0)), ("white", (255, 255, 255)), ("gray", (128, 128, 128)), ("red", (255, 0, 0)),
           ("green", (0, 255, 0)), ("blue", (0, 0, 255)), ("yellow", (255, 255, 0)), ("orange", (255, 165, 0)),
           ("purple", (128, 0, 128)), ("brown", (150, 75, 0))]


def nearest(r, g, b):
    return min(PALETTE, key=lambda p: (p[1][0] - r) ** 2 + (p[1][1] - g) ** 2 + (p[1][2] - b) ** 2)[0]


def expected_colors(boxes: pd.DataFrame, frames: pd.DataFrame) -> list[tuple]:
    by_frame = {(r.source_path, r.frame_number): r for r in frames.itertuples()}
    out = []
    for b in boxes.itertuples():
        fw, fh = b.frame_width, b.frame_height
        x0, y0 = max(0, int(np.rint(b.x1))), max(0, int(np.rint(b.y1)))
        x1, y1 = min(fw, int(np.rint(b.x2))), min(fh, int(np.rint(b.y2)))
        frame = by_frame.get((b.source_path, b.frame_number))
        color = ("unknown", 0, 0, 0)
        if frame is not None and x1 > x0 and y1 > y0:
            img = np.frombuffer(frame.pixels, dtype=np.uint8).reshape(frame.frame_height, frame.frame_width, 3)
            roi = img[y0:min(y1, frame.frame_height), x0:min(x1, frame.frame_width)]
            if roi.size:
                mb, mg, mr = roi.reshape(-1, 3).mean(axis=0)
                r, g, bb = int(round(mr)), int(round(mg)), int(round(mb))
                color = (nearest(r, g, bb), r, g, bb)
        out.append((b.source_path, b.frame_number, b.local_object_id) + color)
    return sorted(out)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_box_mean_color_matches_numpy(spark, request, which):
    root = request.getfixturevalue(which)
    boxes = pd.read_parquet(f"{root}/raw_boxes.parquet")
    frames = pd.read_parquet(f"{root}/video_frames.parquet")
    got = sorted(tuple(r) for r in q.run_box_mean_color(spark, root).collect())
    assert got == expected_colors(boxes, frames)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_enrich_boxes_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    boxes = pd.read_parquet(f"{root}/raw_boxes.parquet")
    frames = pd.read_parquet(f"{root}/video_frames.parquet")
    kept = boxes[boxes.confidence >= 0.35]
    colors = {(c[0], c[1], c[2]): c[3:] for c in expected_colors(kept, frames)}
    want = []
    for b in kept.itertuples():
        fw, fh = b.frame_width, b.frame_height
        x0, y0 = max(0, int(np.rint(b.x1))), max(0, int(np.rint(b.y1)))
        x1, y1 = min(fw, int(np.rint(b.x2))), min(fh, int(np.rint(b.y2)))
        w, h = max(0, x1 - x0), max(0, y1 - y0)
        cx, cy = x0 + w / 2, y0 + h / 2
        name = b.source_path.split("/")[-1]
        ident = hashlib.sha256(f"{name}|{b.frame_number}|{b.local_object_id}|{b.class_id}".encode()).hexdigest()[:32]
        want.append((ident, name, w, h, w * h, round(cx, 4), round(cy, 4),
                     0.0 if b.fps <= 0 else round(b.frame_number / b.fps, 4)) + colors[(b.source_path, b.frame_number, b.local_object_id)])
    got = [(r.detection_id, r.source_id, r.width, r.height, r.area_pixels, r.center_x, r.center_y, r.timestamp_sec,
            r.dominant_color_name, r.dom_r, r.dom_g, r.dom_b) for r in q.run_enrich_boxes(spark, root).collect()]
    assert sorted(got) == sorted(want)


def _png(width, height, color_type, rows_bytes, filters, palette=None):
    raw = b"".join(bytes([f]) + r for f, r in zip(filters, rows_bytes))

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    out = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0))
    if palette is not None:
        out += chunk(b"PLTE", palette)
    return out + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")


def test_png_decoder_handles_filters_and_colour_types():
    # Made-up 2x2 images: RGB with Sub/Up filters, grey, RGBA and palette.
    rgb = _png(2, 2, 2, [bytes([10, 20, 30, 1, 1, 1]), bytes([0, 0, 0, 5, 5, 5])], [1, 2])
    w, h, px = decode_png(rgb)
    assert (w, h) == (2, 2)
    assert list(px) == [30, 20, 10, 31, 21, 11, 30, 20, 10, 36, 26, 16]
    grey = _png(2, 1, 0, [bytes([7, 9])], [0])
    assert list(decode_png(grey)[2]) == [7, 7, 7, 9, 9, 9]
    rgba = _png(1, 1, 6, [bytes([1, 2, 3, 255])], [0])
    assert list(decode_png(rgba)[2]) == [3, 2, 1]
    pal = _png(2, 1, 3, [bytes([1, 0])], [0], palette=bytes([0, 0, 0, 200, 100, 50]))
    assert list(decode_png(pal)[2]) == [50, 100, 200, 0, 0, 0]
    paeth = _png(2, 2, 0, [bytes([10, 20]), bytes([1, 2])], [4, 4])
    assert list(decode_png(paeth)[2][::3]) == [10, 30, 11, 32]
    avg = _png(2, 2, 0, [bytes([10, 20]), bytes([1, 2])], [3, 3])
    assert list(decode_png(avg)[2][::3]) == [10, 25, 6, 17]
    assert decode_png(b"") is None
    assert decode_png(b"camera moved on ") is None
    assert decode_png(rgb[:40]) is None


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_decoded_images_equal_stored_frames(spark, request, which):
    root = request.getfixturevalue(which)
    frames = pd.read_parquet(f"{root}/video_frames.parquet")
    images = {r.source_path: r for r in frames[frames.source_type == "image"].itertuples()}
    media = pd.read_parquet(f"{root}/media_files.parquet")
    decodable = {p for p, c in zip(media.path, media.content)
                 if p.startswith("/data/media/images/") and "/" not in p[len("/data/media/images/"):]
                 and p.rsplit(".", 1)[-1].lower() in ("jpg", "jpeg", "png", "bmp", "webp") and decode_png(c)}
    got = q.run_decode_images(spark, root).collect()
    assert {r.source_path for r in got} == decodable
    for r in got:
        stored = images[r.source_path]
        assert (r.frame_width, r.frame_height, r.frame_number, r.fps) == (stored.frame_width, stored.frame_height, 0, 0.0)
        assert bytes(r.pixels) == bytes(stored.pixels)


def test_decoded_frames_leave_a_worker_in_small_batches():
    wide = _png(2000, 1000, 2, [bytes(6000)] * 1000, [0] * 1000)  # 6 MB of pixels each
    files = pa.RecordBatch.from_pydict({"path": [f"/{n}.png" for n in range(8)], "content": [wide] * 8})
    assert [b.num_rows for b in frame_batches(_decoded([files]))] == [3, 3, 2]
    tiny = (("image", f"/{n}.png", 0, 0.0, 1, 1, b"abc") for n in range(FRAMES_AT_ONCE + 1))
    assert [b.num_rows for b in frame_batches(tiny)] == [FRAMES_AT_ONCE, 1]
