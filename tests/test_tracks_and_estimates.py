"""Tracks against a union-find brute force; estimates against their stated error bounds."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from framewise.operators import approx, tracks
from framewise.plans import queries as q


def box_area(r) -> int:
    return max(0, r.x_max - r.x_min) * max(0, r.y_max - r.y_min)


def brute_tracks(det: pd.DataFrame) -> dict[str, tuple[str, int]]:
    cols = ["source_id", "frame_number", "class_name", "x_min", "y_min", "x_max", "y_max"]
    rows = det[(det.source_type == "video")].dropna(subset=cols)
    parent = {i: i for i in rows.detection_id}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for source, group in rows.groupby("source_id"):
        frames = sorted(group.frame_number.unique())
        nxt = dict(zip(frames, frames[1:]))
        by_frame = {f: g for f, g in group.groupby("frame_number")}
        for f, g in by_frame.items():
            if f not in nxt:
                continue
            h = by_frame[nxt[f]]
            for a in g.itertuples():
                for b in h.itertuples():
                    if a.class_name != b.class_name:
                        continue
                    iw = max(0, min(a.x_max, b.x_max) - max(a.x_min, b.x_min))
                    ih = max(0, min(a.y_max, b.y_max) - max(a.y_min, b.y_min))
                    inter = iw * ih
                    union_area = box_area(a) + box_area(b) - inter
                    if union_area > 0 and inter / union_area >= 0.5:
                        union(a.detection_id, b.detection_id)
    comps: dict[str, list[str]] = {}
    for i in parent:
        comps.setdefault(find(i), []).append(i)
    return {i: (min(members), len(members)) for members in comps.values() for i in members}


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_tracks_match_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    det = pd.read_parquet(f"{root}/warehouse_objects.parquet")
    want = brute_tracks(det)
    got = {r.detection_id: (r.track_id, r.track_size) for r in q.run_object_tracks(spark, root).collect()}
    assert got == want


def test_long_chain_joins_in_few_rounds(spark):
    # A made-up object moving one pixel per sampled frame through 300 frames.
    rows = [(f"id{i:04d}", "video", "cam.mp4", i * 5, "person", 10 + i % 3, 10, 60 + i % 3, 60, float(i) / 6)
            for i in range(300)]
    det = spark.createDataFrame(rows, "detection_id string, source_type string, source_id string, frame_number int, "
                                      "class_name string, x_min int, y_min int, x_max int, y_max int, timestamp_sec double")
    out = tracks.object_tracks(det).collect()
    assert {r.track_id for r in out} == {"id0000"}
    assert {r.track_size for r in out} == {300}
    dwell = tracks.track_dwell_times(det).first()
    assert dwell.detections == 300 and math.isclose(dwell.dwell_seconds, 299 / 6)


def test_frame_successors_cross_buckets(spark):
    rows = [("v", f) for f in [0, 5, 4095, 4096, 9000, 20000]] + [("w", 3)]
    df = spark.createDataFrame(rows, "source_id string, frame_number int")
    got = sorted(tuple(r) for r in tracks.frame_successors(df, bucket=4096).collect())
    assert got == [("v", 0, 5), ("v", 5, 4095), ("v", 4095, 4096), ("v", 4096, 9000), ("v", 9000, 20000)]


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_estimates_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    det = pd.read_parquet(f"{root}/warehouse_objects.parquet")
    feed = pd.read_parquet(f"{root}/detection_feed.parquet")

    exact_ids = feed.detection_id.dropna().nunique()
    est = q.run_approx_distinct_ids(spark, root).first().ids_estimate
    assert abs(est - exact_ids) <= 0.02 * exact_ids

    exact_sources = det.dropna(subset=["source_id"]).groupby("class_name").source_id.nunique()
    got = {r.class_name: r.sources_estimate for r in q.run_approx_distinct_sources_by_class(spark, root).collect()}
    assert set(got) == set(det.class_name.unique())
    for cls, n in exact_sources.items():
        if n <= 100:
            assert got[cls] == n
        assert abs(got[cls] - n) <= 0.05 * n

    n_all = len(det)
    counts = det.source_id.value_counts(dropna=False)
    heavy = {(None if (isinstance(k, float) and math.isnan(k)) else k): v for k, v in counts.items()}
    got_heavy = {r.source_id: r.detections_estimate for r in q.run_approx_heavy_sources(spark, root).collect()}
    for s, c in heavy.items():
        if c >= 0.01 * n_all:
            assert s in got_heavy
        if s in got_heavy:
            assert c >= 0.009 * n_all and abs(got_heavy[s] - c) <= 0.001 * n_all

    for r in q.run_approx_confidence_quantiles(spark, root).collect():
        vals = sorted(det[det.class_name == r.class_name].confidence.dropna())
        n = len(vals)
        for qq, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "a quantile must be one of the class's values"
            if n >= 100:  # below 100 values no rank may lie within 0.01 of q
                assert any(abs(rank / n - qq) <= 0.01 for rank in ranks)


def test_approx_functions_accept_any_table(spark):
    det = spark.createDataFrame([("a", "s1"), ("a", "s2"), ("b", None)], "class_name string, source_id string")
    got = {r.class_name: r.sources_estimate for r in approx.approx_distinct_sources_by_class(det).collect()}
    assert got == {"a": 2.0, "b": 0.0}


def test_grid_candidates_miss_no_link(spark):
    import random

    # Made-up crowded frames: random boxes, power-of-two sizes and exact IoU = 0.5 pairs.
    rng = random.Random(11)
    rows = []
    for frame in range(3):
        for i in range(150):
            w, h = rng.choice([1, 2, 3, 4, 7, 8, 9, 16, 31, 32, 33, 64]), rng.choice([1, 2, 4, 8, 15, 16, 17, 32])
            x, y = rng.randint(-5, 120), rng.randint(-5, 90)
            rows.append((f"f{frame}b{i}", "video", "crowd.mp4", frame * 5, "car", x, y, x + w, y + h, frame / 6))
    rows += [("p0", "video", "edge.mp4", 0, "car", 0, 0, 4, 4, 0.0), ("p1", "video", "edge.mp4", 5, "car", 0, 0, 4, 2, 0.2),
             ("q0", "video", "edge.mp4", 0, "bus", 0, 0, 8, 8, 0.0), ("q1", "video", "edge.mp4", 5, "bus", 2, 0, 10, 8, 0.2)]
    cols = ["detection_id", "source_type", "source_id", "frame_number", "class_name", "x_min", "y_min", "x_max",
            "y_max", "timestamp_sec"]
    det = spark.createDataFrame(rows, "detection_id string, source_type string, source_id string, frame_number int, "
                                      "class_name string, x_min int, y_min int, x_max int, y_max int, "
                                      "timestamp_sec double")
    want = brute_tracks(pd.DataFrame(rows, columns=cols))
    got = {r.detection_id: (r.track_id, r.track_size) for r in tracks.object_tracks(det).collect()}
    assert got == want
    assert want["p1"] == ("p0", 2)
