"""Jobs without a SQL statement, checked against plain Python over the same tables."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from framewise.plans import queries as q
from framewise.sources import media

from test_tracks_and_estimates import brute_tracks


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_preview_rows_come_from_stored_rows(spark, request, which):
    root = request.getfixturevalue(which)
    det = pd.read_parquet(f"{root}/warehouse_objects.parquet")
    stored = Counter((r.source_id, r.class_name, None if pd.isna(r.confidence) else r.confidence)
                     for r in det.itertuples())
    got = Counter(tuple(r) for r in q.run_preview_rows(spark, root).collect())
    assert sum(got.values()) == min(20, len(det))
    assert all(stored[k] >= n for k, n in got.items())


def rank(r):
    """Latest stamp first, a missing stamp lowest, staging before final on ties."""
    return (r.ingestion_date is not None, r.ingestion_date or "", r.from_staging)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_merge_latest_matches_python(spark, request, which):
    root = request.getfixturevalue(which)
    final = pd.read_parquet(f"{root}/warehouse_objects.parquet").assign(from_staging=0)
    staged = pd.read_parquet(f"{root}/stage_rows.parquet").assign(from_staging=1)
    rows = pd.concat([final, staged], ignore_index=True)
    best: dict[str, tuple] = {}
    allowed: dict[str, set] = {}
    for r in rows.itertuples():
        k = rank(r)
        if r.detection_id not in best or k > best[r.detection_id]:
            best[r.detection_id] = k
    for r in rows.itertuples():
        if rank(r) == best[r.detection_id]:
            allowed.setdefault(r.detection_id, set()).add((r.source_id, r.confidence if not pd.isna(r.confidence) else None))
    got = q.run_merge_latest(spark, root).collect()
    assert len(got) == len(best)
    for r in got:
        assert r.ingestion_date == (best[r.detection_id][1] or None)
        assert (r.source_id, r.confidence) in allowed[r.detection_id]


def test_sample_media_per_kind_matches_python(spark, mid_dir):
    listing = pd.read_parquet(f"{mid_dir}/media_files.parquet")
    scanned = {r.path: r.source_type for r in q.run_scan_media(spark, mid_dir).collect()}
    want = []
    for kind in ("image", "video"):
        paths = sorted((p for p, k in scanned.items() if k == kind), key=lambda p: p.encode())
        want += [(kind, p, i + 1) for i, p in enumerate(paths[:2])]
    got = sorted(tuple(r) for r in q.run_sample_media_per_kind(spark, mid_dir).collect())
    assert got == sorted(want)
    assert len(listing) >= len(scanned)
    with pytest.raises(ValueError, match="not enough (image|video) files"):
        media.sample_media_per_kind(media.scan_media(q.media_table(spark, mid_dir)), n=50)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_track_dwell_times_match_python(spark, request, which):
    root = request.getfixturevalue(which)
    det = pd.read_parquet(f"{root}/warehouse_objects.parquet")
    tracks = brute_tracks(det)
    rows = det[det.detection_id.isin(list(tracks))]
    rows = rows.assign(track=rows.detection_id.map(lambda i: tracks[i][0]),
                       size=rows.detection_id.map(lambda i: tracks[i][1]))
    want = {}
    for t, g in rows[rows["size"] >= 2].groupby("track"):
        first, last = g.timestamp_sec.min(), g.timestamp_sec.max()
        want[t] = (g.source_id.min(), g.class_name.min(), first, last, last - first, int(g["size"].iloc[0]))
    got = {r.track_id: (r.source_id, r.class_name, r.first_seen, r.last_seen, r.dwell_seconds, r.detections)
           for r in q.run_track_dwell_times(spark, root).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2] and got[k][5] == want[k][5]
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[k][2:5], want[k][2:5]))
