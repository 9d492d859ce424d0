"""Made-up stand-ins for the caller-supplied detector and video decoder, for tests only."""

from __future__ import annotations

import struct

import numpy as np

BACKGROUND = (30, 30, 30)


class RectangleFinder:
    """Detects each solid rectangle of one colour on a flat background.

    Returns (class_id, confidence, x1, y1, x2, y2) per colour found, largest
    area first; class id is the colour's first byte, confidence its area share.
    """

    names = {0: "person", 2: "car"}

    def predict(self, frame):
        h, w = frame.shape[:2]
        flat = frame.reshape(-1, 3)
        colors = {tuple(c) for c in np.unique(flat, axis=0)} - {BACKGROUND}
        found = []
        for c in colors:
            ys, xs = np.nonzero(np.all(frame == np.array(c, dtype=np.uint8), axis=2))
            area = len(xs)
            found.append((int(c[0]) % 4, area / (w * h) + 0.3, float(xs.min()), float(ys.min()),
                          float(xs.max() + 1), float(ys.max() + 1)))
        return sorted(found, key=lambda b: -b[1])


def make_finder():
    return RectangleFinder()


def frame_with(w, h, rects):
    img = np.empty((h, w, 3), dtype=np.uint8)
    img[:] = BACKGROUND
    for (x0, y0, x1, y1, bgr) in rects:
        img[y0:y1, x0:x1] = bgr
    return img.tobytes()


def encode_video(frames, fps, w, h):
    """A toy container: magic, size, fps, count, then raw BGR frames."""
    return b"TOYV" + struct.pack("<IIdI", w, h, fps, len(frames)) + b"".join(frames)


def decode_video(content):
    if content[:4] != b"TOYV":
        raise ValueError("not a toy video")
    w, h, fps, n = struct.unpack("<IIdI", content[4:24])
    size = w * h * 3
    for i in range(n):
        yield i, fps, w, h, content[24 + i * size:24 + (i + 1) * size]
