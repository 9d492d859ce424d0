"""Decoder for uncompressed BGR recordings, for ``explode_video_frames``."""

from __future__ import annotations

import struct
from collections.abc import Iterator

#: Marker, then width, height and frames per second, little-endian.
HEADER = struct.Struct("<4sIId")


def decode_raw_video(content: bytes) -> Iterator[tuple[int, float, int, int, bytes]]:
    """(frame number, fps, width, height, pixels) of every complete frame.

    Contents without the ``BGRV`` marker, cut off inside the header or without an
    area have no frames.
    """
    if len(content) < HEADER.size:
        return
    marker, width, height, fps = HEADER.unpack_from(content)
    size = width * height * 3
    if marker != b"BGRV" or size == 0:
        return
    for number in range((len(content) - HEADER.size) // size):
        start = HEADER.size + number * size
        yield number, fps, width, height, content[start: start + size]
