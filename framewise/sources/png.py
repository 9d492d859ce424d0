"""Decoding PNG bytes into row-major BGR pixels with NumPy and zlib.

A small per-row helper for image tables: the bytes decide the format, not the
file name.  Grey and palette images expand to three channels, alpha is
dropped, 16-bit samples keep their high byte.  Returns None for anything that
is not a readable non-interlaced PNG, so callers can skip corrupt files.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    return b if pb <= pc else c


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    rows = raw.reshape(height, stride + 1)
    for y in range(height):
        kind = int(rows[y, 0])
        line = rows[y, 1:]
        if kind == 0:
            cur = line.copy()
        elif kind == 2:
            cur = (line.astype(np.uint16) + prev).astype(np.uint8)
        elif kind == 1:
            # Each byte adds the reconstructed byte bpp to its left: a running sum per lane.
            lanes = np.zeros(stride + (-stride) % bpp, dtype=np.uint64)
            lanes[:stride] = line
            cur = (np.cumsum(lanes.reshape(-1, bpp), axis=0) % 256).astype(np.uint8).reshape(-1)[:stride]
        elif kind in (3, 4):
            cur = np.zeros(stride, dtype=np.uint8)
            lp = line.tolist()
            up = prev.tolist()
            cl = [0] * stride
            for i in range(stride):
                left = cl[i - bpp] if i >= bpp else 0
                if kind == 3:
                    cl[i] = (lp[i] + ((left + up[i]) >> 1)) & 0xFF
                else:
                    ul = up[i - bpp] if i >= bpp else 0
                    cl[i] = (lp[i] + _paeth(left, up[i], ul)) & 0xFF
            cur = np.array(cl, dtype=np.uint8)
        else:
            raise ValueError("bad filter")
        out[y] = cur
        prev = cur
    return out


def decode_png(data: bytes | None) -> tuple[int, int, bytes] | None:
    """(width, height, BGR bytes) of a PNG, or None when it cannot be decoded."""
    if not data or len(data) < 33 or bytes(data[:8]) != SIGNATURE:
        return None
    try:
        pos, idat, palette, header = 8, [], None, None
        data = bytes(data)
        while pos + 8 <= len(data):
            length, kind = struct.unpack(">I4s", data[pos:pos + 8])
            body = data[pos + 8:pos + 8 + length]
            if len(body) != length:
                return None
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif kind == b"PLTE":
                palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
            elif kind == b"IDAT":
                idat.append(body)
            elif kind == b"IEND":
                break
            pos += 12 + length
        if header is None or not idat:
            return None
        width, height, depth, color, _, _, interlace = header
        if interlace != 0 or color not in _CHANNELS or depth not in (8, 16) or width == 0 or height == 0:
            return None
        channels = _CHANNELS[color]
        bytes_per_sample = depth // 8
        bpp = channels * bytes_per_sample
        stride = width * bpp
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
        if raw.size < height * (stride + 1):
            return None
        img = _unfilter(raw[: height * (stride + 1)], height, stride, bpp)
        img = img.reshape(height, width, channels, bytes_per_sample)[..., 0]
        if color == 3:
            if palette is None:
                return None
            rgb = palette[np.minimum(img[..., 0], len(palette) - 1)]
        elif color in (0, 4):
            rgb = np.repeat(img[..., :1], 3, axis=2)
        else:
            rgb = img[..., :3]
        bgr = np.ascontiguousarray(rgb[..., ::-1])
        return width, height, bgr.tobytes()
    except (zlib.error, ValueError, struct.error, IndexError):
        return None
