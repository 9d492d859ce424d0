"""A detector of solid colours, for drawn scenes and for trying out detection jobs without a network."""

from __future__ import annotations

import numpy as np

from framewise.functions.color import PALETTE


class ColorRegions:
    """One box around all pixels of each palette colour, except the colour of the top-left pixel.

    The confidence is the share of the box that has the colour.
    """

    names = {i: name for i, (name, _) in enumerate(PALETTE)}

    def predict(self, frame: np.ndarray) -> list[tuple[int, float, int, int, int, int]]:
        """(class, confidence, x1, y1, x2, y2) of each box, most confident first, then by class."""
        rgb = frame[:, :, ::-1].astype(np.int32)
        # argmin takes the first of equal distances, as the palette's order asks.
        nearest = np.argmin([((rgb - np.array(color)) ** 2).sum(axis=2) for _, color in PALETTE], axis=0)
        boxes = []
        for color in np.unique(nearest):
            if color != nearest[0, 0]:
                ys, xs = np.nonzero(nearest == color)
                x1, y1, x2, y2 = int(xs.min()), int(ys.min()), int(xs.max()) + 1, int(ys.max()) + 1
                boxes.append((int(color), len(xs) / ((x2 - x1) * (y2 - y1)), x1, y1, x2, y2))
        return sorted(boxes, key=lambda box: (-box[1], box[0]))
