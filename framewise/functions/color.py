"""Naming a mean RGB colour by its nearest palette entry, natively."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base palette as (name, (r, g, b)); on equal distance the earlier entry wins.
PALETTE: list[tuple[str, tuple[int, int, int]]] = [
    ("black", (0, 0, 0)),
    ("white", (255, 255, 255)),
    ("gray", (128, 128, 128)),
    ("red", (255, 0, 0)),
    ("green", (0, 255, 0)),
    ("blue", (0, 0, 255)),
    ("yellow", (255, 255, 0)),
    ("orange", (255, 165, 0)),
    ("purple", (128, 0, 128)),
    ("brown", (150, 75, 0)),
]

UNKNOWN_COLOR = "unknown"


def nearest_color(r: Column, g: Column, b: Column) -> Column:
    """Palette name nearest to (r, g, b) by squared Euclidean distance.

    ``array_min`` over (distance, palette index, name) structs picks the smallest
    distance and breaks ties by position, all in generated code.
    """
    candidates = []
    for index, (name, (pr, pg, pb)) in enumerate(PALETTE):
        dist = (
            (r.cast("long") - F.lit(pr)) * (r.cast("long") - F.lit(pr))
            + (g.cast("long") - F.lit(pg)) * (g.cast("long") - F.lit(pg))
            + (b.cast("long") - F.lit(pb)) * (b.cast("long") - F.lit(pb))
        )
        candidates.append(
            F.struct(dist.alias("d"), F.lit(index).alias("i"), F.lit(name).alias("name"))
        )
    return F.array_min(F.array(*candidates)).getField("name")
