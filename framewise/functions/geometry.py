"""Box geometry as column expressions: clamping, area, centre and grid region.

Rounding is half to even on the binary value, the way the detector pipeline
rounds: ``rint`` for whole pixels and ``rint(x * 10^k) / 10^k`` for k places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(c: Column, places: int = 0) -> Column:
    """Round half to even at ``places`` decimals, staying in doubles."""
    if places == 0:
        return F.rint(c)
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def clamp_box(x1: Column, y1: Column, x2: Column, y2: Column,
              frame_width: Column, frame_height: Column) -> dict[str, Column]:
    """Whole-pixel corners: minima raised to 0, maxima lowered to the frame.

    Each side is clamped on its own, so a box wholly off the frame keeps
    ``x_min > x_max``; width and height are then 0.
    """
    x_min = F.greatest(F.lit(0), F.rint(x1).cast("int"))
    y_min = F.greatest(F.lit(0), F.rint(y1).cast("int"))
    x_max = F.least(frame_width, F.rint(x2).cast("int"))
    y_max = F.least(frame_height, F.rint(y2).cast("int"))
    return {"x_min": x_min, "y_min": y_min, "x_max": x_max, "y_max": y_max}


def box_size(lo: Column, hi: Column) -> Column:
    """Non-negative extent between two whole-pixel edges."""
    return F.greatest(F.lit(0), hi - lo)


def area_ratio(area: Column, frame_width: Column, frame_height: Column) -> Column:
    """Box area over frame area at 8 places; 0.0 when the frame area is not positive."""
    frame_area = frame_width.cast("long") * frame_height.cast("long")
    return F.when(frame_area > 0, round_even(area.cast("double") / frame_area, 8)).otherwise(
        F.lit(0.0)
    )


def normalised(centre: Column, extent: Column) -> Column:
    """Unrounded centre over frame extent; 0.0 when the extent is not positive."""
    return F.when(extent > 0, centre / extent.cast("double")).otherwise(F.lit(0.0))


def grid_band(v: Column, low: str, mid: str, high: str) -> Column:
    """Band of a normalised coordinate: strict < 1/3, < 2/3, else."""
    return F.when(v < F.lit(1.0 / 3.0), F.lit(low)).when(v < F.lit(2.0 / 3.0), F.lit(mid)).otherwise(
        F.lit(high)
    )


def position_region(cx_norm: Column, cy_norm: Column) -> Column:
    """3x3 grid label such as 'middle-center', from unrounded normalised centres."""
    return F.concat(
        grid_band(cy_norm, "top", "middle", "bottom"),
        F.lit("-"),
        grid_band(cx_norm, "left", "center", "right"),
    )
