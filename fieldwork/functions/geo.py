"""Planar distance tests on coordinates in feet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feet in one metre; radii are given in metres, coordinates are in feet.
FEET_PER_METRE = 3.28084
# The fixed point the single-point incident jobs measure from, in planar feet.
FIXED_POINT = (1354326.897, 411447.7828)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _val(v: float | str | Column) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(float(v))


def planar_distance(x: str | Column, y: str | Column,
                    cx: float | str | Column, cy: float | str | Column) -> Column:
    """Euclidean distance in double precision: sqrt(dx*dx + dy*dy)."""
    dx = _col(x) - _val(cx)
    dy = _col(y) - _val(cy)
    return F.sqrt(dx * dx + dy * dy)


def radius_feet(radius_m: float | str | Column, feet_per_metre: float = FEET_PER_METRE) -> Column:
    """A radius in metres converted to feet, in double precision."""
    return _val(radius_m) * F.lit(float(feet_per_metre))
