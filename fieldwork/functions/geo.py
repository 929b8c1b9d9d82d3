"""Planar geometry on State Plane coordinates given in feet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRES_PER_FOOT = 0.3048
# The fixed centre of the proximity jobs, in State Plane feet.
DEFAULT_CENTER = (1354326.897, 411447.7828)
DEFAULT_RADIUS_M = 100.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance_m(x: str | Column, y: str | Column,
               cx: float | Column, cy: float | Column,
               unit_to_m: float = METRES_PER_FOOT) -> Column:
    """Euclidean distance from (cx, cy), converted from feet to metres.

    Evaluated as sqrt(dx*dx + dy*dy) * unit, in that order, so results at
    the edge of a radius are reproducible.
    """
    dx = _col(x) - (cx if isinstance(cx, Column) else F.lit(float(cx)))
    dy = _col(y) - (cy if isinstance(cy, Column) else F.lit(float(cy)))
    return F.sqrt(dx * dx + dy * dy) * F.lit(float(unit_to_m))
