"""Helpers for WGS 84 coordinates, stored in degrees in the ``lon`` and ``lat`` columns."""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84_SRID = 4326
EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


@dataclass(frozen=True)
class Bounds:
    """Bounding box of valid coordinates: ``west <= lon < east`` and ``south < lat <= north``."""

    west: float = -sys.float_info.max
    south: float = -sys.float_info.max
    east: float = sys.float_info.max
    north: float = sys.float_info.max

    def holds(self) -> Column:
        """Check whether the position is within bounds. NaN and infinities are out of bounds; nulls yield null."""
        return F.expr(
            f"lon >= {self.west!r}D AND lon < {self.east!r}D AND lat > {self.south!r}D AND lat <= {self.north!r}D"
        )


# Sources use placeholders such as (0, 0) or (1, 1) for unknown positions. These bounds exclude them.
SERVICE_AREA = Bounds(south=45.0, east=-70.0)
# The part of the service area that web maps can display. Used for projections and spherical distances.
MAPPABLE_AREA = Bounds(west=-180.0, south=45.0, east=-70.0, north=85.0)


def point() -> Column:
    """Return the row's position as a point struct with its SRID."""
    return F.struct(
        F.col("lon").alias("x"),
        F.col("lat").alias("y"),
        F.lit(WGS84_SRID).alias("srid"),
    )


def sphere_coordinates() -> dict[str, Column]:
    """Convert the position to Cartesian ``x``, ``y`` and ``z``, in metres from the centre of a spherical Earth.

    Euclidean distance between these points increases with great-circle distance, so it can be compared against
    ``chord_length`` without per-pair trigonometry.
    """
    return {
        "x": F.expr(f"{EARTH_RADIUS_M}D * cos(radians(lat)) * cos(radians(lon))"),
        "y": F.expr(f"{EARTH_RADIUS_M}D * cos(radians(lat)) * sin(radians(lon))"),
        "z": F.expr(f"{EARTH_RADIUS_M}D * sin(radians(lat))"),
    }


def chord_length(great_circle_m: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(great_circle_m / (2 * EARTH_RADIUS_M))
