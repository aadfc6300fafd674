"""Regular spatial grids: hexagonal cells and Web Mercator tiles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def hex_cell(lon: Column, lat: Column, edge: Column) -> tuple[Column, Column]:
    """Return the axial coordinates ``(q, r)`` of the nearest centre on a pointy-top hex grid with edge length ``edge``.

    Cell ``(q, r)`` is centred on longitude ``edge * sqrt(3) * (q + r / 2)`` and latitude ``edge * 1.5 * r``. The
    nearest centre is in the row just below the point or in the row just above it.
    """
    grid_x = lon / (edge * math.sqrt(3))
    grid_y = lat / (edge * 1.5)

    def find_nearest_in_row(row: Column) -> tuple[Column, Column]:
        q = F.floor(grid_x - row / 2 + 0.5)
        dx, dy = grid_x - row / 2 - q, grid_y - row
        return q, 3 * dx * dx + 2.25 * dy * dy

    r_below = F.floor(grid_y)
    (q_below, dist_sq_below), (q_above, dist_sq_above) = find_nearest_in_row(
        r_below
    ), find_nearest_in_row(r_below + 1)
    is_above_nearer = dist_sq_above < dist_sq_below
    return F.when(is_above_nearer, q_above).otherwise(
        q_below
    ), r_below + is_above_nearer.cast("long")


def mercator_x(lon: Column) -> Column:
    """Project longitude to normalized Web Mercator x, from 0 at the western edge to 1 at the eastern edge."""
    return (lon + 180) / 360


def mercator_y(lat: Column) -> Column:
    """Project latitude to normalized Web Mercator y, from 0 at the northern edge to 1 at the southern edge."""
    lat_rad = F.radians(lat)
    return (1 - F.log(F.tan(lat_rad) + 1 / F.cos(lat_rad)) / math.pi) / 2
