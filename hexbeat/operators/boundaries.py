"""Topology-preserving boundary simplification, which avoids gaps between adjacent polygons.

Rings are split into arcs at junctions: vertices where boundaries merge or diverge, or where a ring starts. A shared
arc then has the same point sequence in every ring that contains it, so deterministic simplification keeps the same
points in all of them.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import register_pickle_by_value
from hexbeat.spatial.shapes import explode_rings

register_pickle_by_value(__name__)

# A valid ring needs three vertices plus its closing point.
MIN_RING_POINTS = 4

# Vertex status codes. PROP marks a vertex that is retained only to prevent its ring from collapsing.
DROPPED, KEPT, PROP = range(3)


def simplify_boundaries(
    shapes: DataFrame, key: str = "precinct", tolerance: float = 0.0002
) -> DataFrame:
    """Return one row per retained vertex, with its original ``polygon_no``, ``ring_no`` and ``vertex_no``.

    Every dropped vertex is within ``tolerance`` degrees of the simplified ring. A small ring that would collapse
    retains extra vertices, which are pinned for another iteration so that adjacent rings retain them too.
    """
    ring_keys = [key, "polygon_no", "ring_no"]
    points = materialize(_explode_ring_points(shapes, ring_keys))
    pinned_points = (
        points.groupBy("lon", "lat")
        .agg(F.expr("min(vertex_no) = 0 OR min(passage) != max(passage) AS pinned"))
        .where("pinned")
    )

    @F.pandas_udf("array<int>")
    def simplify_ring_udf(
        lons: pd.Series, lats: pd.Series, pinned_flags: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                simplify_ring(lon + 1j * lat, pinned, tolerance)
                for lon, lat, pinned in zip(lons, lats, pinned_flags)
            ]
        )

    def select_retained_points(pinned_points: DataFrame) -> DataFrame:
        return (
            points.join(pinned_points, ["lon", "lat"], "left")
            .groupBy(*ring_keys)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(vertex_no, lon, lat, pinned IS TRUE AS pinned))) AS ring"
                )
            )
            .withColumn(
                "verdict", simplify_ring_udf("ring.lon", "ring.lat", "ring.pinned")
            )
            .selectExpr(*ring_keys, "inline(arrays_zip(ring, verdict))")
            .where(F.col("verdict") != DROPPED)
            .select(*ring_keys, "ring.vertex_no", "ring.lon", "ring.lat", "verdict")
        )

    while True:
        retained_points = materialize(select_retained_points(pinned_points))
        forced_points = retained_points.where(F.col("verdict") == PROP)
        if forced_points.isEmpty():
            return retained_points.drop("verdict")
        # Pin all retained vertices of the affected rings so that they cannot collapse in a later iteration.
        points_to_pin = retained_points.join(
            forced_points, ring_keys, "left_semi"
        ).selectExpr("lon", "lat", "true AS pinned")
        pinned_points = pinned_points.unionByName(points_to_pin).distinct()


def _explode_ring_points(shapes: DataFrame, ring_keys: list[str]) -> DataFrame:
    """Explode each ring into points, removing consecutive duplicates.

    ``passage`` is a direction-independent hash of the previous and next points.
    """
    # Keep the last of each run of duplicates to preserve the closing point. The first point is renumbered to 0.
    deduped_indices_sql = (
        "filter(sequence(0, size(ring) - 1), at -> NOT ring[at] <=> get(ring, at + 1))"
    )
    return (
        explode_rings(shapes, ring_keys[0])
        .selectExpr("*", f"{deduped_indices_sql} AS places")
        .selectExpr(*ring_keys, "places", "transform(places, at -> ring[at]) AS here")
        .selectExpr(
            "*",
            "concat(slice(here, -2, 1), slice(here, 1, size(here) - 1)) AS before",
            "concat(slice(here, 2, size(here)), slice(here, 2, 1)) AS after",
        )
        .selectExpr(
            *ring_keys,
            "posexplode(arrays_zip(places, here, before, after)) AS (number, at)",
        )
        .selectExpr(
            *ring_keys,
            "IF(number = 0, 0, at.places) AS vertex_no",
            "at.here[0] AS lon",
            "at.here[1] AS lat",
            "xxhash64(least(at.before, at.after), greatest(at.before, at.after)) AS passage",
        )
    )


def simplify_ring(ring: np.ndarray, pinned: np.ndarray, tolerance: float) -> np.ndarray:
    """Run Douglas-Peucker between the pinned points of a closed ring of complex numbers; return each point's status."""
    status = np.where(pinned, KEPT, DROPPED).astype(np.int32)
    stack = list(pairwise(np.flatnonzero(pinned)))
    while stack:
        start, stop = stack.pop()
        distance, farthest_idx = _find_farthest_point(ring, start, stop)
        if distance > tolerance:
            status[farthest_idx] = KEPT
            stack += [(start, farthest_idx), (farthest_idx, stop)]
    while len(retained_idx := np.flatnonzero(status != DROPPED)) < MIN_RING_POINTS:
        status[
            max(
                _find_farthest_point(ring, start, stop)
                for start, stop in pairwise(retained_idx)
            )[1]
        ] = PROP
    return status


def _find_farthest_point(ring: np.ndarray, start: int, stop: int) -> tuple[float, int]:
    """Return the distance and index of the point between ``start`` and ``stop`` that is farthest from their segment.

    The arc is always measured from its lexicographically smaller end, so both directions give bit-identical results.
    """
    if stop - start < 2:
        return -1.0, start
    interior_idx = np.arange(start + 1, stop)
    if (ring[stop], ring[stop - 1]) < (ring[start], ring[start + 1]):
        start, stop, interior_idx = stop, start, interior_idx[::-1]
    offsets = ring[interior_idx] - ring[start]
    segment = ring[stop] - ring[start]
    projection = np.clip((offsets / segment).real, 0, 1) if segment else 0
    distances = np.abs(offsets - projection * segment)
    return distances.max(), interior_idx[distances.argmax()]
