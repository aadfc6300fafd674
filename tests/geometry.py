"""Brute-force reference implementations for verifying the library's geometry operations."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import pairwise

from tests.builders import make_ring


def get_edges(shape: list) -> list:
    return [edge for polygon in shape for ring in polygon for edge in pairwise(ring)]


def orientation(a, b, point):
    """Return the cross product, which is positive if the point lies to the left of the line from a to b."""
    return (b[0] - a[0]) * (point[1] - a[1]) - (b[1] - a[1]) * (point[0] - a[0])


def is_strictly_inside(shape: list, point: tuple[float, float]) -> bool:
    winding_number = 0
    for a, b in get_edges(shape):
        cross = orientation(a, b, point)
        if cross == 0 and all(
            min(a[axis], b[axis]) <= point[axis] <= max(a[axis], b[axis])
            for axis in (0, 1)
        ):
            return False
        winding_number += (a[1] <= point[1] < b[1] and cross > 0) - (
            b[1] <= point[1] < a[1] and cross < 0
        )
    return winding_number != 0


def exact_overlap_area(shape_a: list, shape_b: list) -> float:
    """Compute the intersection area by clipping every pair of signed fan triangles with exact rational arithmetic."""
    return float(
        sum(
            sign_a * sign_b * _signed_area(_clip_to_triangle(a, b))
            for sign_a, a in _fan_triangulate(shape_a)
            for sign_b, b in _fan_triangulate(shape_b)
        )
    )


def _fan_triangulate(shape: list) -> list:
    triangles = [
        [tuple(map(Fraction, point)) for point in (shape[0][0][0], *edge)]
        for edge in get_edges(shape)
    ]
    return [
        (1, vertices) if orientation(*vertices) > 0 else (-1, vertices[::-1])
        for vertices in triangles
        if orientation(*vertices)
    ]


def _clip_to_triangle(points: list, triangle: list) -> list:
    for a, b in pairwise([*triangle, triangle[0]]):
        clipped = []
        for p, q in zip(points, points[1:] + points[:1]):
            p_side, q_side = orientation(a, b, p), orientation(a, b, q)
            if p_side >= 0:
                clipped.append(p)
            if p_side * q_side < 0:
                clipped.append(
                    tuple(
                        u + (v - u) * p_side / (p_side - q_side) for u, v in zip(p, q)
                    )
                )
        points = clipped
    return points


def _signed_area(points: list) -> Fraction:
    return (
        sum((orientation(points[0], a, b) for a, b in pairwise(points)), Fraction(0))
        / 2
    )


def distance_to_segment(point, a, b) -> float:
    offset = complex(*point) - complex(*a)
    segment = complex(*b) - complex(*a)
    projection = (
        min(max((offset * segment.conjugate()).real / abs(segment) ** 2, 0), 1)
        if segment
        else 0
    )
    return abs(offset - projection * segment)


def random_star_polygon(rng: random.Random, x: int, y: int) -> list:
    """Generate a concave polygon, possibly with a hole. Integer vertices give many horizontal and collinear edges."""
    directions = [
        (dx, dy) for dx in range(-2, 3) for dy in range(-2, 3) if math.gcd(dx, dy) == 1
    ]
    directions.sort(key=lambda direction: math.atan2(direction[1], direction[0]))
    rays = [
        (dx, dy, rng.randint(2, 3))
        for dx, dy in directions
        if 0 in (dx, dy) or rng.random() < 0.4
    ]
    exterior_ring = make_ring(
        *[(x + dx * length, y + dy * length) for dx, dy, length in rays]
    )
    return [
        (
            [exterior_ring, make_ring((x - 1, y), (x, y + 1), (x + 1, y))]
            if rng.random() < 0.5
            else [exterior_ring]
        )
    ]
