"""Compute intersection areas between shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.plans.joins import estimate_fixed_row_bytes, lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.spatial.index import Grid
from hexbeat.spatial.trapezoids import decompose_into_trapezoids

# Overlaps of up to this many square degrees, about one square metre, are digitizing noise.
SLIVER_AREA = 1e-10

_SIDES = ("a_left", "a_right", "b_left", "b_right")


def compute_overlap_areas(
    shapes_a: DataFrame,
    shapes_b: DataFrame | None = None,
    min_area: float = SLIVER_AREA,
) -> DataFrame:
    """Return ``a_id``, ``b_id`` and the planar ``overlap_area`` for shapes (``id``, ``polygons``) of two layers.

    Without ``shapes_b``, ``shapes_a`` is self-joined and ``a_id < b_id``. Both layers are decomposed into trapezoids,
    trapezoids that share a grid cell are intersected in closed form, and the areas are summed per pair of shapes.
    The formula is continuous, so shared edges and identical shapes need no special handling.
    """
    a_df = materialize(decompose_into_trapezoids(shapes_a, "id", closed=True))
    b_df = (
        a_df
        if shapes_b is None
        else materialize(decompose_into_trapezoids(shapes_b, "id", closed=True))
    )
    grid = Grid.fit(a_df if shapes_b is None else a_df.unionByName(b_df))

    # To avoid duplicates, keep a pair only at the coarser of its two levels, in the cell that contains the
    # south-west corner of its bounding box intersection.
    join_condition = F.expr(f"""
        a_south < b_north AND b_south < a_north AND a_west < b_east AND b_west < a_east
        AND {"a_id < b_id" if shapes_b is None else "true"}
        AND a_level = greatest(a_own_level, b_own_level)
        AND _cell = {grid.cell("greatest(a_west, b_west)", "greatest(a_south, b_south)", "a_level")}
    """)
    indexed_a_df = _index_trapezoids(a_df, grid, "a")
    indexed_b_df = _index_trapezoids(b_df, grid, "b")
    lookup_bytes = indexed_b_df.count() * estimate_fixed_row_bytes(indexed_b_df)
    pairs_df = lookup_join(
        indexed_a_df,
        indexed_b_df,
        ["_cell"],
        condition=join_condition,
        lookup_bytes=lookup_bytes,
    )
    return (
        _with_overlap_area(pairs_df)
        .groupBy("a_id", "b_id")
        .agg(F.sum("area").alias("overlap_area"))
        .filter(F.col("overlap_area") > min_area)
    )


def _index_trapezoids(trapezoids: DataFrame, grid: Grid, prefix: str) -> DataFrame:
    """Index trapezoids at their own grid level and all coarser ones, and add ``prefix`` to their column names."""
    levels_sql = ", ".join(map(str, grid.levels))
    with_levels_df = trapezoids.selectExpr(
        "*",
        f"{grid.box_level()} AS own_level",
        f"explode(array({levels_sql})) AS level",
    )
    indexed_df = grid.cover(with_levels_df.filter("level >= own_level"), "level")
    return indexed_df.selectExpr(
        "_cell", *[f"{name} AS {prefix}_{name}" for name in with_levels_df.columns]
    )


def _with_overlap_area(pairs: DataFrame) -> DataFrame:
    """Integrate the overlap width of two trapezoids over their shared latitude range.

    Writing ``p+`` for ``max(p, 0)``, that width is ``(aR - bL)+ - (aR - bR)+ - (aL - bL)+ + (aL - bR)+``, and each
    difference is linear in the latitude.
    """

    def interpolate_x_sql(side: str, lat: str) -> str:
        fraction = f"({lat} - {side}_y1) / ({side}_y2 - {side}_y1)"
        return (
            f"{side}_x1 - a_west + {fraction} * ({side}_x2 - {side}_x1) AS {side}_{lat}"
        )

    def mean_positive_diff_sql(side: str, other_side: str) -> str:
        low_diff = f"({side}_low - {other_side}_low)"
        high_diff = f"({side}_high - {other_side}_high)"
        crossing_term = (
            f"pow(greatest({low_diff}, {high_diff}), 2) / abs({high_diff} - {low_diff})"
        )
        return f"IF({low_diff} * {high_diff} < 0, {crossing_term}, greatest({low_diff} + {high_diff}, 0)) / 2"

    mean_width = (
        f"{mean_positive_diff_sql('a_right', 'b_left')} - {mean_positive_diff_sql('a_right', 'b_right')}"
        f" - {mean_positive_diff_sql('a_left', 'b_left')} + {mean_positive_diff_sql('a_left', 'b_right')}"
    )
    return (
        pairs.selectExpr(
            "*", "greatest(a_south, b_south) AS low", "least(a_north, b_north) AS high"
        )
        .selectExpr(
            "a_id",
            "b_id",
            "low",
            "high",
            *[
                interpolate_x_sql(side, lat)
                for side in _SIDES
                for lat in ("low", "high")
            ],
        )
        .selectExpr("a_id", "b_id", f"(high - low) * ({mean_width}) AS area")
    )
