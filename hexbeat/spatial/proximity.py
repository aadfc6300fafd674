"""Distance joins between points, based on great-circle distance.

Cells are arranged in latitude bands and span more degrees toward the poles, so their size in metres stays constant.
They do not wrap around at the antimeridian.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexbeat.functions.positions import (
    EARTH_RADIUS_M,
    METRES_PER_DEGREE,
    chord_length,
    sphere_coordinates,
)
from hexbeat.plans.joins import (
    SAMPLE_FRACTION,
    can_broadcast,
    lookup_join,
    measure_size_bytes,
)
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import TASK_BYTES

SQUARED_CHORD = "(x - other_x) * (x - other_x) + (y - other_y) * (y - other_y) + (z - other_z) * (z - other_z)"

# Cell width in search radii. A search circle then touches at most four cells, and just over two on average.
CELL_RADII = 4
# Block width in search radii. Only one search circle in sixteen then extends into a second block.
BLOCK_RADII = 64
# A block is skewed if fewer than this many blocks of its size would fill a task.
BLOCKS_PER_TASK = 8


def square_cell_id(side_m: float) -> Column:
    """Return the unique id of the row's cell in a square grid with cells ``side_m`` metres wide."""
    band = _band("lat", side_m)
    return _pack_cell_id(band, _column("lon", band, side_m))


def join_within_radius(
    points: DataFrame,
    others: DataFrame,
    radius_m: float,
    keys: Sequence[str] = (),
    condition: Column | None = None,
    by_block: bool = False,
) -> DataFrame:
    """Join each point to the rows of ``others`` that are at most ``radius_m`` away and match on ``keys``.

    Both inputs need ``lon`` and ``lat``; the remaining columns of ``others`` are prefixed with ``other_``. Aggregate
    the result immediately, so that the pairs stream through the join and are never materialized or shuffled.
    Both inputs are evaluated more than once, so they should be cheap to compute.

    ``by_block`` only affects performance. It shuffles far less data when rows are spread over many keys or a wide area.
    """
    in_radius = F.expr(f"{SQUARED_CHORD} <= {chord_length(radius_m) ** 2}D")
    lookup_bytes = 4 * measure_size_bytes(with_cell_key(others, radius_m, keys))
    join_fn = (
        _join_by_block
        if by_block and not can_broadcast(points.sparkSession, lookup_bytes)
        else _join_by_cell
    )
    return join_fn(
        points,
        others,
        radius_m,
        keys,
        in_radius if condition is None else condition & in_radius,
        lookup_bytes,
    )


def _join_by_cell(
    points: DataFrame,
    others: DataFrame,
    radius_m: float,
    keys: Sequence[str],
    test: Column,
    size: int,
) -> DataFrame:
    left_df = with_cell_key(points, radius_m, keys)
    right_df = _prepare_other_side(others, radius_m, keys)
    return lookup_join(
        left_df, right_df, ["_cell"], condition=test, lookup_bytes=size
    ).drop("_cell")


def _join_by_block(
    points: DataFrame,
    others: DataFrame,
    radius_m: float,
    keys: Sequence[str],
    test: Column,
    size: int,
) -> DataFrame:
    """Join by partitioning on multi-cell blocks, adding 3D coordinates and exploding by cell only after the shuffle.

    A skewed block would overload a task, so its rows are shuffled by cell instead, which also lets hot cells be split.
    """
    # Each task sorts its partition of both sides, while ``size`` only accounts for ``others``.
    n_tasks = max(
        int(points.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        2 * size // TASK_BYTES,
    )
    block_key = F.xxhash64(square_cell_id(BLOCK_RADII * radius_m), *keys)

    def explode_blocks(df: DataFrame) -> DataFrame:
        return _explode_squares_in_radius(
            df, radius_m, BLOCK_RADII * radius_m, keys, "_block"
        ).drop(*keys)

    # The sample is only used to detect skew; every row is still joined.
    points_sample, others_sample = (
        df.sample(SAMPLE_FRACTION, seed=0) for df in (points, others)
    )
    skewed_blocks = _find_skewed_blocks(
        explode_blocks(others_sample)
        .select("_block")
        .union(points_sample.select(block_key)),
        n_tasks,
    )
    is_skewed = F.expr(
        f"_block IN ({', '.join(map(str, skewed_blocks))})"
        if skewed_blocks
        else "false"
    )
    points, others = points.withColumn("_block", block_key), explode_blocks(others)

    def repartition_unskewed(df: DataFrame) -> DataFrame:
        with_task_df = df.filter(~is_skewed).withColumn(
            "_task", F.pmod("_block", n_tasks).cast("int")
        )
        return with_task_df.repartitionById(n_tasks, "_task")

    # Both sides are co-partitioned on one of the join keys, so the join needs no additional shuffle.
    left_df = with_cell_key(repartition_unskewed(points), radius_m, [block_key])
    right_df = _prepare_other_side(
        repartition_unskewed(others), radius_m, ["_block"]
    ).withColumnRenamed("_cell", "other__cell")
    pairs_df = left_df.join(
        right_df.hint("merge"),
        F.expr("_cell = other__cell AND _task = other__task") & test,
    )
    pairs_df = pairs_df.drop("_cell", "other__cell", "_task", "other__task")
    if skewed_blocks:
        skewed_pairs_df = _join_by_cell(
            points.filter(is_skewed),
            others.filter(is_skewed),
            radius_m,
            ["_block"],
            test,
            size,
        )
        pairs_df = pairs_df.unionByName(skewed_pairs_df)
    return pairs_df.drop("_block")


def _find_skewed_blocks(df: DataFrame, n_tasks: int) -> list[int]:
    """Return the skewed ``_block`` values. There are at most ``BLOCKS_PER_TASK`` of them per task."""
    counts_df = materialize(df.groupBy("_block").count())
    n_rows = counts_df.agg(F.sum("count")).first()[0] or 0
    skew_threshold = max(n_rows / (BLOCKS_PER_TASK * n_tasks), 1)
    return [
        block
        for block, _ in counts_df.filter(F.col("count") > skew_threshold).collect()
    ]


def _prepare_other_side(
    others: DataFrame, radius_m: float, keys: Sequence[str]
) -> DataFrame:
    exploded_df = explode_cells_in_radius(others, radius_m, keys).drop(
        "lon", "lat", *keys
    )
    return exploded_df.withColumnsRenamed(
        {name: f"other_{name}" for name in exploded_df.columns if name != "_cell"}
    )


def with_cell_key(
    points: DataFrame, radius_m: float, keys: Sequence[Column | str] = ()
) -> DataFrame:
    """Add ``x``, ``y``, ``z`` and the join key ``_cell``, a hash of the point's cell id and its ``keys``."""
    return points.withColumns(
        {
            **sphere_coordinates(),
            "_cell": F.xxhash64(square_cell_id(CELL_RADII * radius_m), *keys),
        }
    )


def explode_cells_in_radius(
    points: DataFrame, radius_m: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Like ``with_cell_key``, but return one row for every cell within the radius of the point."""
    return _explode_squares_in_radius(
        points.withColumns(sphere_coordinates()),
        radius_m,
        CELL_RADII * radius_m,
        keys,
        "_cell",
    )


def _explode_squares_in_radius(
    points: DataFrame, radius_m: float, side_m: float, keys: Sequence[str], name: str
) -> DataFrame:
    lat_delta = f"{radius_m / METRES_PER_DEGREE}D"
    lon_delta = f"degrees(asin(least(1, {math.sin(radius_m / EARTH_RADIUS_M)}D / cos(radians(lat)))))"
    bands = f"sequence({_band(f'lat - {lat_delta}', side_m)}, {_band(f'lat + {lat_delta}', side_m)})"
    columns = f"sequence({_column(f'lon - {lon_delta}', '_band', side_m)}, {_column(f'lon + {lon_delta}', '_band', side_m)})"
    return (
        points.selectExpr("*", f"explode({bands}) AS _band")
        .selectExpr("*", f"explode({columns}) AS _column")
        .withColumn(name, F.xxhash64(_pack_cell_id("_band", "_column"), *keys))
        .drop("_band", "_column")
    )


def _pack_cell_id(band: str, column: str) -> Column:
    return F.expr(f"shiftleft({band}, 32) + {column}")


def _band(lat: str, side_m: float) -> str:
    return f"floor(({lat}) * {METRES_PER_DEGREE / side_m}D)"


def _column(lon: str, band: str, side_m: float) -> str:
    cells_per_degree = f"{METRES_PER_DEGREE / side_m}D"
    return f"floor(({lon}) * {cells_per_degree} * cos(radians(({band} + 0.5D) / {cells_per_degree})))"
