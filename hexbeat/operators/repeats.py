"""Repeat and near-repeat analysis: incidents that recur at the same location or nearby."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexbeat.functions.numbers import count_or_zero
from hexbeat.functions.positions import chord_length
from hexbeat.operators.counting import WEIGHT_COL, pre_aggregate, incident_count
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.ordering import with_row_number
from hexbeat.plans.tasks import register_pickle_by_value
from hexbeat.spatial.proximity import (
    with_cell_key,
    explode_cells_in_radius,
    join_within_radius,
)
from hexbeat.spatial.strips import BOUNDARY_MARGIN_M, StripIndex

register_pickle_by_value(__name__)

_OCCASION = ["kind", "lon", "lat", "day"]
_GROUP = ["kind", "stretch"]
_CENTRES_AT_A_TIME = 2_000
# Z-order (Morton) index at about 1 cm resolution, computed by interleaving the bits of both coordinates.
_CURVE = " + ".join(
    f"shiftleft(floor({axis} * {2**23}) & {2**bit}, {bit + shift})"
    for shift, axis in enumerate(("lon", "lat"))
    for bit in range(20)
)


def find_repeat_locations(
    located_incidents: DataFrame, quick_days: int = 30
) -> DataFrame:
    """Find locations where a category occurred on multiple dates. ``n_quick`` counts repeats within ``quick_days``.

    Incidents are pre-aggregated by day, so each window partition holds at most one row per calendar day.
    """
    keys = ["lon", "lat", "category"]
    previous_date = F.lag("event_date").over(
        Window.partitionBy(*keys).orderBy("event_date")
    )
    return (
        located_incidents.dropna(subset=["category", "event_date"])
        .groupBy(*keys, "event_date")
        .agg(incident_count(located_incidents).alias("n"))
        .withColumn("gap", F.datediff("event_date", previous_date))
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_days"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.min("gap").alias("min_gap_days"),
            F.count_if(F.col("gap") <= quick_days).alias("n_quick"),
        )
        .filter("n_days > 1")
    )


def count_near_repeats(
    located_incidents: DataFrame,
    radius_m: float = 200.0,
    max_days: int = 14,
    crowded_from: int = 1_000,
    rows_per_task: int = 200_000,
) -> DataFrame:
    """For each incident, count those of the same category within ``radius_m`` in the preceding ``max_days``.

    ``n_before`` is the count and ``days_since`` is the number of days since the most recent match.

    Incidents are pre-aggregated by location, category and day, then self-joined on category, grid cell and time bucket.
    Skewed join keys, those with at least ``crowded_from`` rows, are counted without generating pairs, in partitions of
    about ``rows_per_task`` rows. These two parameters affect performance only.
    """
    incidents = located_incidents.dropna(subset=["category", "event_date"]).selectExpr(
        "seq",
        "xxhash64(category) AS kind",
        "lon",
        "lat",
        "unix_date(event_date) AS day",
    )
    daily = pre_aggregate(incidents, *_OCCASION)
    bucket_days = 2 * max_days
    target_buckets = f"sequence(floor((day + 1) / {bucket_days}), floor((day + {max_days}) / {bucket_days}))"
    later = with_cell_key(
        daily.selectExpr("*", f"floor(day / {bucket_days}) AS stretch"),
        radius_m,
        _GROUP,
    )
    earlier = daily.selectExpr("*", f"explode({target_buckets}) AS stretch")

    hot_keys = materialize(
        later.groupBy("_cell").count().filter(F.col("count") >= crowded_from)
    )
    if hot_keys.isEmpty():
        prior_counts = _count_by_pairwise_join(later, earlier, radius_m, max_days)
    else:
        unskewed_counts = _count_by_pairwise_join(
            lookup_join(later, hot_keys, ["_cell"], "left_anti"),
            earlier,
            radius_m,
            max_days,
        )
        sides = later, explode_cells_in_radius(earlier, radius_m, _GROUP)
        skewed_sides = (
            lookup_join(side, hot_keys, ["_cell"], "left_semi") for side in sides
        )
        prior_counts = unskewed_counts.unionByName(
            _count_by_spatial_partition(
                *skewed_sides, chord_length(radius_m), max_days, rows_per_task
            )
        )
    joined = lookup_join(incidents, prior_counts, _OCCASION, "left")
    return joined.select(
        "seq", count_or_zero("n_before").alias("n_before"), "days_since"
    )


def _count_by_pairwise_join(
    later: DataFrame, earlier: DataFrame, radius_m: float, max_days: int
) -> DataFrame:
    in_lookback = F.expr(f"day > other_day AND day <= other_day + {max_days}")
    pairs = join_within_radius(
        later, earlier, radius_m, _GROUP, in_lookback, by_block=True
    )
    return _per_occasion(
        pairs.selectExpr(
            "*", f"other_{WEIGHT_COL} AS n_before", "day - other_day AS days_since"
        )
    )


def _count_by_spatial_partition(
    later: DataFrame,
    earlier: DataFrame,
    chord_m: float,
    max_days: int,
    rows_per_task: int,
) -> DataFrame:
    """Count prior incidents in skewed cells by splitting both sides of each cell into Z-order partitions.

    Two partitions are sent to the same task only if they are partially within the search radius of each other. A
    partition entirely within the radius of another contributes just its daily totals.
    """
    sides = later.withColumn("asks", F.lit(True)).unionByName(
        earlier.withColumn("asks", F.lit(False))
    )
    sort_cols = ["_cell", "asks", "curve", "lon", "lat", "day"]
    points = with_row_number(
        materialize(sides.withColumn("curve", F.expr(_CURVE))), sort_cols, "part"
    )
    points = points.withColumn("part", F.expr(f"part DIV {rows_per_task}")).drop(
        "curve"
    )
    pairs = materialize(_find_nearby_partition_pairs(points, chord_m))

    def count_partition_pair(table: pa.Table) -> pa.Table:
        return _count_prior_incidents(
            table.filter(table["asks"]),
            table.filter(pc.invert(table["asks"])),
            chord_m,
            max_days,
        )

    boundary_pairs = pairs.filter("NOT wholly").selectExpr(
        "*", "stack(2, true, asking, false, asked) AS (asks, part)"
    )
    boundary_counts = (
        lookup_join(points, boundary_pairs, ["_cell", "asks", "part"])
        .groupBy("_cell", "asking", "asked")
        .applyInArrow(
            count_partition_pair,
            "kind bigint, lon double, lat double, day int, n_before bigint, days_since int",
        )
    )
    daily = points.filter("NOT asks").groupBy(
        "_cell", F.col("part").alias("asked"), F.col("day").alias("other_day")
    )
    totals = (
        daily.agg(F.sum(WEIGHT_COL).alias("n"))
        .join(pairs.filter("wholly"), ["_cell", "asked"])
        .groupBy("_cell", F.col("asking").alias("part"), "other_day")
        .agg(F.sum("n").alias("n_before"))
    )
    in_lookback = F.expr(f"day - other_day BETWEEN 1 AND {max_days}")
    interior_counts = lookup_join(
        points.filter("asks"), totals, ["_cell", "part"], condition=in_lookback
    )
    return materialize(
        _per_occasion(
            boundary_counts.union(
                interior_counts.selectExpr(*_OCCASION, "n_before", "day - other_day")
            )
        )
    )


def _find_nearby_partition_pairs(points: DataFrame, chord_m: float) -> DataFrame:
    """Pair each cell's query (``asking``) and candidate (``asked``) partitions by bounding box distance.

    Pairs within ``chord_m`` are kept. ``wholly`` is true if even the farthest corners of the boxes are in range.
    """
    bounds = [
        F.expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in "xyz"
    ]
    boxes = points.groupBy("_cell", "asks", "part").agg(*bounds)
    min_dist_sq = " + ".join(
        f"pow(greatest(a.min_{k} - b.max_{k}, b.min_{k} - a.max_{k}, 0), 2)"
        for k in "xyz"
    )
    max_dist_sq = " + ".join(
        f"pow(greatest(a.max_{k} - b.min_{k}, b.max_{k} - a.min_{k}), 2)" for k in "xyz"
    )
    return (
        boxes.filter("asks")
        .alias("a")
        .join(boxes.filter("NOT asks").alias("b"), "_cell")
        .filter(F.expr(f"sqrt({min_dist_sq})") <= chord_m + BOUNDARY_MARGIN_M)
        .select(
            "_cell",
            "a.part",
            "b.part",
            F.expr(f"sqrt({max_dist_sq})") < chord_m - BOUNDARY_MARGIN_M,
        )
        .toDF("_cell", "asking", "asked", "wholly")
    )


def _per_occasion(findings: DataFrame) -> DataFrame:
    return findings.groupBy(*_OCCASION).agg(
        F.sum("n_before").alias("n_before"), F.min("days_since").alias("days_since")
    )


def _count_prior_incidents(
    later: pa.Table, earlier: pa.Table, chord_m: float, max_days: int
) -> pa.Table:
    n_before = np.zeros(len(later), dtype=np.int64)
    days_since = np.zeros(len(later), dtype=np.int32)
    if len(earlier):
        centres, points = (
            np.column_stack([table[axis] for axis in "xyz"])
            for table in (later, earlier)
        )
        days, day_indices = np.unique(earlier["day"], return_inverse=True)
        strip_index = StripIndex(
            points, day_indices, earlier[WEIGHT_COL].to_numpy(), chord_m
        )
        for batch in np.array_split(
            np.arange(len(later)), len(later) // _CENTRES_AT_A_TIME + 1
        ):
            lags = later["day"].to_numpy()[batch, None] - days
            counts = strip_index.weights_near(centres[batch]) * (
                (lags >= 1) & (lags <= max_days)
            )
            n_before[batch], days_since[batch] = counts.sum(axis=1), np.where(
                counts, lags, max_days
            ).min(axis=1)
    columns = {name: later[name] for name in _OCCASION} | {
        "n_before": n_before,
        "days_since": days_since,
    }
    return pa.table(columns).filter(n_before > 0)
