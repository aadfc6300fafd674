"""Space-time cluster detection using a space-time permutation scan statistic.

A time window is any range of consecutive months up to half the study period; a longer one would only be significant
because the remaining months have low counts. A small scan area is a zone plus the zones within two hops. Larger areas,
up to the size of the layer, are 5x5 cells on grids whose cell size doubles at each level, so each level has a quarter
as many areas and the number of members per area stays bounded.

Expected counts assume that an area's incidents of a category follow the temporal distribution of its whole layer. This
controls for purely spatial and purely temporal effects, so only space-time interaction is detected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexbeat.functions import dates
from hexbeat.operators.adjacency import build_adjacency_edges
from hexbeat.operators.counting import filter_categorised
from hexbeat.operators.zone_series import count_by_zone_month
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.ordering import with_row_number
from hexbeat.plans.tasks import register_pickle_by_value
from hexbeat.spatial.blocks import assign_spatial_blocks
from hexbeat.spatial.shapes import compute_area_and_centroid

register_pickle_by_value(__name__)

# Maximum batch size in centre-months, which bounds memory use per task.
SLICE_CELLS = 10_000
# Maximum radius of a scan area, in units. Units are zones at level 0 and grid cells at higher levels.
MAX_STEPS = 2
# Nearby centres share most of their units, so they are scanned in square blocks this many zones wide, unless too dense.
BLOCK_SPAN = 32
MAX_BLOCK_ZONES = 4000

_AREA = ["level", "centre_zone", "steps"]
_CENTRE = ["layer", "category", "level", "centre_zone"]
_CLUSTERS_SCHEMA = (
    "layer string, category string, level int, centre_zone bigint, steps bigint, start bigint, stop bigint, "
    "observed bigint, expected double, log_likelihood double, p_value double"
)


def detect_space_time_clusters(
    zoned_incidents: DataFrame,
    zones: DataFrame,
    months: range,
    significance: float = 0.05,
) -> DataFrame:
    """Return the significant clusters for each layer and category, with their ``radius`` in zones.

    Clusters are accepted in descending order of log-likelihood ratio. A cluster is dropped only if it shares both a
    zone and a month with an accepted one. ``p_value`` is Bonferroni-corrected per layer and category: it is the
    Chernoff bound ``exp(-log_likelihood)`` for one area and time window, multiplied by the number of tests. This is
    conservative and requires no Monte Carlo simulation.
    """
    units = _build_scan_units(zones)
    members = _assign_blocks(
        _find_nearby_zones(zones).unionByName(_find_nearby_cells(units)), zones
    )
    candidates = _find_candidate_clusters(
        zoned_incidents, units, members, months, significance
    )
    return _select_non_overlapping_clusters(candidates, members, units).select(
        "layer",
        "category",
        "centre_zone",
        F.expr("int(shiftleft(steps, level)) AS radius"),
        "n_zones",
        F.trunc(
            dates.month_end(F.col("start").cast("int") + months.start), "month"
        ).alias("first_date"),
        dates.month_end(F.col("stop").cast("int") + months.start - 1).alias(
            "last_date"
        ),
        "observed",
        "expected",
        (F.col("observed") / F.col("expected")).alias("relative_risk"),
        "log_likelihood",
        "p_value",
    )


def _find_candidate_clusters(
    zoned_incidents: DataFrame,
    units: DataFrame,
    members: DataFrame,
    months: range,
    significance: float,
) -> DataFrame:
    """Return the significant candidate clusters. Each history is shuffled once to each block that uses it."""
    n_months = len(months)
    window_lengths = range(1, len(months) // 2 + 1)
    n_windows = sum(n_months - length + 1 for length in window_lengths)
    monthly_counts = count_by_zone_month(
        filter_categorised(zoned_incidents), months, "category"
    ).repartition("zone_id")
    zone_histories = _encode_histories(
        monthly_counts.withColumn("month", F.col("month") - months.start),
        n_months,
        "zone_id",
        "category",
    )
    units_by_zone = units.groupBy("layer", "zone_id").agg(
        F.collect_list(F.struct("level", "unit")).alias("units")
    )
    level_histories = materialize(
        zone_histories.join(units_by_zone, "zone_id")
    ).selectExpr("layer", "category", "history", "inline(units)")
    test_counts = (
        units.where("unit = zone_id")
        .groupBy("layer")
        .agg(
            F.expr(
                f"sum(IF(level = 0, {MAX_STEPS + 1}, 1)) * {n_windows} AS n_searches"
            )
        )
    )
    unit_keys = ["level", "unit", "category"]
    zone_rows = level_histories.where("level = 0")
    cell_rows = (
        level_histories.where("level > 0")
        .select(*unit_keys, "history")
        .repartition(*unit_keys)
    )
    histories = zone_rows.select(*unit_keys, "history").unionByName(
        _encode_histories(_explode_histories(cell_rows, n_months), n_months, *unit_keys)
    )
    baselines = _encode_histories(
        _explode_histories(zone_rows, n_months), n_months, "layer", "category"
    ).join(test_counts, "layer")
    block_baselines = (
        members.select("block", "layer").distinct().join(baselines, "layer")
    )
    unit_histories = (
        members.select("block", "level", "unit")
        .distinct()
        .join(histories, ["level", "unit"])
    )

    def scan_block(block_members: pa.Table, block_histories: pa.Table) -> pa.Table:
        cluster_tables = [
            pa.table(clusters).cast(schema)
            for centres in _iter_centre_batches(
                block_members, block_histories, max(SLICE_CELLS // max(n_months, 1), 1)
            )
            for clusters in _find_significant_clusters(
                centres, n_months, MAX_STEPS + 1, window_lengths, significance
            )
        ]
        return pa.concat_tables(
            [schema.empty_table(), *cluster_tables]
        ).combine_chunks()

    schema = to_arrow_schema(StructType.fromDDL(_CLUSTERS_SCHEMA))
    block_inputs = unit_histories.unionByName(block_baselines, allowMissingColumns=True)
    block_inputs = block_inputs.toDF(*[f"its_{name}" for name in block_inputs.columns])
    cogrouped = members.groupBy("block").cogroup(block_inputs.groupBy("its_block"))
    return materialize(cogrouped.applyInArrow(scan_block, _CLUSTERS_SCHEMA))


def _assign_blocks(members: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``layer`` and ``block`` of each centre. Zones without a geometry are bucketed by ``zone_id``."""
    spatial_blocks = (
        assign_spatial_blocks(zones, BLOCK_SPAN, 0, MAX_BLOCK_ZONES)
        .selectExpr("node AS zone_id", "block")
        .distinct()
    )
    block_sql = f"coalesce(block, zone_id DIV {MAX_BLOCK_ZONES}) AS block"
    zone_blocks = (
        zones.select("zone_id", "layer")
        .distinct()
        .join(spatial_blocks, "zone_id", "left")
    )
    return materialize(
        members.join(
            zone_blocks.selectExpr("zone_id AS centre_zone", "layer", block_sql),
            "centre_zone",
        )
    )


def _iter_centre_batches(
    members: pa.Table, block_inputs: pa.Table, n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's ``_CENTRE`` rows in batches of ``n_rows``, with ``members``, ``baseline`` and ``n_searches``."""
    block_inputs = block_inputs.rename_columns(
        [name.removeprefix("its_") for name in block_inputs.column_names]
    )
    histories = block_inputs["history"].combine_chunks()
    indexed = block_inputs.append_column("row", pa.array(np.arange(len(block_inputs))))
    units = indexed.select(["level", "unit", "category", "row"])
    layers = indexed.select(["layer", "category", "n_searches"]).append_column(
        "baseline", indexed["row"]
    )
    centres = (
        members.join(units, ["level", "unit"], join_type="inner", use_threads=False)
        .join(layers, ["layer", "category"], join_type="inner", use_threads=False)
        .group_by([*_CENTRE, "n_searches", "baseline"], use_threads=False)
        .aggregate([("steps", "list"), ("row", "list")])
    )
    for batch in filter(len, centres.to_batches(n_rows)):
        member_arrays = [
            batch["steps_list"].flatten(),
            histories.take(batch["row_list"].flatten()),
        ]
        offsets = np.append(0, np.cumsum(batch["row_list"].value_lengths()))
        history_columns = {
            "members": pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(member_arrays, ["steps", "history"])
            ),
            "baseline": histories.take(batch["baseline"]),
        }
        yield pa.record_batch(
            {name: batch[name] for name in (*_CENTRE, "n_searches")} | history_columns
        )


def _explode_histories(histories: DataFrame, n_months: int) -> DataFrame:
    entries = histories.selectExpr("*", "explode(history) AS entry")
    return entries.selectExpr(
        "*", f"entry % {n_months} AS month", f"entry DIV {n_months} AS n"
    )


def _encode_histories(
    monthly_counts: DataFrame, n_months: int, *keys: str
) -> DataFrame:
    """Aggregate counts into a sparse ``history`` array, encoding each non-empty month as ``n * n_months + month``."""
    totals = monthly_counts.groupBy(*keys, "month").agg(
        (F.sum("n") * n_months + F.col("month")).alias("entry")
    )
    return totals.groupBy(*keys).agg(F.collect_list("entry").alias("history"))


def _build_scan_units(zones: DataFrame) -> DataFrame:
    """Map each zone to a ``unit`` per ``level``: itself, or a cell at ``x``, ``y`` keyed by its minimum ``zone_id``."""
    centroids = materialize(
        compute_area_and_centroid(zones, "zone_id").join(
            zones.select("zone_id", "layer"), "zone_id"
        )
    )
    layer_bounds = centroids.groupBy("layer").agg(
        F.expr("sqrt(avg(area)) AS spacing"),
        F.min("centre_lon").alias("west"),
        F.min("centre_lat").alias("south"),
        F.expr(
            "greatest(max(centre_lon) - min(centre_lon), max(centre_lat) - min(centre_lat)) AS extent"
        ),
    )
    zone_cells = (
        lookup_join(centroids, layer_bounds.where("extent >= 4 * spacing"), ["layer"])
        .selectExpr(
            "*", "explode(sequence(1, int(log2(extent / spacing)) - 1)) AS level"
        )
        .selectExpr(
            "layer",
            "zone_id",
            "level",
            "shiftright(floor((centre_lon - west) / spacing + 0.5), level) AS x",
            "shiftright(floor((centre_lat - south) / spacing + 0.5), level) AS y",
        )
    )
    cell_keys = ["layer", "level", "x", "y"]
    cell_units = lookup_join(
        zone_cells,
        zone_cells.groupBy(*cell_keys).agg(F.min("zone_id").alias("unit")),
        cell_keys,
    )
    zone_units = zones.selectExpr("layer", "zone_id", "0 AS level", "zone_id AS unit")
    return materialize(cell_units.unionByName(zone_units, allowMissingColumns=True))


def _find_nearby_zones(zones: DataFrame) -> DataFrame:
    """Pair each ``centre_zone`` with every same-layer ``unit`` within ``MAX_STEPS`` hops, and its minimum ``steps``."""
    adjacency = build_adjacency_edges(zones, "layer").groupBy(
        F.col("zone_id").alias("unit")
    )
    adjacency = materialize(
        adjacency.agg(F.collect_list("neighbour_id").alias("neighbours"))
    )
    reachable = zones.selectExpr(
        "zone_id AS centre_zone", "zone_id AS unit", "0 AS steps"
    )
    for _ in range(MAX_STEPS):
        reachable = (
            reachable.join(adjacency, "unit", "left")
            .repartition("centre_zone")
            .selectExpr(
                "centre_zone",
                "steps",
                "posexplode(array_prepend(coalesce(neighbours, array()), unit))",
            )
            .groupBy("centre_zone", F.col("col").alias("unit"))
            .agg(F.expr("min(steps + least(pos, 1)) AS steps"))
        )
    return reachable.withColumn("level", F.lit(0))


def _find_nearby_cells(units: DataFrame) -> DataFrame:
    """Pair each cell with its nearby cells. ``steps`` is always ``MAX_STEPS``, as lower levels cover smaller areas."""
    cells = units.where("level > 0 AND unit = zone_id")
    positions = cells.selectExpr("layer", "level", "x", "y", "unit AS centre_zone")
    for axis in "xy":
        positions = positions.withColumn(
            axis,
            F.explode(F.sequence(F.col(axis) - MAX_STEPS, F.col(axis) + MAX_STEPS)),
        )
    nearby_cells = positions.join(cells, ["layer", "level", "x", "y"])
    return nearby_cells.select(
        "level", "centre_zone", "unit", F.lit(MAX_STEPS).alias("steps")
    )


def _select_non_overlapping_clusters(
    candidates: DataFrame, members: DataFrame, units: DataFrame
) -> DataFrame:
    """Greedily select non-overlapping clusters.

    Each iteration accepts the candidates that outrank every candidate they overlap, then drops those that overlap an
    accepted one. Units are nested, so two overlapping units both contain the zone that identifies the smaller one.
    Overlaps therefore only need to be checked on these representative zones, regardless of the size of an area.
    """
    area_keys = ["category", *_AREA]
    unit_keys = ["category", "level", "unit"]
    zone_keys = ["category", "zone_id"]
    sort_order = [
        F.desc("log_likelihood"),
        "level",
        "steps",
        "centre_zone",
        F.desc("start"),
        "stop",
        "category",
    ]
    pending = with_row_number(candidates, sort_order, "rank")
    member_steps = members.selectExpr(
        "level", "centre_zone", "unit", "steps AS member_steps"
    )
    area_units = (
        candidates.select(area_keys)
        .distinct()
        .join(member_steps, ["level", "centre_zone"])
        .where("member_steps <= steps")
    )
    area_units = all_area_units = materialize(area_units.select(*area_keys, "unit"))
    representatives = materialize(
        _get_representative_zones(area_units).join(
            units.select("zone_id", "level", "unit"), "zone_id"
        )
    )
    accepted = [pending.limit(0)]

    def explode_zone_months(clusters: DataFrame) -> DataFrame:
        periods = clusters.groupBy(area_keys).agg(
            F.collect_list(F.struct("start", "stop", "rank")).alias("periods")
        )
        periods = (
            periods.join(area_units, area_keys)
            .select(*unit_keys, "periods")
            .repartition(*unit_keys)
        )
        unit_months = periods.selectExpr(*unit_keys, "inline(periods)").selectExpr(
            "*", "explode(sequence(start, stop - 1))"
        )
        min_ranks = unit_months.groupBy(*unit_keys, F.col("col").alias("month")).agg(
            F.min("rank").alias("rank")
        )
        min_ranks = min_ranks.groupBy(unit_keys).agg(
            F.collect_list(F.struct("month", "rank")).alias("months")
        )
        return (
            min_ranks.join(representatives, unit_keys)
            .select(*zone_keys, "months")
            .repartition(*zone_keys)
            .selectExpr(*zone_keys, "inline(months)")
        )

    while not pending.isEmpty():
        top_rank_counts = (
            explode_zone_months(pending)
            .groupBy(*zone_keys, "month")
            .agg(F.min("rank").alias("rank"))
            .groupBy("rank")
            .count()
        )
        area_sizes = (
            area_units.join(representatives.groupBy(unit_keys).count(), unit_keys)
            .groupBy(area_keys)
            .agg(F.sum("count").alias("size"))
        )
        newly_accepted = (
            pending.join(top_rank_counts, "rank")
            .join(area_sizes, area_keys)
            .where("count = size * (stop - start)")
        )
        accepted.append(materialize(newly_accepted.drop("count", "size")))
        blocked = (
            explode_zone_months(accepted[-1])
            .groupBy(zone_keys)
            .agg(F.collect_set("month").alias("blocked"))
        )
        for mapping, child_keys, parent_keys in (
            (representatives, zone_keys, unit_keys),
            (area_units, unit_keys, area_keys),
        ):
            months = blocked.join(mapping, child_keys).selectExpr(
                *parent_keys, "explode(blocked) AS month"
            )
            blocked = months.groupBy(parent_keys).agg(
                F.collect_set("month").alias("blocked")
            )
        no_overlap_sql = "NOT exists(coalesce(blocked, array()), month -> month >= start AND month < stop)"
        pending = materialize(
            pending.join(blocked, area_keys, "left")
            .where(no_overlap_sql)
            .drop("blocked")
        )
        area_units = materialize(area_units.join(pending, area_keys, "left_semi"))
        representatives = materialize(
            representatives.join(
                _get_representative_zones(area_units), zone_keys, "left_semi"
            )
        )

    selected = reduce(DataFrame.unionByName, accepted)
    unit_sizes = all_area_units.join(selected, area_keys, "left_semi").join(
        units.groupBy("level", "unit").count(), ["level", "unit"]
    )
    return selected.join(
        unit_sizes.groupBy(area_keys).agg(F.sum("count").alias("n_zones")), area_keys
    )


def _get_representative_zones(area_units: DataFrame) -> DataFrame:
    return area_units.selectExpr("category", "unit AS zone_id").distinct()


def _find_significant_clusters(
    centres: pa.RecordBatch,
    n_months: int,
    n_radii: int,
    window_lengths: range,
    significance: float,
) -> Iterator[pa.RecordBatch]:
    """Test every radius and time window of each centre, and yield the significant ones as ``_CLUSTERS_SCHEMA`` batches.

    A window that contains a higher-scoring window of the same area is pruned, as it can never be accepted: either the
    inner window is accepted, or an even higher-scoring cluster that overlaps both.
    """
    members = centres["members"].flatten()
    ring_idx = members.field("steps").to_numpy() * len(centres) + _get_parent_indices(
        centres["members"]
    )
    ring_counts = _build_cumulative_counts(
        members.field("history"), ring_idx, n_radii * len(centres), n_months
    )
    # Axes: (month boundary, radius, centre).
    cum_observed = ring_counts.reshape(-1, n_radii, len(centres)).cumsum(axis=1)
    baseline = _build_cumulative_counts(
        centres["baseline"], np.arange(len(centres)), len(centres), n_months
    )[:, None]
    cum_expected = cum_observed[-1] * baseline / baseline[-1]
    llr_threshold = np.log(centres["n_searches"].to_numpy() / significance)
    # For each window of the previous length, the maximum log-likelihood ratio (LLR) of any significant sub-window.
    max_llr = np.zeros(cum_observed.shape)

    for length in window_lengths:
        counts = cum_observed[length:] - cum_observed[:-length]
        means = cum_expected[length:] - cum_expected[:-length]
        outside_share = 1 - (baseline[length:] - baseline[:-length]) / baseline[-1]
        # The chi-square statistic is an upper bound on the LLR, so it prunes most windows without computing logarithms.
        start, radius, centre = indices = np.nonzero(
            counts - means > np.sqrt(llr_threshold * outside_share * means)
        )
        max_llr = np.maximum(max_llr[:-1], max_llr[1:])
        if not len(start):
            continue
        observed = counts[indices]
        expected = means[indices]
        total = cum_observed[-1, radius, centre]
        llr = observed * np.log(observed / expected)
        llr += (total - observed) * np.log(
            np.maximum(total - observed, 1) / (total - expected)
        )
        columns = {name: centres[name].take(centre) for name in _CENTRE}
        columns |= {
            "steps": radius,
            "start": start,
            "stop": start + length,
            "observed": observed.astype(np.int64),
        }
        columns |= {
            "expected": expected,
            "log_likelihood": llr,
            "p_value": significance * np.exp(llr_threshold[centre] - llr),
        }
        is_candidate = (llr >= llr_threshold[centre]) & (llr >= max_llr[indices])
        max_llr[indices] = np.where(is_candidate, llr, max_llr[indices])
        yield pa.record_batch(columns).filter(is_candidate)


def _build_cumulative_counts(
    histories: pa.ListArray, column_idx: np.ndarray, n_columns: int, n_months: int
) -> np.ndarray:
    """Return a cumulative count matrix with one row per month boundary, adding each history to its ``column_idx``."""
    n, month = np.divmod(histories.flatten().to_numpy(), n_months)
    flat_idx = (month + 1) * n_columns + column_idx[_get_parent_indices(histories)]
    return (
        np.bincount(flat_idx, n, (n_months + 1) * n_columns)
        .reshape(-1, n_columns)
        .cumsum(axis=0)
    )


def _get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), lists.value_lengths())
