"""A self-exciting (Hawkes) process on a grid of cells and days, modelling how an incident raises the risk nearby.

The triggering kernel is nonparametric, binned by distance and delay. The likelihood covers the timing of each cell's
incidents conditional on their count, so neither hotspots nor positions snapped to street corners are mistaken for
contagion. An incident's day is either drawn uniformly from the span or triggered by a prior incident in one of the
bins; a bin's offspring is derived from the share of incidents that it explains. Insignificant bins are dropped.

Spark counts every incident's prior incidents once, after which each Newton step is a single scan. While the outermost
ring or the longest delay has non-negligible offspring, the kernel is doubled in that dimension and refitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexbeat.functions.dates import DateSpan, date_literal
from hexbeat.models.contagion_kernel import (
    BLOCK_COLUMNS,
    CELLS_PER_DEGREE,
    Kernel,
    count_prior_incidents,
    explode_ring_blocks,
    ring_cell_count,
    unpack_ring_counts,
    mean_ring_distance,
    explode_neighbour_blocks,
)
from hexbeat.operators.counting import WEIGHT_COL, incident_count
from hexbeat.operators.periods import get_date_span
from hexbeat.plans.joins import lookup_join
from hexbeat.plans.lineage import materialize
from hexbeat.plans.tasks import register_pickle_by_value, repartition_if_small
from hexbeat.spatial.index import ShapeIndex
from hexbeat.spatial.shapes import compute_area_and_centroid

register_pickle_by_value(__name__)

MAX_STEPS = 100
FIRST_ODDS = 0.003
# Convergence tolerance: fitting stops when a step changes the log-likelihood by less than this.
MIN_GAIN = 0.5
# A bin is kept if its odds are more than this many standard errors above zero.
MIN_SCORE = 3.5
# The kernel stops growing in a dimension when its last ring or delay has at most this many offspring per incident.
NEGLIGIBLE = 0.02


@dataclass(frozen=True)
class ContagionModel:
    """A fitted Hawkes model.

    ``background`` is the share of incidents that are not triggered by another. ``offspring`` holds, for each bin of
    the ``kernel``, the expected number of incidents that one incident triggers in that bin.
    """

    background: float
    offspring: tuple[float, ...]
    kernel: Kernel = Kernel()

    @property
    def branching_ratio(self) -> float:
        """The expected number of incidents directly triggered by one incident."""
        return sum(self.offspring)

    @property
    def reach_deg(self) -> float:
        """The mean distance of a triggered incident from its parent, in degrees."""
        return self._mean(
            [
                mean_ring_distance(ring) / CELLS_PER_DEGREE
                for ring, _ in self.kernel.bins
            ]
        )

    @property
    def delay_days(self) -> float:
        """The mean delay of a triggered incident after its parent, in days."""
        return self._mean(
            [(delays[0] + delays[-1]) / 2 for _, delays in self.kernel.bins]
        )

    def daily_offspring(self, n_days: int) -> np.ndarray:
        """Return the expected offspring by ring and delay, for delays of 1 to ``n_days``."""
        by_bin = np.reshape(self.offspring, (self.kernel.n_rings, -1))
        bin_widths = [len(delays) for delays in self.kernel.delays]
        return np.pad(
            np.repeat(by_bin / bin_widths, bin_widths, axis=1), [(0, 0), (0, n_days)]
        )[:, :n_days]

    def cascades(self, horizon_days: int) -> np.ndarray:
        """Return the expected cascade size (an incident plus its descendants within the horizon) for each forecast day."""
        by_delay = self.daily_offspring(horizon_days).sum(axis=0)
        sizes = np.ones(horizon_days)
        for day in reversed(range(horizon_days)):
            sizes[day] += sizes[day + 1 :] @ by_delay[: horizon_days - day - 1]
        return sizes

    def _mean(self, values: list[float]) -> float:
        return (
            float(np.average(values, weights=self.offspring))
            if self.branching_ratio
            else 0.0
        )


def forecast_contagion(
    located_incidents: DataFrame, zones: DataFrame, horizon_days: int = 7
) -> DataFrame:
    """Fit the model and return each zone's expected incidents after the last date, with the model's summary statistics."""
    incidents = located_incidents.filter("event_date IS NOT NULL")
    span = get_date_span(incidents)
    model = fit_contagion(incidents, span)
    return compute_zone_risk(incidents, zones, span, model, horizon_days).withColumns(
        {
            name: F.lit(getattr(model, name))
            for name in ("branching_ratio", "reach_deg", "delay_days")
        }
    )


def fit_contagion(
    incidents: DataFrame, span: DateSpan, kernel: Kernel = Kernel()
) -> ContagionModel:
    """Fit the model by maximum likelihood to dated, located incidents that were observed throughout ``span``.

    ``kernel`` is the initial size. Its maximum delay grows to at most a quarter of the span, beyond which an effect is
    indistinguishable from the background. Raises ``RuntimeError`` if a fit does not converge.
    """
    gridded = _with_grid_cell(incidents, "lon", "lat").withColumn(
        "day", F.datediff("event_date", date_literal(span.first))
    )
    daily_counts = gridded.groupBy("x", "y", "day").agg(
        incident_count(gridded).alias(WEIGHT_COL)
    )
    # Keep each cell's rows contiguous so that they compress well whenever they are shuffled to tiles.
    cell_days = materialize(
        daily_counts.repartition("x", "y").sortWithinPartitions("x", "y", "day")
    )
    while True:
        model = _fit_kernel(cell_days, span.n_days, kernel)
        offspring = np.reshape(model.offspring, (kernel.n_rings, kernel.n_delays))
        extra_rings = int(offspring[-1].sum() > NEGLIGIBLE)
        extra_delays = int(
            offspring[:, -1].sum() > NEGLIGIBLE
            and 2 * kernel.delays[-1][-1] <= span.n_days / 4
        )
        if not (extra_rings or extra_delays):
            return model
        kernel = Kernel(kernel.n_rings + extra_rings, kernel.n_delays + extra_delays)


def _fit_kernel(cell_days: DataFrame, n_days: int, kernel: Kernel) -> ContagionModel:
    # Correct for right censoring: a parent near the end of the span is observed for only part of each delay bin.
    exposure_exprs = [
        f"sum({WEIGHT_COL} * least(greatest({n_days} - day - {delays.start}, 0) / {len(delays)}, 1))"
        for delays in kernel.delays
    ]
    total, *exposure = (
        value or 0.0
        for value in cell_days.selectExpr(f"sum({WEIGHT_COL})", *exposure_exprs).first()
    )
    observed_share = np.tile(exposure, kernel.n_rings) / max(total, 1)
    prior_counts = materialize(count_prior_incidents(cell_days, kernel))

    def evaluate(odds: np.ndarray) -> _FitState:
        return _evaluate_likelihood(prior_counts, kernel, odds, observed_share, n_days)

    fit = _maximize_likelihood(evaluate, np.full(len(kernel.bins) + 1, FIRST_ODDS))
    is_significant = fit.odds * np.sqrt(np.diag(fit.curvature)) > MIN_SCORE
    fit = _maximize_likelihood(
        evaluate, fit.odds * np.append(is_significant[:-1], True)
    )
    shares = fit.explained[:-1] / max(total, 1)
    offspring = np.divide(
        shares, observed_share, out=np.zeros(len(shares)), where=observed_share > 0
    )
    return ContagionModel(1 - float(shares.sum()), tuple(offspring.tolist()), kernel)


def compute_zone_risk(
    incidents: DataFrame,
    zones: DataFrame,
    span: DateSpan,
    model: ContagionModel,
    horizon_days: int,
) -> DataFrame:
    """Return each zone's ``expected`` incidents over the horizon: ``background`` plus those ``triggered`` by recent ones.

    Later generations within the horizon are attributed to the location of their first ancestor. Offspring in the two
    inner rings are assigned cell by cell. Outer rings contribute the zone's area times their density at its centroid.
    """
    cascades = model.cascades(horizon_days)
    max_age = model.kernel.delays[-1][-1]
    daily_offspring = model.daily_offspring(max_age + horizon_days - 1)
    cell_risk = np.array(
        [
            np.correlate(by_delay, cascades) / ring_cell_count(ring)
            for ring, by_delay in enumerate(daily_offspring)
        ]
    )
    with_age = incidents.withColumn(
        "age", F.datediff(date_literal(span.last), "event_date")
    )
    # In a table laid out by date, all recent incidents are in a few files, so repartition to restore parallelism.
    recent = materialize(
        repartition_if_small(
            with_age.filter(F.col("age") < max_age).select("seq", "lon", "lat", "age"),
            "seq",
        )
    )

    per_incident = model.background * cascades.sum() / max(span.n_days, 1)
    background_risk = incidents.selectExpr(
        "seq", "lon", "lat", f"{per_incident}D AS background", "0D AS triggered"
    )
    inner_risk = recent.selectExpr("*", "explode(sequence(0, 8)) AS move").select(
        "seq",
        F.expr(f"lon + (move % 3 - 1) / {CELLS_PER_DEGREE} AS lon"),
        F.expr(f"lat + (move DIV 3 - 1) / {CELLS_PER_DEGREE} AS lat"),
        F.lit(0.0).alias("background"),
        F.lit(cell_risk.ravel())[F.expr(f"IF(move = 4, 0, {max_age}) + age")].alias(
            "triggered"
        ),
    )
    shares = (
        ShapeIndex(zones)
        .matches(background_risk.unionByName(inner_risk))
        .select("zone_id", "background", "triggered")
    )
    shares = shares.unionByName(
        _outer_ring_risk(recent, zones, model.kernel, cell_risk),
        allowMissingColumns=True,
    )
    risks = shares.groupBy("zone_id").agg(
        *[F.sum(name).alias(name) for name in ("background", "triggered")]
    )
    all_zones = zones.select("zone_id").join(risks, "zone_id", "left").fillna(0.0)
    return all_zones.selectExpr("*", "background + triggered AS expected")


def _outer_ring_risk(
    recent: DataFrame, zones: DataFrame, kernel: Kernel, cell_risk: np.ndarray
) -> DataFrame:
    """Return each zone's ``triggered`` risk from the outer rings.

    A ring's blocks also cover all rings inside it, so each ring adds only its density in excess of the next ring's.
    """
    outer_risk = cell_risk * (np.arange(kernel.n_rings) > 1)[:, None]
    excess = F.lit(-np.diff(outer_risk, axis=0, append=0).ravel())[
        F.col("ring") * cell_risk.shape[1] + F.col("age")
    ]
    sources = explode_ring_blocks(_with_grid_cell(recent, "lon", "lat"), kernel).filter(
        "ring > 0"
    )
    densities = explode_neighbour_blocks(
        sources.groupBy(*BLOCK_COLUMNS).agg(F.sum(excess).alias("density"))
    )
    densities = densities.groupBy(*BLOCK_COLUMNS).agg(F.sum("density").alias("density"))
    centroids = explode_ring_blocks(
        _with_grid_cell(
            compute_area_and_centroid(zones, "zone_id"), "centre_lon", "centre_lat"
        ),
        kernel,
    )
    triggered = F.expr(
        f"greatest(sum(density * area), 0) * {CELLS_PER_DEGREE**2} AS triggered"
    )
    return (
        lookup_join(centroids, densities, BLOCK_COLUMNS)
        .groupBy("zone_id")
        .agg(triggered)
    )


def _with_grid_cell(points: DataFrame, lon: str, lat: str) -> DataFrame:
    cell_columns = {
        axis: F.floor(F.col(name) * CELLS_PER_DEGREE).cast("int")
        for axis, name in zip("xy", (lon, lat))
    }
    return points.withColumns(cell_columns)


class _FitState(NamedTuple):
    """The log-likelihood and its derivatives at ``odds``, and the number of incidents that each component explains."""

    odds: np.ndarray
    log_likelihood: float
    explained: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray


def _maximize_likelihood(
    evaluate: Callable[[np.ndarray], _FitState], odds: np.ndarray
) -> _FitState:
    """Maximise the likelihood by Newton's method with step halving. Positive odds stay positive and zeros stay zero."""
    fit, step_size = evaluate(odds), 1.0
    for _ in range(MAX_STEPS):
        step = np.zeros(len(odds))
        for axis in np.tile(np.flatnonzero(odds), 30):
            step[axis] += (fit.slope[axis] - fit.curvature[axis] @ step) / (
                fit.curvature[axis, axis] + 1e-9
            )
            step[axis] = max(step[axis], -0.8 * fit.odds[axis])
        candidate = evaluate(fit.odds + step_size * step)
        gain = candidate.log_likelihood - fit.log_likelihood
        if abs(gain) < MIN_GAIN:
            return candidate
        fit, step_size = (candidate, 1.0) if gain > 0 else (fit, step_size / 2)
    raise RuntimeError(f"The contagion model did not converge in {MAX_STEPS} steps")


def _evaluate_likelihood(
    days: DataFrame,
    kernel: Kernel,
    odds: np.ndarray,
    observed_share: np.ndarray,
    n_days: int,
) -> _FitState:
    sums = np.zeros(1 + len(odds) * (len(odds) + 2))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page for batch in batches for page in unpack_ring_counts(batch, kernel)
        )
        total = sum(
            (
                _likelihood_terms(page, kernel, odds, observed_share, n_days)
                for page in pages
            ),
            sums,
        )
        yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    for index, value in (
        days.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .collect()
    ):
        sums[index] = value
    explained, gradient, *curvature = sums[1:].reshape(-1, len(odds))
    return _FitState(odds, sums[0], explained, gradient, np.array(curvature))


def _likelihood_terms(
    page: tuple[np.ndarray, ...],
    kernel: Kernel,
    odds: np.ndarray,
    observed_share: np.ndarray,
    n_days: int,
) -> np.ndarray:
    """Return the flattened contribution of one page from ``unpack_ring_counts`` to a ``_FitState``.

    A bin's odds carry more weight the more incidents its ring has relative to the cell itself. The last odds apply to
    a uniformly drawn day, once per other incident in the cell, which gives a busy cell its own background rate.
    """
    weights, prior_counts, ring_totals = page
    cell_total = ring_totals[:, :1]
    other_counts = (
        ring_totals - (np.arange(ring_totals.shape[1]) < kernel.n_delays)
    ) * observed_share
    daily_rates = prior_counts / [len(delays) for _, delays in kernel.bins]
    day_terms, mean_terms = (
        np.hstack([rates / (other_counts + cell_total), cell_total - 1])
        for rates in (daily_rates * n_days, other_counts)
    )
    intensity = 1 + day_terms @ odds
    mean_intensity = 1 + mean_terms @ odds
    scores = day_terms / intensity[:, None] - mean_terms / mean_intensity[:, None]
    derivatives = [
        odds * (weights / mean_intensity @ mean_terms),
        weights @ scores,
        (weights * scores.T @ scores).ravel(),
    ]
    return np.concatenate(
        [[weights @ np.log(intensity / mean_intensity)], *derivatives]
    )
