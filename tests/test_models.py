from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hexbeat.functions.dates import DateSpan, month_start_date, month_index_of
from hexbeat.models import contagion, imputation, scan, trends, typology
from hexbeat.models.contagion_kernel import Kernel
from hexbeat.queries import inputs, maps, models
from hexbeat.sources.tables import read_incidents, read_vocabulary, read_zones
from hexbeat.vocabulary import SHIFTS
from tests.builders import (
    VOCABULARY,
    to_lon_lat,
    make_df,
    make_incident,
    incidents,
    collect_sorted_rows,
    make_square_grid,
)

START_DATE = date(2021, 1, 1)


def months(count):
    return range(month_index_of(START_DATE), month_index_of(START_DATE) + count)


def make_zoned_incidents(spark, monthly_counts):
    """Build a DataFrame of weighted, zoned incidents from one list of monthly counts per zone."""
    rows = [
        (zone_id, "Effraction", month_start_date(month), int(n))
        for zone_id, zone_counts in enumerate(monthly_counts)
        for month, n in zip(months(len(zone_counts)), zone_counts)
        if n
    ]
    return make_df(
        spark, "zone_id bigint, category string, event_date date, weight bigint", rows
    )


def test_trends_solve_the_likelihood_equations(spark):
    monthly_counts = [
        [4] * 40,
        [10**6] * 39 + [10**6 + 1],
        [0] * 34 + [1, 1, 1, 1, 1, 10**9],
        [10**9, 1, 1, 1, 1, 1] + [0] * 34,
        *np.random.default_rng(11).poisson(
            np.exp(np.outer([-0.1, 0.002, 0.05], np.arange(40)) + 1)
        ),
        [0] * 35 + [9] * 5,
    ]
    fits = collect_sorted_rows(
        trends.fit_zone_trends(make_zoned_incidents(spark, monthly_counts), months(40))
    )
    assert [zone_id for zone_id, *_ in fits] == list(range(7))
    for zone_id, n, intercept, slope in fits:
        fitted = np.exp(intercept + slope * np.arange(40))
        # Centre the months with integer arithmetic: subtracting a floating-point mean near 39 loses too much precision.
        centred_months = (
            np.arange(40) * n - np.arange(40) @ monthly_counts[zone_id]
        ) / n
        assert (
            n == sum(monthly_counts[zone_id]) == pytest.approx(fitted.sum(), rel=1e-9)
        )
        assert abs(fitted @ centred_months) / (fitted @ centred_months**2) < 1e-8


def poisson_deviance(actual, mean):
    return 2 * (actual * np.log(np.maximum(actual, 1) / mean) - actual + mean).sum()


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_forecast_beats_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    forecast_pdf = (
        models.zone_count_forecast(spark, data_dir)
        .toPandas()
        .sort_values(["zone_id", "month_end"])
    )
    series_pdf = (
        maps.zone_month_series(spark, data_dir)
        .toPandas()
        .pivot(index="zone_id", columns="month_end", values="n")
    )
    train, held_out = np.split(series_pdf.to_numpy(), [-3], axis=1)
    assert forecast_pdf.actual.tolist() == held_out.ravel().tolist()
    assert forecast_pdf.baseline.to_numpy() == pytest.approx(
        np.repeat((train.sum(axis=1) + 0.5) / train.shape[1], 3)
    )
    assert (forecast_pdf.predicted > 0).all()
    assert poisson_deviance(
        forecast_pdf.actual, forecast_pdf.predicted
    ) < poisson_deviance(forecast_pdf.actual, forecast_pdf.baseline)


def test_forecast_ignores_held_out_months_and_requires_a_year_of_training_data(spark):
    def predict(held_out_counts, n_months=15):
        zoned_df = make_zoned_incidents(
            spark, [[*range(1, 13), *held_out_counts], [5] * 12 + held_out_counts]
        )
        return collect_sorted_rows(
            trends.forecast_zone_counts(
                zoned_df, make_square_grid(spark, 3), months(n_months)
            ).drop("actual")
        )

    assert len(predict([0, 0, 0])) == 9
    assert predict([0, 0, 0]) == predict([500, 1, 90])
    assert predict([1, 1], n_months=14) == []


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_four_clusters_explain_most_of_the_variance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts_pdf = (
        maps.dense_zone_matrix(spark, data_dir)
        .drop("n_other")
        .toPandas()
        .set_index("zone_id")
        .sort_index()
    )
    counts_pdf = counts_pdf[counts_pdf.sum(axis=1) >= 20]
    profiles_pdf = counts_pdf.div(counts_pdf.sum(axis=1), axis=0)
    result_pdf = (
        models.zone_typology(spark, data_dir)
        .toPandas()
        .set_index("zone_id")
        .sort_index()
    )
    assert result_pdf.n.equals(counts_pdf.sum(axis=1))
    assert set(result_pdf.type_no) == {1, 2, 3, 4}
    distances = np.linalg.norm(
        profiles_pdf - profiles_pdf.groupby(result_pdf.type_no).transform("mean"),
        axis=1,
    )
    assert result_pdf.distance.to_numpy() == pytest.approx(distances, abs=1e-12)
    assert (distances**2).sum() <= 0.3 * (
        (profiles_pdf - profiles_pdf.mean()) ** 2
    ).to_numpy().sum()


def test_identical_profiles_share_a_cluster(spark):
    counts_df = make_df(
        spark,
        "zone_id bigint, category string, n bigint",
        [(zone_id, "Effraction", 19 + zone_id) for zone_id in range(4)],
    )
    assert collect_sorted_rows(
        typology.cluster_zone_profiles(counts_df, VOCABULARY)
    ) == [(zone_id, 19 + zone_id, 1, 0.0) for zone_id in (1, 2, 3)]


def test_rare_profiles_form_separate_clusters(spark):
    rows = [
        (zone_id, VOCABULARY.terms()[min(zone_id, 3)], 20) for zone_id in range(2_000)
    ]
    result_df = typology.cluster_zone_profiles(
        make_df(spark, "zone_id bigint, category string, n bigint", rows), VOCABULARY
    )
    assert sorted(
        n for _, n in collect_sorted_rows(result_df.groupBy("type_no").count())
    ) == [1, 1, 1, 1_997]


def assert_beats_frequency_baseline(
    predictions_pdf, incidents_pdf, target_col, classes, max_loss_ratio
):
    incidents_pdf = incidents_pdf.dropna(subset="event_date")
    is_held_out = incidents_pdf.event_date > date(2024, 4, 1) - timedelta(days=180)
    is_labelled = incidents_pdf[target_col].isin(classes)
    assert sorted(predictions_pdf.seq) == sorted(
        incidents_pdf.seq[is_held_out | ~is_labelled]
    )
    assert sorted(predictions_pdf.seq[predictions_pdf.held_out]) == sorted(
        incidents_pdf.seq[is_held_out]
    )

    probabilities = predictions_pdf.filter(regex="^p_").to_numpy()
    assert (probabilities > 0).all()
    assert probabilities.sum(axis=1) == pytest.approx(1)
    eval_mask = (predictions_pdf.held_out & predictions_pdf.actual.notna()).to_numpy()
    label_indices = predictions_pdf.actual[eval_mask].map(classes.index)
    smoothed_counts = np.array(
        [
            (incidents_pdf[target_col][~is_held_out] == label).sum() + 1
            for label in classes
        ]
    )
    assert (
        -np.log(probabilities[eval_mask, label_indices]).mean()
        <= max_loss_ratio
        * -np.log(smoothed_counts / smoothed_counts.sum())[label_indices].mean()
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_category_imputation_beats_baseline_on_held_out_days(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    categories = read_vocabulary(spark, data_dir).terms()
    predictions_pdf = models.category_imputation(spark, data_dir).toPandas()
    assert_beats_frequency_baseline(
        predictions_pdf,
        inputs.load_located_incidents(spark, data_dir).toPandas(),
        "category",
        categories,
        0.9,
    )
    assert predictions_pdf.predicted.tolist() == [
        categories[i]
        for i in predictions_pdf.filter(regex="^p_").to_numpy().argmax(axis=1)
    ]


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_shift_imputation_beats_baseline_on_held_out_days(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    predictions_pdf = models.shift_imputation(spark, data_dir).toPandas()
    assert_beats_frequency_baseline(
        predictions_pdf,
        read_incidents(spark, data_dir).toPandas(),
        "shift",
        list(SHIFTS),
        0.94,
    )


def test_imputation_does_not_leak_held_out_labels(spark):
    def predict_probabilities(held_out_shift):
        rows = [make_incident(day="2022-01-01")] * 3 + [
            make_incident(shift=held_out_shift),
            make_incident(None, precinct=None, shift="?"),
        ]
        return collect_sorted_rows(
            imputation.impute_shifts(incidents(spark, rows)).drop("actual")
        )

    assert predict_probabilities("nuit") == predict_probabilities("soir")


ALL_DIRECTIONS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy]


def simulate_contagion(
    spark, branching, directions=ALL_DIRECTIONS, cells=1, days=5, kernel=Kernel()
):
    """Fit the model to simulated hotspots of varying risk, with offspring `cells` raster cells away and about `days` days later."""
    rng = np.random.default_rng(12)
    hotspots = rng.integers(0, 400, size=(1_500, 2))
    background_cells = np.repeat(
        hotspots, rng.poisson(rng.gamma(2, 6, size=len(hotspots))), axis=0
    )
    generations = [
        np.column_stack(
            [background_cells, rng.integers(0, 1_000, size=len(background_cells))]
        )
    ]
    while len(parents := generations[-1]):
        children = np.repeat(parents, rng.poisson(branching, size=len(parents)), axis=0)
        children[:, :2] += cells * rng.choice(directions, size=len(children))
        children[:, 2] += rng.integers(days - 2, days + 3, size=len(children))
        generations.append(children[children[:, 2] < 1_000])
    rows = [
        make_incident(
            day=START_DATE + timedelta(days=day),
            place=(-74 + (x + 0.5) / 1000, 46 + (y + 0.5) / 1000),
        )
        for x, y, day in np.concatenate(generations).tolist()
    ]
    return contagion.fit_contagion(
        incidents(spark, rows),
        DateSpan(START_DATE, START_DATE + timedelta(days=999)),
        kernel,
    )


def test_contagion_fit_recovers_simulated_parameters(spark):
    model = simulate_contagion(spark, branching=0.3)
    assert model.branching_ratio == pytest.approx(0.3, abs=0.05)
    assert model.reach_deg == pytest.approx(0.001, rel=0.1)
    assert model.delay_days == pytest.approx(5, abs=0.5)


@pytest.mark.parametrize(("cells", "days"), [(3, 5), (8, 5), (1, 45)])
def test_contagion_fit_recovers_long_distances_and_delays_within_bin_width(
    spark, cells, days
):
    model = simulate_contagion(spark, 0.3, cells=cells, days=days)
    assert model.branching_ratio == pytest.approx(0.3, abs=0.05)
    assert model.reach_deg == pytest.approx(cells / 1000, rel=0.3)
    assert model.delay_days == pytest.approx(days, rel=0.2)


def test_kernel_expands_until_outer_bins_are_empty(spark):
    model = simulate_contagion(spark, 0.3, kernel=Kernel(n_rings=2, n_delays=2))
    assert model.kernel == Kernel(n_rings=3, n_delays=3)


def test_contagion_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(contagion, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="converge"):
        simulate_contagion(spark, 0.3, kernel=Kernel(n_rings=2, n_delays=2))


def test_wide_ring_assigns_all_triggered_risk_to_surrounding_zones(spark):
    offspring = tuple(
        0.4 * ((ring, delays.start) == (5, 1)) for ring, delays in Kernel().bins
    )
    incidents_df = incidents(
        spark, [make_incident(day=START_DATE, place=to_lon_lat(10.5, 10.5))]
    )
    span = DateSpan(START_DATE, START_DATE)
    risk_df = contagion.compute_zone_risk(
        incidents_df,
        make_square_grid(spark, 21, 21),
        span,
        contagion.ContagionModel(0, offspring),
        1,
    )
    triggered_by_zone = dict(collect_sorted_rows(risk_df, "zone_id", "triggered"))
    assert triggered_by_zone[10 * 21 + 10] == pytest.approx(0)
    assert sum(triggered_by_zone.values()) == pytest.approx(0.2, rel=0.2)


def test_cells_with_only_triggered_incidents_get_no_background_rate(spark):
    assert simulate_contagion(
        spark, 0.3, directions=[(1, 0)]
    ).branching_ratio == pytest.approx(0.3, abs=0.05)


def test_static_hotspots_are_not_attributed_to_contagion(spark):
    assert simulate_contagion(spark, branching=0).branching_ratio < 0.05


def test_risk_increases_only_around_recent_incidents(spark):
    offspring = [
        0.4 if (ring, delays.start) == (0, 1) else 0 for ring, delays in Kernel().bins
    ]
    incidents_df = incidents(
        spark,
        [
            make_incident(day="2024-01-01"),
            make_incident(day="2024-04-09", place=to_lon_lat(1.5, 0.5)),
        ],
    )
    span = DateSpan(date(2024, 1, 1), date(2024, 4, 9))
    model = contagion.ContagionModel(0.5, tuple(offspring))
    risk_rows = collect_sorted_rows(
        contagion.compute_zone_risk(
            incidents_df, make_square_grid(spark, 3), span, model, horizon_days=2
        )
    )
    # Each incident on the first forecast day triggers an expected 0.2 more on the second.
    assert np.array(risk_rows) == pytest.approx(
        np.array([(0, 0.011, 0, 0.011), (1, 0.011, 0.44, 0.451), (2, 0, 0, 0)])
    )


def test_contagion_forecast_matches_held_out_week(spark, medium_dir):
    incidents_df = inputs.load_mappable_incidents(spark, medium_dir)
    zones_df = read_zones(spark, medium_dir)
    risk_df = contagion.forecast_contagion(
        incidents_df.where("event_date <= '2024-03-17'"), zones_df
    )
    held_out_df = inputs.load_zoned_incidents(spark, medium_dir).where(
        "event_date BETWEEN '2024-03-18' AND '2024-03-24'"
    )
    joined_df = risk_df.join(
        held_out_df.groupBy("zone_id").count(), "zone_id", "left"
    ).fillna(0)
    expected, observed, correlation = joined_df.agg(
        F.sum("expected"), F.sum("count"), F.corr("expected", "count")
    ).first()
    assert expected == pytest.approx(observed, rel=0.2)
    assert correlation > 0.8


def test_scan_detects_injected_cluster_without_false_positives(spark):
    rng = np.random.default_rng(13)
    rates = np.outer(rng.gamma(2, 2, size=64), 1 + 0.6 * np.sin(np.arange(24)))
    rates[np.ix_([18, 19, 20, 26, 27, 28, 34, 35, 36], [9, 10, 11])] *= 4
    monthly_counts = rng.poisson(rates)
    (cluster,) = scan.detect_space_time_clusters(
        make_zoned_incidents(spark, monthly_counts),
        make_square_grid(spark, 8, 8),
        months(24),
    ).collect()

    assert (cluster.centre_zone, cluster.radius, cluster.n_zones) == (27, 1, 9)
    assert (cluster.first_date, cluster.last_date) == (
        date(2021, 10, 1),
        date(2021, 12, 31),
    )
    cluster_counts = monthly_counts[[18, 19, 20, 26, 27, 28, 34, 35, 36]]
    assert cluster.observed == cluster_counts[:, 9:12].sum()
    assert cluster.expected == pytest.approx(
        cluster_counts.sum() * monthly_counts[:, 9:12].sum() / monthly_counts.sum()
    )
    assert cluster.p_value < 1e-6


def scan_synthetic_outbreaks(spark, grid_size, n_months, *outbreaks):
    """Scan a square grid of uniform rates with outbreaks given as (row and column slice, month slice, rate multiplier)."""
    rates = np.full((grid_size, grid_size, n_months), 5)
    for grid_slice, month_slice, multiplier in outbreaks:
        rates[grid_slice, grid_slice, month_slice] *= multiplier
    zoned_df = make_zoned_incidents(spark, rates.reshape(grid_size**2, -1))
    clusters_df = scan.detect_space_time_clusters(
        zoned_df, make_square_grid(spark, grid_size, grid_size), months(n_months)
    )
    ranked_clusters = clusters_df.orderBy(F.desc("log_likelihood")).collect()
    return [
        (row.radius, row.n_zones, row.first_date, row.last_date)
        for row in ranked_clusters
    ]


def test_scan_detects_long_and_later_short_outbreaks_in_same_area(sharded):
    assert scan_synthetic_outbreaks(
        sharded, 12, 40, (slice(3, 6), slice(0, 18), 3), (slice(3, 6), slice(36, 37), 4)
    )[:2] == [
        (1, 9, date(2021, 1, 1), date(2022, 6, 30)),
        (1, 9, date(2024, 1, 1), date(2024, 1, 31)),
    ]


def test_scan_detects_wide_outbreak_as_one_cluster(spark):
    assert scan_synthetic_outbreaks(spark, 24, 12, (slice(6, 16), slice(3, 5), 2))[
        0
    ] == (4, 100, date(2021, 4, 1), date(2021, 5, 31))


def test_overlapping_time_windows_around_a_spike_yield_one_candidate():
    def encode_history(counts):
        return [n * len(counts) + month for month, n in enumerate(counts)]

    centre = {
        "layer": "town",
        "category": "Effraction",
        "level": 1,
        "centre_zone": 0,
        "n_searches": 1000,
    }
    members = [{"steps": 2, "history": encode_history([5] * 10 + [500] + [5] * 13)}]
    centres_batch = pa.RecordBatch.from_pylist(
        [centre | {"members": members, "baseline": encode_history([10_000] * 24)}]
    )
    candidates = pa.Table.from_batches(
        scan._find_significant_clusters(centres_batch, 24, 3, range(1, 13), 0.05)
    )
    assert candidates.select(["start", "stop"]).to_pylist() == [
        {"start": 10, "stop": 11}
    ]


def test_scan_detects_full_outbreak_across_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(scan, "BLOCK_SPAN", 2)
    clusters = scan_synthetic_outbreaks(spark, 8, 12, (slice(3, 6), slice(3, 5), 4))
    assert clusters[0] == (1, 9, date(2021, 4, 1), date(2021, 5, 31))
