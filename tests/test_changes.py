from datetime import date
from fractions import Fraction
from math import comb

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hexbeat.models import significance
from hexbeat.operators import changes
from hexbeat.operators.changes import PeriodComparison
from tests.builders import make_df, make_incident, incidents, collect_sorted_rows


def make_window_counts(spark, count_pairs):
    rows = [
        (zone_id, "Effraction", current, prior)
        for zone_id, (prior, current) in enumerate(count_pairs)
    ]
    return make_df(
        spark, "zone_id bigint, category string, n_current bigint, n_prior bigint", rows
    )


@pytest.mark.parametrize(
    "days",
    [
        ("2018-04-01", "2018-01-01", "2017-01-01", "2017-04-01"),
        ("2018-03-31", "2018-01-01", "2017-01-01", "2017-04-01"),
        ("2018-03-15", "2018-01-01", "2017-01-01", "2017-04-01"),
        ("2018-04-02", "2018-02-01", "2017-02-01", "2017-05-01"),
        ("2016-02-29", "2015-12-01", "2014-12-01", "2015-03-01"),
    ],
)
def test_comparison_periods(days):
    anchor, start, prior_start, prior_end = map(date.fromisoformat, days)
    assert PeriodComparison.ending(anchor) == PeriodComparison(
        changes.Period(start, anchor), changes.Period(prior_start, prior_end)
    )


def test_periods_longer_than_a_year_overlap(spark):
    incidents_df = incidents(
        spark, [make_incident(day="2023-02-01"), make_incident(day="2024-03-31")]
    )
    tagged_df = changes.tag_comparison_windows(
        incidents_df, PeriodComparison.latest(incidents_df, months=18)
    )
    assert collect_sorted_rows(tagged_df, "seq", "period") == [
        (0, "current"),
        (0, "prior"),
        (1, "current"),
    ]


@pytest.mark.parametrize(
    ("base", "flagged"),
    [("prior", [(0, 100.0), (1, -75.0)]), ("current", [(0, -50.0), (2, -75.0)])],
)
def test_flags_significant_changes_against_either_baseline(spark, base, flagged):
    counts_df = make_window_counts(
        spark, [(10, 20), (20, 5), (5, 20), (10, 12), (10, 8), (15, 0)]
    )
    assert (
        collect_sorted_rows(
            changes.filter_significant_changes(counts_df, base=base),
            "zone_id",
            "pct_change",
        )
        == flagged
    )


def exact_p_value(successes, trials, probability):
    pmf = [
        comb(trials, k) * probability**k * (1 - probability) ** (trials - k)
        for k in range(trials + 1)
    ]
    return float(min(1, 2 * min(sum(pmf[: successes + 1]), sum(pmf[successes:]))))


@settings(deadline=None, max_examples=30)
@given(st.integers(0, 400), st.integers(0, 400), st.integers(30, 92))
def test_binomial_p_values_are_exact(successes, failures, days):
    probability = Fraction(days, days + 91)
    actual = significance.binomial_p_value(
        successes, successes + failures, float(probability)
    )
    assert actual == pytest.approx(
        exact_p_value(successes, successes + failures, probability),
        rel=1e-12,
        abs=1e-300,
    )


def test_p_values_match_normal_approximation_for_large_counts():
    assert significance.binomial_p_value(50_009_800, 100_000_000, 0.5) == pytest.approx(
        0.05, abs=1e-4
    )
    assert significance.binomial_p_value(0, 100_000_000, 0.5) == 0


def test_q_values_match_benjamini_hochberg(sharded):
    count_pairs = [
        (prior, current) for prior in range(0, 30, 3) for current in range(0, 30, 3)
    ] + [(20, 5)] * 3
    comparison = PeriodComparison.ending(date(2024, 3, 31))
    results = significance.compute_change_significance(
        make_window_counts(sharded, count_pairs), comparison
    ).collect()

    p_values = {
        zone_id: exact_p_value(pair[1], sum(pair), Fraction(1, 2))
        for zone_id, pair in enumerate(count_pairs)
        if sum(pair) >= 10
    }
    ranked = list(enumerate(sorted(p_values.values()), 1))
    q_values = {
        zone_id: min(p * len(ranked) / rank for rank, p in ranked if p >= zone_p)
        for zone_id, zone_p in p_values.items()
    }
    assert {row.zone_id: row.p_value for row in results} == pytest.approx(
        p_values, abs=1e-14
    )
    assert {row.zone_id: row.q_value for row in results} == pytest.approx(
        q_values, abs=1e-14
    )
