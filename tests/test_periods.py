import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from hexbeat.operators import payloads, periods, shifts
from tests.builders import (
    VOCABULARY,
    make_df,
    make_incident,
    incidents,
    collect_sorted_rows,
)


def make_dated_incidents(spark, *days):
    return incidents(spark, [make_incident(day=day) for day in days])


def test_averages_divide_by_observed_days_but_by_all_weeks_and_months(spark):
    incidents_df = make_dated_incidents(spark, "2018-01-01", "2018-01-01", "2018-03-31")
    assert collect_sorted_rows(periods.compute_period_averages(incidents_df)) == [
        ("Effraction", 3, 1.5, 0.2, 1.0)
    ]
    assert [
        n for _, _, n in collect_sorted_rows(periods.build_monthly_series(incidents_df))
    ] == [2, 0, 1]


def test_partial_month_is_included_in_averages_but_excluded_from_series(spark):
    # Category -> (count in 39 complete months, count on the following day, weekly average, monthly average).
    cases = {
        "a": (12_447, 6, 73.3, 311.3),
        "b": (24_450, 12, 143.9, 611.6),
        "c": (30_460, 10, 179.2, 761.8),
        "d": (20_683, 19, 121.8, 517.6),
        "e": (4_910, 0, 28.9, 122.8),
        "f": (73, 0, 0.4, 1.8),
    }
    rows = []
    for category, (complete_months_count, partial_month_count, _, _) in cases.items():
        rows += [
            (category, date(2015, 1, 1) + timedelta(days=i % 1_186))
            for i in range(complete_months_count)
        ]
        rows += [(category, date(2018, 4, 1))] * partial_month_count
    incidents_df = make_df(spark, "category string, event_date date", rows)

    averages = collect_sorted_rows(
        periods.compute_period_averages(incidents_df),
        "category",
        "per_week",
        "per_month",
    )
    assert averages == [(category, *case[2:]) for category, case in cases.items()]
    series_totals_df = (
        periods.build_monthly_series(incidents_df)
        .groupBy("category")
        .agg(F.count("*"), F.sum("n"))
    )
    assert collect_sorted_rows(series_totals_df) == [
        (category, 39, case[0]) for category, case in cases.items()
    ]


def test_single_partial_month_yields_empty_series_with_averages(spark):
    incidents_df = make_dated_incidents(spark, "2024-03-04", "2024-03-30")
    assert periods.build_monthly_series(incidents_df).isEmpty()
    payload = json.loads(
        dict(payloads.build_series_payload(incidents_df, VOCABULARY).collect())["en"]
    )
    assert payload["labels"] == []
    assert payload["graphs"][2] == {
        "title": "Forced entry",
        "data": [],
        "averageWeek": 0.5,
        "averageMonth": 2.0,
    }


def test_weekly_charts_count_only_incidents_with_a_shift(spark):
    incidents_df = incidents(
        spark,
        [
            make_incident(day="2024-03-03", shift="autre"),
            make_incident(day="2024-03-11", shift=None),
        ],
    )
    payload = json.loads(
        dict(payloads.build_series_payload(incidents_df, VOCABULARY, "week").collect())[
            "fr"
        ]
    )
    assert payload["labels"] == ["2024-03-03", "2024-03-10", "2024-03-17"]
    assert [graph["data"] for graph in payload["graphs"][1:3]] == [[0, 0, 0], [1, 0, 0]]


@pytest.mark.parametrize(
    ("as_of", "cutoff"),
    [
        ("2018-04-01", "2018-03-31"),
        ("2018-03-31", "2018-03-31"),
        ("2018-03-15", "2018-02-28"),
        ("2016-02-29", "2016-02-29"),
    ],
)
def test_complete_months_end_on_the_cutoff(spark, as_of, cutoff):
    incidents_df = make_dated_incidents(
        spark, *[date(2016, 1, 1) + timedelta(days=offset) for offset in range(900)]
    )
    assert (
        periods.get_date_span(
            periods.complete_months(incidents_df, date.fromisoformat(as_of))
        ).last.isoformat()
        == cutoff
    )


def test_latest_date_by_value_or_by_row_order(spark):
    incidents_df = make_dated_incidents(spark, "2024-03-09", "2024-03-02", None)
    assert collect_sorted_rows(periods.latest_date(incidents_df)) == [
        (date(2024, 3, 9),)
    ]
    assert collect_sorted_rows(periods.latest_date(incidents_df, order_by="seq")) == [
        (date(2024, 3, 2),)
    ]


def test_shares_are_rounded_before_scaling_and_null_without_incidents(spark):
    incidents_df = incidents(
        spark,
        [
            make_incident(shift=shift)
            for shift in ("jour", "soir", "soir", "autre", None)
        ],
    )
    assert collect_sorted_rows(shifts.compute_shift_shares(incidents_df)) == [
        ("Effraction", 33.300000000000004, 66.7, None)
    ]


def test_unsupported_period_raises(spark):
    with pytest.raises(ValueError, match="period"):
        periods.compute_average_per_period(make_dated_incidents(spark), "year")
    with pytest.raises(ValueError, match="period"):
        payloads.build_series_payload(make_dated_incidents(spark), VOCABULARY, "day")
