from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexbeat.functions import dates
from hexbeat.functions.numbers import percent_change, round_half_even
from hexbeat.functions.positions import SERVICE_AREA, Bounds
from hexbeat.functions.text import field_name, parse_integer, parse_number
from hexbeat.operators.labels import normalize_columns, translate_columns
from hexbeat.vocabulary import Vocabulary
from tests.builders import VOCABULARY, make_df


def apply_to_values(spark, column_fn, data_type, values):
    """Apply a column function to the values and return a dict mapping each input to its result."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_rounding_matches_numpy(spark):
    ratios = [count / 400 for count in range(401)]
    rounded = apply_to_values(
        spark, lambda value: round_half_even(value, 3), "double", ratios
    )
    assert rounded == dict(zip(ratios, np.round(ratios, 3)))
    assert rounded[203 / 400] == 0.507


def test_percent_change_is_unrounded_and_null_for_zero_baseline(spark):
    expected = {10: 19.999999999999996, 24: -50.0, 0: None}
    assert (
        apply_to_values(
            spark, lambda base: percent_change(base, F.lit(12)), "bigint", expected
        )
        == expected
    )


def test_normalizes_field_names(spark):
    expected = {
        "Vol dans / sur véhicule à moteur": "vol_dans_sur_vehicule_a_moteur",
        "DÉPÔT": "depôt",
        " a   b ": "_a__b_",
        "Iİ ΟΔΟΣ": "ii\u0307_οδος",
        "": "",
    }
    assert apply_to_values(spark, field_name, "string", expected) == expected


def test_parses_only_well_formed_numbers(spark):
    expected_integers = {
        "7": 7,
        "-07": -7,
        "7.0": None,
        " 7": None,
        "7\n": None,
        "7b": None,
        "9" * 20: None,
    }
    assert (
        apply_to_values(spark, parse_integer, "string", expected_integers)
        == expected_integers
    )
    expected_numbers = {
        "-73.5": -73.5,
        ".5": 0.5,
        "1e2": 100.0,
        "73,5": None,
        "NaN": None,
        "1e999": None,
        "1d": None,
    }
    assert (
        apply_to_values(spark, parse_number, "string", expected_numbers)
        == expected_numbers
    )


def test_parses_only_valid_zero_padded_dates(spark):
    expected = {"2024-02-29": date(2024, 2, 29), None: None}
    expected |= dict.fromkeys(
        ["2023-02-29", "2023-2-1", "2023-02-01T00", "0000-01-01", "01/02/2023"]
    )
    assert (
        apply_to_values(
            spark, lambda text: dates.parse_date(text, strict=False), "string", expected
        )
        == expected
    )


def test_strict_parsing_raises_on_malformed_date_but_allows_null(spark):
    assert apply_to_values(spark, dates.parse_date, "string", [None]) == {None: None}
    with pytest.raises(Exception, match="Not a yyyy-MM-dd date: 2023-2-1"):
        apply_to_values(spark, dates.parse_date, "string", ["2023-2-1"])


def test_localized_dates(spark):
    expected = {"fr": "05 août 2022", "en": "August 05, 2022", "de": "August 05, 2022"}
    day = dates.date_literal(date(2022, 8, 5))
    assert (
        apply_to_values(
            spark, lambda lang: dates.localized_date(day, lang), "string", expected
        )
        == expected
    )


def test_week_and_month_indices_match_between_spark_and_python(spark):
    days = [date(1969, 11, 20) + timedelta(days=offset) for offset in range(120)]

    def build_period_struct(day):
        week = dates.week_index(day)
        month = dates.month_index(day)
        return F.struct(week, dates.week_end(week), month, dates.month_end(month))

    for day, (week, week_end, month, month_end) in apply_to_values(
        spark, build_period_struct, "date", days
    ).items():
        assert (week, month) == (dates.week_index_of(day), dates.month_index_of(day))
        assert week_end == day + timedelta(days=6 - day.weekday())
        assert month_end + timedelta(days=1) == dates.month_start_date(month + 1)


def test_bounds_are_exclusive_and_reject_non_finite_coordinates(spark):
    nan, inf = float("nan"), float("inf")
    points = [
        (-73.0, 45.5),
        (-70.0, 46.0),
        (-73.0, 45.0),
        (-73.0, nan),
        (-inf, 46.0),
        (-73.0, inf),
        (None, 46.0),
    ]
    points_df = make_df(spark, "lon double, lat double", points)
    assert points_df.filter(SERVICE_AREA.holds()).collect() == points[:1]
    assert points_df.filter(Bounds().holds()).collect() == points[:3]


def test_columns_are_translated_and_normalized(spark):
    wide_df = (
        spark.range(1)
        .select(F.lit(1), F.lit(2), F.lit(3))
        .toDF("zone_id", "Larcin / dépôt", "Art. 4")
    )
    assert translate_columns(wide_df, VOCABULARY, "en").columns == [
        "zone_id",
        "Pilfering",
        "Art. 4",
    ]
    assert normalize_columns(wide_df).columns == ["zone_id", "larcin_depôt", "art._4"]
    with pytest.raises(ValueError, match="Damage"):
        translate_columns(
            wide_df.toDF("zone_id", "Dégradation", "Damage"), VOCABULARY, "en"
        )


def test_loads_large_vocabulary_without_truncation(spark):
    entries = [
        ("category", str(position), "fr", str(position), position)
        for position in range(3_000)
    ]
    assert Vocabulary.from_table(make_df(spark, "vocabulary", entries)).terms() == [
        term for _, term, *_ in entries
    ]
