"""Unit tests for scalar expressions, using hand-written inputs."""

import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.functions import coercion, projection, vectors
from kerbline.functions.dates import days_in_year, utc_date
from kerbline.functions.numbers import percent, round_measure, round_to_bigint
from kerbline.functions.text import normalize_text, street_key, title_case
from tests.support import evaluate_expression, settings

INVALID_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "-",
    "n/a",
    "NaN",
    "Infinity",
    "inf",
    "1,204",
    "12d",
    "1f",
    "0x10",
    "1 2",
    "1e",
    ".",
]


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_to_double_returns_finite_value_or_null(spark, either_ansi_mode):
    cases = {
        " 1.5\t": 1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-1.2E+3": -1200.0,
        "1e400": None,
    } | dict.fromkeys(INVALID_NUMERIC_STRINGS)
    assert evaluate_expression(spark, coercion.to_double("value"), cases) == cases


def test_to_bigint_returns_rounded_value_or_null(spark, either_ansi_mode):
    cases = {
        "007": 7,
        " 12 ": 12,
        "2.5": 3,
        "-2.5": -3,
        "0.49999999999999999999": 0,
        "1.25e2": 125,
        "9223372036854775807": 2**63 - 1,
        "9007199254740992.5": 2**53 + 1,
        "9223372036854775808": None,
        "1e999999999": None,
        "1e-999999999": 0,
    } | dict.fromkeys(INVALID_NUMERIC_STRINGS)
    assert evaluate_expression(spark, coercion.to_bigint("value"), cases) == cases


def test_percent_is_null_for_zero_or_null_denominator(spark, either_ansi_mode):
    cases = {4: 25.0, 0: None, None: None}
    assert (
        evaluate_expression(spark, percent(F.lit(1), F.col("value")), cases, "bigint")
        == cases
    )


def test_round_to_bigint_rounds_half_away_from_zero(spark, either_ansi_mode):
    cases = {2.5: 3, 3.5: 4, -2.5: -3, 2.49: 2, 1e30: None, None: None}
    assert (
        evaluate_expression(spark, round_to_bigint("value"), cases, "double") == cases
    )


def test_round_measure_tolerates_floating_point_error_at_midpoints(spark):
    cases = {
        math.nextafter(1.0005, 0): 1.001,
        math.nextafter(-1.0005, 0): -1.001,
        1.000499: 1.0,
    }
    assert (
        evaluate_expression(spark, round_measure(F.col("value"), 3), cases, "double")
        == cases
    )


def test_title_case_matches_python_str_title(spark):
    names = [
        "monk's averly",
        "PELLAM-LE-VALE",
        "ÉBRANCOURT",
        " isle  of quarn ",
        "3rd ward",
        "",
    ]
    cases = {name: name.title() for name in names} | {None: None}
    assert evaluate_expression(spark, title_case("value"), cases) == cases


def test_normalize_text_trims_all_whitespace_but_street_key_only_spaces(spark):
    assert evaluate_expression(spark, normalize_text("value"), ["\t CAPITAL\r\n"]) == {
        "\t CAPITAL\r\n": "capital"
    }
    cases = {" Côte WAY ": "côte way", "\tLane": "\tlane", "  ": None}
    assert evaluate_expression(spark, street_key("value"), cases) == cases


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        datetime(2025, 1, 1, 23, 30, tzinfo=UTC): date(2025, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999, tzinfo=UTC): date(1969, 12, 31),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert (
            evaluate_expression(spark, utc_date("value"), cases, "timestamp") == cases
        )


def test_days_in_year_handles_leap_years(spark):
    cases = {2023: 365, 2024: 366, 1900: 365, 2000: 366}
    assert (
        evaluate_expression(spark, days_in_year(F.col("value")), cases, "bigint")
        == cases
    )


def test_projection_matches_published_worked_example():
    lon_lat = np.radians([1 + 43 / 60 + 4.5177 / 3600, 52 + 39 / 60 + 27.2531 / 3600])
    assert projection.project(*lon_lat) == pytest.approx(
        (651409.903, 313177.270), abs=1e-3
    )
    assert projection.unproject(*projection.project(*lon_lat)) == pytest.approx(
        lon_lat, abs=1e-12
    )


def test_crs_round_trip_preserves_nulls_and_parts_within_tolerance(spark):
    parts = [[(530000.0, 180000.0), (503000.0, 155000.0)], [(561000.0, 200000.0)]]
    df = spark.createDataFrame(
        [(None,), (parts,)], "parts array<array<struct<x: double, y: double>>>"
    )
    round_trip_expr = projection.wgs84_to_grid(projection.grid_to_wgs84("parts"))
    (null_result,), (actual_parts,) = df.coalesce(1).select(round_trip_expr).collect()
    assert null_result is None
    for actual, expected in zip(actual_parts, parts, strict=True):
        assert np.array(actual) == pytest.approx(np.array(expected), abs=0.01)


def test_iter_index_pairs_yields_all_pairs_across_chunks(monkeypatch):
    monkeypatch.setattr(vectors, "PAIRS_PER_CHUNK", 3)
    chunks = list(
        vectors.iter_index_pairs(np.array([2, 1, 0, 2]), sizes=np.array([2, 0, 4]))
    )
    pairs = [
        pair
        for positions, items in chunks
        for pair in zip(positions, items, strict=True)
    ]
    assert len(chunks) > 1
    assert pairs == [
        (0, 2),
        (0, 3),
        (0, 4),
        (0, 5),
        (2, 0),
        (2, 1),
        (3, 2),
        (3, 3),
        (3, 4),
        (3, 5),
    ]
