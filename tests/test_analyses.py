"""Test analysis thresholds, boundary conditions and parameters on inputs small enough to verify by hand."""

import itertools

import numpy as np
import pytest

from loamflow.operators import seasons, sensor_series, sessions, trends
from tests.support import timestamp_at, day, make_df, reading, values

WEATHER_SCHEMA = "date date, temperature double, rain double, et0 double"
MICROSECOND = 1 / 3_600e6


def test_custom_duration_windows_keep_rows_with_invalid_timestamps(spark):
    readings = make_df(
        spark, [reading(time="2024-01-01T11:59:59.999+11:00"), reading(time="unknown")]
    )
    windows = sensor_series.assign_fixed_windows(readings, seconds=900)
    assert values(windows, "window_start", "window_end") == [
        (None, None),
        (timestamp_at(0.75), timestamp_at(1)),
    ]


def test_dry_spells_span_reporting_gaps_and_use_max_value_per_timestamp(spark):
    points = [(0, 20), (1, 12), (500, 9), (501, 8), (501, 12.5), (502, 3)]
    spells = sensor_series.dry_spells(
        make_df(spark, [reading(value, timestamp_at(hours)) for hours, value in points])
    )
    assert values(
        spells,
        "started_at",
        "last_dry_at",
        "n_points",
        "moisture_min",
        "hours_to_recover",
    ) == [
        (timestamp_at(1), timestamp_at(500), 2, 9, 500),
        (timestamp_at(502), timestamp_at(502), 1, 3, None),
    ]


def test_status_duration_is_split_at_midnight_and_capped_at_24_hours(spark):
    readings = make_df(
        spark,
        [
            reading(10, timestamp_at(18)),
            reading(40, timestamp_at(100)),
            reading(20, timestamp_at(101)),
        ],
    )
    assert values(
        sensor_series.hours_in_irrigation_status(readings),
        "utc_date",
        "status",
        "sensor_hours",
    ) == [
        (day(0), "irrigate_now", 6),
        (day(1), "irrigate_now", 18),
        (day(4), "adequate", 1),
    ]


def test_temperature_is_forward_filled_for_exactly_24_hours_and_never_backfilled(spark):
    temperatures = [reading(value, timestamp_at(1), unit="°C") for value in (10, 20)]
    readings = make_df(
        spark,
        temperatures
        + [reading(time=timestamp_at(hours)) for hours in (0, 1, 25, 25 + MICROSECOND)],
    )
    aligned = values(
        sensor_series.align_probe_measures(readings), "reading_at", "soil_temperature"
    )
    assert [temperature for _, temperature in aligned] == [None, 15, 15, None]


def test_gaps_must_exceed_36_hours_and_open_gaps_are_measured_to_latest_reading(spark):
    readings = [reading(time=timestamp_at(hours)) for hours in (0, 36, 72.5)] + [
        reading(time=timestamp_at(2), probe_id="lost")
    ]
    gaps = sessions.reporting_gaps(make_df(spark, readings))
    assert values(gaps, "probe_id", "resumed_at", "silent_hours") == [
        ("lost", None, 70.5),
        ("p", timestamp_at(72.5), 36.5),
    ]


def test_water_balance_applies_irrigation_and_caps_storage_at_capacity(spark):
    days = [(1, 0.0, 7.5), (2, None, 0.5), (4, 200.0, 1.0)]
    weather = make_df(
        spark,
        [{"date": day(n), "rain": rain, "et0": et0} for n, rain, et0 in days],
        WEATHER_SCHEMA,
    )
    balance = seasons.soil_water_balance(
        make_df(spark, [reading(20), reading(5), reading(1, timestamp_at(days=4))]),
        weather,
    )
    assert values(
        balance, "date", "storage_mm", "irrigation_mm", "total_irrigation_mm"
    ) == [
        (day(0), 20, 0, 0),
        (day(1), 12.5, 0, 0),
        (day(2), 37.5, 25.5, 25.5),
        (day(3), 37.5, 0, 25.5),
        (day(4), 100, 0, 25.5),
    ]


@pytest.mark.parametrize("n", [2, 3, 4, 37, 64, 101])
@pytest.mark.parametrize("listed_points", [0, 1_000])
def test_median_slope_matches_median_of_pairwise_slopes(n, listed_points, monkeypatch):
    monkeypatch.setattr(trends, "MAX_LISTED_POINTS", listed_points)
    rng = np.random.default_rng(n)
    x = np.sort(rng.choice(400, n, replace=False))
    y = np.where(
        rng.random(n) < 0.1, 6553.5, np.round(0.03 * x + rng.normal(200, 2, n))
    )
    slopes = [
        (y[j] - y[i]) / (x[j] - x[i]) for i, j in itertools.combinations(range(n), 2)
    ]
    assert trends.median_slope(x, y) == pytest.approx(np.median(slopes), abs=1e-10)
