"""Tests for reports and data quality checks against hand-computed results. Malformed payloads are synthetic."""

import json

import pytest

from loamflow import schemas
from loamflow.models import ets
from loamflow.operators import daily_series, quality, reports, seasons, sensor_series
from loamflow.operators.field_profile import profile_fields
from loamflow.operators.messages import with_reading_fields
from loamflow.operators.weather import missing_weather_days
from tests.support import (
    timestamp_at,
    day,
    make_df,
    message,
    reading,
    make_response,
    values,
)


@pytest.fixture
def daily(spark):
    """Return a factory that builds a readings DataFrame from a value or list of values per day."""

    def build(values_by_day: dict, *extra_rows: dict):
        value_lists = {
            n: entry if isinstance(entry, list) else [entry]
            for n, entry in values_by_day.items()
        }
        return make_df(
            spark,
            [
                *(
                    reading(value, timestamp_at(days=n))
                    for n in value_lists
                    for value in value_lists[n]
                ),
                *extra_rows,
            ],
        )

    return build


@pytest.fixture
def weather(spark):
    """Return a factory that builds a weather DataFrame from each variable's daily values, starting at day 0."""

    def build(**variables: list):
        rows = [
            {"date": day(n), **dict(zip(variables, row))}
            for n, row in enumerate(zip(*variables.values()))
        ]
        return make_df(
            spark, rows, "date date, temperature double, rain double, et0 double"
        )

    return build


def make_feed_readings(spark, *messages):
    return with_reading_fields(make_df(spark, messages, schemas.MESSAGE_LOG))


def test_running_totals_count_each_observed_day_once(daily, weather):
    totals_df = seasons.running_weather_totals(
        daily({0: [1, 2], 2: "ERR", 3: 1}),
        weather(rain=[1, 50, None, 4], et0=[2, 50, 3, 5]),
    )
    assert values(totals_df, "date", "running_rain", "running_et0") == [
        (day(0), 1, 2),
        (day(2), 1, 5),
        (day(3), 5, 10),
    ]


def test_variability_is_sample_stddev_of_moisture_readings_only(daily):
    readings_df = daily(
        {0: [10, 20, 30, "ERR"], 1: 7, 2: [0.1] * 3}, reading(99, unit="°C")
    )
    variability = values(
        reports.soil_moisture_variability(readings_df),
        "date",
        "n_readings",
        "moisture_stddev",
    )
    assert variability == [(day(0), 3, 10), (day(1), 1, None), (day(2), 3, 0)]


def test_field_capacity_is_max_moisture_level_after_heavy_rain_drains(daily, weather):
    weather_df = weather(rain=[10, 0, 0.9, 30, 1, 0, 12, 0, 0])
    capacity_df = seasons.estimate_field_capacity(
        daily({0: 60, 2: [30, 34, 90], 5: 50, 8: 28}), weather_df
    )
    assert values(
        capacity_df, "field_capacity", "measured_on", "lowest_level", "n_soakings"
    ) == [(34, day(2), 28, 2)]


def test_missing_weather_days_are_reported_with_cause(spark, daily):
    responses = [
        make_response(day(0)),
        make_response(day(2), status_code=None),
        make_response(day(3), status_code=429),
    ]
    responses += [
        make_response(day(4), body="{"),
        make_response(day(5), 20, None),
        make_response(day(6), None),
    ]
    refetches = [
        make_response(day(6), fetch_id=1),
        make_response(day(3), fetch_id=2, status_code=500),
    ]
    missing_days_df = missing_weather_days(
        daily(dict.fromkeys(range(7), 20) | {1: [20, 20]}),
        make_df(spark, responses, schemas.WEATHER_RESPONSES),
        make_df(spark, refetches, schemas.WEATHER_REFETCHES),
    )
    assert values(missing_days_df, "date", "problem", "n_readings", "n_refetches") == [
        (day(1), "never_asked", 2, 0),
        (day(2), "no_answer", 1, 0),
        (day(3), "refused", 1, 1),
        (day(4), "unreadable", 1, 0),
        (day(5), "incomplete", 1, 0),
    ]


def test_depletion_rate_orders_readings_by_utc_time(spark):
    timestamps = {
        30: "2024-04-07T02:30:00+11:00",
        29: "2024-04-07T02:00:00+10:00",
        26: "2024-04-07T14:00:00+10:00",
    }
    rates_df = sensor_series.sensor_depletion_rate(
        make_df(spark, [reading(*point) for point in timestamps.items()])
    )
    assert values(
        rates_df, "moisture", "depletion", "hours_elapsed", "depletion_per_day"
    ) == [
        (26, -3, 12, -6),
        (29, -1, 0.5, -48),
        (30, None, None, None),
    ]


def test_wetting_events_are_classified_as_rain_irrigation_or_unknown(daily, weather):
    readings_df = daily({0: 10, 1: 15, 2: 19.5, 3: 26.5, 4: 32.5, 6: 60})
    events_df = sensor_series.wetting_events(
        readings_df, weather(rain=[1, 0, 0.9, 0, None])
    )
    assert values(events_df, "rise", "cause") == [
        (5, "rain"),
        (6, "unknown"),
        (7, "irrigation"),
    ]


def test_stuck_sensor_requires_six_equal_readings_spanning_72_hours(spark):
    runs = {
        "19": [0, 1, 2],
        "19.0": [3, 4, 72],
        "20": [80, 81, 82, 83, 84, 151],
        "21": [160, 200, 240, 280, 320],
    }
    stuck_df = sensor_series.stuck_sensors(
        make_df(
            spark,
            [reading(value, timestamp_at(h)) for value in runs for h in runs[value]],
        )
    )
    assert values(stuck_df, "started_at", "ended_at", "value", "n_points") == [
        (timestamp_at(0), timestamp_at(72), 19, 6)
    ]


def test_outliers_are_more_than_ten_mads_from_median(daily):
    sparse_readings = [reading(value, probe_id="few") for value in (1, 2, 3, 900)]
    outliers_df = quality.find_reading_outliers(
        daily({0: [19, 20, 21] * 6 + [10, 31]}, *sparse_readings)
    )
    assert values(outliers_df, "value", "sensor_median", "sensor_mad", "score") == [
        (31, 20, 1, 11)
    ]


def test_driest_sites_are_ranked_by_lower_median(spark):
    sites = {"a": [12, 40], "b": [12], "c": [12.5, -999], "d": [13]}
    readings_df = make_df(
        spark, [reading(value, site_id=site) for site in sites for value in sites[site]]
    )
    driest_df = reports.driest_sites_daily(readings_df, 3)
    assert values(
        driest_df, "dry_rank", "site_id", "moisture_median", "needs_irrigation"
    ) == [
        (1, "a", 12, True),
        (2, "b", 12, True),
        (3, "c", 12.5, False),
    ]


def test_catalog_uses_latest_name_and_most_frequent_unit(daily):
    readings_df = daily(
        {0: [1, "ERR"]},
        reading(3, timestamp_at(days=4), site_name="Renamed", unit="%"),
        reading(site_id="t"),
    )
    columns = (
        "site_id",
        "site_name",
        "unit",
        "last_at",
        "n_readings",
        "n_numeric",
        "n_days",
        "n_probe_sites",
    )
    assert values(reports.sensor_catalog(readings_df), *columns) == [
        ("s", "Renamed", "%VWC", timestamp_at(days=4), 3, 2, 2, 2),
        ("t", "Home Farm", "%VWC", timestamp_at(0), 1, 1, 1, 2),
    ]


def test_dashboard_and_snapshot_aggregate_single_timestamp(daily, weather):
    readings_df = daily(
        {0: [10, 50, -999]},
        reading(18, unit="°C", probe_id="q"),
        reading(1_021, unit="μS/cm"),
    )
    weather_df = weather(temperature=[20], rain=[2], et0=[3])
    dashboard_df = reports.site_daily_dashboard(readings_df, weather_df)
    snapshot_df = reports.site_time_aggregates(readings_df, weather_df)
    assert values(dashboard_df, *dashboard_df.columns[2:]) == [
        (5, 2, 30, 10, 50, 1, 1, 70, 0.3, 18, 1_021, 20, 2, 3, 8)
    ]
    assert values(snapshot_df, *snapshot_df.columns[2:]) == [(5, 20, -313, 15, 10)]


def test_rollup_weights_by_reading_count_and_counts_relocated_probe_once(daily):
    rollup_df = reports.site_month_rollup(
        daily({0: [10, 20], 31: 30}, reading(40, site_id="t"))
    )
    assert values(
        rollup_df, "grain", "n_readings", "moisture_mean", "n_probes", "share_adequate"
    ) == [
        ("all", 4, 25, 1, 0.25),
        ("month", 1, 30, 1, 0),
        ("month", 3, 70 / 3, 1, 1 / 3),
        ("site", 1, 40, 1, 1),
        ("site", 3, 20, 1, 0),
        ("site_month", 1, 30, 1, 0),
        ("site_month", 1, 40, 1, 1),
        ("site_month", 2, 15, 1, 0),
    ]


def test_rolling_window_spans_seven_calendar_days(daily):
    rolling_df = reports.rolling_site_moisture(daily({0: 10, 6: [20, 30], 7: 40}))
    assert values(
        rolling_df,
        "date",
        "n_days",
        "moisture_mean",
        "moisture_min",
        "moisture_stddev",
        "previous_mean",
    ) == [
        (day(0), 1, 10, 10, None, None),
        (day(6), 2, 20, 10, 10, None),
        (day(7), 2, 30, 20, 10, 10),
    ]


def test_gradient_is_relative_to_next_shallower_depth(daily):
    deeper_readings = reading(25, probe_measure="ch2 moisture 30 cm"), reading(
        18, probe_measure="100CM"
    )
    profile_df = reports.moisture_depth_profile(
        daily({0: [10, 20]}, *deeper_readings, reading(probe_measure="Moisture"))
    )
    expected = [(10, 15, None), (30, 25, 0.5), (100, 18, -0.1)]
    assert (
        values(profile_df, "depth_cm", "moisture_mean", "gradient_per_cm") == expected
    )


def test_gaps_are_filled_by_linear_interpolation(daily):
    filled_df = daily_series.fill_daily_moisture(daily({0: [10, 20], 3: 24}))
    assert values(filled_df, "moisture", "n_readings", "gap_days") == [
        (15, 2, 0),
        (18, 0, 2),
        (21, 0, 2),
        (24, 1, 0),
    ]


def test_degree_days_accumulate_across_missing_readings_cold_days_and_null_temperatures(
    daily, weather
):
    gdd_df = seasons.accumulated_degree_days(
        daily({0: 1, 3: 1}), weather(temperature=[15, 20, None, 5, 40])
    )
    assert values(
        gdd_df, "date", "has_readings", "gdd", "accumulated_gdd", "n_unknown_days"
    ) == [
        (day(0), True, 3, 3, 0),
        (day(1), False, 8, 11, 0),
        (day(2), False, None, 11, 1),
        (day(3), True, -7, 11, 1),
    ]


def test_moisture_change_driven_by_previous_day_rain_has_perfect_correlation(
    daily, weather
):
    weather_df = weather(rain=[4, 0, 10, 2, 0], et0=[3] * 5)
    readings_df = daily(dict(enumerate([20, 21, 20, 24, 24])))
    correlation_df = seasons.moisture_weather_correlation(
        readings_df, weather_df
    ).filter("lag_days = 1")
    assert values(correlation_df, "variable", "n_pairs", "correlation", "slope") == [
        ("et0", 4, None, None),
        ("rain", 4, pytest.approx(1), pytest.approx(0.5)),
    ]


def test_reconcile_compares_distinct_numeric_values_per_record(spark):
    archived = [
        ("lost", 1),
        ("same", "19"),
        ("same", "ERR"),
        ("changed", 1),
        ("changed", 2),
    ]
    delivered = [("same", "19.0"), ("changed", 2), ("new", 1), ("new", 1), ("newer", 1)]
    feed_df = make_feed_readings(
        spark,
        *(
            message(n, reading(value, id=record_id))
            for n, (record_id, value) in enumerate(delivered)
        ),
    )
    counts_df = quality.reconcile(
        make_df(spark, [reading(value, id=record_id) for record_id, value in archived]),
        feed_df,
    )
    assert values(
        counts_df, "n_archive_only", "n_feed_only", "n_same", "n_different"
    ) == [(1, 2, 1, 1)]


def test_delays_over_one_hour_are_late_and_negative_delays_are_early(spark):
    delays = enumerate([-1, 0.5, 1, 30])
    feed_df = make_feed_readings(
        spark,
        *(
            message(n, reading(time=timestamp_at(12 - hours)), timestamp_at(12))
            for n, hours in delays
        ),
    )
    report = values(
        quality.message_delay_report(feed_df),
        "n_messages",
        "delay_p50",
        "delay_p95",
        "n_late",
        "n_early",
    )
    assert report == [(4, 1_800, 108_000, 1, 1)]


def test_backtest_scores_each_forecast_origin_against_later_observations(daily):
    # With these parameters, the level equals the last observation and the trend stays at its initial value of 2.
    errors_df = ets.ets_backtest(
        daily({0: 10, 1: 12, 2: 17, 3: 15}), ets.Smoothing(1, 0, 0), period=1
    )
    assert values(errors_df, "horizon", "n_forecasts", "mae", "rmse", "naive_mae") == [
        (1, 2, 3.5, pytest.approx(12.5**0.5), 3.5),
        (2, 1, 1, 1, 3),
    ]


def test_outlook_flags_risk_before_point_forecast_reaches_dry_threshold(spark):
    model_df = spark.sql(
        """SELECT 's' AS site_id, DATE '2024-01-01' AS last_day, 20 AS n_days, 20D AS sse, 1D AS alpha, 0D AS beta,
            0D AS gamma, 16D AS level, -1D AS trend, array(0D) AS season"""
    )
    outlook_df = ets.irrigation_outlook(model_df, horizon=4)
    assert values(
        outlook_df,
        "sigma",
        "lowest_forecast",
        "lowest_bound",
        "first_dry_date",
        "first_risk_date",
    ) == [(1, 12, pytest.approx(12 - 2 * 1.96, abs=1e-3), day(4), day(2))]


def test_field_profile_counts_json_fields_by_path_and_type(spark):
    payloads = [
        '{"sensor_data": {"site_id": "a", "soil_value": "1"}, "a/~b": [{"in": 1}], "x": {"gone": 1}, "x": {"": true}}',
        r'{ "sensor_data": {"site_id": "b", "soil_\u0076alue": 1e999}, "weather_data": null }',
        json.dumps(
            {
                "sensor_data": {"site_id": "a"},
                "weather_data": {"daily": {"time": 10**400, "code": []}},
            }
        ),
        "{}",
        '{"cut": 1',
        None,
    ]
    messages_df = make_df(
        spark,
        [message(n, payload, timestamp_at(n)) for n, payload in enumerate(payloads)],
        schemas.MESSAGE_LOG,
    )
    profile_df = profile_fields(messages_df)
    assert values(profile_df, *profile_df.columns) == [
        ("/a~1~0b", "array", False, 1, 0.25, 1, timestamp_at(0), timestamp_at(0)),
        ("/sensor_data", "object", True, 3, 0.75, 2, timestamp_at(0), timestamp_at(2)),
        (
            "/sensor_data/site_id",
            "string",
            True,
            3,
            0.75,
            2,
            timestamp_at(0),
            timestamp_at(2),
        ),
        (
            "/sensor_data/soil_value",
            "number",
            True,
            1,
            0.25,
            1,
            timestamp_at(1),
            timestamp_at(1),
        ),
        (
            "/sensor_data/soil_value",
            "string",
            True,
            1,
            0.25,
            1,
            timestamp_at(0),
            timestamp_at(0),
        ),
        ("/weather_data", "null", True, 1, 0.25, 1, timestamp_at(1), timestamp_at(1)),
        ("/weather_data", "object", True, 1, 0.25, 1, timestamp_at(2), timestamp_at(2)),
        (
            "/weather_data/daily",
            "object",
            True,
            1,
            0.25,
            1,
            timestamp_at(2),
            timestamp_at(2),
        ),
        (
            "/weather_data/daily/code",
            "array",
            False,
            1,
            0.25,
            1,
            timestamp_at(2),
            timestamp_at(2),
        ),
        (
            "/weather_data/daily/time",
            "number",
            True,
            1,
            0.25,
            1,
            timestamp_at(2),
            timestamp_at(2),
        ),
        ("/x", "object", False, 1, 0.25, 1, timestamp_at(0), timestamp_at(0)),
        ("/x/", "boolean", False, 1, 0.25, 1, timestamp_at(0), timestamp_at(0)),
    ]
