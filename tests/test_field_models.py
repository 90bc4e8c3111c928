"""Tests for drift detection and crop forecasting, using synthetic sites and injected drift as ground truth."""

import numpy as np
import pytest
from pyspark.sql.functions import col, datediff, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from loamflow import schemas
from loamflow.functions.parsing import local_day, numeric_value
from loamflow.models.crops import Crop, crop_growth_and_water_forecast
from loamflow.models.drift import sensor_drift
from loamflow.operators.readings import filter_plausible_moisture
from loamflow.plans import forecasts, quality
from loamflow.plans.dataset import Dataset
from tests.support import timestamp_at, day, make_df, reading, collect_records

WEATHER_SCHEMA = "date date, temperature double, rain double, et0 double"
DAYS = 100


def test_detects_injected_drift_without_flagging_drying_site(spark):
    rng = np.random.default_rng(11)
    rain = np.where(rng.random(DAYS) < 0.2, rng.uniform(2, 15, DAYS), 0)
    rain_response = np.convolve(rain, 0.5 * 0.85 ** np.arange(40))[:DAYS]
    injected_rates = {
        ("0", "1"): 0.1,
        ("1", "0"): -0.07,
        ("3", "2"): 0.05,
        ("alone", "0"): 0.12,
    }
    probes_per_site = {
        "0": 3,
        "1": 5,
        "2": 4,
        "3": 6,
        "drying": 4,
        "alone": 1,
        "also alone": 1,
    }

    rows = []
    for site, n_probes in probes_per_site.items():
        irrigation = (
            np.convolve(rng.random(DAYS) < 0.1, 4 * 0.8 ** np.arange(20))[:DAYS]
            if n_probes > 1
            else 0
        )
        true_signal = (
            rain_response
            + irrigation
            - (0.08 * np.arange(DAYS) if site == "drying" else 0)
        )
        for probe in map(str, range(n_probes)):
            drift = injected_rates.get((site, probe), 0) * np.arange(DAYS)
            measured = (
                rng.uniform(20, 35)
                + rng.uniform(0.8, 1.2) * true_signal
                + drift
                + rng.normal(0, 0.2, DAYS)
            )
            measured[rng.integers(DAYS)] = rng.choice([95, -999])
            observed_days = [
                n for n in range(20 * (probe == "3"), DAYS) if rng.random() > 0.05
            ]
            rows += [
                reading(
                    round(measured[n], 2),
                    timestamp_at(days=n),
                    site_id=site,
                    probe_id=probe,
                )
                for n in observed_days
            ]
    rows += [reading(time=timestamp_at(days=n), probe_id="new") for n in range(5)]
    rows += [reading(site_id=None), reading(time="unknown")]
    weather = [
        {"date": day(n), "rain": rain[n], "et0": 4.0}
        for n in range(DAYS)
        if rain[n] or n % 17
    ]

    results = collect_records(
        sensor_drift(make_df(spark, rows), make_df(spark, weather, WEATHER_SCHEMA))
    )
    (new_probe,) = [row for row in results if row["status"] == "too_short"]
    assert (
        new_probe["probe_id"],
        new_probe["n_days"],
        new_probe["drift_per_day"],
        new_probe["correction"],
    ) == ("new", 5, None, None)
    results.remove(new_probe)
    assert len(results) == sum(probes_per_site.values())
    detected_rates = {
        (row["site_id"], row["probe_id"]): row["drift_per_day"]
        for row in results
        if row["is_drifting"]
    }
    assert detected_rates == pytest.approx(injected_rates, abs=0.015)
    assert all(
        row["correction"] == (-row["total_drift"] if row["is_drifting"] else 0)
        for row in results
    )


def test_detects_drift_injected_into_sample_readings(spark, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.1"))
    is_injected = pmod(xxhash64(*schemas.SENSOR), lit(10)) == 0
    drifted_value = numeric_value("soil_value") + 0.1 * datediff(
        local_day("local_time"), lit("2023-12-11")
    )
    soil_value = when(is_injected, drifted_value.cast("string")).otherwise(
        col("soil_value")
    )
    injected_df = dataset.readings().withColumn("soil_value", soil_value)
    before, after = (
        sensor_drift(readings_df, dataset.weather())
        .withColumn("is_planted", is_injected)
        .orderBy(*schemas.SENSOR)
        .toPandas()
        for readings_df in (dataset.readings(), injected_df)
    )
    sensors_df = (
        filter_plausible_moisture(dataset.readings(), schemas.SENSOR, "date")
        .select(*schemas.SENSOR)
        .distinct()
    )
    assert len(before) == len(after) == sensors_df.count()
    flagged = after.status == "drifting"
    assessed = after.status != "too_short"
    assert flagged[assessed & after.is_planted].mean() >= 0.85
    assert (flagged & (before.status != "drifting"))[
        assessed & ~after.is_planted
    ].mean() < 0.02
    assert (before.status == "drifting").mean() < 0.1


@pytest.fixture(scope="module")
def crops(spark):
    moisture = {"wet": [30], "dry": [10], "uneven": [12.5, 47.5]}
    rows = [
        reading(value, timestamp_at(days=n), site_id=site)
        for site in moisture
        for value in moisture[site]
        for n in (0, 49)
    ]
    rows += [
        reading(40 - n / 2, timestamp_at(days=n), site_id="drying") for n in range(50)
    ]
    rows += [reading(30, timestamp_at(days=n), site_id="ripe") for n in (0, 110)]
    rows += [reading(30, timestamp_at(days=n), site_id="cold") for n in (200, 210)]
    weather = [
        {"date": day(n), "temperature": 22 if n < 150 else 5, "rain": 1, "et0": 5}
        for n in range(1, 220)
    ]
    rows += [
        reading(30, timestamp_at(days=n), site_id=site)
        for site in ("slow", "resown", "unknown")
        for n in (20, 49)
    ]
    slow_crop = dict(
        zip(schemas.CROP_CONSTANTS, (100, 400, 400, 9_400, 0.5, 1, 2, 0.6))
    )
    plantings = [
        ("slow", 10, slow_crop),
        ("resown", 0, {}),
        ("resown", 45, {}),
        ("resown", 45, slow_crop),
        ("resown", 50, {}),
    ]
    plantings += [("unknown", 30, slow_crop | {"kc_mid": None}), ("wet", 60, slow_crop)]
    plantings_df = make_df(
        spark,
        [
            {"planting_id": n, "site_id": site, "sown_on": day(offset), **crop}
            for n, (site, offset, crop) in enumerate(plantings)
        ],
        StructType([*schemas.SITE_PLANTINGS, *schemas.CROP_TYPES[1:]]),
    )
    default_crop = Crop(150, 400, 800, 1_000)
    forecast_df = crop_growth_and_water_forecast(
        make_df(spark, rows),
        make_df(spark, weather, WEATHER_SCHEMA),
        plantings_df,
        default_crop,
    )
    return {row["site_id"]: row for row in collect_records(forecast_df)}


def test_forecast_matches_formulas_under_constant_weather(crops):
    wet = crops["wet"]
    assert (wet["accumulated_gdd"], wet["stage"], wet["maturity_date"]) == (
        500,
        "mid",
        day(99),
    )
    assert wet["demand_ahead_mm"] == pytest.approx(5 * (30 * 1.15 + 20 * 0.7))
    assert wet["irrigation_ahead_mm"] == pytest.approx(
        wet["demand_ahead_mm"] - 0.8 * 50 - 0.175 * 500
    )
    assert wet["season_demand_mm"] == pytest.approx(
        crops["ripe"]["demand_mm"], rel=0.02
    )


def test_water_stress_reduces_yield_and_increases_irrigation(crops):
    assert [
        crops[site]["relative_yield"] for site in ("wet", "uneven", "dry")
    ] == pytest.approx([1, 0.5, 0])
    assert crops["uneven"]["irrigation_ahead_mm"] > crops["wet"]["irrigation_ahead_mm"]
    assert crops["drying"]["days_until_dry"] == pytest.approx(6)


def test_mature_crop_needs_no_irrigation_and_cold_site_has_no_forecast(crops):
    mature = crops["ripe"]
    assert (
        mature["stage"],
        mature["maturity_date"],
        mature["irrigation_ahead_mm"],
    ) == ("mature", day(99), 0)
    assert (crops["cold"]["maturity_date"], crops["cold"]["irrigation_ahead_mm"]) == (
        None,
        None,
    )
    assert [crops[site]["outlook"] for site in ("ripe", "wet", "cold")] == [
        "mature",
        "growing",
        "no_warmth",
    ]


def test_forecast_supports_multi_year_crops(crops):
    slow = crops["slow"]
    assert (slow["accumulated_gdd"], slow["stage"], slow["maturity_date"]) == (
        400,
        "late",
        day(949),
    )
    assert (slow["demand_mm"], slow["demand_ahead_mm"]) == pytest.approx(
        (5 * (9 * 0.5 + 30 + 0.6), 900 * 5 * 0.6)
    )
    assert slow["relative_yield"] == pytest.approx(1)


def test_forecast_uses_latest_planting_or_falls_back_to_default_crop(crops):
    results = (crops[site] for site in ("resown", "unknown", "wet"))
    assert [
        (row["planting_id"], row["crop_basis"], row["accumulated_gdd"])
        for row in results
    ] == [
        (3, "planting", 50),
        (5, "incomplete_crop", 200),
        (None, "no_planting", 500),
    ]


def test_models_return_finite_values_for_malformed_data(spark, awkward_folder):
    drift = (
        quality.sensor_drift_detection(spark, awkward_folder)
        .where("status <> 'too_short'")
        .toPandas()
    )
    assert len(drift) and np.isfinite(
        drift[["drift_per_day", "scatter", "correction"]]
    ).all(axis=None)
    forecast = forecasts.crop_growth_and_water_forecast(
        spark, awkward_folder
    ).toPandas()
    assert forecast.site_id.is_unique and forecast.relative_yield.between(0, 1).all()
