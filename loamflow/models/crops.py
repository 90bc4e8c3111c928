"""Forecast crop growth and water requirements for the rest of the season.

Development is based on growing degree days (GDD), water use on the crop coefficients and stress factor
of FAO Irrigation and Drainage Paper 56, and yield on the water-yield relation of Paper 33. The rest
of the season is projected from the site's recent weeks.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    datediff,
    expr,
    forall,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from loamflow.functions.agronomy import (
    ADEQUATE_ABOVE,
    BASE_TEMPERATURE,
    DRY_BELOW,
    degree_days,
)
from loamflow.functions.columns import as_column, alias_columns
from loamflow.operators.daily_series import date_window, fill_calendar
from loamflow.operators.readings import aggregate_daily_moisture
from loamflow.operators.weather import attach_weather
from loamflow.schemas import CROP_CONSTANTS, GROWING_STAGES, LATER_STAGES, SITE
from loamflow.sources.scratch import materialize


@dataclass(frozen=True)
class Crop:
    """Crop model parameters. The defaults describe a generic warm-season field crop.

    ``gdd_*`` is the cumulative GDD at which a stage begins, and ``kc_*`` is the stage's water use per
    mm of ET0. A site's planting overrides these eight constants only if it defines all of them.
    """

    gdd_development: float = 180.0
    gdd_mid: float = 480.0
    gdd_late: float = 960.0
    gdd_mature: float = 1_200.0
    kc_initial: float = 0.4
    kc_development: float = 0.8
    kc_mid: float = 1.15
    kc_late: float = 0.7
    base_temperature: float = BASE_TEMPERATURE
    root_depth_mm: float = 500.0
    yield_response: float = 1.0
    effective_rain_share: float = 0.8


def _growth_stage(total_gdd: Column) -> Column:
    """Return the latest growth stage whose threshold ``total_gdd`` has reached."""
    reached_stages = (
        when(total_gdd >= col(f"gdd_{stage}"), stage)
        for stage in reversed(LATER_STAGES)
    )
    return coalesce(*reached_stages, lit(GROWING_STAGES[0]))


def _remaining_crop_coefficient_sum(total_gdd: Column) -> Column:
    """Sum the crop coefficient over the degree days remaining until maturity."""
    kc_sum, start = lit(0.0), total_gdd
    for index, stage in enumerate(GROWING_STAGES):
        end = greatest(
            array_min(
                array(*(f"gdd_{later_stage}" for later_stage in LATER_STAGES[index:]))
            ),
            start,
        )
        kc_sum = kc_sum + col(f"kc_{stage}") * (end - start)
        start = end
    return kc_sum


def _get_current_plantings(
    daily: DataFrame, plantings: DataFrame | None, default_crop: Crop
) -> DataFrame:
    """Return each site's latest planting as of its last day, falling back to ``default_crop`` sown on its first day."""
    sites = daily.groupBy("site_id").agg(
        *alias_columns(first_day=F.min("date"), last_day=F.max("date"))
    )
    fields = {
        "sown_on": "date",
        "planting_id": "long",
        "crop_name": "string",
    } | dict.fromkeys(CROP_CONSTANTS, "double")
    if plantings is None:
        sites = sites.withColumns(
            {name: lit(None).cast(data_type) for name, data_type in fields.items()}
        )
    else:
        sown = plantings.join(sites, "site_id").filter("sown_on <= last_day")
        latest = sown.groupBy("site_id").agg(F.max(struct(*fields)).alias("latest"))
        sites = sites.join(latest.select("site_id", "latest.*"), "site_id", "left")
    is_complete = forall(
        array(*CROP_CONSTANTS), lambda constant: F.abs(constant) < math.inf
    )
    basis = (
        when(is_complete, "planting")
        .when(isnull("planting_id"), "no_planting")
        .otherwise("incomplete_crop")
    )
    constants = {
        name: when(is_complete, col(name)).otherwise(getattr(default_crop, name))
        for name in CROP_CONSTANTS
    }
    return sites.withColumns(
        {"sown_on": coalesce("sown_on", "first_day"), "crop_basis": basis, **constants}
    )


def _water_uptake_fraction(moisture: Column) -> Column:
    """Return the fraction of water demand met, from 0 at the dry threshold to 1 halfway to the adequate one."""
    fraction = (moisture - DRY_BELOW) / ((ADEQUATE_ABOVE - DRY_BELOW) / 2)
    return least(greatest(fraction, lit(0.0)), lit(1.0))


def _build_season_calendar(
    daily: DataFrame, current_plantings: DataFrame, weather: DataFrame, crop: Crop
) -> DataFrame:
    """Build each site's daily series since sowing, forward-filling moisture and mean-imputing missing weather."""
    site_window = Window.partitionBy(*SITE)
    running_window = date_window(SITE)
    moisture = col("moisture_mean")
    stddev = sqrt("moisture_variance")
    daily_drop = F.max(moisture).over(running_window.rangeBetween(-1, -1)) - moisture
    early_sowings = current_plantings.filter("sown_on < first_day").selectExpr(
        "site_id", "sown_on AS date"
    )
    days = fill_calendar(
        daily.unionByName(early_sowings, allowMissingColumns=True).withColumn(
            "fall", daily_drop
        ),
        SITE,
    )
    days = attach_weather(days.join(current_plantings, "site_id"), weather)

    def impute_mean(value: Column) -> Column:
        return coalesce(value, avg(value).over(site_window), lit(0.0))

    gdd = degree_days("temperature", crop.base_temperature)
    days = days.withColumns(
        {
            "gdd": impute_mean(when(gdd < 0, 0.0).otherwise(gdd)),
            "rain": impute_mean(col("rain")),
            "et0": impute_mean(col("et0")),
            "spread": stddev,
            # With uneven moisture, dry spots can be water-stressed even when the site mean is adequate.
            "uptake": when(
                moisture.isNotNull(),
                (
                    _water_uptake_fraction(moisture - stddev)
                    + _water_uptake_fraction(moisture + stddev)
                )
                / 2,
            ),
            "age": datediff("last_day", "date"),
            "is_sown": col("date") >= col("sown_on"),
        }
    )
    days = days.withColumn(
        "total", expr("sum(if(is_sown, gdd, NULL))").over(running_window)
    )
    stage = _growth_stage(col("total"))
    coefficient = coalesce(
        *(when(stage == name, col(f"kc_{name}")) for name in GROWING_STAGES), lit(0.0)
    )
    return days.withColumn("demand", when(col("is_sown"), col("et0") * coefficient))


def crop_growth_and_water_forecast(
    readings: DataFrame,
    weather: DataFrame,
    plantings: DataFrame | None = None,
    crop: Crop = Crop(),
    recent_days: int = 28,
) -> DataFrame:
    """Estimate the growth stage, maturity date and water requirement of every site with moisture readings.

    ``plantings`` holds the sites' plantings joined with their crop types, and ``crop_basis`` indicates
    whether the site's planting was used. ``relative_yield`` is the fraction of the unstressed yield
    attainable given the season to date. ``days_until_dry`` is the time until the site's drier spots reach
    the irrigation threshold at the recent depletion rate. ``outlook`` is ``mature``, ``growing``, or
    ``no_warmth`` if no degree days accumulated recently; projections are null only in that last case.
    """

    def recent_avg(value: Column | str) -> Column:
        return avg(when(col("age") < recent_days, as_column(value)))

    daily = materialize(aggregate_daily_moisture(readings))
    current_plantings = materialize(_get_current_plantings(daily, plantings, crop))
    sites = (
        _build_season_calendar(daily, current_plantings, weather, crop)
        .groupBy(current_plantings.columns)
        .agg(
            *alias_columns(
                accumulated_gdd=F.max("total"),
                matured_on=expr("min(date) FILTER (WHERE total >= gdd_mature)"),
                rain_mm=expr("sum(rain) FILTER (WHERE is_sown)"),
                demand_mm=F.sum("demand"),
                met=expr(
                    "try_divide(sum(demand * uptake), sum(demand) FILTER (WHERE uptake IS NOT NULL))"
                ),
                headroom=greatest(
                    max_by(expr("moisture_mean - spread"), "date") - DRY_BELOW, lit(0.0)
                ),
                depletion=recent_avg(when(col("fall") > 0, col("fall"))),
                gdd_per_day=recent_avg("gdd"),
                et0_per_day=recent_avg("et0"),
                rain_per_day=recent_avg("rain"),
            )
        )
    )
    total_gdd = col("accumulated_gdd")
    is_mature = isnotnull("matured_on")
    days_per_gdd = when(is_mature, 0.0).otherwise(try_divide(lit(1.0), "gdd_per_day"))
    forecast = sites.withColumns(
        {
            "days_to_maturity": F.round(
                F.abs(col("gdd_mature") - total_gdd) * days_per_gdd, 6
            ),
            "demand_ahead_mm": _remaining_crop_coefficient_sum(total_gdd)
            * days_per_gdd
            * col("et0_per_day"),
        }
    )
    projected_rain = (
        crop.effective_rain_share * col("rain_per_day") * col("days_to_maturity")
    )
    water_deficit = (
        col("demand_ahead_mm")
        - projected_rain
        - col("headroom") / 100 * crop.root_depth_mm
    )
    in_date_range = "days_to_maturity <= datediff(DATE '9999-12-31', last_day)"
    projected_maturity = expr(
        f"if({in_date_range}, date_add(last_day, int(ceil(days_to_maturity))), NULL)"
    )
    return forecast.select(
        "site_id",
        "planting_id",
        "crop_name",
        "crop_basis",
        "sown_on",
        "last_day",
        "accumulated_gdd",
        _growth_stage(total_gdd).alias("stage"),
        greatest(
            1 - crop.yield_response * expr("coalesce(1 - met, 0)"), lit(0.0)
        ).alias("relative_yield"),
        when(is_mature, "mature")
        .when(col("gdd_per_day") > 0, "growing")
        .otherwise("no_warmth")
        .alias("outlook"),
        "days_to_maturity",
        coalesce("matured_on", projected_maturity).alias("maturity_date"),
        "rain_mm",
        "demand_mm",
        "demand_ahead_mm",
        expr("demand_mm + demand_ahead_mm").alias("season_demand_mm"),
        when(water_deficit < 0, 0.0)
        .otherwise(water_deficit)
        .alias("irrigation_ahead_mm"),
        try_divide("headroom", "depletion").alias("days_until_dry"),
    )
