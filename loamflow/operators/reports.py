"""Reports for growers' dashboards. Each report pre-aggregates readings before any shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    count_if,
    expr,
    lag,
    struct,
    trunc,
    when,
)

from loamflow.functions import agronomy
from loamflow.functions.agronomy import DRY_BELOW, MOISTURE_UNIT, has_unit_in
from loamflow.functions.columns import (
    exact_stddev,
    alias_columns,
    with_computed_columns,
)
from loamflow.functions.parsing import depth_cm
from loamflow.operators.daily_series import date_window
from loamflow.operators.joins import join_skewed
from loamflow.operators.ranking import (
    exact_quantile,
    rank_distinct_values,
    top_n_per_group,
)
from loamflow.operators.readings import (
    aggregate_daily_moisture,
    moisture,
    filter_plausible_moisture,
    add_typed_columns,
    filter_usable_readings,
)
from loamflow.operators.weather import attach_weather
from loamflow.schemas import SENSOR, SITE
from loamflow.sources.scratch import materialize


def _value_for_unit(unit: str) -> Column:
    return when(has_unit_in(unit), col("value"))


def site_time_aggregates(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the sensor table's aggregates and a moisture-only mean per site and ``local_time`` string."""
    snapshots = (
        add_typed_columns(readings.dropna(subset=["site_id", "local_time"]), "value")
        .groupBy("site_id", "local_time")
        .agg(
            F.count("*").alias("n_readings"),
            avg("value").alias("average_soil_moisture_content"),
            avg(_value_for_unit(MOISTURE_UNIT)).alias("moisture_mean"),
        )
    )
    return attach_weather(add_typed_columns(snapshots, "date"), weather).selectExpr(
        *snapshots.columns,
        "et0 * n_readings AS cumulative_evapotranspiration",
        "rain * n_readings AS cumulative_rainfall",
    )


def soil_moisture_variability(readings: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of moisture per site and day, across probes and depths."""
    return (
        moisture(readings, SITE, "date")
        .groupBy("site_id", "date")
        .agg(
            *alias_columns(
                n_readings=F.count("*"),
                moisture_mean=avg("value"),
                moisture_stddev=exact_stddev("value"),
            )
        )
    )


def site_daily_dashboard(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Summarize soil moisture, temperature, salinity, alert counts and weather per site and day."""
    is_plausible = col("value").between(*agronomy.PLAUSIBLE_MOISTURE)
    soil_metrics = alias_columns(
        n_readings=F.count("*"),
        n_probes=count_distinct("probe_id"),
        moisture_mean=avg("moisture"),
        moisture_min=F.min("moisture"),
        moisture_max=F.max("moisture"),
        n_irrigate_now=count_if(col("moisture") < DRY_BELOW),
        n_stressed=count_if(
            col("moisture") > agronomy.STRESS_ABOVE * agronomy.FIELD_CAPACITY
        ),
        moisture_deficit=agronomy.moisture_deficit(avg("moisture")),
        water_stress_index=agronomy.stress_index(avg("moisture")),
        soil_temperature_mean=avg(_value_for_unit(agronomy.TEMPERATURE_UNIT)),
        salinity_mean=avg(_value_for_unit(agronomy.SALINITY_UNIT)),
    )
    daily_stats = (
        add_typed_columns(filter_usable_readings(readings, SITE, "date"), "value")
        .withColumn("moisture", when(is_plausible, _value_for_unit(MOISTURE_UNIT)))
        .groupBy("site_id", "date")
        .agg(*soil_metrics)
    )
    return attach_weather(daily_stats, weather).select(
        *daily_stats.columns,
        col("temperature").alias("air_temperature"),
        "rain",
        "et0",
        agronomy.degree_days("temperature").alias("gdd"),
    )


def site_month_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate moisture and status shares at four grains: site and month, site, month, and overall."""
    status = agronomy.moisture_status("value")
    # Pre-aggregate per probe, because the cube expands each input row into four.
    probe_totals = (
        filter_plausible_moisture(readings, SITE, "date")
        .groupBy(
            "site_id",
            trunc("date", "month").alias("month"),
            "probe_id",
            status.alias("status"),
        )
        .agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    )
    shares = {
        f"share_{name}": expr(f"sum(if(status = '{name}', n, 0)) / sum(n)")
        for name in agronomy.STATUSES
    }
    cube = probe_totals.cube("site_id", "month").agg(
        *alias_columns(n_readings=F.sum("n"), n_probes=count_distinct("probe_id")),
        *alias_columns(moisture_mean=F.sum("total") / F.sum("n"), **shares),
    )
    grain_expr = """CASE WHEN site_id IS NULL THEN if(month IS NULL, 'all', 'month')
                    ELSE if(month IS NULL, 'site', 'site_month') END AS grain"""
    return cube.selectExpr(grain_expr, "*")


def driest_sites_daily(
    readings: DataFrame, n: int = 10, dry_below: float = DRY_BELOW
) -> DataFrame:
    """Return the ``n`` sites with the lowest median moisture per day, ranked by irrigation priority."""
    medians = (
        rank_distinct_values(
            filter_plausible_moisture(readings, SITE, "date"), ["site_id", "date"]
        )
        .groupBy("site_id", "date")
        .agg(
            F.sum("n_equal").alias("n_readings"),
            exact_quantile(50).alias("moisture_median"),
        )
    )
    return (
        top_n_per_group(
            medians, ["date"], ["moisture_median", "site_id"], n, "dry_rank"
        )
        .select("date", "dry_rank", "site_id", "n_readings", "moisture_median")
        .withColumn("needs_irrigation", col("moisture_median") < dry_below)
    )


def rolling_site_moisture(readings: DataFrame, days: int = 7) -> DataFrame:
    """Compute rolling moisture statistics per site over the trailing ``days``, plus the previous period's mean."""
    current_window = date_window(SITE).rangeBetween(1 - days, 0)
    previous_window = date_window(SITE).rangeBetween(1 - 2 * days, -days)
    total = expr("sum(n_readings * moisture_mean)")
    count = F.sum("n_readings")
    rolling_stats = aggregate_daily_moisture(readings).select(
        "site_id",
        "date",
        *alias_columns(
            parts=collect_list(
                struct("n_readings", "moisture_mean", "moisture_variance")
            ).over(current_window),
            n=count.over(current_window),
            mean=total.over(current_window) / count.over(current_window),
            lowest=F.min("moisture_min").over(current_window),
            highest=F.max("moisture_max").over(current_window),
            previous_mean=total.over(previous_window) / count.over(previous_window),
        ),
    )
    # Add the within-day and between-day sums of squares. Summing raw squares would lose precision.
    sum_of_squares = """aggregate(parts, 0D, (total, part) ->
        total + part.n_readings * (part.moisture_variance + pow(part.moisture_mean - mean, 2)))"""
    return rolling_stats.selectExpr(
        "site_id",
        "date",
        "size(parts) AS n_days",
        "n AS n_readings",
        "mean AS moisture_mean",
        "lowest AS moisture_min",
        f"CASE WHEN n > 1 THEN if(lowest = highest, 0D, sqrt({sum_of_squares} / (n - 1))) END AS moisture_stddev",
        "previous_mean",
    )


def moisture_depth_profile(readings: DataFrame) -> DataFrame:
    """Compute mean moisture per site, day and depth, with its gradient from the next shallower depth."""
    depth_window = Window.partitionBy("site_id", "date").orderBy("depth_cm")
    moisture_delta, depth_delta = (
        col(name) - lag(name).over(depth_window)
        for name in ("moisture_mean", "depth_cm")
    )
    return (
        with_computed_columns(
            filter_plausible_moisture(readings, SITE, "date"),
            depth_cm=depth_cm("probe_measure"),
        )
        .filter("depth_cm IS NOT NULL")
        .groupBy("site_id", "date", "depth_cm")
        .agg(F.count("*").alias("n_readings"), avg("value").alias("moisture_mean"))
        .withColumn("gradient_per_cm", moisture_delta / depth_delta)
    )


def sensor_catalog(readings: DataFrame) -> DataFrame:
    """Build the sensor catalog: latest site name, most frequent unit, first and last reading times, and counts."""
    agg_specs = {
        "first_at": (F.min, F.min("reading_at")),
        "last_at": (F.max, F.max("reading_at")),
        "n_readings": (F.sum, F.count("*")),
        "n_numeric": (F.sum, F.count("value")),
    }
    daily_stats = materialize(
        add_typed_columns(
            filter_usable_readings(readings, SENSOR, "date", "reading_at"), "value"
        )
        .groupBy(*SENSOR, "date", "site_name", agronomy.canonical_unit().alias("unit"))
        .agg(*(partial_agg.alias(name) for name, (_, partial_agg) in agg_specs.items()))
    )
    sensor_stats = daily_stats.groupBy(*SENSOR).agg(
        *(merge_fn(name).alias(name) for name, (merge_fn, _) in agg_specs.items()),
        count_distinct("date").alias("n_days"),
    )
    most_frequent_units = (
        daily_stats.filter("unit IS NOT NULL")
        .groupBy(*SENSOR, "unit")
        .agg(F.sum("n_readings").alias("n"))
        .groupBy(*SENSOR)
        .agg(expr("min_by(unit, (-n, unit))").alias("unit"))
    )
    site_names = (
        daily_stats.filter("site_name IS NOT NULL")
        .groupBy("site_id")
        .agg(
            expr("min_by(site_name, (-unix_micros(last_at), site_name))").alias(
                "site_name"
            )
        )
    )
    probe_site_counts = daily_stats.groupBy("probe_id").agg(
        count_distinct("site_id").alias("n_probe_sites")
    )

    catalog = sensor_stats.join(most_frequent_units, list(SENSOR), "left")
    catalog = join_skewed(
        join_skewed(catalog, site_names, SITE), probe_site_counts, ["probe_id"]
    )
    return catalog.select(
        *SENSOR, "site_name", "unit", *agg_specs, "n_days", "n_probe_sites"
    )
