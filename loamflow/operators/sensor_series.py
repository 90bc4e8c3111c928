"""Per-sensor time series analyses, ordered by event time.

Readings are first deduplicated to one point per sensor and timestamp, then processed with a sliced
window, so neither duplicate rows nor a high-volume sensor can overload a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from loamflow.functions import agronomy, clock
from loamflow.functions.agronomy import DRY_BELOW, has_unit_in
from loamflow.functions.columns import alias_columns
from loamflow.operators.readings import (
    moisture,
    filter_plausible_moisture,
    deduplicate_sensor_points,
    add_typed_columns,
    filter_usable_readings,
)
from loamflow.operators.slices import SlicedWindow
from loamflow.schemas import PROBE, READING_LABELS, SENSOR

SENSOR_TIME_WINDOW = SlicedWindow(SENSOR, ["reading_at"])


def _steps(readings: DataFrame) -> DataFrame:
    """Deduplicate and slice typed readings, adding each sensor's lagged values as ``previous_*`` columns."""
    points = deduplicate_sensor_points(readings)
    value_columns = [
        name for name in points.columns if name not in (*SENSOR, "reading_at")
    ]
    lag_columns = {
        f"previous_{name}": SENSOR_TIME_WINDOW.previous(name) for name in value_columns
    }
    return SENSOR_TIME_WINDOW.cut(points, value_columns).withColumns(
        {"previous_at": SENSOR_TIME_WINDOW.previous("reading_at"), **lag_columns}
    )


def assign_fixed_windows(readings: DataFrame, seconds: float = 1) -> DataFrame:
    """Return the bounds of the epoch-aligned tumbling window that contains each reading.

    ``F.window`` would drop readings without a valid timestamp; this keeps them with null bounds.
    """
    duration_micros = round(seconds * clock.SECOND)
    if duration_micros < 1:
        raise ValueError(
            f"A window must last at least a microsecond, not {seconds} seconds"
        )
    start = clock.period_start(unix_micros("reading_at"), duration_micros)
    bounds = alias_columns(
        window_start=timestamp_micros(start),
        window_end=timestamp_micros(start + duration_micros),
    )
    return add_typed_columns(readings, "reading_at").select(*READING_LABELS, *bounds)


def sensor_depletion_rate(readings: DataFrame) -> DataFrame:
    """Compute each sensor's moisture change since its previous point, as a total and as a daily rate."""
    depletion = col("value") - col("previous_value")
    hours = clock.hours_between("previous_at", "reading_at")
    return _steps(moisture(readings, SENSOR, "reading_at")).select(
        *SENSOR,
        "reading_at",
        *alias_columns(
            moisture=col("value"),
            depletion=depletion,
            hours_elapsed=hours,
            depletion_per_day=24 * depletion / hours,
        ),
    )


def dry_spells(readings: DataFrame, dry_below: float = DRY_BELOW) -> DataFrame:
    """Find each sensor's runs of consecutive points below ``dry_below``, with their recovery times."""
    is_dry = col("value") < dry_below
    reading_at = col("reading_at")
    # A run continues while the previous point was dry, so it includes the recovery point.
    spells = SENSOR_TIME_WINDOW.runs(
        _steps(filter_plausible_moisture(readings, SENSOR, "reading_at")),
        starts=isnull("previous_value") | (col("previous_value") >= dry_below),
        keep=col("n_points") > 0,
        started_at=(F.min, reading_at),
        last_dry_at=(F.max, when(is_dry, reading_at)),
        n_points=(F.sum, is_dry.cast("int")),
        moisture_min=(F.min, col("value")),
        recovered_at=(F.max, when(~is_dry, reading_at)),
    )
    return spells.withColumn(
        "hours_to_recover", clock.hours_between("started_at", "recovered_at")
    )


def stuck_sensors(
    readings: DataFrame, min_points: int = 6, min_hours: float = 72
) -> DataFrame:
    """Find long runs in which a sensor of any type reported a constant value."""
    return find_stuck_runs(
        filter_usable_readings(readings, SENSOR, "value", "reading_at"),
        min_points,
        min_hours,
    )


def find_stuck_runs(
    typed_readings: DataFrame, min_points: int = 6, min_hours: float = 72
) -> DataFrame:
    """Like :func:`stuck_sensors`, for readings that already have a non-null ``value`` and ``reading_at``."""
    meets_min_duration = clock.micros_between("started_at", "ended_at") >= round(
        min_hours * clock.HOUR
    )
    return SENSOR_TIME_WINDOW.runs(
        _steps(typed_readings),
        starts=expr("value IS DISTINCT FROM previous_value"),
        keep=(col("n_points") >= min_points) & meets_min_duration,
        started_at=(F.min, col("reading_at")),
        ended_at=(F.max, col("reading_at")),
        value=(F.max, col("value")),
        n_points=(F.sum, lit(1)),
    )


def hours_in_irrigation_status(readings: DataFrame) -> DataFrame:
    """Sum sensor-hours per site, UTC date and status, so that reporting frequency does not bias the result.

    A point's status applies until the sensor's next point, capped at one day.
    """
    start = unix_micros("previous_at")
    end = least(unix_micros("reading_at"), start + clock.DAY)
    midnight = clock.period_start(start, clock.DAY) + clock.DAY
    micros_by_day = array(least(end, midnight) - start, end - midnight)
    intervals = (
        _steps(filter_plausible_moisture(readings, SENSOR, "reading_at"))
        .filter("previous_at IS NOT NULL")
        .select("*", posexplode(micros_by_day).alias("days_later", "micros"))
        .filter("micros > 0")
    )
    day = date_add(clock.utc_date("previous_at"), "days_later")
    return (
        intervals.groupBy(
            *SENSOR,
            *alias_columns(
                utc_date=day, status=agronomy.moisture_status("previous_value")
            ),
        )
        .agg((F.sum("micros") / float(clock.HOUR)).alias("hours"))
        .groupBy("site_id", "utc_date", "status")
        .agg(F.sum("hours").alias("sensor_hours"), count("*").alias("n_sensors"))
    )


def wetting_events(
    readings: DataFrame,
    weather: DataFrame,
    min_rise: float = 5,
    max_hours: float = 36,
    min_rain: float = 1,
) -> DataFrame:
    """Detect sudden moisture rises between a sensor's consecutive points, attributed to rain if either day had it."""
    is_sudden = clock.micros_between("previous_at", "reading_at") <= round(
        max_hours * clock.HOUR
    )
    rises = (
        _steps(filter_plausible_moisture(readings, SENSOR, "reading_at", "date"))
        .withColumn("rise", col("value") - col("previous_value"))
        .filter((col("rise") >= min_rise) & is_sudden)
    )
    rain = weather.select("date", "rain")
    cause = (
        when(greatest("rain", "previous_rain") >= min_rain, "rain")
        .when(isnull("rain") | isnull("previous_rain"), "unknown")
        .otherwise("irrigation")
    )
    return (
        rises.join(rain, "date", "left")
        .join(rain.toDF("previous_date", "previous_rain"), "previous_date", "left")
        .withColumn("cause", cause)
        .selectExpr(
            *SENSOR,
            "previous_at AS before_at",
            "reading_at AS after_at",
            "previous_value AS moisture_before",
            "value AS moisture_after",
            "rise",
            "cause",
        )
    )


def align_probe_measures(readings: DataFrame, max_hours: float = 24) -> DataFrame:
    """As-of join each moisture reading to its probe's latest temperature and salinity within ``max_hours``.

    The as-of match runs on a timeline with one row per probe and timestamp. Readings are then
    equi-joined to that timeline, which avoids a range join.
    """
    units = {
        "temperature": agronomy.TEMPERATURE_UNIT,
        "salinity": agronomy.SALINITY_UNIT,
    }
    timeline = (
        filter_usable_readings(
            readings.filter(has_unit_in(*agronomy.KNOWN_UNITS)),
            PROBE,
            "value",
            "reading_at",
        )
        .groupBy(*PROBE, "reading_at")
        .agg(
            *(
                avg(when(has_unit_in(unit), col("value"))).alias(name)
                for name, unit in units.items()
            )
        )
    )
    window = SlicedWindow(PROBE, ["reading_at"])
    measurements = {
        name: when(isnotnull(name), struct("reading_at", name)) for name in units
    }
    with_previous = window.with_earlier_max(
        window.cut(timeline, list(units)),
        **{f"earlier_{name}": point for name, point in measurements.items()},
    )

    latest_columns = []
    for name, point in measurements.items():
        latest_point = coalesce(point, f"earlier_{name}")
        is_recent = clock.micros_between(
            latest_point["reading_at"], "reading_at"
        ) <= round(max_hours * clock.HOUR)
        recent_point = when(is_recent, latest_point)
        latest_columns += [
            recent_point["reading_at"].alias(f"{name}_at"),
            recent_point[name].alias(f"soil_{name}"),
        ]
    join_keys = [*PROBE, "reading_at"]
    latest_measures = with_previous.select(*join_keys, *latest_columns)
    aligned = moisture(readings, PROBE, "reading_at").join(
        latest_measures, join_keys, "left"
    )
    return aligned.selectExpr(
        "id",
        *SENSOR,
        "reading_at",
        "value AS moisture",
        *latest_measures.columns[len(join_keys) :],
    )
