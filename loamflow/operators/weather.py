"""Parse weather documents and build the daily weather table.

All sites share one location, so weather has one row per date. Joins to it have no broadcast hint:
Spark broadcasts it based on its measured size and falls back to a shuffle join if it grows too large.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    exists,
    get,
    isnull,
    lit,
    size,
    translate,
    when,
)

from loamflow.functions.documents import variants_to_doubles, with_parsed_json
from loamflow.operators.ranking import top_n_per_group
from loamflow.operators.readings import filter_usable_readings
from loamflow.schemas import (
    DAILY_VALUES,
    WEATHER_COLUMNS,
    WEATHER_DOCUMENT,
    WEATHER_HEADER,
    WEATHER_VARIABLES,
)
from loamflow.sources.weather_service import WeatherSource

# The declared fields of a ``weather_data`` struct as flat columns.
FLAT_WEATHER_FIELDS = (
    *(f"weather_data.{name}" for name in WEATHER_HEADER),
    *(
        f"weather_data.{section}.{name} AS {section}_{name}"
        for section in ("daily_units", "daily")
        for name in ("time", *WEATHER_VARIABLES)
    ),
)


def parse_daily_arrays(df: DataFrame) -> DataFrame:
    """Convert the three daily JSON arrays to arrays of doubles; non-numeric elements become null."""
    return df.withColumns({name: variants_to_doubles(name) for name in DAILY_VALUES})


def extract_first_daily_values(df: DataFrame) -> DataFrame:
    """Replace each daily array with its first element, or null if it is empty."""
    return df.withColumns({name: get(name, 0) for name in DAILY_VALUES})


def parse_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the responses with status 200 and a valid body, parsed into ``weather_data`` and keyed by ``date``."""
    return _parse_responses(responses).filter(
        "status_code = 200 AND weather_data IS NOT NULL"
    )


def weather_documents(responses: DataFrame) -> DataFrame:
    """Return each date's full document as single-line JSON, including fields not in the schema.

    In valid JSON a raw line break can only be whitespace, so replacing it does not change any value.
    """
    return parse_valid_responses(responses).select(
        "date", translate("body", "\r\n", "  ").alias("weather_data")
    )


def parse_weather_columns(responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse valid responses into ``date`` and the typed weather columns, plus ``extra_columns``."""
    return _flatten_weather(parse_valid_responses(responses), *extra_columns)


def select_daily_weather(responses: DataFrame) -> DataFrame:
    """Select the weather columns used by the analyses: ``date``, ``temperature``, ``rain`` and ``et0``."""
    return (
        parse_weather_columns(responses)
        .select("date", *DAILY_VALUES)
        .toDF("date", "temperature", "rain", "et0")
    )


def attach_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join ``weather`` on ``date``, keeping rows that have no weather."""
    cast_weather = weather.withColumn(
        "date", col("date").cast(df.schema["date"].dataType)
    )
    return df.join(cast_weather, "date", "left")


def load_weather(readings: DataFrame, source: WeatherSource) -> DataFrame:
    """Build the weather table with one row per reading date, requesting each date from ``source`` once."""
    reading_dates = (
        filter_usable_readings(readings, (), "date").select("date").distinct()
    )
    weather = to_weather_rows(source(reading_dates.toDF("request_date")))
    return attach_weather(reading_dates, weather).fillna({"has_weather": False})


def to_weather_rows(responses: DataFrame) -> DataFrame:
    """Convert valid responses, one per date, to the weather table schema."""
    return _select_table_columns(parse_weather_columns(responses))


def get_latest_complete_refetches(refetches: DataFrame) -> DataFrame:
    """Return each date's latest refetch that has all three daily values, in the weather table schema."""
    complete = parse_weather_columns(refetches, "fetch_id").dropna(subset=DAILY_VALUES)
    return _select_table_columns(
        top_n_per_group(complete, ["date"], [desc("fetch_id")], 1, "age")
    )


def detect_weather_changes(old_weather: DataFrame, new_weather: DataFrame) -> DataFrame:
    """Return the rows of ``new_weather`` whose daily values differ from ``old_weather``.

    ``change`` is ``filled`` if any old value was missing, and ``revised`` otherwise.
    """
    values = array(*DAILY_VALUES)
    was_complete = size(array_compact("_old")) == len(DAILY_VALUES)
    return (
        new_weather.join(
            old_weather.select("date", values.alias("_old")), "date", "left"
        )
        .filter(~values.eqNullSafe(col("_old")))
        .withColumn("change", when(was_complete, "revised").otherwise("filled"))
        .drop("_old")
    )


def missing_weather_days(
    readings: DataFrame, responses: DataFrame, refetches: DataFrame
) -> DataFrame:
    """Return the dates to refetch from the weather service, with the reason and number of affected readings.

    These are the reading dates whose initial response lacks a daily value and that have no complete refetch.
    """
    parsed_responses = _flatten_weather(
        _parse_responses(responses),
        "status_code",
        "weather_data IS NOT NULL AS is_readable",
    )
    failure_reason = (
        when(isnull("is_readable"), "never_asked")
        .when(isnull("status_code"), "no_answer")
        .when(col("status_code") != 200, "refused")
        .when(~col("is_readable"), "unreadable")
        .when(exists(array(*DAILY_VALUES), isnull), "incomplete")
    )
    reading_counts = (
        filter_usable_readings(readings, (), "date")
        .groupBy("date")
        .agg(count("*").alias("n_readings"))
    )
    refetch_counts = refetches.groupBy(col("request_date").alias("date")).agg(
        count("*").alias("n_refetches")
    )
    return (
        attach_weather(reading_counts, parsed_responses)
        .select("date", failure_reason.alias("problem"), "n_readings")
        .filter("problem IS NOT NULL")
        .join(get_latest_complete_refetches(refetches), "date", "left_anti")
        .join(refetch_counts, "date", "left")
        .fillna({"n_refetches": 0})
    )


def _parse_responses(responses: DataFrame) -> DataFrame:
    return with_parsed_json(
        responses.withColumnRenamed("request_date", "date"),
        "weather_data",
        "body",
        WEATHER_DOCUMENT,
    )


def _flatten_weather(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    return extract_first_daily_values(
        parse_daily_arrays(
            parsed.selectExpr("date", *extra_columns, *FLAT_WEATHER_FIELDS)
        )
    )


def _select_table_columns(weather: DataFrame) -> DataFrame:
    return weather.select("date", lit(True).alias("has_weather"), *WEATHER_COLUMNS)
