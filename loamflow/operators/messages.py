"""Serialize readings to JSON messages and parse them back. Every step supports batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from loamflow.functions.documents import prune_schema, with_parsed_json
from loamflow.functions.parsing import local_day, valid_date, wall_clock
from loamflow.operators.weather import (
    FLAT_WEATHER_FIELDS,
    attach_weather,
    extract_first_daily_values,
    parse_daily_arrays,
    weather_documents,
)
from loamflow.schemas import MESSAGE, READING_FIELDS, SENSOR_DATA, WEATHER_VARIABLES

# Parsing any single weather field is enough to detect whether a message has weather data.
_WEATHER_PRESENCE_FIELD = "weather_data.timezone"


def split_local_time(readings: DataFrame) -> DataFrame:
    """Add wall-clock ``date`` and ``time`` strings from ``local_time``, or nulls if it is invalid."""
    return readings.withColumns(
        {
            "date": local_day("local_time").cast("string"),
            "time": wall_clock("local_time"),
        }
    )


def build_envelope(df: DataFrame) -> DataFrame:
    """Nest each reading in a ``sensor_data`` struct alongside its ``weather_data`` JSON string."""
    return df.select(struct(*SENSOR_DATA.names).alias("sensor_data"), "weather_data")


def encode_messages(envelopes: DataFrame) -> DataFrame:
    """Serialize each envelope to a single-line JSON ``payload`` with explicit nulls.

    The weather data is already JSON and is embedded verbatim, which preserves fields outside the schema.
    """
    payload = concat(
        lit('{"sensor_data":'),
        to_json("sensor_data", {"ignoreNullFields": "false"}),
        lit(',"weather_data":'),
        coalesce("weather_data", lit("null")),
        lit("}"),
    )
    return envelopes.select(payload.alias("payload"))


def produce_messages(readings: DataFrame, responses: DataFrame) -> DataFrame:
    """Build one message per reading, enriched with that day's weather from ``responses`` if available."""
    enriched = attach_weather(split_local_time(readings), weather_documents(responses))
    return encode_messages(build_envelope(enriched))


def parse_messages(messages: DataFrame, schema: StructType = MESSAGE) -> DataFrame:
    """Add the ``sensor_data`` and ``weather_data`` structs; both are null for malformed payloads."""
    return with_parsed_json(messages, "_message", "payload", schema).select(
        *messages.columns, "_message.*"
    )


def flatten_messages(parsed: DataFrame) -> DataFrame:
    """Flatten the ``sensor_data`` and ``weather_data`` structs into their 26 schema fields."""
    return parsed.selectExpr(
        "* EXCEPT (sensor_data, weather_data)", "sensor_data.*", *FLAT_WEATHER_FIELDS
    )


def parse_date(df: DataFrame) -> DataFrame:
    """Parse the message's ``date`` string as a date. Invalid dates become null."""
    return df.withColumn("date", valid_date("date"))


def to_typed_columns(parsed: DataFrame) -> DataFrame:
    """Flatten parsed messages, parse the date and extract the three daily weather values."""
    return parse_date(
        extract_first_daily_values(parse_daily_arrays(flatten_messages(parsed)))
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with flat, typed columns. Invalid payloads, numbers and dates yield nulls."""
    return to_typed_columns(parse_messages(messages).drop("payload"))


def with_reading_fields(
    messages: DataFrame, fields: Sequence[str] = READING_FIELDS
) -> DataFrame:
    """Add the given reading ``fields`` (all nine by default) without parsing the weather data."""
    paths = [f"sensor_data.{name}" for name in fields]
    return parse_messages(messages, prune_schema(MESSAGE, *paths)).select(
        *messages.columns, *paths
    )


def describe_messages(
    messages: DataFrame,
    fields: Sequence[str] = tuple(SENSOR_DATA.names),
    *,
    daily_values: bool = True,
) -> DataFrame:
    """Add the sensor ``fields``, ``has_weather`` and, if ``daily_values`` is set, the three daily weather values.

    The whole payload is validated, but only the requested fields are decoded.
    """
    paths = [f"sensor_data.{name}" for name in fields]
    daily_aliases = {
        f"weather_data.daily.{name}": f"daily_{name}"
        for name in WEATHER_VARIABLES
        if daily_values
    }
    flat = parse_messages(
        messages,
        prune_schema(MESSAGE, *paths, *(daily_aliases or [_WEATHER_PRESENCE_FIELD])),
    ).select(
        *messages.columns,
        *paths,
        isnotnull("weather_data").alias("has_weather"),
        *(col(path).alias(name) for path, name in daily_aliases.items()),
    )
    return (
        extract_first_daily_values(parse_daily_arrays(flat)) if daily_values else flat
    )


def count_envelopes(messages: DataFrame) -> DataFrame:
    """Count messages, distinct record ids, null values and messages with weather per site and date."""
    paths = (f"sensor_data.{name}" for name in ("site_id", "date", "id", "soil_value"))
    return (
        parse_messages(messages, prune_schema(MESSAGE, *paths, _WEATHER_PRESENCE_FIELD))
        .groupBy("sensor_data.site_id", valid_date("sensor_data.date").alias("date"))
        .agg(
            count("*").alias("n_lines"),
            count_distinct("sensor_data.id").alias("n_ids"),
            count_if(isnull("sensor_data.soil_value")).alias("n_null_values"),
            count("weather_data").alias("n_with_weather"),
        )
    )
