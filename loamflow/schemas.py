"""Schema definitions for the inputs, JSON messages and sensor table."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SITE = ("site_id",)
PROBE = ("site_id", "probe_id")
SENSOR = ("site_id", "probe_id", "probe_measure")

READING_FIELDS = (
    "id",
    "local_time",
    "site_name",
    "site_id",
    "probe_id",
    "probe_measure",
    "soil_value",
    "unit",
    "json_featuretype",
)
# Columns that identify a reading in reports.
READING_LABELS = ("id", *SENSOR, "local_time")

# Weather API field names for mean air temperature (°C), rainfall (mm) and evapotranspiration (mm).
WEATHER_VARIABLES = (
    "temperature_2m_mean",
    "precipitation_sum",
    "et0_fao_evapotranspiration",
)
DAILY_VALUES = tuple(f"daily_{name}" for name in WEATHER_VARIABLES)
DAILY_TEMPERATURE, DAILY_RAIN, DAILY_ET0 = DAILY_VALUES

WEATHER_HEADER = {
    "latitude": DoubleType(),
    "longitude": DoubleType(),
    "generationtime_ms": DoubleType(),
    "utc_offset_seconds": IntegerType(),
    "timezone": StringType(),
    "timezone_abbreviation": StringType(),
    "elevation": DoubleType(),
}
WEATHER_COLUMNS = {
    **WEATHER_HEADER,
    **{f"daily_units_{name}": StringType() for name in ("time", *WEATHER_VARIABLES)},
    "daily_time": StringType(),
    **dict.fromkeys(DAILY_VALUES, DoubleType()),
}

# Row metrics are derived from a single row; site metrics depend on other rows from the same site.
ROW_METRICS = (
    "soil_moisture_content",
    "soil_salinity",
    "soil_moisture_deficit",
    "gdd",
    "water_stress_index",
)
SITE_AGGREGATES = (
    "average_soil_moisture_content",
    "cumulative_evapotranspiration",
    "cumulative_rainfall",
)
SITE_METRICS = ("soil_moisture_depletion_rate", *SITE_AGGREGATES)

READINGS = _struct(**dict.fromkeys(READING_FIELDS, StringType()))

MESSAGE_LOG = _struct(
    message_id=LongType(), received_at=TimestampType(), payload=StringType()
)

WEATHER_RESPONSES = _struct(
    request_date=DateType(),
    fetched_at=TimestampType(),
    status_code=IntegerType(),
    body=StringType(),
)

WEATHER_REFETCHES = StructType(
    [StructField("fetch_id", LongType()), *WEATHER_RESPONSES]
)

LOOKUP_REQUESTS = _struct(
    request_id=LongType(),
    requested_at=TimestampType(),
    **dict.fromkeys(
        ("route", *PROBE, "on_date", "start_date", "end_date", "unit"), StringType()
    ),
)

SITE_SETTINGS = _struct(
    setting_id=LongType(),
    site_id=StringType(),
    valid_from=DateType(),
    **dict.fromkeys(
        ("field_capacity", "base_temperature", "dry_below", "adequate_above"),
        DoubleType(),
    ),
)

# Crop stages after the initial stage, and stages in which the crop uses water.
LATER_STAGES = ("development", "mid", "late", "mature")
GROWING_STAGES = ("initial", "development", "mid", "late")
CROP_CONSTANTS = (
    *(f"gdd_{stage}" for stage in LATER_STAGES),
    *(f"kc_{stage}" for stage in GROWING_STAGES),
)

CROP_TYPES = _struct(
    crop_id=LongType(),
    crop_name=StringType(),
    **dict.fromkeys(CROP_CONSTANTS, DoubleType()),
)

SITE_PLANTINGS = _struct(
    planting_id=LongType(), site_id=StringType(), crop_id=LongType(), sown_on=DateType()
)

SENSOR_DATA = _struct(**dict.fromkeys((*READING_FIELDS, "date", "time"), StringType()))

# Array elements are variants so that one type mismatch does not invalidate the whole array.
WEATHER_DOCUMENT = _struct(
    **WEATHER_HEADER,
    daily_units=_struct(**dict.fromkeys(("time", *WEATHER_VARIABLES), StringType())),
    daily=_struct(
        time=StringType(), **dict.fromkeys(WEATHER_VARIABLES, ArrayType(VariantType()))
    ),
)

MESSAGE = _struct(sensor_data=SENSOR_DATA, weather_data=WEATHER_DOCUMENT)
MESSAGE_WITHOUT_WEATHER = _struct(sensor_data=SENSOR_DATA)

ENRICHED = _struct(
    **dict.fromkeys(
        ("site_id", "local_time", "site_name", "id", "probe_id", "probe_measure"),
        StringType(),
    ),
    **dict.fromkeys(("soil_value", "unit", "json_featuretype"), StringType()),
    date=DateType(),
    time=StringType(),
    **WEATHER_COLUMNS,
    **dict.fromkeys((*ROW_METRICS, *SITE_METRICS), DoubleType()),
)

# message_id is null for rows loaded from plain JSON Lines; batch_id is null for bulk-loaded rows.
SENSOR_TABLE = StructType(
    [*_struct(message_id=LongType(), batch_id=LongType()), *ENRICHED]
)
