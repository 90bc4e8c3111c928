"""Helpers for building small test inputs and comparing results."""

import datetime
import json
import math
from collections.abc import Iterable, Mapping

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loamflow import schemas
from loamflow.plans.dataset import INPUTS

START = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)


def timestamp_at(hours: float = 0, days: int = 0) -> datetime.datetime:
    return START + datetime.timedelta(days=days, hours=hours)


def day(offset: int) -> datetime.date:
    return timestamp_at(days=offset).date()


def reading(
    value: object = 20,
    time: datetime.datetime | str | None = START,
    **fields: str | None,
) -> dict:
    """Build a moisture reading from valid defaults and the given overrides."""
    return {
        "id": "1",
        "local_time": time.isoformat() if isinstance(time, datetime.datetime) else time,
        "site_name": "Home Farm",
        "site_id": "s",
        "probe_id": "p",
        "probe_measure": "Moisture at 10cm",
        "soil_value": None if value is None else str(value),
        "unit": "%VWC",
        "json_featuretype": "reading",
    } | fields


def make_weather_document(
    temperature: float | None = 20.5, rain: float | None = 1.5, et0: float | None = 4.25
) -> dict:
    daily = dict(zip(schemas.WEATHER_VARIABLES, ([temperature], [rain], [et0])))
    return {
        "latitude": -35.0,
        "timezone": "GMT",
        "daily": {"time": ["2024-01-01"], **daily},
    }


def make_response(
    date: datetime.date, *weather_values: float | None, **fields: object
) -> dict:
    body = json.dumps(make_weather_document(*weather_values))
    return {
        "request_date": date,
        "fetched_at": START,
        "status_code": 200,
        "body": body,
    } | fields


def message(
    message_id: int,
    sensor_data: dict | str | None,
    received_at=START,
    weather: dict | None = None,
) -> dict:
    """Build a message log record. A reading is wrapped in a JSON payload; text or None is used as is."""
    payload = sensor_data
    if isinstance(sensor_data, dict):
        reading_with_date = {
            "date": (sensor_data["local_time"] or "")[:10]
        } | sensor_data
        payload = json.dumps(
            {"sensor_data": reading_with_date, "weather_data": weather}
        )
    return {"message_id": message_id, "received_at": received_at, "payload": payload}


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: StructType | str = schemas.READINGS,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = [
        tuple(row.values()) for row in collect_records(df.select(*columns), *columns)
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUTS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def _sort_canonically(table: pa.Table) -> pa.Table:
    """Sort rows into a canonical order that is insensitive to floating-point noise."""
    float_columns = [
        column for column in table.columns if pa.types.is_floating(column.type)
    ]
    exact_columns = [
        c
        for c in table.columns
        if not pa.types.is_floating(c.type) and not pa.types.is_nested(c.type)
    ]
    # Add an irrational offset so that short decimal values do not fall on rounding boundaries.
    sort_keys = exact_columns + [
        pc.round(pc.add(column, math.pi), 6) for column in float_columns
    ]
    key_names = [str(index) for index in range(len(sort_keys))]
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys, key_names), [(name, "ascending") for name in key_names]
        )
    )


def _normalize_type(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _values_match(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(a.type):
        is_close = np.isclose(a.to_numpy(), b.to_numpy(), rtol=1e-9, atol=1e-9)
    elif pa.types.is_list(a.type):
        is_close = np.array(
            [
                np.allclose(x, y, rtol=1e-9, atol=1e-9)
                for x, y in zip(a.to_pylist(), b.to_pylist())
            ]
        )
    else:
        is_close = pc.equal(a, b.cast(a.type)).fill_null(False).to_numpy()
    return is_close.astype(bool) | pc.and_(a.is_null(), b.is_null()).to_numpy()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows (including duplicates) match, ignoring row order and float rounding."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    columns = [
        [(field.name, _normalize_type(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], f"{columns[0]} != {columns[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for name in actual.column_names:
        mismatch = np.flatnonzero(~_values_match(actual[name], expected[name]))[:1]
        assert not len(
            mismatch
        ), f"{name} differs:\n{actual.take(mismatch).to_pylist()}\n{expected.take(mismatch).to_pylist()}"
