"""Profile the fields in the message feed against the fixed message schema."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_distinct,
    explode,
    from_json,
    make_valid_utf8,
)
from pyspark.sql.types import StructType

from loamflow.functions.columns import alias_columns
from loamflow.functions.documents import with_parsed_json
from loamflow.schemas import MESSAGE, MESSAGE_WITHOUT_WEATHER
from loamflow.sources.scratch import materialize

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def _declared_paths(schema: StructType, parent_path: str = "") -> Iterator[str]:
    for field in schema:
        yield f"{parent_path}/{field.name}"
        if isinstance(field.dataType, StructType):
            yield from _declared_paths(field.dataType, f"{parent_path}/{field.name}")


def _infer_json_types(payload: str) -> str:
    """Return a JSON string mapping each field's JSON Pointer to its JSON type, including nested objects.

    Spark's built-in parsers either reject duplicate keys or cannot distinguish quoted from unquoted numbers.
    """
    types = {}
    queue = [("", json.loads(payload, parse_int=float))]
    for parent_path, fields in queue:
        for name, value in fields.items():
            path = f"{parent_path}/{name.replace('~', '~0').replace('/', '~1')}"
            types[path] = _JSON_TYPES[type(value)]
            if isinstance(value, dict):
                queue.append((path, value))
    return json.dumps(types, sort_keys=True)


def _infer_json_types_batch(payloads: pa.Array) -> pa.Array:
    return pa.array(
        [_infer_json_types(payload) for payload in payloads.to_pylist()], pa.string()
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile each ``path`` and ``json_type`` found in parseable payloads.

    Reports whether the schema declares the path, its frequency, and when it was first and last seen.
    Messages have few distinct shapes, so they are aggregated by shape before being exploded into fields.
    """
    seen_at_aggs = alias_columns(
        first_seen_at=F.min("first_seen_at"), last_seen_at=F.max("last_seen_at")
    )
    parsed = with_parsed_json(
        messages, "message", "payload", MESSAGE_WITHOUT_WEATHER
    ).filter("message IS NOT NULL")
    shape_counts = materialize(
        parsed.select(
            arrow_udf(_infer_json_types_batch, "string")(
                make_valid_utf8("payload")
            ).alias("shape"),
            "message.sensor_data.site_id",
            *alias_columns(
                first_seen_at=col("received_at"), last_seen_at=col("received_at")
            ),
        )
        .groupBy("shape", "site_id")
        .agg(count("*").alias("n"), *seen_at_aggs)
    )
    return (
        shape_counts.select(
            "*",
            explode(from_json("shape", "map<string, string>")).alias(
                "path", "json_type"
            ),
        )
        .groupBy("path", "json_type")
        .agg(
            *alias_columns(n_messages=F.sum("n"), n_sites=count_distinct("site_id")),
            *seen_at_aggs,
        )
        .withColumn("declared", col("path").isin(*_declared_paths(MESSAGE)))
        .withColumn("share", col("n_messages") / shape_counts.agg(F.sum("n")).scalar())
        .select(
            "path",
            "json_type",
            "declared",
            "n_messages",
            "share",
            "n_sites",
            "first_seen_at",
            "last_seen_at",
        )
    )
