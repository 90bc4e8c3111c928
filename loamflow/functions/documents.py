"""Strict parsing of JSON strings that must contain exactly one complete object."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    json_object_keys,
    lit,
    size,
    translate,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from loamflow.functions.columns import with_computed_columns

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}

# Field name for the JSON wrapper and its sentinel. Randomized per application so input cannot spoof it.
_MARKER = f"frame_{uuid.uuid4().hex}"


def _is_json_object(text: Column) -> Column:
    """Check whether ``text`` starts with a strictly valid JSON object, allowing duplicate keys.

    ``json_object_keys`` validates the structure but is lenient about quotes. ``try_parse_json`` is
    strict but rejects duplicate keys, so objects are rewritten as arrays before calling it.
    """
    return (
        json_object_keys(text).isNotNull()
        & try_parse_json(translate(text, "{:}", "[,]")).isNotNull()
    )


def with_parsed_json(
    df: DataFrame, name: str, text: Column | str, schema: StructType
) -> DataFrame:
    """Parse ``text`` with ``schema`` into column ``name``, or null unless it is exactly one complete JSON object.

    Fields not in the schema are dropped, and a type mismatch nulls only the affected field.

    ``from_json`` ignores content after the first value, so the text is wrapped in an array with a
    sentinel that is the second element only if there is no trailing content. ``from_json`` also
    doesn't distinguish type mismatches from syntax errors, so the rare rows it flags as corrupt
    get a second syntax check.
    """
    element_schema = StructType(list(schema)).add(_MARKER, "boolean")
    wrapper_schema = (
        StructType().add(_MARKER, ArrayType(element_schema)).add("fault", "string")
    )
    wrapped_json = concat(
        lit(f'{{"{_MARKER}":['), text, lit(f',{{"{_MARKER}":true}}]}}')
    )
    items = col(f"_frame.{_MARKER}")
    corrupt = col("_frame.fault")
    is_valid = (
        (size(items) == 2)
        & get(items, 1)[_MARKER]
        & (corrupt.isNull() | _is_json_object(corrupt))
    )
    parsed_df = with_computed_columns(
        df, _frame=from_json(wrapped_json, wrapper_schema, _STRICT_JSON)
    )
    return with_computed_columns(
        parsed_df, **{name: when(is_valid, get(items, 0).dropFields(_MARKER))}
    ).drop("_frame")


def prune_schema(schema: StructType, *paths: str) -> StructType:
    """Prune ``schema`` to the dotted field ``paths`` so the parser can skip all other fields.

    Spark cannot prune the schema of :func:`with_parsed_json` based on the columns used downstream.
    """
    pruned_schema = StructType()
    for field in schema:
        prefix = f"{field.name}."
        if field.name in paths:
            pruned_schema.add(field)
        elif nested_paths := [
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        ]:
            pruned_schema.add(field.name, prune_schema(field.dataType, *nested_paths))
    return pruned_schema


def variants_to_doubles(column: str) -> Column:
    """Cast an array of variants to doubles. Anything but a JSON number, including ``"1.5"``, becomes null."""
    cast_sql = "try_cast(to_json({}) AS double)".format
    # ``transform`` is interpreted, so single-element arrays use an equivalent fast path that supports codegen.
    first_sql = cast_sql(f"`{column}`[0]")
    element_sql = cast_sql("element")
    return expr(
        f"if(size(`{column}`) = 1, array({first_sql}), transform(`{column}`, element -> {element_sql}))"
    )
