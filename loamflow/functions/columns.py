"""Small helpers for composing columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, so filtering on parsed text would parse it repeatedly. A single-row generator
    prevents this inlining, while filters on other columns are still pushed down to the scan.
    """
    replaced_columns = ", ".join(f"`{name}`" for name in df.columns if name in columns)
    passthrough_columns = expr(
        f"* EXCEPT ({replaced_columns})" if replaced_columns else "*"
    )
    return df.select(
        passthrough_columns, inline(array(struct(*alias_columns(**columns))))
    )


def exact_stddev(column: str, *, sample: bool = True) -> Column:
    """Aggregate the standard deviation, returning exactly 0 (no floating-point error) if all values are equal."""
    stddev = stddev_samp(column) if sample else stddev_pop(column)
    return when(stddev.isNotNull() & (F.min(column) == F.max(column)), 0.0).otherwise(
        stddev
    )


def content_hash(*columns: str) -> Column:
    """Return a 64-bit row hash. Spark's hash functions skip nulls, so a null flag per column is hashed too."""
    return expr(
        f"xxhash64({', '.join(f'`{name}`, `{name}` IS NULL' for name in columns)})"
    )
