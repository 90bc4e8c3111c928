"""Helpers for applying Python functions to text in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loamflow.llm.frames import columns_except, text_or_empty

BATCH_BYTES = 1 << 20
BATCH_ROWS = 256

Built = TypeVar("Built")
Kernel = Callable[[pa.Array], Sequence]


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of bounded size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def encode_utf8(text_column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text_column).cast("binary")


def decode_utf8(values: pa.Array) -> list[str]:
    """Decode an array of UTF-8 byte strings, replacing invalid bytes with U+FFFD."""
    return [value.decode(errors="replace") for value in values.to_pylist()]


def iter_batch_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices that split a binary or list array into bounded batches. An oversized value gets its own batch."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = np.concatenate(
        [[0], np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(values):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + BATCH_BYTES, side="right"))
            - 1
        )
        stop = min(max(max_stop, start + 1), start + BATCH_ROWS)
        yield slice(start, stop)
        start = stop


def to_list_array(arrays: Iterable[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow list array."""
    arrays = list(arrays)
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def with_arrow_columns(
    df: DataFrame, input_column: Column, schema: str | StructType, kernel: Kernel
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to batches of ``input_column``.

    Only ``input_column`` is serialized to the Python workers, and no shuffle is needed.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = list(to_arrow_schema(schema))

    @arrow_udf(schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch):
                columns = zip(kernel(batch[batch_slice]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in columns],
                    fields=fields,
                )

    # Wrap the UDF in a single-row generator so a downstream filter on a field can't make Spark evaluate it twice.
    return df.select(
        *columns_except(df, schema.names), inline(array(apply_kernel(input_column)))
    )
