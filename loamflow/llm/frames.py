"""Helpers for DataFrames with arbitrarily named passthrough columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    shiftrightunsigned,
    xxhash64,
)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns of ``df`` except ``names``, matched case-insensitively as in Spark."""
    excluded = {name.lower() for name in names}
    return [
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def text_or_empty(text: str) -> Column:
    """Cast the named column to string, replacing nulls with the empty string."""
    return coalesce(col(text).cast("string"), lit(""))


def row_key(doc_id: str, text: str) -> Column:
    """Build a key for joining results back to documents, even when ids are null or duplicated.

    The key is never null and is shared only by rows with the same id and text.
    """
    return concat_ws(":", col(doc_id).cast("string"), xxhash64(text).cast("string"))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, doc_id: str = "doc_id"
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``labels`` by hash and join them to their documents.

    The limit makes the labels safe to broadcast, which avoids shuffling the text.
    """
    sampled_labels = (
        labels.orderBy(xxhash64(doc_id), *labels.columns).limit(max_rows).distinct()
    )
    return docs.select(doc_id, *columns_except(docs, labels.columns)).join(
        broadcast(sampled_labels), doc_id
    )
