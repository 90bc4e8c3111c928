"""Large-to-small join helpers for skewed or highly selective join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, expr, lit, pmod, xxhash64

from loamflow.sources.files import TemporaryFolder
from loamflow.sources.scratch import materialize

# Bloom filter sizing. The bitmap is stored in blocks of 64-bit words and capped at 32 MiB.
BITS_PER_KEY = 32
MAX_BLOCKS = 2**18
_BLOCK_WORDS = 16


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per join key, allowing Spark to split hot keys.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime and otherwise splits skewed
    partitions. It does neither if the join shares its shuffle with an upstream or downstream aggregate or
    window on the same keys. Adding the hash of ``keys`` as an extra join key forces a separate shuffle.
    """
    left, right = (
        side.withColumn("_key_hash", xxhash64(*keys)) for side in (df, lookup)
    )
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def split_by_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    temp_folder: TemporaryFolder | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches in ``lookup`` and definite non-matches.

    Uses a broadcast single-hash Bloom filter on ``keys``, so only the first result needs an exact join.
    It contains every true match, with a false positive rate of about 3%, or higher once the bitmap reaches
    its size cap. ``lookup`` is read twice, and its key columns must have the same types as those of ``df``.
    """
    block_bits = 64 * _BLOCK_WORDS
    n_blocks = min(lookup.count() * BITS_PER_KEY // block_bits + 1, MAX_BLOCKS)
    word_index = f"int(_bit DIV 64 % {_BLOCK_WORDS})"
    mask = "shiftleft(1L, int(_bit % 64))"

    def with_bit_position(side: DataFrame) -> DataFrame:
        hashed = side.withColumn(
            "_bit", pmod(xxhash64(*keys), lit(n_blocks * block_bits))
        )
        return hashed.withColumn("_block", expr(f"_bit DIV {block_bits}"))

    word_aggs = (
        expr(f"bit_or(if({word_index} = {index}, {mask}, 0L))")
        for index in range(_BLOCK_WORDS)
    )
    bitmap = materialize(
        with_bit_position(lookup)
        .groupBy("_block")
        .agg(array(*word_aggs).alias("_words")),
        temp_folder,
    )
    joined = with_bit_position(df).join(broadcast(bitmap), "_block", "left")
    is_bit_set = expr(f"(coalesce(_words[{word_index}], 0L) & {mask}) != 0")
    return joined.filter(is_bit_set).select(df.columns), joined.filter(
        ~is_bit_set
    ).select(df.columns)


def anti_join_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    temp_folder: TemporaryFolder | None = None,
) -> DataFrame:
    """Left anti join ``df`` with ``lookup``, prefiltering so that only possible matches are shuffled."""
    candidates, unmatched = split_by_keys(df, lookup, keys, temp_folder)
    return unmatched.unionByName(candidates.join(lookup, list(keys), "left_anti"))
