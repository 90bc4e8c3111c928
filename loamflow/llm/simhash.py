"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints are within Hamming distance k, one of their ``k // 2 + 1`` segments differs in at
most one bit (Zhang et al., "HmSearch", 2013). Those two segments share a signature: their value with
that bit replaced by a wildcard. An equi-join on signatures therefore finds every near-duplicate pair.

Exact duplicates add no search cost, since only distinct fingerprints are searched. Fingerprints with
the same segment value are indexed together in blocks of bounded size, and each candidate block pair
emits only the verified edges needed to preserve connectivity.

Tables that grow with the corpus use sort-merge joins. Spark would otherwise broadcast them based on
file size estimates, even though the index expands every few input bytes into about twenty signatures.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from loamflow.functions.columns import alias_columns
from loamflow.llm.batches import with_arrow_columns, encode_utf8
from loamflow.llm.components import find_connected_components
from loamflow.llm.frames import columns_except, row_key, unique_column_name
from loamflow.operators.joins import join_skewed
from loamflow.sources.scratch import materialize

BITS = 64
SEED = 42
_SHINGLES_AT_ONCE = 1 << 15
_COMPARISON_BATCH_ROWS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned SimHash of a text: the bits that are set in over half of its shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLES_AT_ONCE):
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + i : start + i + _SHINGLES_AT_ONCE]
                    for i in range(width)
                )
            ),
        )
        digests = b"".join(map(xxhash.xxh64_digest, shingles, itertools.repeat(SEED)))
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes())


def with_fingerprints(
    docs: DataFrame, *, text: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add ``fingerprint``: the SimHash of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` forms one shingle. Null and blank texts have fingerprint zero.
    """

    def fingerprint_batch(texts: pa.Array) -> list:
        return [
            np.array(
                [fingerprint(value, shingle_words) for value in texts.to_pylist()],
                np.uint64,
            ).view(np.int64)
        ]

    return with_arrow_columns(
        docs, encode_utf8(text), "fingerprint long", fingerprint_batch
    )


def _split_fingerprint(max_distance: int) -> Column:
    """Split ``fingerprint`` into segments, each with its bit offset, width and value."""
    n_segments = max_distance // 2 + 1
    bounds = [BITS * index // n_segments for index in range(n_segments + 1)]
    segments = []
    for start, stop in itertools.pairwise(bounds):
        value = shiftrightunsigned(
            shiftleft("fingerprint", BITS - stop), BITS - (stop - start)
        )
        segments.append(
            struct(
                *alias_columns(first=lit(start), width=lit(stop - start), value=value)
            )
        )
    return array(*segments)


def _build_blocks(
    distinct_fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Group fingerprints into blocks by segment value, salting groups larger than ``block_size``."""
    segments = distinct_fingerprints.select(
        "fingerprint", inline(_split_fingerprint(max_distance))
    )
    block_counts = segments.groupBy("first", "value").agg(
        ceil(count("*") / block_size).alias("n_parts")
    )
    hot_keys = materialize(block_counts.filter(col("n_parts") > 1))
    salt = pmod(xxhash64("fingerprint"), coalesce("n_parts", lit(1))).cast("int")
    return (
        join_skewed(segments, hot_keys, ["first", "value"])
        .groupBy("first", "width", "value", salt.alias("part"))
        .agg(collect_list("fingerprint").alias("members"))
    )


def _get_candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return one row per pair of blocks that share a signature, with their members as ``a`` and ``b``."""
    signature = expr("value & ~shiftleft(1L, wildcard)")
    index = blocks.select(
        "first",
        "value",
        "part",
        explode(expr("sequence(0, width - 1)")).alias("wildcard"),
    )
    index = index.select(
        "first",
        "wildcard",
        "part",
        *alias_columns(signature=signature, was_set=col("value") != signature),
    )
    one_bit_apart = ~col("a.was_set") & col("b.was_set")
    # Equal values share all their signatures, so match only on the first to avoid duplicate pairs.
    same_value = expr("a.was_set = b.was_set AND wildcard = 0 AND a.part <= b.part")
    pairs = index.alias("a").join(
        index.alias("b").hint("merge"), ["first", "wildcard", "signature"]
    )
    pairs = pairs.filter(one_bit_apart | same_value).select(
        "first",
        *(
            expr(
                f"signature | shiftleft(bigint({side}.was_set), wildcard) AS {side}_value"
            )
            for side in "ab"
        ),
        *(col(f"{side}.part").alias(f"{side}_part") for side in "ab"),
    )
    for side in "ab":
        members = blocks.selectExpr(
            "first",
            f"value AS {side}_value",
            f"part AS {side}_part",
            f"members AS {side}",
        )
        pairs = pairs.join(
            members.hint("merge"), ["first", f"{side}_value", f"{side}_part"]
        )
    return pairs.filter((size("a") > 1) | (col("a") != col("b"))).select("a", "b")


def _iter_near_pairs(
    a: np.ndarray, b: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of indices into ``a`` and ``b`` for the fingerprint pairs within ``max_distance``."""
    for start in range(0, len(a), _COMPARISON_BATCH_ROWS):
        distances = np.bitwise_count(
            (a[start : start + _COMPARISON_BATCH_ROWS, None] ^ b).view(np.uint64)
        )
        if distances.min() <= max_distance:
            rows, columns = np.nonzero(distances <= max_distance)
            yield start + rows, columns


def _find_spanning_edges(
    a: np.ndarray, b: np.ndarray, max_distance: int
) -> np.ndarray | None:
    """Run union-find over two blocks and return an edge from each non-root member to its root.

    The root is the smallest fingerprint in the component. Return None if no pair is within ``max_distance``.
    """
    pair_batches = _iter_near_pairs(a, b, max_distance)
    if (first_batch := next(pair_batches, None)) is None:
        return None
    members, positions = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = np.arange(len(members))
    for rows, columns in itertools.chain([first_batch], pair_batches):
        left = roots[positions[rows]]
        right = roots[positions[len(a) + columns]]
        while (roots_differ := left != right).any():
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            left, right = roots[left], roots[right]
    return np.stack([members, members[roots]])[:, members != members[roots]]


def _verify_candidate_pairs(pairs: DataFrame, max_distance: int) -> DataFrame:
    def iter_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
        values = column.values.to_numpy()
        return (
            values[start:stop]
            for start, stop in itertools.pairwise(column.offsets.to_pylist())
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = (
                _find_spanning_edges(a, b, max_distance)
                for a, b in zip(iter_arrays(batch["a"]), iter_arrays(batch["b"]))
            )
            if edges := [result for result in results if result is not None]:
                yield pa.record_batch(list(np.hstack(edges)), names=["a", "b"])

    return pairs.mapInArrow(verify_batches, "a long, b long")


def with_components(
    fingerprints: DataFrame, *, max_distance: int = 4, block_size: int = 4_096
) -> DataFrame:
    """Add ``component_id``: the smallest ``doc_id`` in the connected component of each row's ``fingerprint``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; the search is exact.
    Rows with a null id are connected like any other. Because all ids in a component may be null,
    ``component_fingerprint`` also identifies it by its smallest fingerprint.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The distance must be from 0 to {BITS - 1}")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    blocks = materialize(_build_blocks(distinct_fingerprints, max_distance, block_size))
    roots = find_connected_components(
        _verify_candidate_pairs(_get_candidate_block_pairs(blocks), max_distance)
    )
    membership = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    membership = membership.select(
        "fingerprint",
        "first_id",
        coalesce("root", "fingerprint").alias("component_fingerprint"),
    )
    component_ids = materialize(
        membership.groupBy("component_fingerprint").agg(
            F.min("first_id").alias("component_id")
        )
    )
    components = membership.join(component_ids.hint("merge"), "component_fingerprint")
    components = components.select(
        "fingerprint", *reversed(component_ids.columns)
    ).hint("merge")
    return join_skewed(
        fingerprints.select(*columns_except(fingerprints, component_ids.columns)),
        components,
        ["fingerprint"],
        "inner",
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``fingerprint`` and the connected component for each row of ``docs``.

    Null, empty and blank texts all have fingerprint zero and so share a component. Long texts are hashed
    in full. Duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    keyed_docs = docs.select(
        *alias_columns(
            doc_id=col(doc_id), row_key=row_key(doc_id, text), text=col(text)
        )
    )
    fingerprints = materialize(
        with_fingerprints(keyed_docs, shingle_words=shingle_words).drop("text")
    )
    return with_components(fingerprints, max_distance=max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    **simhash_options: int,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per :func:`find_near_duplicates` component, keeping the smallest id.

    A row with a null id is kept only if all ids in its component are null.
    """
    components = find_near_duplicates(docs, doc_id=doc_id, text=text, **simhash_options)
    key_col = unique_column_name(docs, "row_key")
    min_id_rows = components.filter(col("doc_id").eqNullSafe(col("component_id")))
    canonical_keys = materialize(
        min_id_rows.groupBy("component_fingerprint")
        .agg(F.min("row_key").alias(key_col))
        .select(key_col)
    )
    canonical_docs = docs.withColumn(key_col, row_key(doc_id, text)).join(
        canonical_keys.hint("merge"), key_col, "left_semi"
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)
