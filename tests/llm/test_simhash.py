"""Test SimHash fingerprints and connected components against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash

from loamflow.llm import queries, simhash
from loamflow.llm.components import find_connected_components
from loamflow.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs, generate_text
from tests.support import make_df, values


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    roots = np.arange(len(fingerprints))
    while (
        (new_roots := np.where(adjacency, roots, len(fingerprints)).min(axis=1))
        != roots
    ).any():
        roots = new_roots
    return roots.tolist()


def test_fingerprints_match_reference_for_edge_cases_and_across_chunks(monkeypatch):
    monkeypatch.setattr(simhash, "_SHINGLES_AT_ONCE", 7)
    for text in [
        *EDGE_CASE_TEXTS,
        *(generate_text(random.Random(n), n, "de").title() for n in range(1, 30)),
    ]:
        assert simhash.fingerprint((text or "").encode(), 4) == reference_fingerprint(
            text
        )


@pytest.mark.parametrize(("max_distance", "block_size"), [(4, 8), (1, 512), (7, 512)])
def test_components_match_reference_for_chains_dense_clusters_and_split_blocks(
    spark, max_distance, block_size
):
    rng = random.Random(max_distance)

    def flip_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    fingerprints += [
        flip_bits(value, max_distance + n % 2) for n, value in enumerate(fingerprints)
    ]
    fingerprints += [flip_bits(fingerprints[5], rng.randrange(7)) for _ in range(200)]
    for _ in range(12):
        fingerprints.append(flip_bits(fingerprints[-1], max_distance))
    rng.shuffle(fingerprints)

    signed = enumerate(np.array(fingerprints, np.uint64).view(np.int64))
    df = make_df(
        spark,
        [{"doc_id": n, "fingerprint": value} for n, value in signed],
        "doc_id long, fingerprint long",
    )
    result = simhash.with_components(
        df, max_distance=max_distance, block_size=block_size
    )
    assert values(result, "doc_id", "component_id") == list(
        enumerate(reference_components(fingerprints, max_distance))
    )


def test_does_not_broadcast_corpus_sized_tables(spark, written_plans):
    fingerprints_df = spark.range(50).selectExpr(
        "id AS doc_id", "xxhash64(id DIV 2) ^ (id % 2) AS fingerprint"
    )
    result = materialize(simhash.with_components(fingerprints_df))
    assert values(result, "doc_id", "component_id") == [
        (n, n - n % 2) for n in range(50)
    ]
    # Only the table of skewed segments is broadcast. Each of its rows represents thousands of fingerprints.
    assert [
        "n_parts" in plan for plan in written_plans if "BroadcastExchange" in plan
    ] == [True]


def test_long_chain_has_smallest_node_as_root(spark):
    nodes = random.Random(1).sample(range(40), 40)
    edges = make_df(
        spark,
        [{"a": a, "b": b} for a, b in [*zip(nodes, nodes[1:]), (50, 50), (61, 60)]],
        "a long, b long",
    )
    assert values(find_connected_components(edges), "node", "root") == [
        *((node, 0) for node in range(1, 40)),
        (61, 60),
    ]


def test_deduplication_keeps_exactly_one_row_per_component(spark):
    long_text, other_text, null_id_text = (
        generate_text(random.Random(seed), 3_000) for seed in range(3)
    )
    rows = {
        7: long_text,
        3: long_text.upper() + " more",
        9: other_text,
        12: None,
        11: " ",
    }.items()
    ids, texts = zip(
        *rows,
        (9, other_text),
        (None, other_text),
        (None, null_id_text),
        (None, null_id_text),
    )
    deduplicated_df = simhash.drop_near_duplicates(make_docs(spark, texts, doc_id=ids))
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, null_id_text),
        (3, long_text.upper() + " more"),
        (9, other_text),
        (11, " "),
    ]


def test_near_duplicates_match_reference_on_sample_corpus(spark, small_folder):
    ids, texts = zip(*values(queries.documents(spark, small_folder), "doc_id", "text"))
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = [
        (n, f"{value:016x}", ids[root])
        for n, value, root in zip(ids, fingerprints, reference_components(fingerprints))
    ]
    result = queries.find_near_duplicates(spark, small_folder)
    assert values(result, "doc_id", "fingerprint", "component_id") == expected


def test_deduplication_does_not_broadcast_retained_keys(spark, written_plans):
    deduplicated_df = materialize(
        simhash.drop_near_duplicates(
            make_docs(spark, ["a b", "A B", "c"], doc_id=[1, 2, 3])
        )
    )
    assert values(deduplicated_df, "doc_id") == [1, 3]
    assert "BroadcastExchange" not in written_plans[-1]
