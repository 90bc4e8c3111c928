"""Verify prefix token counts by encoding every prefix with the tokenizers library."""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loamflow.llm import queries, token_counts
from loamflow.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix,
    tokens_of_prefix,
)
from loamflow.llm.vocabularies import read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs, generate_text
from tests.support import collect_records, values

FRAGMENTS = [
    *"ae's!1İΣÅ中😀 \t\n\r\x1c\0\xa0̣́̂̈́각",
    "'re",
    "the",
    "<|",
    "<|endoftext|>",
]


def make_reference_counter(vocabulary: str):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(vocabulary))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def vocabulary(request):
    return request.param


@pytest.fixture(scope="module")
def library(vocabulary):
    return make_reference_counter(vocabulary)


@pytest.fixture(scope="module")
def counter(vocabulary):
    return PrefixCounter(read_vocabulary(vocabulary))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=7),
    st.integers(0, 150),
    st.integers(),
)
def test_prefix_counts_match_reference_tokenizer(
    library, counter, fragments, length, seed
):
    text = "".join(random.Random(seed).choices(fragments, k=length))[:250]
    assert counter.tables([text])[0].tolist() == [
        library(text[:stop]) for stop in range(len(text) + 1)
    ]


@pytest.mark.parametrize(
    "unit", ["a", "語本", "=", "é", "it's", "<|endoftext|>", " ", "\n"]
)
def test_counts_very_long_word_without_truncation(library, counter, unit):
    text = unit * (12_000 // len(unit))
    (prefix_counts,) = counter.tables([text])
    assert [prefix_counts[stop] for stop in (5_001, len(text))] == [
        library(text[:5_001]),
        library(text),
    ]


def test_cache_eviction_does_not_change_counts(library, counter, monkeypatch):
    monkeypatch.setattr(token_counts, "MEMO_CHARS", 100)
    monkeypatch.setattr(token_counts, "MEMO_PAIRS", 100)
    for text in (generate_text(random.Random(seed), lang="fr") for seed in range(5)):
        assert counter.tables([text])[0][-1] == library(text)


def test_stored_prefix_tables_support_truncation_and_token_budget_lookups(
    spark, vocabulary, library
):
    docs = make_docs(spark, [*EDGE_CASE_TEXTS, "a photograph"])
    counts_df = count_tokens(docs, vocabulary, limit=2, keep_tables=True)
    for row in collect_records(
        counts_df.withColumns(
            {"of_nine": tokens_of_prefix(9), "within_five": longest_prefix(5)}
        )
    ):
        text = row["text"] or ""
        expected_counts = [library(text[:stop]) for stop in range(len(text) + 1)]
        assert row["prefix_tokens"] == expected_counts and row["of_nine"] == library(
            text[:9]
        )
        assert (row["n_tokens"], row["over_limit"]) == (
            expected_counts[-1],
            expected_counts[-1] > 2,
        )
        for budget, length in ((2, row["chars_within_limit"]), (5, row["within_five"])):
            assert length == max(
                stop for stop, count in enumerate(expected_counts) if count <= budget
            )


def test_token_counts_match_reference_on_sample_corpus(spark, small_folder):
    reference = make_reference_counter(queries.WORD_TOKENIZER)
    rows = values(queries.documents(spark, small_folder), "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), reference(text), reference(text) > 2048)
        for doc_id, text in rows
    ]
    assert (
        values(
            queries.count_tokens(spark, small_folder),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )


def test_rejects_unsupported_tokenizers_and_missing_files(spark, tmp_path):
    lowercase_config = json.loads(read_vocabulary("byte_bpe_50k.json")) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(lowercase_config))
    for name in (
        "piece_bpe_32k.model",
        queries.BYTE_RANKS,
        str(tmp_path / "lower.json"),
    ):
        with pytest.raises(ValueError, match="word ends"):
            count_tokens(make_docs(spark, []), name)
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        count_tokens(make_docs(spark, []), "absent.json")
