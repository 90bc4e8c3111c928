"""Test that chunked BPE encoding matches tiktoken on whole texts and round-trips losslessly."""

import base64
import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loamflow.llm import queries
from loamflow.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_tokens,
    encode_texts,
    iter_safe_chunks,
)
from loamflow.llm.vocabularies import read_vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs, generate_text
from tests.support import make_df, collect_records, values

FRAGMENTS = [*"as1'.,/!語あ。😀 \t\r\n\x1c\x85\xa0 ́", "'ll", "  ", "the"]


@pytest.fixture(scope="module")
def library():
    lines = map(bytes.split, read_vocabulary(queries.BYTE_RANKS).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def eager_codec():
    return ByteBpe(read_vocabulary(queries.BYTE_RANKS), chunk_chars=1)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_splitting_at_every_safe_boundary_preserves_tokens(library, eager_codec, text):
    assert eager_codec.encode(text).tolist() == library(text)


def test_chunks_text_without_spaces():
    assert max(map(len, iter_safe_chunks("日本語の文章。" * 1_000, 100))) < 110


@pytest.mark.parametrize("after", ["", "b", " b", "\nb"])
def test_long_whitespace_encoding_matches_tiktoken(library, eager_codec, after):
    text = "a" + "\n\n\n \t" * 2_000 + after
    assert eager_codec.encode(text).tolist() == library(text)


def test_very_long_whitespace_run_round_trips(eager_codec):
    text = " " * 1_500_000 + "end"
    assert eager_codec.decode(eager_codec.encode(text)) == text.encode()


def test_edge_case_and_long_texts_round_trip(spark, library):
    docs_df = make_docs(
        spark, [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 60_000, "fr")]
    )
    for row in collect_records(
        decode_tokens(encode_texts(docs_df, queries.BYTE_RANKS), queries.BYTE_RANKS)
    ):
        assert (row["token_ids"], row["decoded"]) == (
            library(row["text"] or ""),
            (row["text"] or "").encode(),
        )


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark, library):
    token_id_lists = [library("😀")[:1], [], None, [1, None], [60_000], [-1]]
    tokens_df = make_df(
        spark,
        [{"n": n, "token_ids": ids} for n, ids in enumerate(token_id_lists)],
        "n int, token_ids array<int>",
    )
    decoded = [
        row["decoded"]
        for row in collect_records(decode_tokens(tokens_df, queries.BYTE_RANKS), "n")
    ]
    assert decoded == ["😀".encode()[:3], b"", None, None, None, None]


def test_encode_and_decode_matches_reference_on_sample_corpus(
    spark, small_folder, library
):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    result = queries.encode_and_decode(spark, small_folder)
    assert values(result, *result.columns) == [
        (
            doc_id,
            len(library(text)),
            sha256_hex(" ".join(map(str, library(text)))),
            sha256_hex(text),
        )
        for doc_id, text in values(
            queries.documents(spark, small_folder), "doc_id", "text"
        )
    ]
