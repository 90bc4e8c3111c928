"""Test the base quality rules against a brute-force reference and the likelihood ratio on held-out documents."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loamflow.llm import grams, queries
from loamflow.llm.quality import (
    assess_quality,
    count_ngrams_by_bucket,
    fit_log_ratios,
    compute_text_statistics,
)
from tests.llm.corpus import make_docs, garble_text, generate_text
from tests.support import collect_records, values


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*"#|é😀\xa0\x1c \t\r\n\n", "a ", "a ", "b "]), max_size=40
    ).map("".join)
)
def test_text_statistics_match_brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    dup_positions = {
        start + i
        for start, gram in enumerate(trigrams)
        if trigrams.count(gram) > 1
        for i in range(3)
    }
    n_dup_lines = sum(
        bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:n]
        for n, line in enumerate(lines)
    )
    expected = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(dup_positions),
    )
    assert compute_text_statistics(text.encode()) == expected


def test_base_rules_at_threshold_boundaries(spark):
    def make_text(n_words: int, n_repeated: int) -> str:
        return " ".join(
            ["same"] * n_repeated + [f"w{n}" for n in range(n_words - n_repeated)]
        )

    scored_df = assess_quality(
        make_docs(
            spark,
            [
                make_text(49, 0),
                make_text(50, 0),
                make_text(60, 30),
                make_text(60, 31),
                None,
            ],
        ),
        np.zeros(9),
    )
    assert [
        (row["base_failed"], row["kept"])
        for row in collect_records(scored_df, "doc_id")
    ] == [(failed, not failed) for failed in (True, False, False, True, True)]


def test_quality_score_matches_manual_calculation(spark):
    log_ratios = fit_log_ratios(
        make_docs(spark, ["good"] * 30),
        make_docs(spark, ["good", "bad"] * 50),
        n_buckets=100,
    )
    scored_df = assess_quality(
        make_docs(spark, ["good", "bad", "good bad"]), log_ratios
    )
    good_score = np.log((30 + 100 * 51 / 200) / 130 / (51 / 200))
    other_score = np.log(100 / 130)
    scores = [score for _, score in values(scored_df, "doc_id", "quality_score")]
    assert scores == pytest.approx(
        [good_score, other_score, (good_score + 2 * other_score) / 3]
    )


def test_counts_all_tokens_in_long_text(spark):
    n_words = grams.BLOCK_CHARS
    assert (
        count_ngrams_by_bucket(make_docs(spark, ["word " * n_words, None]), 1_000).max()
        == n_words
    )


def test_rejects_garbled_text_and_keeps_unlabelled_prose(spark):
    rng = random.Random(1)
    clean = [generate_text(rng, 200, lang) for lang in ("en", "en", "en", "de") * 50]
    partly_garbled = generate_text(rng, 12_000) + garble_text(
        generate_text(rng, 12_000)
    )
    docs = make_docs(
        spark,
        [*clean, *(garble_text(generate_text(rng)) for _ in range(20)), partly_garbled],
    )
    scored_df = assess_quality(docs, fit_log_ratios(docs.where("doc_id < 100"), docs))
    assert values(scored_df.where("kept"), "doc_id") == list(range(200))


def test_held_out_accuracy_on_sample_corpus(spark, medium_folder):
    docs = queries.documents(spark, medium_folder)
    labelled_df = docs.join(
        spark.read.parquet(f"{medium_folder}/labels.parquet"), "doc_id"
    )
    log_ratios = fit_log_ratios(
        labelled_df.where("quality = 1 AND doc_id % 2 = 0"), docs
    )
    scored = (
        assess_quality(labelled_df.where("doc_id % 2 = 1"), log_ratios)
        .where("NOT base_failed")
        .toPandas()
    )
    assert (
        scored.kept[scored.quality == 1].mean() > 0.98
        and scored.kept[scored.quality == 0].mean() < 0.2
    )
