"""Test the string kernel against a set-based n-gram reference, and the classifier on held-out documents."""

import itertools
import random
import zlib

import numpy as np
import pytest

from loamflow.llm import queries
from loamflow.llm.language import (
    Spectrum,
    fit_language_model,
    identify_language,
    normalize_rows,
)
from tests.llm.corpus import SYLLABLES, make_docs, generate_text
from tests.support import collect_records, values


def reference_kernel(texts: list[str]) -> np.ndarray:
    padded = [f" {text.lower()} " for text in texts]
    ngram_sets = [
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets]
            for a in ngram_sets
        ]
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["banana", "Bandana banana", "a", "", "日本語 😀"]
    features = normalize_rows(Spectrum(bits=22).presence(texts))
    assert features @ features.T == pytest.approx(reference_kernel(texts), abs=1e-6)


def test_long_text_is_not_truncated():
    long_features, short_features = Spectrum().presence(
        ["la " * 100_000 + "end", "la la la end"]
    )
    assert (long_features == short_features).all()


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rng = random.Random(1)
    langs = ["de", "en", "fr"] * 4
    texts = [generate_text(rng, 6, lang) for lang in langs * 2]
    model = fit_language_model(
        make_docs(spark, texts, lang=langs), ridge=0.3, spectrum=Spectrum(bits=18)
    )
    kernel = reference_kernel(texts)
    expected = kernel[:, :12] @ np.linalg.solve(
        kernel[:12, :12] + 0.3 * np.eye(12), np.tile(np.eye(3), (4, 1))
    )
    predictions = collect_records(
        identify_language(make_docs(spark, texts), model), "doc_id"
    )
    assert [row["lang_pred"] for row in predictions] == [
        langs[index] for index in expected.argmax(axis=1)
    ]
    assert [row["score"] for row in predictions] == pytest.approx(
        expected.max(axis=1), abs=0.02
    )


def test_learns_rare_language_from_small_sample(spark):
    rng = random.Random(2)
    langs = ["en"] * 500 + ["de", "fr"] * 20 + ["es"] * 3
    texts = [generate_text(rng, 40, lang) for lang in langs] + [
        None,
        "123",
        "no language",
    ]
    model = fit_language_model(
        make_docs(spark, texts, lang=[*langs, "xx", "yy", None]),
        max_rows=40,
        n_landmarks=16,
    )
    assert model.languages == sorted(SYLLABLES)
    held_out_texts = [generate_text(rng, 40, lang) for lang in SYLLABLES] + [
        None,
        "",
        "12 !? 😀",
    ]
    predictions = collect_records(
        identify_language(
            make_docs(spark, held_out_texts, lang=itertools.repeat("de")), model
        ),
        "doc_id",
    )
    assert [row["lang_pred"] for row in predictions] == [
        *SYLLABLES,
        "und",
        "und",
        "und",
    ]


def test_predicts_undetermined_without_labeled_examples(spark):
    docs_df = make_docs(spark, ["some text"])
    assert values(
        identify_language(docs_df, fit_language_model(docs_df)), "lang_pred", "score"
    ) == [("und", 0)]


def test_held_out_accuracy_on_sample_corpus(spark, medium_folder):
    result = queries.identify_language(spark, medium_folder).join(
        queries.documents(spark, medium_folder), "doc_id"
    )
    result = result.toPandas()
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[
        result.held_out
    ].mean() > 0.97 and result.score.between(0, 1).all()
