"""Test domain posteriors on held-out text and compare fitted sampling rates with ordinary least squares."""

import random

import numpy as np
import pytest

from loamflow.llm import queries
from loamflow.llm.mixing import (
    compute_domain_posteriors,
    fit_domain_model,
    fit_rates,
    resample,
    with_rates,
)
from tests.llm.corpus import make_docs, generate_text
from tests.support import make_df, collect_records, values

MEMBER_SCHEMA = "row_key string, n_rows long, n_tokens long, posteriors array<double>"


def make_members(spark, token_counts, posteriors):
    rows = (
        {"n_rows": 1, "n_tokens": count, "posteriors": probs}
        for count, probs in zip(token_counts, posteriors)
    )
    return make_df(
        spark,
        [{"row_key": f"{n:04}", **row} for n, row in enumerate(rows)],
        MEMBER_SCHEMA,
    )


def collect_rates(mixture) -> np.ndarray:
    return np.array([rate for _, rate in values(mixture.rates, "row_key", "rate")])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = ["de"] * 20 + ["en"] * 60 + [None]
    labelled_df = make_docs(
        spark, [generate_text(rng, 200, lang or "fr") for lang in langs], lang=langs
    )
    return fit_domain_model(labelled_df, domain="lang")


def test_posteriors_reflect_text_and_duplicate_rows_are_counted(spark, model):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 50, "de"),
        " " + generate_text(rng, 30_000, "en"),
        None,
        "th",
        "th",
        "th",
    ]
    rows = collect_records(
        compute_domain_posteriors(
            make_docs(spark, texts, doc_id=[0, 1, 2, 3, 4, 4]), model
        ),
        "row_key",
    )
    assert [(row["n_rows"], row["n_tokens"]) for row in rows] == [
        (1, 50),
        (1, 30_000),
        (1, 0),
        (1, 1),
        (2, 1),
    ]
    p_german = [row["posteriors"][0] for row in rows]
    assert (
        p_german[:3] == pytest.approx([1, 0, 0.25], abs=1e-3)
        and 0 < p_german[3] == p_german[4] < 0.25
    )


def test_overlapping_domains_meet_targets_with_non_negative_rates(spark):
    rng = np.random.default_rng(3)
    token_counts = rng.integers(1, 500, 300)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 300)
    weights = {"a": 1, "b": 4, "c": 5}
    mixture = fit_rates(
        make_members(spark, token_counts, posteriors),
        "abc",
        weights,
        total_tokens=50_000,
    )
    rates = collect_rates(mixture)
    assert rates.min() == 0 and list(mixture.expected.values()) == pytest.approx(
        rates * token_counts @ posteriors
    )
    assert rates * token_counts @ posteriors == pytest.approx(
        [5_000, 20_000, 25_000], abs=50
    )


def test_infeasible_targets_use_least_squares_fit(spark, caplog):
    posteriors = np.array([[0.8, 0.2], [0.2, 0.8]])
    rates = collect_rates(
        fit_rates(make_members(spark, [100, 100], posteriors), "ab", {"a": 1})
    )
    assert rates == pytest.approx([2 * 0.8 / (0.8**2 + 0.2**2), 0], abs=0.02)
    assert "cannot be met" in caplog.text


def test_rare_domain_upsampling_is_capped_at_max_rate(spark):
    members_df = make_members(spark, [2, 998], [[1, 0], [0, 1]])
    assert collect_rates(
        fit_rates(members_df, "ab", {"a": 1, "b": 1}, max_rate=4)
    ) == pytest.approx([4, 500 / 998])


def test_missing_domain_weights_are_redistributed(spark):
    members_df = make_members(spark, [100, 300], [[1, 0, 0], [0, 1, 0]])
    assert collect_rates(
        fit_rates(members_df, "abc", dict.fromkeys("abcd", 1))
    ) == pytest.approx([2, 2 / 3])
    assert list(collect_rates(fit_rates(members_df, "abc", {"d": 1}))) == [1, 1]
    with pytest.raises(ValueError, match="not negative"):
        fit_rates(members_df, "abc", {"a": -1})


def test_resampled_corpus_matches_target_shares_regardless_of_partitioning(
    spark, model
):
    rng = random.Random(4)
    langs = ["en"] * 900 + ["de"] * 100
    docs = make_docs(
        spark, [generate_text(rng, 30, lang) for lang in langs], lang=langs
    )
    mixture = fit_rates(
        compute_domain_posteriors(docs, model), model.domains, {"en": 0.55, "de": 0.45}
    )
    sampled = values(resample(docs, mixture), "doc_id", "copy", "lang")
    assert len(sampled) == pytest.approx(1_000, abs=50) and len(set(sampled)) == len(
        sampled
    )
    assert np.mean([lang == "de" for *_, lang in sampled]) == pytest.approx(
        0.45, abs=0.03
    )
    copy_counts = values(with_rates(docs.repartition(5), mixture), "doc_id", "n_copies")
    assert [doc_id for doc_id, n_copies in copy_counts for _ in range(n_copies)] == [
        doc_id for doc_id, *_ in sampled
    ]


def test_sample_corpus_meets_target_weights(spark, medium_folder):
    expected_tokens = queries.fit_mixture(
        queries.documents(spark, medium_folder), medium_folder
    ).expected
    shares = {
        domain: n_tokens / sum(expected_tokens.values())
        for domain, n_tokens in expected_tokens.items()
    }
    assert shares == pytest.approx(queries.TARGET_WEIGHTS, abs=0.002)
