"""Test the classifier chain on held-out documents. The insults and threats are synthetic test data."""

import random

import numpy as np
import pytest

from loamflow.llm import queries, toxicity
from loamflow.llm.toxicity import fit_chain, score_categories
from tests.llm.corpus import INSULTS, make_docs, generate_text, insert_words
from tests.support import make_df, collect_records, values

LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def corpus(spark):
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(600):
        insult = int(rng.random() < 0.2)
        threat = int(rng.random() < 0.15)
        texts.append(
            insert_words(
                rng,
                generate_text(rng),
                rng.choices(INSULTS, k=3 * insult) + ["pummel"] * 2 * threat,
            )
        )
        labels.append(
            {
                "doc_id": doc_id,
                "insult": insult,
                "threat": threat,
                "toxic": insult | threat,
            }
        )
    return make_docs(spark, texts), labels


def test_learns_each_category_despite_missing_and_duplicate_labels(spark, corpus):
    docs, labels = corpus
    train_labels = [
        row | ({"threat": None} if row["doc_id"] % 4 == 0 else {})
        for row in labels[:400]
    ]
    train_labels += [*train_labels[:50], {"doc_id": None, "toxic": 1}, {"doc_id": 450}]
    chain = fit_chain(
        docs, make_df(spark, train_labels, LABEL_SCHEMA), ["insult", "threat", "toxic"]
    )
    assert [
        len(classifier.weights) - len(classifier.terms) for classifier in chain
    ] == [2, 3, 4]
    assert min(chain[2].weights[-2:]) > 0.5

    scored = collect_records(
        score_categories(docs.where("doc_id >= 400"), chain), "doc_id"
    )
    for name in ("insult", "threat", "toxic"):
        assert (
            np.mean(
                [
                    (row[f"p_{name}"] > 0.5) == label[name]
                    for row, label in zip(scored, labels[400:])
                ]
            )
            > 0.98
        )

    long_text = generate_text(random.Random(2), 30_000)
    edge_cases = collect_records(
        score_categories(
            make_docs(
                spark, [None, "", long_text, long_text + " “DUNCE”, nitwit!" * 20]
            ),
            chain,
        ),
        "doc_id",
    )
    assert [round(row["p_toxic"]) for row in edge_cases] == [0, 0, 0, 1] and edge_cases[
        0
    ]["p_toxic"] == 0


def test_overfit_classifier_does_not_leak_labels_to_next_classifier(spark, corpus):
    rng = random.Random(3)
    random_labels = [
        {"doc_id": n, **dict.fromkeys(("insult", "toxic"), rng.randrange(2))}
        for n in range(300)
    ]
    fit_calls = []
    original_fit = toxicity._fit_logistic
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            toxicity,
            "_fit_logistic",
            lambda *args: fit_calls.append(args) or original_fit(*args),
        )
        chain = fit_chain(
            corpus[0], make_df(spark, random_labels, LABEL_SCHEMA), ["insult", "toxic"]
        )
    in_sample = collect_records(
        score_categories(corpus[0].where("doc_id < 300"), chain), "doc_id"
    )
    assert (
        np.mean(
            [
                (row["p_insult"] > 0.5) == label["insult"]
                for row, label in zip(in_sample, random_labels)
            ]
        )
        > 0.85
    )
    features, targets = fit_calls[-1]
    assert np.mean((features[:, -1] > 0.5) == targets) < 0.62


@pytest.mark.parametrize(
    "labels", [[], [{"doc_id": 1, "toxic": 0}]], ids=["no labels", "no positives"]
)
def test_predicts_zero_toxicity_without_positive_examples(spark, corpus, labels):
    chain = fit_chain(
        corpus[0], make_df(spark, labels, LABEL_SCHEMA), ["insult", "toxic"]
    )
    assert set(values(score_categories(corpus[0], chain), "p_toxic")) == {0}


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    chain = fit_chain(docs, labels.where("doc_id % 3 > 0"), ["quality", "toxic"])
    scored = score_categories(
        docs.join(labels.where("doc_id % 3 = 0"), "doc_id"), chain
    ).toPandas()
    is_rejected = scored.p_toxic > queries.MAX_TOXICITY
    assert (
        is_rejected[scored.toxic == 1].mean() > 0.9
        and is_rejected[scored.toxic == 0].mean() < 0.01
    )
