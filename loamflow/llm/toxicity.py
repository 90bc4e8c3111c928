"""Multi-label toxicity scoring with a chain of linear classifiers.

Each classifier is a sparse logistic regression on the most discriminative words and stems for its
category, the text length, and the probabilities from all earlier classifiers (Read et al.,
"Classifier Chains for Multi-label Classification", 2011). During training, those probabilities are
out-of-fold predictions, with feature selection also done per fold, so that later classifiers weight
earlier ones by their accuracy on unseen text.
"""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from loamflow.functions.columns import alias_columns
from loamflow.llm.batches import (
    with_arrow_columns,
    to_list_array,
    cache_per_worker,
    decode_utf8,
    encode_utf8,
)
from loamflow.llm.frames import sample_labelled_docs
from loamflow.llm.grams import Grams, WordHasher
from loamflow.sources.scratch import staged

STEM_LENGTH = 5
# L1 and L2 regularization strengths. L1 suppresses terms that only co-occur with predictive ones.
LASSO, RIDGE = 0.1, 0.1
_NEWTON_STEPS = 30


class ChainClassifier(NamedTuple):
    """One category's model, with weights for the sorted ``terms``, text length, intercept and earlier predictions."""

    category: str
    terms: np.ndarray
    weights: np.ndarray | None


def _extract_terms(
    hasher: WordHasher, texts: pa.Array
) -> Iterator[tuple[Grams, Grams]]:
    """Yield the lowercased tokens and the terms (tokens plus stems) of each block."""
    for words, stems in hasher.tokens(
        [text.lower() for text in decode_utf8(texts)], STEM_LENGTH
    ):
        yield words, Grams(
            np.append(words.owners, stems.owners),
            np.append(words.hashes, stems.hashes).view(np.int64),
        )


def _count_terms(
    hasher: WordHasher, texts: pa.Array, vocabulary: np.ndarray
) -> np.ndarray:
    """Build the document-term matrix for a sorted vocabulary, with the token count as the last column."""
    counts = np.zeros((len(texts), len(vocabulary) + 1), np.int32)
    for words, terms in _extract_terms(hasher, texts):
        counts[:, -1] += np.bincount(words.owners, minlength=len(texts))
        if len(vocabulary):
            term_indices = np.searchsorted(vocabulary[:-1], terms.hashes)
            in_vocabulary = vocabulary[term_indices] == terms.hashes
            np.add.at(
                counts, (terms.owners[in_vocabulary], term_indices[in_vocabulary]), 1
            )
    return counts


def _build_features(
    counts: np.ndarray,
    vocabulary: np.ndarray,
    terms: np.ndarray,
    previous_probs: list[np.ndarray],
) -> np.ndarray:
    selected_counts = counts[:, [*np.searchsorted(vocabulary, terms), -1]]
    return np.column_stack(
        [np.log1p(selected_counts), np.ones(len(counts)), *previous_probs]
    )


def _predict_probability(
    features: np.ndarray, weights: np.ndarray | None
) -> np.ndarray:
    if weights is None:
        return np.zeros(len(features))
    return (1 + np.tanh((features * weights).sum(axis=1) / 2)) / 2


def _fit_logistic(features: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Fit an elastic-net logistic regression with damped Newton steps, approximating L1 by reweighted L2."""

    def compute_loss(weights: np.ndarray) -> float:
        margins = features @ weights
        penalty = LASSO * np.abs(weights).sum() + RIDGE / 2 * weights @ weights
        return np.logaddexp(0, margins).sum() - truth @ margins + penalty

    weights, regularization = np.zeros(features.shape[1]), np.full(
        features.shape[1], RIDGE + LASSO
    )
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        scaled = features * np.sqrt(predicted * (1 - predicted))[:, None]
        gradient = features.T @ (predicted - truth) + regularization * weights
        step = np.linalg.solve(scaled.T @ scaled + np.diag(regularization), gradient)
        prev_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights - step)) > prev_loss:
            step /= 2
        weights = weights - step
        if prev_loss - new_loss <= 1e-3 * new_loss:
            break
        regularization = RIDGE + LASSO / (np.abs(weights) + 1e-2)
    return weights


def _deduplicate_examples(sample: DataFrame, n_folds: int) -> DataFrame:
    """Keep one example per near-duplicate cluster and label set, and assign a ``fold`` by cluster.

    Duplicates would make incidental words look predictive and would leak across folds. The cluster key
    combines two MinHash values of the text's word trigrams.
    """
    get_hasher = cache_per_worker(sample.sparkSession, WordHasher)

    def compute_min_hashes(texts: pa.Array) -> list:
        signatures = np.zeros((len(texts), 2), np.int64)
        for words, _ in _extract_terms(get_hasher(), texts):
            doc_indices, hashes = words.pairs().pairs()
            np.minimum.at(
                signatures,
                (doc_indices, hashes.view(np.int64) & 1),
                hashes.view(np.int64),
            )
        return [signatures[:, 0] ^ signatures[:, 1]]

    hashed = with_arrow_columns(
        sample, encode_utf8("text"), "min_hashes long", compute_min_hashes
    )
    cluster_key = when(col("min_hashes") != 0, col("min_hashes")).otherwise(
        xxhash64("text")
    )
    examples = hashed.groupBy(cluster_key.alias("family"), "truth").agg(
        F.min("text").alias("text")
    )
    return examples.select(
        "text", "truth", pmod(xxhash64("family"), lit(n_folds)).alias("fold")
    )


def _select_discriminative_terms(
    examples: DataFrame, n_categories: int, n_folds: int, n_terms: int
) -> list[Row]:
    """Select the top positive-class terms per ``category`` and ``held_out`` fold, using only the other folds.

    Fold ``n_folds`` is empty, so holding it out selects the terms for the final model.
    """
    get_hasher = cache_per_worker(examples.sparkSession, WordHasher)

    def extract_distinct_terms(texts: pa.Array) -> list:
        doc_terms = [np.zeros(0, np.int64)] * len(texts)
        for words, terms in _extract_terms(get_hasher(), texts):
            for doc_index in np.unique(words.owners):
                doc_terms[doc_index] = np.union1d(
                    doc_terms[doc_index], terms.hashes[terms.owners == doc_index]
                )
        return [to_list_array(doc_terms)]

    strata = list(itertools.product(range(n_categories), (0, 1), range(n_folds)))
    doc_counts = array(
        *(
            count_if((col("truth")[c] == label) & (col("fold") == f))
            for c, label, f in strata
        )
    )
    totals = examples.agg(doc_counts).first()[0]

    def score_term(category: int, held_out: int) -> Column:
        def doc_freq(label: int) -> Column:
            indices = [
                i
                for i, (c, y, fold) in enumerate(strata)
                if (c, y) == (category, label) and fold != held_out
            ]
            return (sum(col("tally")[i] for i in indices) + 0.5) / (
                sum(totals[i] for i in indices) + 1
            )

        score = doc_freq(1) * log(doc_freq(1) / doc_freq(0)) - doc_freq(1) + doc_freq(0)
        score = when(doc_freq(1) > doc_freq(0), score)
        return struct(
            *alias_columns(
                category=lit(category), held_out=lit(held_out), strength=score
            )
        )

    tokenized = with_arrow_columns(
        examples, encode_utf8("text"), "terms array<long>", extract_distinct_terms
    )
    term_counts = tokenized.select(
        "truth", "fold", explode("terms").alias("term")
    ).groupBy("term")
    term_counts = term_counts.agg(
        doc_counts.alias("tally"), count("*").alias("n_texts")
    ).filter(col("n_texts") > 1)
    score_structs = itertools.starmap(
        score_term, itertools.product(range(n_categories), range(n_folds + 1))
    )
    scored = term_counts.select("term", inline(array(*score_structs))).filter(
        col("strength").isNotNull()
    )
    rank = row_number().over(
        Window.partitionBy("category", "held_out").orderBy(desc("strength"), "term")
    )
    return scored.withColumn("rank", rank).filter(col("rank") <= n_terms).collect()


def _collect_training_data(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the bounded sample's term counts, labels and folds in an order independent of partitioning."""
    get_hasher = cache_per_worker(examples.sparkSession, WordHasher)

    def compute_sparse_counts(texts: pa.Array) -> list:
        counts = _count_terms(get_hasher(), texts, vocabulary)
        return [
            to_list_array(map(np.flatnonzero, counts)),
            to_list_array(row[row > 0] for row in counts),
        ]

    counted = with_arrow_columns(
        examples,
        encode_utf8("text"),
        "places array<long>, counts array<int>",
        compute_sparse_counts,
    )
    table = (
        counted.withColumn("order", xxhash64("text", "truth"))
        .drop("text")
        .toArrow()
        .sort_by("order")
    )
    counts = np.zeros((len(table), len(vocabulary) + 1), np.int32)
    row_indices = pc.list_parent_indices(table["places"].combine_chunks()).to_numpy()
    counts[row_indices, pc.list_flatten(table["places"]).to_numpy()] = pc.list_flatten(
        table["counts"]
    ).to_numpy()
    return counts, pc.list_flatten(table["truth"]).to_numpy(), table["fold"].to_numpy()


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    max_rows: int = 20_000,
    n_terms: int = 200,
    n_folds: int = 4,
) -> list[ChainClassifier]:
    """Fit one classifier for each binary column of ``labels`` listed in ``categories``, in that order.

    Training uses the documents of at most ``max_rows`` label rows, sampled by hash. A null label excludes
    its row from that category only. A category with no positive examples always gets probability 0.
    """
    if n_folds < 2:
        raise ValueError("Out-of-fold predictions need at least two folds")
    targets = array(
        *(
            coalesce((col(name).cast("int") > 0).cast("int"), lit(-1))
            for name in categories
        )
    )
    labels = labels.select(*alias_columns(doc_id=col(doc_id), truth=targets)).filter(
        array_max("truth") >= 0
    )
    sample = sample_labelled_docs(
        docs.select(*alias_columns(doc_id=col(doc_id), text=col(text))),
        labels,
        max_rows,
    )
    with staged(_deduplicate_examples(sample, n_folds)) as examples:
        selected_terms = _select_discriminative_terms(
            examples, len(categories), n_folds, n_terms
        )
        vocabulary = np.unique(np.array([row.term for row in selected_terms], np.int64))
        counts, all_targets, folds = _collect_training_data(examples, vocabulary)

    chain, oof_predictions = [], []
    for index, (category, targets) in enumerate(
        zip(categories, all_targets.reshape(-1, len(categories)).T)
    ):
        predicted = np.zeros(len(folds))
        for held_out in range(n_folds + 1):
            fold_terms = [
                row.term
                for row in selected_terms
                if (row.category, row.held_out) == (index, held_out)
            ]
            terms = np.sort(np.array(fold_terms, np.int64))
            features = _build_features(counts, vocabulary, terms, oof_predictions)
            is_train = (folds != held_out) & (targets >= 0)
            weights = (
                _fit_logistic(features[is_train], targets[is_train])
                if targets[is_train].any()
                else None
            )
            predicted[folds == held_out] = _predict_probability(
                features[folds == held_out], weights
            )
        chain.append(ChainClassifier(category, terms, weights))
        oof_predictions.append(predicted)
    return chain


def score_categories(
    docs: DataFrame, chain: Sequence[ChainClassifier], *, text: str = "text"
) -> DataFrame:
    """Add a ``p_<category>`` column for each classifier in the chain, computed from the full text.

    A text without tokens, such as a null or empty one, has probability 0 in every category. Rows are
    scored independently, so identical texts get identical scores, duplicate rows are preserved, other
    columns do not affect scoring, and empty input produces empty output.
    """
    vocabulary = np.unique(np.concatenate([classifier.terms for classifier in chain]))
    get_hasher = cache_per_worker(docs.sparkSession, WordHasher)

    def score_batch(texts: pa.Array) -> list:
        counts = _count_terms(get_hasher(), texts, vocabulary)
        probabilities = []
        for classifier in chain:
            features = _build_features(
                counts, vocabulary, classifier.terms, probabilities
            )
            probabilities.append(
                _predict_probability(features, classifier.weights) * (counts[:, -1] > 0)
            )
        return probabilities

    schema = StructType(
        [StructField(f"p_{classifier.category}", DoubleType()) for classifier in chain]
    )
    return with_arrow_columns(docs, encode_utf8(text), schema, score_batch)
