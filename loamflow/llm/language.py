"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, shared by
two texts, normalized by the geometric mean of their n-gram counts (Ionescu and Popescu, 2016). The
Nyström method restricts kernel ridge regression to a few landmark texts (Williams and Seeger, 2001),
so a single small linear system gives the one-vs-rest coefficients for all languages::

    (K_nm' K_nm + ridge * K_mm) coefficients = K_nm' Y
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from loamflow.functions.columns import alias_columns
from loamflow.llm.batches import (
    with_arrow_columns,
    iter_batch_slices,
    cache_per_worker,
    decode_utf8,
    encode_utf8,
)
from loamflow.llm.frames import uniform
from loamflow.llm.grams import MULTIPLIER, iter_code_point_blocks
from loamflow.sources.scratch import materialize

UNDETERMINED = "und"


class Spectrum(NamedTuple):
    """Kernel feature settings: lowercased n-grams up to length ``longest``, hashed to ``bits`` bits."""

    longest: int = 4
    bits: int = 15

    def presence(self, texts: list[str]) -> np.ndarray:
        """Return a boolean n-gram presence matrix with one row per text."""
        features = np.zeros(len(texts) << self.bits, bool)
        for code_points, text_indices in iter_code_point_blocks(
            [f" {text.lower()}" for text in texts]
        ):
            hashes = np.zeros(len(code_points), np.uint64)
            offsets = text_indices << self.bits
            for shift in range(min(self.longest, len(code_points))):
                count = len(code_points) - shift
                hashes = (
                    hashes[:count] + code_points[shift:] + np.uint64(1)
                ) * MULTIPLIER
                flat_indices = offsets[:count] + (
                    hashes >> np.uint64(64 - self.bits)
                ).view(np.int64)
                features[flat_indices[offsets[:count] == offsets[shift:]]] = True
        return features.reshape(len(texts), -1)


def normalize_rows(features: np.ndarray) -> np.ndarray:
    """L2-normalize the rows of a presence matrix so that their inner products give the normalized kernel."""
    return features / np.sqrt(
        np.count_nonzero(features, axis=1, keepdims=True), dtype=np.float32
    )


class LanguageModel(NamedTuple):
    """Bit-packed landmark n-gram features, with one coefficient per landmark and language."""

    languages: list[str]
    spectrum: Spectrum
    landmarks: np.ndarray
    coefficients: np.ndarray


def _unpack_landmarks(landmarks: np.ndarray) -> np.ndarray:
    return normalize_rows(np.unpackbits(landmarks, axis=1).view(bool))


def _balanced_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts, roughly balanced by language. Sorting by ``turn`` interleaves languages."""
    keys = materialize(labelled.select("language", "digest").distinct())
    language_counts = materialize(keys.groupBy("language").count())
    # Approximate each text's rank within its language to avoid sorting a whole language in one task.
    approx_rank = uniform("digest") * (col("count") - 1)
    sampled_keys = keys.join(language_counts, "language").select(
        "language", "digest", approx_rank.alias("turn")
    )
    sampled_keys = sampled_keys.orderBy("turn", "digest", "language").limit(max_rows)
    return materialize(
        labelled.join(broadcast(sampled_keys), keys.columns).dropDuplicates(
            keys.columns
        )
    )


def _compute_normal_equations(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute ``K_nm' [K_nm, Y]`` by summing within each partition, then across partitions."""
    spectrum = model.spectrum
    languages = np.array(model.languages, object)
    n_landmarks = len(model.landmarks)
    get_landmarks = cache_per_worker(
        sample.sparkSession, _unpack_landmarks, model.landmarks
    )

    def iter_products(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                kernel = (
                    normalize_rows(
                        spectrum.presence(decode_utf8(batch["text"][batch_slice]))
                    )
                    @ get_landmarks().T
                ).astype(float)
                one_hot_labels = (
                    np.array(batch["language"][batch_slice].to_pylist(), object)[
                        :, None
                    ]
                    == languages
                )
                yield kernel.T @ np.hstack([kernel, one_hot_labels])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = functools.reduce(
            np.add,
            iter_products(batches),
            np.zeros((n_landmarks, n_landmarks + len(languages))),
        ).ravel()
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial_sums = sample.select(
        "language", encode_utf8("text").alias("text")
    ).mapInArrow(sum_partition, "cell long, value double")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.bincount(
        cells["cell"].to_numpy(),
        cells["value"].to_numpy(),
        n_landmarks * (n_landmarks + len(languages)),
    )
    return total.reshape(n_landmarks, -1)


def fit_language_model(
    labelled: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    max_rows: int = 8_000,
    n_landmarks: int = 256,
    ridge: float = 0.05,
    spectrum: Spectrum = Spectrum(),
) -> LanguageModel:
    """Fit a language classifier on a sample of up to ``max_rows`` distinct texts, balanced by language.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no
    languages. Set ``n_landmarks`` to allow at least 12 landmarks per language.
    """
    labelled = labelled.select(
        *alias_columns(text=col(text), language=col(language).cast("string"))
    )
    valid_docs = labelled.filter(
        col("language").isNotNull() & col("text").rlike(r"\p{L}")
    )
    sample = _balanced_sample(
        valid_docs.withColumn("digest", xxhash64("text")), max_rows
    )

    def pack_features(texts: pa.Array) -> list:
        return [
            [
                row.tobytes()
                for row in np.packbits(spectrum.presence(decode_utf8(texts)), axis=1)
            ]
        ]

    landmark_keys = (
        sample.select("turn", "digest", "language")
        .orderBy("turn", "digest", "language")
        .limit(n_landmarks)
    )
    landmark_docs = with_arrow_columns(
        sample.join(broadcast(landmark_keys), landmark_keys.columns),
        encode_utf8("text"),
        "grams binary",
        pack_features,
    )
    packed_features = b"".join(
        sorted(landmark_docs.select("grams").toArrow()["grams"].to_pylist())
    )
    landmarks = np.frombuffer(packed_features, np.uint8).reshape(
        -1, 1 << spectrum.bits - 3
    )
    languages = sorted(
        name for (name,) in sample.select("language").distinct().collect()
    )
    if len(languages) > n_landmarks:
        raise ValueError(
            f"{len(languages)} languages need more than {n_landmarks} landmarks"
        )
    model = LanguageModel(languages, spectrum, landmarks, np.zeros((0, 0)))
    if not languages:
        return model

    gram_matrix, rhs = np.hsplit(
        _compute_normal_equations(sample, model), [len(landmarks)]
    )
    vectors = _unpack_landmarks(landmarks)
    return model._replace(
        coefficients=np.linalg.lstsq(
            gram_matrix + ridge * vectors @ vectors.T, rhs, rcond=1e-10
        )[0]
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the highest-scoring language for the full text, and its regression ``score``.

    Scores are clipped to [0, 1], and ties resolve to the first language in the model. Text that is
    null or has no letters is labelled ``und`` with score 0, as is all text if the model has no
    languages. Rows are scored independently: duplicates are preserved, other columns are passed
    through, and empty input yields empty output.
    """
    spectrum = model.spectrum
    labels = np.array([*model.languages, UNDETERMINED], object)
    # (X L') A = X (L' A): precompute L' A so that each batch needs only one matrix multiplication.
    get_weights = cache_per_worker(
        docs.sparkSession,
        lambda landmarks, coefficients: _unpack_landmarks(landmarks).T @ coefficients,
        model.landmarks,
        model.coefficients,
    )

    def predict_batch(values: pa.Array) -> list:
        texts = decode_utf8(values)
        is_classifiable = np.array(
            [any(map(str.isalpha, value)) for value in texts]
        ) & (len(labels) > 1)
        if not is_classifiable.any():
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        raw_scores = normalize_rows(spectrum.presence(texts)) @ get_weights()
        # Round off floating-point noise, which depends on a text's position in its batch.
        scores = raw_scores.max(axis=1).clip(0, 1).round(9)
        return [
            labels[np.where(is_classifiable, raw_scores.argmax(axis=1), -1)],
            scores * is_classifiable,
        ]

    return with_arrow_columns(
        docs, encode_utf8(text), "lang_pred string, score double", predict_batch
    )
