"""Quality filtering using heuristic rules and similarity to trusted text.

Unigrams and bigrams are hashed into buckets, and two multinomials are fitted over them: one on
trusted documents and one on the full raw corpus (Xie et al., "Data Selection for Language
Models via Importance Resampling", 2023). A document's score is its mean log-likelihood ratio per
n-gram. Typical text scores near zero, while text found only in the raw corpus scores much lower.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamflow.llm.batches import (
    with_arrow_columns,
    iter_batch_slices,
    cache_per_worker,
    decode_utf8,
    encode_utf8,
)
from loamflow.llm.grams import WordHasher

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WHITE_SPACE = b" \t\n\v\f\r"


def compute_text_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Count words, code points in words, symbols, duplicate lines, and words in repeated trigrams."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = 0
    if len(counts) < len(trigrams):
        is_repeated = (
            np.fromiter(map(counts.__getitem__, trigrams), np.int64, len(trigrams)) > 1
        )
        n_repeat_words = np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
    return (
        len(words),
        len(text.translate(None, _WHITE_SPACE + _CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def _iter_ngram_buckets(
    hasher: WordHasher, texts: pa.Array, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(text_indices, buckets)`` for the unigrams and bigrams in each block."""
    for words, _ in hasher.tokens(decode_utf8(texts)):
        for ngrams in (words, words.pairs()):
            yield ngrams.owners, (ngrams.hashes % np.uint64(n_buckets)).astype(np.intp)


def count_ngrams_by_bucket(
    docs: DataFrame, n_buckets: int, text: str = "text"
) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Only per-partition totals are shuffled."""
    get_hasher = cache_per_worker(docs.sparkSession, WordHasher)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch[0]):
                for _, buckets in _iter_ngram_buckets(
                    get_hasher(), batch[0][batch_slice], n_buckets
                ):
                    np.add.at(totals, buckets, 1)
        nonzero_buckets = np.flatnonzero(totals)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": totals[nonzero_buckets]})

    partial_counts = docs.select(encode_utf8(text).alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    return np.bincount(
        bucket_counts["bucket"].to_numpy(), bucket_counts["n"].to_numpy(), n_buckets
    )


def fit_log_ratios(
    trusted: DataFrame, raw: DataFrame, *, n_buckets: int = 10_000, text: str = "text"
) -> np.ndarray:
    """Compute the log ratio of each bucket's probability in ``trusted`` to its probability in ``raw``.

    Trusted counts are smoothed with ``n_buckets`` pseudocounts that follow the raw distribution, so a
    small trusted corpus yields only small penalties and an empty one yields none.
    """
    raw_freqs = count_ngrams_by_bucket(raw, n_buckets, text) + 1
    raw_freqs = raw_freqs / raw_freqs.sum()
    trusted_counts = (
        count_ngrams_by_bucket(trusted, n_buckets, text) + n_buckets * raw_freqs
    )
    return np.log(trusted_counts / trusted_counts.sum() / raw_freqs)


def assess_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    min_score: float = -0.25,
    text: str = "text",
) -> DataFrame:
    """Add full-text statistics, ``base_failed``, ``quality_score`` and the ``kept`` flag to each document.

    A text fails the base rules if it has fewer than 50 words or over half of them are in repeated
    trigrams. Any other text is kept if it scores at least ``min_score``, so identical texts get the same result.

    Null or empty text has no words, scores zero and fails. Rows are scored independently: duplicates
    are preserved, other columns are passed through, and empty input yields empty output.
    """
    get_hasher = cache_per_worker(docs.sparkSession, WordHasher)

    def assess_batch(texts: pa.Array) -> list:
        statistics = np.array(
            [compute_text_statistics(value) for value in texts.to_pylist()], np.int64
        ).T
        n_words = statistics[0]
        n_repeat_words = statistics[-1]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        log_ratio_sums, ngram_counts = np.zeros((2, len(texts)))
        for text_indices, buckets in _iter_ngram_buckets(
            get_hasher(), texts, len(log_ratios)
        ):
            log_ratio_sums += np.bincount(text_indices, log_ratios[buckets], len(texts))
            ngram_counts += np.bincount(text_indices, minlength=len(texts))
        scores = log_ratio_sums / np.maximum(ngram_counts, 1)
        return [*statistics, base_failed, ~base_failed & (scores >= min_score), scores]

    schema = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
        base_failed boolean, kept boolean, quality_score double"""
    return with_arrow_columns(docs, encode_utf8(text), schema, assess_batch)
