"""Corpus resampling to target domain weights with soft domain assignments, in pure Spark SQL.

A naive Bayes classifier trained on labelled data assigns each document i a posterior p[i, d] for
each domain d. With sampling rates r[i], the expected token count for domain d is::

    expected[d] = sum over i of r[i] * tokens[i] * p[i, d]

The rates minimize the sum of (expected[d] - target[d])^2 / available_tokens[d] subject to r >= 0, using
projected gradient descent from uniform rates, with momentum and adaptive restart (O'Donoghue and
Candès, 2015). Each step runs one aggregation and collects only one value per domain.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from loamflow.functions.columns import alias_columns
from loamflow.llm.frames import (
    columns_except,
    row_key,
    unique_column_name,
    text_or_empty,
    uniform,
)
from loamflow.sources.scratch import materialize

# Words violate the naive Bayes independence assumption. Cap each text's effective length at this
# many words so that multi-domain texts keep a mixed posterior.
EVIDENCE_WORDS = 20
MAX_DOMAINS = 256
# Log-probabilities are summed as fixed-point integers in this unit, so the sum is order-independent.
_LOG_UNIT = 1e-6
_STEPS_PER_CHECKPOINT = 16

_log = logging.getLogger(__name__)


class DomainModel(NamedTuple):
    """Naive Bayes model with a log prior per domain and log-likelihood ratios (``evidence``) per word ``bucket``."""

    domains: list[str]
    log_priors: list[float]
    evidence: DataFrame
    n_buckets: int


class Mixture(NamedTuple):
    """Fitted sampling ``rate`` per ``row_key``, with target and expected token counts per domain."""

    rates: DataFrame
    targets: dict[str, float]
    expected: dict[str, float]


def _explode_word_buckets(
    df: DataFrame, n_buckets: int, *passthrough_cols: str
) -> DataFrame:
    """Explode ``text`` into one hash ``bucket`` per word. Every input row emits ``position`` 0, possibly with a null bucket."""
    words = df.select(
        *passthrough_cols, posexplode(split("text", r"\s+")).alias("position", "word")
    )
    bucket = when(col("word") != "", pmod(xxhash64("word"), lit(n_buckets)))
    return words.select(*passthrough_cols, "position", bucket.alias("bucket"))


def fit_domain_model(
    labelled: DataFrame,
    *,
    text: str = "text",
    domain: str = "domain",
    n_buckets: int = 1 << 15,
) -> DomainModel:
    """Fit a multinomial over hashed words for each domain, ignoring rows with a null domain."""
    docs = labelled.select(
        *alias_columns(domain=col(domain).cast("string"), text=text_or_empty(text))
    ).dropna()
    words = _explode_word_buckets(docs, n_buckets, "domain")
    counts = words.groupBy("domain", "bucket").agg(
        *alias_columns(n=count("bucket"), n_docs=expr("count_if(position = 0)"))
    )
    counts = materialize(counts)
    domain_stats = counts.groupBy("domain").agg(
        *alias_columns(n=F.sum("n"), n_docs=F.sum("n_docs"))
    )
    domain_stats = domain_stats.orderBy("domain").limit(MAX_DOMAINS + 1).collect()
    if len(domain_stats) > MAX_DOMAINS:
        raise ValueError(f"There are more than {MAX_DOMAINS} domains")

    # Smooth each domain towards the pooled distribution so that rare words don't favor any domain.
    pooled_prob = F.sum("n") / sum(row.n for row in domain_stats)
    smoothing = n_buckets / 16

    def compute_log_ratio(name: str, n_words: int) -> Column:
        in_domain_count = F.sum(when(col("domain") == name, col("n")).otherwise(0))
        return F.round(
            log((in_domain_count / pooled_prob + smoothing) / (n_words + smoothing))
            / _LOG_UNIT
        ).cast("long")

    log_ratios = array(
        *(compute_log_ratio(row.domain, row.n) for row in domain_stats)
    ).cast("array<long>")
    evidence = (
        counts.filter(col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(log_ratios.alias("evidence"))
    )
    n_docs = sum(row.n_docs for row in domain_stats)
    log_priors = [math.log(row.n_docs / n_docs) for row in domain_stats]
    return DomainModel(
        [row.domain for row in domain_stats], log_priors, evidence, n_buckets
    )


def compute_domain_posteriors(
    docs: DataFrame, model: DomainModel, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``n_rows``, ``n_tokens`` (the full text's word count) and domain ``posteriors`` for each ``row_key``."""
    keyed_docs = docs.select(
        *alias_columns(row_key=row_key(doc_id, text), text=text_or_empty(text))
    )
    # The model has only one row per bucket, so it is safe to broadcast.
    words = _explode_word_buckets(keyed_docs, model.n_buckets, "row_key").join(
        broadcast(model.evidence), "bucket", "left"
    )
    sums = array(
        *(
            coalesce(F.sum(col("evidence")[d]), lit(0))
            for d in range(len(model.domains))
        )
    )
    totals = words.groupBy("row_key").agg(
        *alias_columns(
            n_rows=expr("count_if(position = 0)"),
            n_words=count("bucket"),
            sums=sums.cast("array<long>"),
        )
    )
    weight = (
        _LOG_UNIT * EVIDENCE_WORDS / greatest("n_words", EVIDENCE_WORDS * col("n_rows"))
    )
    scores = zip_with(
        "sums",
        _double_array_literal(model.log_priors),
        lambda total, log_prior: log_prior + weight * total,
    )
    return (
        totals.withColumn("scores", scores)
        .withColumn(
            "odds", transform("scores", lambda score: exp(score - array_max("scores")))
        )
        .withColumn(
            "all_odds", aggregate("odds", lit(0.0), lambda acc, odds: acc + odds)
        )
        .withColumn(
            "posteriors", transform("odds", lambda odds: odds / col("all_odds"))
        )
        .selectExpr("row_key", "n_rows", "n_words DIV n_rows AS n_tokens", "posteriors")
    )


def _double_array_literal(values: Sequence[float]) -> Column:
    return lit(list(values)).cast("array<double>")


def _apply_gradient_steps(
    rates: DataFrame, steps: list[tuple[float, list[float]]], max_rate: float
) -> DataFrame:
    """Update ``rate`` and ``last_rate`` by applying ``steps``, a list of (momentum, per-domain gradient) pairs."""
    if not steps:
        return rates
    steps_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in (momentum, *gradient))})"
        for momentum, gradient in steps
    )
    gradient_sql = " + ".join(
        f"posteriors[{d}] * step[{d + 1}]" for d in range(len(steps[0][1]))
    )
    unconstrained_sql = f"now.rate + step[0] * (now.rate - now.last_rate) - sign(n_tokens) * ({gradient_sql})"
    projected_sql = f"least(greatest({unconstrained_sql}, 0D), double('{max_rate}'))"
    update_sql = f"(now, step) -> ({projected_sql} AS rate, now.rate AS last_rate)"
    aggregate_sql = f"aggregate(array({steps_sql}), (rate, last_rate), {update_sql})"
    return rates.selectExpr(
        "* EXCEPT (rate, last_rate)", f"inline(array({aggregate_sql}))"
    )


def _expected_tokens(rates: DataFrame, n_domains: int) -> np.ndarray:
    sums_sql = ", ".join(
        f"coalesce(sum(rate * n_rows * n_tokens * posteriors[{d}]), 0)"
        for d in range(n_domains)
    )
    return np.array(rates.agg(expr(f"array({sums_sql})")).first()[0], float)


def _solve_least_squares(
    rates: DataFrame,
    available_tokens: np.ndarray,
    expected: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    tolerance: float,
) -> tuple[DataFrame, np.ndarray]:
    """Return the fitted sampling rates and the resulting expected token count per domain."""

    def loss(totals: np.ndarray) -> float:
        return np.sum((totals - targets) ** 2 / available_tokens)

    steps = []
    steps_since_restart = 0
    prev_expected = expected
    while np.any(np.abs(expected - targets) > tolerance * targets.sum()):
        # Totals are linear in the rates, so the momentum lookahead needs no extra scan. Normalized by
        # document token count, the gradient has Lipschitz constant 1, so a step size of 1 is safe.
        momentum = steps_since_restart / (steps_since_restart + 3)
        steps.append(
            (
                momentum,
                (
                    (expected + momentum * (expected - prev_expected) - targets)
                    / available_tokens
                ).tolist(),
            )
        )
        if len(steps) == _STEPS_PER_CHECKPOINT:
            rates = materialize(_apply_gradient_steps(rates, steps, max_rate))
            steps = []
        prev_expected = expected
        expected = _expected_tokens(
            _apply_gradient_steps(rates, steps, max_rate), len(available_tokens)
        )
        has_stalled = loss(expected) >= (1 - tolerance) * loss(prev_expected)
        if has_stalled and not steps_since_restart:
            _log.warning(
                "The targets cannot be met; the best fit is off by %s tokens",
                (expected - targets).round(),
            )
            break
        steps_since_restart = 0 if has_stalled else steps_since_restart + 1
    return _apply_gradient_steps(rates, steps, max_rate), expected


def fit_rates(
    posteriors: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-3,
) -> Mixture:
    """Fit a sampling rate per row of :func:`compute_domain_posteriors` so that domain token shares match ``weights``.

    ``total_tokens`` defaults to the corpus token count. Domains missing from ``weights`` get a zero target.
    Domains with less than one token in the corpus are excluded and their weight is redistributed; if no
    weight remains, rates are uniform. The solver converges when each domain's error, as a fraction of all
    tokens, is at most ``tolerance``. If the posteriors overlap too much, or a domain is too small to reach
    its target within ``max_rate``, it returns the least-squares fit and logs a warning.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    posteriors = materialize(posteriors)
    available_tokens = _expected_tokens(
        posteriors.withColumn("rate", lit(1.0)), len(domains)
    )
    initial_rate = (
        float(total_tokens / available_tokens.sum())
        if total_tokens is not None and available_tokens.any()
        else 1.0
    )
    if initial_rate > max_rate:
        raise ValueError(
            f"That many tokens need a mean rate of {initial_rate:.3g}, which is above {max_rate}"
        )
    posteriors, expected = (
        posteriors.withColumns(dict.fromkeys(("rate", "last_rate"), lit(initial_rate))),
        initial_rate * available_tokens,
    )
    shares = np.array([weights.get(name, 0) for name in domains]) * (
        available_tokens >= 1
    )
    targets = expected.sum() * shares / shares.sum() if shares.any() else expected
    posteriors, expected = _solve_least_squares(
        posteriors,
        np.maximum(available_tokens, 1),
        expected,
        targets,
        max_rate,
        tolerance,
    )
    return Mixture(
        posteriors.drop("last_rate"),
        *(dict(zip(domains, totals.tolist())) for totals in (targets, expected)),
    )


def with_rates(
    docs: DataFrame,
    mixture: Mixture,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Add ``n_tokens``, per-domain ``posteriors``, the sampling ``rate`` and the sampled ``n_copies`` to each document.

    ``n_copies`` is the rate after unbiased stochastic rounding based on a row hash. Null or empty text
    has zero tokens, uses the prior as its posterior and keeps the initial rate. Null or duplicate ids
    are supported; duplicate rows are each counted and get the same ``n_copies``. Other columns are
    passed through, and empty input yields empty output.
    """
    key_col = unique_column_name(docs, "row_key")
    rates = mixture.rates.select(
        col("row_key").alias(key_col),
        "n_tokens",
        map_from_arrays(
            lit(list(mixture.targets)).cast("array<string>"), "posteriors"
        ).alias("posteriors"),
        "rate",
        floor(col("rate") + uniform("row_key", lit(seed))).alias("n_copies"),
    )
    keyed_docs = docs.select(
        *columns_except(docs, rates.columns), row_key(doc_id, text).alias(key_col)
    )
    # Use a shuffle hash join on the narrow rates table to avoid sorting the full documents.
    return keyed_docs.join(rates.hint("shuffle_hash"), key_col).drop(key_col)


def resample(docs: DataFrame, mixture: Mixture, **options: str | int) -> DataFrame:
    """Resample the corpus by repeating each row of :func:`with_rates` ``n_copies`` times, numbered by ``copy``."""
    sampled = with_rates(docs, mixture, **options).filter(col("n_copies") > 0)
    return sampled.select(
        *columns_except(sampled, ["copy"]),
        explode(sequence(lit(1), "n_copies")).alias("copy"),
    )
