"""Secret detection using known patterns and randomness tests, implemented entirely in Spark SQL.

Every long run of characters from a binary-to-text encoding is a candidate. Its encoding is inferred
as the smallest alphabet that contains it, and several tests compare it with uniform draws from that
alphabet: chi-squared over symbols and over character classes, a runs test on classes, and serial
correlation. The *deviation* is the Euclidean norm of their z-scores.

For structured strings (names, paths, sequences), the deviation grows with length and is at least
``STRUCTURE * sqrt(length)``. Under that null hypothesis, a candidate's p-value is small only if it
is both long and random-looking. The Benjamini-Hochberg procedure selects discoveries across the
whole corpus, with weights that grow with length (Genovese, Roeder and Wasserman, 2006). It needs
only a histogram of the weighted p-values, which avoids sorting candidates or shuffling text.
"""

import functools
import re
import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    cbrt,
    ceil,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    explode,
    flatten,
    greatest,
    hypot,
    inline,
    length,
    lit,
    log10,
    octet_length,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from loamflow.functions.columns import alias_columns
from loamflow.llm.frames import columns_except, text_or_empty


class SecretPattern(NamedTuple):
    """A known secret format. A match is reported if its ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"
KINDS = (*(pattern.kind for pattern in PATTERNS), RANDOM_KIND)

# The alphabets of binary-to-text encodings, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "lower_base32": string.ascii_lowercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/_-]")

# Minimum deviation per sqrt(length) for a structured (human-written or sequential) string.
STRUCTURE = 0.8
# Candidates above this deviation get p = 1 at any length. About 0.1% of random strings exceed it.
MAX_Z_SCORE = 5.0
# Weighted p-values are floored at SMALLEST_P and rounded up to log-spaced levels. This only makes the
# procedure more conservative, and bounds the histogram at 10,001 levels for a corpus of any size.
LEVELS_PER_DECADE = 100
SMALLEST_P = 1e-100
_PREFIX_SUM_BLOCK_SIZE = 256


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; Spark does no subexpression elimination in lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def _total(
    values: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + term(value))


def _prefix_sums(values: Column) -> Column:
    """Return prefix sums with a leading 0, computed in blocks because each append copies the array."""

    def append_block(sums: Column, start: Column) -> Column:
        block = aggregate(
            F.slice(values, start, _PREFIX_SUM_BLOCK_SIZE),
            array(element_at(sums, -1)),
            lambda acc, value: concat(acc, array(element_at(acc, -1) + value)),
        )
        return concat(sums, F.slice(block, 2, _PREFIX_SUM_BLOCK_SIZE))

    block_starts = sequence(lit(1), size(values), lit(_PREFIX_SUM_BLOCK_SIZE))
    return aggregate(block_starts, array(lit(0)), append_block)


def _find_matches(text: Column, regex: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``start``, ``end`` and ``value``.

    Offsets are derived from the lengths of the matches and the gaps between them.
    """

    def with_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = F.slice(_evaluate_once(strides, _prefix_sums), 2, size(values))
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                *alias_columns(start=end - length(value), end=end, value=value)
            ),
        )

    matches = regexp_extract_all(text, lit(regex), 0)
    return _evaluate_once(
        matches,
        lambda values: when(size(values) > 0, with_offsets(values)).otherwise(array()),
    )


def _encoding(value: Column) -> Column:
    """Return the smallest matching encoding and its character class probabilities, or null if none matches."""

    def build_encoding_struct(name: str, alphabet: str) -> Column:
        class_probs = [
            len(re.findall(char_class, alphabet)) / len(alphabet)
            for char_class in CHARACTER_CLASSES
        ]
        # Probabilities that two and three consecutive random characters belong to the same class.
        p_pair, p_triple = (
            sum(prob**power for prob in class_probs) for power in (2, 3)
        )
        fields = {
            "name": name,
            "alphabet": alphabet,
            "shares": class_probs,
            "two_alike": p_pair,
            "three_alike": p_triple,
        }
        return struct(
            *(lit(field_value).alias(field) for field, field_value in fields.items())
        )

    cases = (
        when(
            value.rlike(f"^[{re.escape(alphabet)}]+$"),
            build_encoding_struct(name, alphabet),
        )
        for name, alphabet in ENCODINGS.items()
    )
    return coalesce(*cases)


def _chi_squared_z(statistic: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)


def _randomness_z_scores(value: Column, encoding: Column) -> Column:
    n = octet_length(value).cast("double")
    alphabet = encoding["alphabet"]
    alphabet_size = length(alphabet)

    symbol_counts = transform(
        split(alphabet, ""), lambda symbol: n - octet_length(replace(value, symbol))
    )
    symbol_chi2 = (
        _total(symbol_counts, lambda count: count * count) * alphabet_size / n - n
    )

    class_counts = array(
        *(regexp_count(value, lit(char_class)) for char_class in CHARACTER_CLASSES)
    )
    class_terms = zip_with(
        class_counts,
        encoding["shares"],
        lambda count, prob: try_divide(F.pow(count, 2), n * prob),
    )
    class_chi2 = _total(array_compact(class_terms)) - n
    n_classes = size(F.filter(encoding["shares"], lambda prob: prob > 0))

    p_pair = encoding["two_alike"]
    p_triple = encoding["three_alike"]
    n_transitions = (
        regexp_count(
            value, lit("|".join(f"{char_class}+" for char_class in CHARACTER_CLASSES))
        )
        - 1
    )
    runs_variance = (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (
        p_triple - p_pair * p_pair
    )

    centered = transform(
        split(value, ""),
        lambda symbol: position(symbol, alphabet) - (alphabet_size + 1) / 2,
    )
    lag_product_sum = _evaluate_once(
        centered,
        lambda x: _total(sequence(lit(1), size(x) - 1), lambda i: x[i - 1] * x[i]),
    )

    return struct(
        *alias_columns(
            encoding=encoding["name"],
            symbols=_chi_squared_z(symbol_chi2, alphabet_size - 1),
            classes=_chi_squared_z(class_chi2, n_classes - 1),
            runs=(n_transitions - (n - 1) * (1 - p_pair)) / sqrt(runs_variance),
            serial=lag_product_sum
            / ((alphabet_size * alphabet_size - 1) / 12 * sqrt(n - 1)),
        )
    )


def randomness_tests(value: Column) -> Column:
    """Return a string's ``encoding`` and its ``symbols``, ``classes``, ``runs`` and ``serial`` z-scores.

    The result is null if no encoding matches or the string has only one character class, like a word or a number.
    """
    is_single_class = value.rlike(
        "|".join(f"^{char_class}*$" for char_class in CHARACTER_CLASSES)
    )
    z_scores = _evaluate_once(
        _encoding(value),
        lambda encoding: when(
            encoding.isNotNull(), _randomness_z_scores(value, encoding)
        ),
    )
    return when(~is_single_class, z_scores)


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002 with the logistic formula of Bowling et al. (2009)."""
    return 1 / (1 + exp(-1.5976 * z - 0.07056 * F.pow(z, 3)))


def _p_value(value: Column) -> Column:
    """Return the probability that a structured string of this length looks as random, or null if untestable."""

    def compute_deviation(z: Column) -> Column:
        one_sided_scores = [
            greatest(z[name], lit(0.0)) for name in ("symbols", "classes")
        ]
        return functools.reduce(hypot, [*one_sided_scores, z["runs"], z["serial"]])

    expected = STRUCTURE * sqrt(octet_length(value))
    return _evaluate_once(
        _evaluate_once(randomness_tests(value), compute_deviation),
        lambda observed: when(observed > MAX_Z_SCORE, 1.0).otherwise(
            _normal_cdf(observed - expected)
        ),
    )


def _extract_candidates(text: Column, min_length: int) -> Column:
    """Return the ``start``, ``end``, ``p`` and ``weight`` of each testable candidate in a text."""

    def score_match(match: Column) -> Column:
        # Integer weights make the sum independent of aggregation order.
        weight = ceil(sqrt(match["end"] - match["start"]))
        return struct(
            *alias_columns(
                start=match["start"],
                end=match["end"],
                p=_p_value(match["value"]),
                weight=weight,
            )
        )

    candidates = transform(
        _find_matches(text, f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}"),
        score_match,
    )
    return F.filter(candidates, lambda candidate: candidate["p"].isNotNull())


def _quantize_weighted_p_value(p: Column, weight: Column) -> Column:
    """Round ``p / weight`` up to the next log-spaced level."""
    level_index = ceil(log10(greatest(p / weight, lit(SMALLEST_P))) * LEVELS_PER_DECADE)
    return F.pow(lit(10.0), level_index / LEVELS_PER_DECADE)


def discovery_cutoff(tests: DataFrame, rate: float) -> float:
    """Return the weighted Benjamini-Hochberg cutoff for quantized ``p / weight``, or 0 if no level passes."""
    if not 0 <= rate <= 1:
        raise ValueError("The false-discovery rate must be from 0 to 1")
    histogram = tests.groupBy(
        _quantize_weighted_p_value(col("p"), col("weight")).alias("level")
    )
    histogram = histogram.agg(*alias_columns(n=F.count("*"), weight=F.sum("weight")))
    # Unpartitioned windows are safe here because there is only one row per level.
    threshold = (
        rate
        * F.sum("n").over(Window.orderBy("level"))
        / F.sum("weight").over(Window.partitionBy())
    )
    passing_levels = histogram.select("level", threshold.alias("allowed")).filter(
        "level <= allowed"
    )
    return passing_levels.agg(coalesce(F.max("level"), lit(0.0))).first()[0]


def fit_cutoff(
    docs: DataFrame,
    *,
    text: str = "text",
    min_length: int = 20,
    false_discovery_rate: float = 0.05,
) -> float:
    """Fit the cutoff that controls the false discovery rate of random-string detections across ``docs``."""
    texts = docs.select(text_or_empty(text).alias("text"))
    return discovery_cutoff(
        texts.select(inline(_extract_candidates(col("text"), min_length))),
        false_discovery_rate,
    )


def _find_pattern_matches(text: Column, pattern: SecretPattern) -> Column:
    return F.filter(
        _find_matches(text, pattern.regex),
        lambda match: length(
            regexp_extract(match["value"], pattern.regex, pattern.group)
        )
        >= pattern.min_length,
    )


def scan_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    min_length: int = 20,
    cutoff: float | None = None,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end`` (in code points) of each detected secret.

    A span covers the whole match, so an assignment's span includes the key name. Spans of different
    kinds may overlap, and are sorted by start and then in :data:`KINDS` order. A random string is
    omitted if a pattern matched exactly the same span.

    If ``cutoff`` is omitted, :func:`fit_cutoff` computes it in an initial pass over ``docs``. Pass one
    to use a different false discovery rate, or to scan a stream with a cutoff fitted on a static corpus.

    Null and empty texts have no secrets, and long texts are scanned in full. Identical strings get the
    same result. Duplicate rows are preserved and each counts toward the cutoff, other columns pass
    through, and empty input produces empty output.
    """
    content = text_or_empty(text)
    cutoff = (
        fit_cutoff(docs, text=text, min_length=min_length) if cutoff is None else cutoff
    )
    discoveries = F.filter(
        _extract_candidates(content, min_length),
        lambda candidate: _quantize_weighted_p_value(
            candidate["p"], candidate["weight"]
        )
        <= cutoff,
    )

    def pack_spans(matches: Column) -> Column:
        """Pack start and end into one long; Spark's set operations hash numbers but compare structs pairwise."""
        return transform(
            matches,
            lambda match: shiftleft(match["start"].cast("long"), 32) + match["end"],
        )

    def build_sorted_spans(pattern_spans: Column) -> Column:
        random_spans = array_except(pack_spans(discoveries), flatten(pattern_spans))
        sort_keys = transform(
            concat(pattern_spans, array(random_spans)),
            lambda spans, kind_index: transform(
                spans,
                lambda packed: array(
                    shiftright(packed, 32), kind_index, packed % (1 << 32)
                ),
            ),
        )
        return transform(
            sort_array(flatten(sort_keys)).cast("array<array<int>>"),
            lambda span: struct(
                *alias_columns(
                    kind=lit(list(KINDS))[span[1]], start=span[0], end=span[2]
                )
            ),
        )

    secrets = _evaluate_once(
        array(
            *(
                pack_spans(_find_pattern_matches(content, pattern))
                for pattern in PATTERNS
            )
        ),
        build_sorted_spans,
    )
    # Explode a single-element array so that Spark does not rerun the scan for each downstream reference.
    return docs.select(
        *columns_except(docs, ["secrets"]), explode(array(secrets)).alias("secrets")
    )
