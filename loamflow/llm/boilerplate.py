"""Cross-site boilerplate line removal in pure Spark SQL.

Menus, cookie notices and license lines are detected by distinct site count rather than frequency,
since a single site may repeat a line a million times. The sites for each line hash are tracked in a
HyperLogLog sketch, which has bounded size and can be merged across tasks and crawls.
Exact distinct counts are computed only for lines whose estimate is near the threshold.
"""

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from loamflow.functions.columns import alias_columns
from loamflow.llm.frames import columns_except, row_key, unique_column_name
from loamflow.operators.joins import join_skewed
from loamflow.sources.scratch import materialize

SKETCH_BITS = 10
# Estimates within six standard errors of the threshold are verified with an exact count.
SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(1 << SKETCH_BITS)


def _explode_lines(docs: DataFrame, text: str, **passthrough_cols: Column) -> DataFrame:
    """Explode text into non-blank lines, returning each line's ``position`` and the ``line_hash`` of its trimmed text."""
    lines = docs.select(*alias_columns(**passthrough_cols, text=col(text)))
    lines = lines.select(
        *passthrough_cols, posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = btrim("line", lit(" \t\r\f\v"))
    return lines.filter(trimmed != "").select(
        *passthrough_cols, "position", xxhash64(trimmed).alias("line_hash")
    )


def _explode_site_lines(docs: DataFrame, text: str, site: str) -> DataFrame:
    return _explode_lines(
        docs.filter(col(site).isNotNull()), text, site_hash=xxhash64(site)
    )


def build_line_sketches(
    docs: DataFrame, *, text: str = "text", site: str = "source"
) -> DataFrame:
    """Build a HyperLogLog sketch of ``sites`` for each ``line_hash``, ignoring null sites."""
    sketch = hll_sketch_agg("site_hash", SKETCH_BITS)
    return (
        _explode_site_lines(docs, text, site)
        .groupBy("line_hash")
        .agg(sketch.alias("sites"))
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches from subsets of a corpus, such as separate crawls, into one sketch per ``line_hash``."""
    combined = functools.reduce(DataFrame.unionByName, sketches)
    return combined.groupBy("line_hash").agg(hll_union_agg("sites").alias("sites"))


def find_boilerplate_lines(
    docs: DataFrame,
    *,
    min_sites: int = 5,
    text: str = "text",
    site: str = "source",
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return ``line_hash``, ``n_sites`` and ``is_exact`` for lines that appear on at least ``min_sites`` sites.

    Pass precomputed ``sketches`` of the same documents to avoid one scan.
    """
    if min_sites < 2:
        raise ValueError("It takes at least two sites to share a line")
    sketches = (
        build_line_sketches(docs, text=text, site=site)
        if sketches is None
        else sketches
    )
    lower_bound = max(math.floor(min_sites * (1 - SKETCH_ERROR_MARGIN)), 2)
    upper_bound = math.ceil(min_sites * (1 + SKETCH_ERROR_MARGIN))
    estimates = sketches.select(
        "line_hash", hll_sketch_estimate("sites").alias("n_sites")
    )
    estimates = materialize(estimates.filter(col("n_sites") >= lower_bound))
    borderline = estimates.filter(col("n_sites") <= upper_bound)
    borderline_lines = join_skewed(
        _explode_site_lines(docs, text, site), borderline, ["line_hash"], "left_semi"
    )
    exact_counts = borderline_lines.groupBy("line_hash").agg(
        count_distinct("site_hash").alias("n_sites")
    )
    approx_counts = estimates.filter(col("n_sites") > upper_bound).withColumn(
        "is_exact", lit(False)
    )
    return approx_counts.unionByName(
        exact_counts.filter(col("n_sites") >= min_sites).withColumn(
            "is_exact", lit(True)
        )
    )


def _exclude_first_occurrences(matches: DataFrame) -> DataFrame:
    matches = materialize(
        matches.withColumn(
            "place", expr("(doc_id IS NULL AS lacks_id, doc_id, key, position)")
        )
    )
    first_occurrences = matches.groupBy("line_hash").agg(
        F.min("place").alias("first_place")
    )
    return join_skewed(matches, first_occurrences, ["line_hash"]).filter(
        "place != first_place"
    )


def remove_boilerplate(
    docs: DataFrame,
    *,
    min_sites: int = 5,
    keep_first: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites and add ``n_removed_lines``.

    With ``keep_first``, each such line is kept once, in the document with the smallest id, so that
    a widely copied article is not removed from the corpus entirely.

    Lines are split on ``\\n``. Blank lines are preserved and no rows are dropped: all-boilerplate text
    becomes empty, and null or empty text is unchanged. Documents with a null site are cleaned but do
    not contribute to site counts. Long texts are not truncated. Null or duplicate ids and empty input
    are supported. Duplicate rows are preserved, and other columns are passed through.
    """
    boilerplate = materialize(
        find_boilerplate_lines(docs, min_sites=min_sites, text=text, site=site).select(
            "line_hash"
        )
    )
    key_col = unique_column_name(docs, "row_key")
    removed_col = unique_column_name(docs, "removed")
    lines = _explode_lines(docs, text, doc_id=col(doc_id), key=row_key(doc_id, text))
    matches = lines.join(boilerplate, "line_hash", "left_semi")
    matches = _exclude_first_occurrences(matches) if keep_first else matches
    removals = materialize(
        matches.groupBy(col("key").alias(key_col)).agg(
            collect_set("position").alias(removed_col)
        )
    )

    def rebuild_text(line_array: Column) -> Column:
        retained_positions = array_except(
            sequence(lit(0), size(line_array) - 1), col(removed_col)
        )
        return array_join(
            transform(retained_positions, lambda position: line_array[position]), "\n"
        )

    cleaned_text = transform(array(split(text, "\n")), rebuild_text)[0]
    # Use a shuffle hash join on the narrow removals table to avoid sorting the full documents.
    joined = docs.withColumn(key_col, row_key(doc_id, text)).join(
        removals.hint("shuffle_hash"), key_col, "left"
    )
    joined = joined.withColumn(
        text, when(col(removed_col).isNull(), col(text)).otherwise(cleaned_text)
    )
    n_removed = coalesce(array_size(removed_col), lit(0)).cast("long")
    return joined.select(
        *columns_except(docs, ["n_removed_lines"]), n_removed.alias("n_removed_lines")
    )
