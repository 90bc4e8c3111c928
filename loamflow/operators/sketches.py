"""Approximate summaries of the archive: quantile sketches, distinct-count sketches and samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    struct,
)

from loamflow.functions.agronomy import KNOWN_UNITS, canonical_unit, has_unit_in
from loamflow.functions.columns import content_hash
from loamflow.operators.joins import split_by_keys
from loamflow.operators.quality import count_copies
from loamflow.operators.ranking import top_n_per_group
from loamflow.operators.readings import filter_usable_readings
from loamflow.schemas import READING_FIELDS, SITE
from loamflow.sources.scratch import materialize

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

DISTINCT_COUNTS = {"n_ids": "id", "n_probes": "probe_id", "n_sites": "site_id"}
# 2^14 registers per sketch, for a standard error of about 0.8%.
SKETCH_PRECISION = 14


def approx_value_quantiles(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate ``QUANTILES`` per unit and site, and per unit across all sites (null ``site_id``).

    The relative rank error of each quantile is at most ``1 / accuracy``.
    """
    usable_readings = filter_usable_readings(
        readings.filter(has_unit_in(*KNOWN_UNITS)), SITE, "value"
    ).withColumn("unit", canonical_unit())
    quantiles = percentile_approx("value", list(QUANTILES.values()), accuracy)
    return usable_readings.groupingSets(
        [["unit", "site_id"], ["unit"]], "unit", "site_id"
    ).agg(
        count("*").alias("n_readings"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def daily_sketches(readings: DataFrame) -> DataFrame:
    """Compute each day's row count and HyperLogLog sketches of record ids, probes and sites."""
    # The sketch ignores empty strings, which count as values here, so prefix every string.
    sketches = (
        hll_sketch_agg(concat(lit(":"), column), SKETCH_PRECISION).alias(
            f"{column}_sketch"
        )
        for column in DISTINCT_COUNTS.values()
    )
    return (
        filter_usable_readings(readings, (), "date")
        .groupBy("date")
        .agg(count("*").alias("n_rows"), *sketches)
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day, per month and overall by merging the daily sketches."""
    periods = "stack(3, 'day', date, 'month', trunc(date, 'month'), 'all', NULL) AS (grain, period_start)"
    estimates = (
        hll_sketch_estimate(hll_union_agg(f"{column}_sketch")).alias(name)
        for name, column in DISTINCT_COUNTS.items()
    )
    by_period = sketches.selectExpr("*", periods).groupBy("grain", "period_start")
    return by_period.agg(F.sum("n_rows").alias("n_rows"), *estimates)


def sample_readings_per_site(
    readings: DataFrame, size: int = 100, seed: int = 1
) -> DataFrame:
    """Draw a deterministic sample of up to ``size`` rows per site and unit, with weights summing to the row count.

    Each row gets a pseudorandom arrival time derived only from ``seed`` and its content, and the
    earliest arrivals are sampled. Duplicate rows need separate times, but only the first ``size``
    can be selected: with m copies remaining, the interarrival time is exponential with rate m.
    A row repeated a billion times therefore costs no more than one repeated ``size`` times.

    Candidates are first selected by row hash, so little more than the sampled rows is shuffled in full.
    """
    if size < 1:
        raise ValueError(f"A sample needs at least one row per group, not {size}")

    def build_interarrival_sql(copy_index: str) -> str:
        uniform = f"(shiftrightunsigned(xxhash64({seed:d}L, _content, {copy_index}), 11) + 0.5D) / pow(2, 53)"
        return f"-ln({uniform}) / (n_copies - {copy_index})"

    def select_earliest(df: DataFrame) -> DataFrame:
        return top_n_per_group(
            df, ["site_id", "unit"], ["_finish", "_content"], size, "_place"
        )

    row_hash = content_hash(*READING_FIELDS)
    first_arrival = expr(build_interarrival_sql("0L"))
    hashed = readings.withColumn("_content", row_hash)
    hash_counts = hashed.groupBy("site_id", "unit", "_content").agg(
        count("*").alias("n_copies")
    )
    sampled_hashes = materialize(
        select_earliest(hash_counts.withColumn("_finish", first_arrival)).select(
            "_content"
        )
    )
    candidates, _ = split_by_keys(hashed, sampled_hashes, ["_content"])

    with_arrivals = (
        count_copies(candidates)
        .withColumn("_content", row_hash)
        .withColumn("_finish", first_arrival)
    )
    # Additional copies of a row can only be sampled if its first copy is.
    arrival_times_sql = f"""transform(sequence(0L, least(n_copies, {size:d}) - 1), copy ->
        aggregate(sequence(0L, copy), 0D, (total, done) -> total + {build_interarrival_sql("done")}))"""
    sampled = select_earliest(
        select_earliest(with_arrivals).withColumn(
            "_finish", explode(expr(arrival_times_sql))
        )
    )

    # A struct join key is null-safe, so groups with a null site or unit also match their size.
    group_key = struct("site_id", "unit").alias("_group")
    group_sizes = readings.groupBy("site_id", "unit").agg(count("*").alias("n_group"))
    return (
        sampled.select(*READING_FIELDS, group_key)
        .join(group_sizes.select(group_key, "n_group"), "_group")
        .selectExpr(
            *READING_FIELDS, "n_group", f"n_group / least(n_group, {size:d}) AS weight"
        )
    )
