"""Tests that approximate results match exact results within their stated error bounds."""

import bisect
from collections import Counter

import pytest

from loamflow.operators import sketches
from loamflow.operators.sketches import QUANTILES, sample_readings_per_site
from loamflow.plans import reports, sql
from loamflow.plans.dataset import Dataset
from loamflow.schemas import READING_FIELDS
from tests.support import (
    assert_same_rows,
    make_df,
    reading,
    collect_records,
    run_sql,
    values,
)

READINGS_SQL = sql.load_statement("readings")


@pytest.fixture(params=["awkward_folder", "medium_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT unit, site_id, list(value ORDER BY value) AS ascending
            FROM (SELECT * REPLACE (replace(unit, 'μ', 'µ') AS unit) FROM ({READINGS_SQL}))
            WHERE site_id IS NOT NULL AND value IS NOT NULL AND unit IN ('%VWC', '°C', 'µS/cm')
            GROUP BY GROUPING SETS ((unit, site_id), (unit))""",
    )
    groups = {
        (row["unit"], row["site_id"]): row["ascending"] for row in exact.to_pylist()
    }
    for row in collect_records(reports.approx_value_quantiles(spark, folder)):
        sorted_values = groups.pop((row["unit"], row["site_id"]))
        n = len(sorted_values)
        assert row["n_readings"] == n
        for name, quantile in QUANTILES.items():
            min_rank = bisect.bisect_left(sorted_values, row[name]) + 1
            max_rank = bisect.bisect_right(sorted_values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - (0.01 * n + 1) <= quantile * n <= max_rank + (0.01 * n + 1)
            )
    assert not groups


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        f"""SELECT grain, period_start, count(*), count(DISTINCT id), count(DISTINCT probe_id), count(DISTINCT site_id)
            FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain,
                         unnest([day, date_trunc('month', day)::DATE, NULL]) AS period_start
                  FROM ({READINGS_SQL}) WHERE day IS NOT NULL)
            GROUP BY ALL ORDER BY grain, period_start""",
    )
    estimates = collect_records(
        reports.approx_distinct_counts(spark, folder), "grain", "period_start"
    )
    for estimate, expected in zip(estimates, exact.to_pylist(), strict=True):
        estimate = list(estimate.values())
        expected = list(expected.values())
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_sample_is_weighted_subset_of_each_stratum(spark, awkward_folder):
    source_counts = Counter(
        values(Dataset(spark, awkward_folder).readings(), *READING_FIELDS)
    )
    sample = collect_records(reports.sample_readings_per_site(spark, awkward_folder))
    assert (
        Counter(tuple(row[name] for name in READING_FIELDS) for row in sample)
        <= source_counts
    )

    site_index = READING_FIELDS.index("site_id")
    unit_index = READING_FIELDS.index("unit")
    for stratum, size in Counter(
        (row[site_index], row[unit_index]) for row in source_counts.elements()
    ).items():
        sampled_rows = [
            row for row in sample if (row["site_id"], row["unit"]) == stratum
        ]
        assert [row["n_group"] for row in sampled_rows] == [size] * min(size, 100)
        assert sum(row["weight"] for row in sampled_rows) == pytest.approx(size)


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_folder):
    readings_df = Dataset(spark, awkward_folder).readings()
    sample_df = sample_readings_per_site(readings_df, size=5)
    assert_same_rows(
        sample_df,
        sample_readings_per_site(readings_df.repartition(3, "soil_value"), size=5),
    )
    assert values(sample_df, "id") != values(
        sample_readings_per_site(readings_df, size=5, seed=2), "id"
    )


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    rows = [
        reading(site_id=str(site), id="copy" if n < 30 else str(n))
        for site in range(200)
        for n in range(100)
    ]
    duplicates_by_site = Counter(
        values(
            sample_readings_per_site(make_df(spark, rows), size=10).filter(
                "id = 'copy'"
            ),
            "site_id",
        )
    )
    counts = [duplicates_by_site[str(site)] for site in range(200)]
    # Sampling 10 of 100 rows selects 3 of the 30 duplicates on average, with a variance of 1.9 (hypergeometric).
    assert sum(counts) / 200 == pytest.approx(3, abs=0.35)
    assert sum((count - 3) ** 2 for count in counts) / 200 == pytest.approx(
        1.9, abs=0.6
    )


def test_prefilter_reduces_grouped_rows_without_changing_sample(spark, monkeypatch):
    readings_df = make_df(
        spark, [reading(id=str(n % 1_900), site_id=str(n % 2)) for n in range(2_000)]
    )
    captured_dfs = []
    original_count_copies = sketches.count_copies
    monkeypatch.setattr(
        sketches,
        "count_copies",
        lambda df: captured_dfs.append(df) or original_count_copies(df),
    )
    sample_df = sample_readings_per_site(readings_df, size=10)
    assert captured_dfs[0].count() < 200

    monkeypatch.setattr(sketches, "split_by_keys", lambda df, *_: (df, None))
    assert_same_rows(sample_df, sample_readings_per_site(readings_df, size=10))
