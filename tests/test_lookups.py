"""Tests for lookups against a stored sensor table."""

import pytest

from loamflow import schemas
from loamflow.jobs.ingest import load_messages
from loamflow.operators import lookups
from loamflow.operators.requests import answer_requests, request_outcomes
from tests.support import (
    assert_same_rows,
    timestamp_at,
    day,
    make_df,
    message,
    reading,
    values,
)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    rows = [reading(time=timestamp_at(hours), id=str(hours)) for hours in range(72)]
    rows += [
        reading(unit="\N{MICRO SIGN}S/cm"),
        reading(unit="\N{GREEK SMALL LETTER MU}S/cm"),
    ]
    rows += [
        reading(time=None, site_id="t"),
        reading(site_id="t"),
        reading(site_id="t "),
    ]
    messages_df = make_df(
        spark,
        [message(message_id, row) for message_id, row in enumerate(rows)],
        schemas.MESSAGE_LOG,
    )
    return load_messages(messages_df, str(tmp_path_factory.mktemp("sensors")))


def test_latest_by_site_returns_thirty_rows_newest_first(table):
    assert values(lookups.latest_by_site(table, "s"), "row_rank", "message_id") == [
        (n, 72 - n) for n in range(1, 31)
    ]


def test_null_dates_sort_last_and_are_excluded_from_ranges(table):
    assert values(lookups.latest_by_probe(table, "t", "p"), "row_rank", "date") == [
        (1, day(0)),
        (2, None),
    ]
    assert values(
        lookups.site_between_dates(table, "t", "0001-01-01", "9999-12-31"), "date"
    ) == [day(0)]


def test_reversed_ranges_and_sql_injection_return_no_rows(table):
    assert lookups.probe_between_dates(table, "s", "p", day(2), day(0)).isEmpty()
    assert lookups.latest_by_site(table, "s' OR '1'='1").isEmpty()


@pytest.mark.parametrize("mu", ["\N{MICRO SIGN}", "\N{GREEK SMALL LETTER MU}"])
def test_unit_lookup_treats_micro_sign_and_greek_mu_as_equal(table, mu):
    assert values(
        lookups.probe_unit_on_date(table, "s", "p", day(0), f"{mu}S/cm"), "message_id"
    ) == [72, 73]


def test_rejects_unknown_units_and_invalid_dates(table):
    with pytest.raises(ValueError, match="Unknown unit"):
        lookups.probe_unit_on_date(table, "s", "p", day(0), "%vwc")
    with pytest.raises(ValueError, match="Unknown unit"):
        lookups.probe_unit_between_dates(table, "s", "p", "V", day(0), day(1))
    with pytest.raises(ValueError):
        lookups.site_on_date(table, "s", "2024-02-30")


def test_date_lookup_uses_partition_pruning_and_predicate_pushdown_without_shuffle(
    table, capsys
):
    lookups.probe_on_date(table, "s", "p", day(1)).explain("formatted")
    plan = capsys.readouterr().out
    assert "2024-01-02" in plan.split("PartitionFilters:")[1].splitlines()[0]
    assert "EqualTo(site_id,s)" in plan and "EqualTo(probe_id,p)" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_batched_requests_match_individual_lookups(spark, table):
    requests = [
        {
            "route": "probe_range",
            "site_id": "s",
            "probe_id": "p",
            "start_date": "2024-01-01",
            "end_date": "2024-01-02",
        },
        {"route": "site", "site_id": "t", "on_date": "ignored"},
        {"route": "site_date", "site_id": "nowhere", "on_date": "2024-01-01"},
        {
            "route": "unit_date",
            "site_id": "s",
            "probe_id": "p",
            "on_date": "2024-01-01",
            "unit": "V",
        },
        {
            "route": "unit_date",
            "site_id": "s",
            "probe_id": "p",
            "on_date": "2024-1-1",
            "unit": "V",
        },
        {"route": "SITE"},
    ]
    requests_df = make_df(
        spark,
        [request | {"request_id": n} for n, request in enumerate(requests)],
        schemas.LOOKUP_REQUESTS,
    )
    outcomes_df = request_outcomes(requests_df, table)
    assert values(outcomes_df, *outcomes_df.columns) == [
        (0, 200, 50, day(1), True),
        (1, 200, 2, day(0), False),
        (2, 200, 0, None, False),
        (3, 400, None, None, None),
        (4, 422, None, None, None),
        (5, 404, None, None, None),
    ]
    expected_df = lookups.probe_between_dates(table, "s", "p", day(0), day(1)).union(
        lookups.latest_by_site(table, "t")
    )
    assert_same_rows(
        answer_requests(requests_df, table).drop("request_id"), expected_df
    )
