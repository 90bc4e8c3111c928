"""Lookup queries that first load a sensor table from the dataset's feed.

To query an existing table, pass the result of ``read_table`` to the functions in ``operators.lookups``.
"""

from pyspark.sql import DataFrame, SparkSession

from loamflow.functions.agronomy import GREEK_MU, TEMPERATURE_UNIT
from loamflow.operators import lookups, requests
from loamflow.operators.messages import parse_date, parse_messages
from loamflow.plans.dataset import Dataset
from loamflow.plans.ingest import enrich_messages
from loamflow.schemas import MESSAGE_WITHOUT_WEATHER

EXAMPLE_SITE = "5000"
EXAMPLE_PROBE = "1000001"
EXAMPLE_DAY = "2024-04-07"


def latest_by_site(
    spark: SparkSession, folder: str, site: str = EXAMPLE_SITE
) -> DataFrame:
    """Return the latest 30 enriched rows for a site."""
    return lookups.latest_by_site(enrich_messages(spark, folder), site)


def latest_by_probe(
    spark: SparkSession,
    folder: str,
    site: str = EXAMPLE_SITE,
    probe: str = EXAMPLE_PROBE,
) -> DataFrame:
    """Return the latest 30 enriched rows for a probe at a site."""
    return lookups.latest_by_probe(enrich_messages(spark, folder), site, probe)


def site_on_date(
    spark: SparkSession, folder: str, site: str = EXAMPLE_SITE, day: str = EXAMPLE_DAY
) -> DataFrame:
    """Return the latest 30 enriched rows for a site on a given date."""
    return lookups.site_on_date(enrich_messages(spark, folder), site, day)


def site_between_dates(
    spark: SparkSession,
    folder: str,
    site: str = EXAMPLE_SITE,
    start: str = "2024-04-06",
    end: str = "2024-04-12",
) -> DataFrame:
    """Return the latest 30 enriched rows for a site in a date range."""
    return lookups.site_between_dates(enrich_messages(spark, folder), site, start, end)


def probe_on_date(
    spark: SparkSession,
    folder: str,
    site: str = EXAMPLE_SITE,
    probe: str = EXAMPLE_PROBE,
    day: str = EXAMPLE_DAY,
) -> DataFrame:
    """Return the latest 30 enriched rows for a probe on a given date."""
    return lookups.probe_on_date(enrich_messages(spark, folder), site, probe, day)


def probe_between_dates(
    spark: SparkSession,
    folder: str,
    site: str = EXAMPLE_SITE,
    probe: str = EXAMPLE_PROBE,
    start: str = "2024-04-08",
    end: str = "2024-04-21",
) -> DataFrame:
    """Return the latest 30 enriched rows for a probe in a date range."""
    return lookups.probe_between_dates(
        enrich_messages(spark, folder), site, probe, start, end
    )


def probe_unit_on_date(
    spark: SparkSession,
    folder: str,
    site: str = EXAMPLE_SITE,
    probe: str = EXAMPLE_PROBE,
    day: str = EXAMPLE_DAY,
    unit: str = TEMPERATURE_UNIT,
) -> DataFrame:
    """Return the latest 30 enriched rows for a probe and unit on a given date."""
    return lookups.probe_unit_on_date(
        enrich_messages(spark, folder), site, probe, day, unit
    )


def probe_unit_between_dates(
    spark: SparkSession,
    folder: str,
    site: str = EXAMPLE_SITE,
    probe: str = EXAMPLE_PROBE,
    unit: str = f"{GREEK_MU}S/cm",
    start: str = "2024-04-07",
    end: str = "2024-04-13",
) -> DataFrame:
    """Return the latest 30 enriched rows for a probe and unit in a date range."""
    return lookups.probe_unit_between_dates(
        enrich_messages(spark, folder), site, probe, unit, start, end
    )


def answer_lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to 30 enriched rows for each valid request in the lookup log, in a single job."""
    return requests.answer_requests(
        Dataset(spark, folder).requests(), enrich_messages(spark, folder)
    )


def lookup_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report which lookup requests are rejected, return no rows or are truncated to 30 rows."""
    dataset = Dataset(spark, folder)
    readings = parse_date(
        parse_messages(dataset.messages(), MESSAGE_WITHOUT_WEATHER).select(
            "sensor_data.*"
        )
    )
    return requests.request_outcomes(dataset.requests(), readings)
