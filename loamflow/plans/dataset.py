"""A dataset directory with one ``<name>.parquet`` file or directory per input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loamflow.operators.messages import with_reading_fields
from loamflow.operators.weather import select_daily_weather
from loamflow.sources import inputs
from loamflow.sources.feed import scan_messages
from loamflow.sources.files import Folder

READINGS = "soil_readings"
MESSAGES = "sensor_messages"
RESPONSES = "weather_responses"
REFETCHES = "weather_refetches"
REQUESTS = "lookup_requests"
SETTINGS = "site_settings"
CROPS = "crop_types"
PLANTINGS = "site_plantings"
INPUTS = (
    READINGS,
    MESSAGES,
    RESPONSES,
    REFETCHES,
    REQUESTS,
    SETTINGS,
    CROPS,
    PLANTINGS,
)


@dataclass(frozen=True)
class Dataset:
    """Readers for the input tables in ``folder``. Only the inputs a query reads need to exist."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named input."""
        return f"{self.folder}/{name}.parquet"

    def readings(self) -> DataFrame:
        """Read the archive of raw readings."""
        return inputs.scan_readings(self.spark, self.path(READINGS))

    def messages(self) -> DataFrame:
        """Read the live feed's message log."""
        return scan_messages(self.spark, self.path(MESSAGES))

    def feed_readings(self) -> DataFrame:
        """Read the message log and extract the raw reading fields from each payload."""
        return with_reading_fields(self.messages())

    def responses(self) -> DataFrame:
        """Read the initial weather API response for each date."""
        return inputs.scan_weather_responses(self.spark, self.path(RESPONSES))

    def weather(self) -> DataFrame:
        """Return daily temperature, rainfall and ET0."""
        return select_daily_weather(self.responses())

    def refetches(self) -> DataFrame:
        """Read the refetched weather API responses."""
        return inputs.scan_weather_refetches(self.spark, self.path(REFETCHES))

    def requests(self) -> DataFrame:
        """Read the lookup request log."""
        return inputs.scan_lookup_requests(self.spark, self.path(REQUESTS))

    def settings(self) -> DataFrame:
        """Read the site-specific agronomic settings."""
        return inputs.scan_site_settings(self.spark, self.path(SETTINGS))

    def plantings(self) -> DataFrame | None:
        """Return site plantings joined to their crop constants, or None if either table is missing."""
        if not all(
            Folder(self.spark, self.path(name)).has() for name in (CROPS, PLANTINGS)
        ):
            return None
        crops = inputs.scan_crop_types(self.spark, self.path(CROPS))
        return inputs.scan_site_plantings(self.spark, self.path(PLANTINGS)).join(
            crops, "crop_id", "left"
        )
