"""Units, constants and formulas for the agronomic metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace, try_divide, when

from loamflow.functions.columns import as_column

# Units reported by the probes for moisture, temperature and salinity.
MOISTURE_UNIT = "%VWC"
TEMPERATURE_UNIT = "°C"
SALINITY_UNIT = "µS/cm"
KNOWN_UNITS = (MOISTURE_UNIT, TEMPERATURE_UNIT, SALINITY_UNIT)

# The salinity unit may use either of two visually identical Unicode characters.
MICRO_SIGN = "\N{MICRO SIGN}"
GREEK_MU = "\N{GREEK SMALL LETTER MU}"

# Defaults: field capacity (%VWC), base temperature for growth (°C), the two irrigation thresholds
# (%VWC) and the water stress index above which plants are considered stressed.
FIELD_CAPACITY = 100.0
BASE_TEMPERATURE = 12.0
DRY_BELOW = 12.5
ADEQUATE_ABOVE = 37.5
STRESS_ABOVE = 0.4

# Moisture outside this range (%VWC) is a fault code or a spike.
PLAUSIBLE_MOISTURE = (0.0, 100.0)

IRRIGATE_NOW, MONITOR, ADEQUATE = STATUSES = ("irrigate_now", "monitor", "adequate")
WATER_STRESS = "water_stress"


def has_unit_in(*units: str) -> Column:
    """Check whether ``unit`` is in ``units``, accepting either mu character. Supports Parquet predicate pushdown."""
    spellings = {
        spelling
        for unit in units
        for spelling in (
            unit.replace(GREEK_MU, MICRO_SIGN),
            unit.replace(MICRO_SIGN, GREEK_MU),
        )
    }
    return col("unit").isin(sorted(spellings))


def canonical_unit(unit: Column | str = "unit") -> Column:
    """Normalize a unit by replacing Greek mu with the micro sign."""
    return replace(unit, lit(GREEK_MU), lit(MICRO_SIGN))


def moisture_deficit(
    moisture: Column | str, field_capacity: Column | float = FIELD_CAPACITY
) -> Column:
    """Return field capacity minus moisture, which is negative when moisture exceeds capacity."""
    return field_capacity - as_column(moisture)


def stress_index(
    moisture: Column | str, field_capacity: Column | float = FIELD_CAPACITY
) -> Column:
    """Return moisture as a fraction of field capacity, or null if the capacity is 0.

    Note that the index increases with moisture, so 45 %VWC is classified as both stressed and adequate.
    """
    return try_divide(moisture, lit(field_capacity))


def degree_days(
    temperature: Column | str, base: Column | float = BASE_TEMPERATURE
) -> Column:
    """Return the growing degree days for one day, negative if the temperature is below ``base``."""
    return as_column(temperature) - base


def moisture_status(
    moisture: Column | str,
    low: Column | float = DRY_BELOW,
    high: Column | float = ADEQUATE_ABOVE,
) -> Column:
    """Return ``irrigate_now`` below ``low``, ``adequate`` above ``high``, otherwise ``monitor``. Preserves nulls."""
    moisture = as_column(moisture)
    return (
        when(moisture < low, IRRIGATE_NOW)
        .when(moisture > high, ADEQUATE)
        .when(moisture.isNotNull(), MONITOR)
    )
