"""Theil-Sen trend estimation (the median of pairwise slopes), which is robust to spikes and fault codes."""

import numpy as np
from pyspark.sql import DataFrame

from loamflow.functions.agronomy import SALINITY_UNIT, has_unit_in
from loamflow.operators.daily_series import collect_series_arrays, map_series
from loamflow.operators.ranking import compute_group_medians
from loamflow.operators.readings import filter_usable_readings
from loamflow.schemas import SENSOR

# Up to this many points, all pairwise slopes fit in a few megabytes and are computed directly.
MAX_LISTED_POINTS = 1_000


def _count_inversions(values: np.ndarray) -> int:
    """Count the pairs whose later value is smaller, level by level as in a bottom-up merge sort."""
    ranks = np.unique(values, return_inverse=True)[1]
    size, total, width = len(ranks), 0, 1
    while width < size:
        block, is_right = np.divmod(np.arange(size) // width, 2)
        keys = block * size + ranks
        left_keys = np.sort(keys[is_right == 0])
        right_mask = is_right == 1
        total += int(
            (
                (block[right_mask] + 1) * width
                - np.searchsorted(left_keys, keys[right_mask], side="right")
            ).sum()
        )
        width *= 2
    return total


def _find_slope_by_rank(x: np.ndarray, y: np.ndarray, rank: int) -> float:
    """Find the slope at zero-based ``rank`` by bisection; slopes below s correspond to inversions of y - s * x."""
    adjacent_slopes = np.diff(y) / np.diff(x)
    low = adjacent_slopes.min()
    high = adjacent_slopes.max()
    while high - low > 1e-13 * max(1.0, min(abs(low), abs(high))):
        middle = low / 2 + high / 2
        low, high = (
            (low, middle)
            if _count_inversions(y - middle * x) > rank
            else (middle, high)
        )
    return low


def median_slope(x: np.ndarray, y: np.ndarray) -> float | None:
    """Return the median pairwise slope, or ``None`` for fewer than two points. ``x`` must be ascending.

    Long series use bisection in linear memory instead of enumerating all pairs.
    """
    if len(x) < 2:
        return None
    if len(x) <= MAX_LISTED_POINTS:
        earlier, later = np.triu_indices(len(x), 1)
        return float(np.median((y[later] - y[earlier]) / (x[later] - x[earlier])))
    n_pairs = len(x) * (len(x) - 1) // 2
    return float(
        np.mean(
            [
                _find_slope_by_rank(x, y, rank)
                for rank in {(n_pairs - 1) // 2, n_pairs // 2}
            ]
        )
    )


def salinity_trend(readings: DataFrame) -> DataFrame:
    """Compute the median and trend of each salinity sensor's daily medians, to detect salt build-up."""
    salinity = filter_usable_readings(
        readings.filter(has_unit_in(SALINITY_UNIT)), SENSOR, "value", "date"
    )
    series = collect_series_arrays(
        compute_group_medians(salinity, [*SENSOR, "date"]), SENSOR, "median"
    )
    return map_series(
        series,
        lambda days, values: (len(days), np.median(values), median_slope(days, values)),
        ["days", "values"],
        "n_days int, salinity_median double, slope_per_day double",
    ).drop("days", "values")
