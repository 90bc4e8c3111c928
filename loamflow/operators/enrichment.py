"""The nine agronomic metric columns of the sensor table.

Dashboards depend on these names and formulas, although some of the names are misleading:

* Deficit, stress index, depletion rate and the "moisture" average use the value of every
  reading, regardless of unit.
* The depletion "rate" is a plain difference between consecutive rows of a site, across probes.
* The "cumulative" columns sum over the rows of one site and timestamp; they are not running totals.

See ``sensor_series`` and ``seasons`` for the per-sensor rate and the true running totals.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    isnull,
    lag,
    regexp_extract,
    struct,
    when,
)

from loamflow.functions import agronomy
from loamflow.functions.agronomy import (
    BASE_TEMPERATURE,
    FIELD_CAPACITY,
    MOISTURE_UNIT,
    SALINITY_UNIT,
    has_unit_in,
)
from loamflow.functions.columns import alias_columns
from loamflow.operators.joins import join_skewed
from loamflow.operators.readings import ensure_value_column
from loamflow.operators.slices import (
    SLICE_COLUMNS,
    SlicedWindow,
    get_max_boundaries,
    with_global_position,
)
from loamflow.operators.weather import attach_weather
from loamflow.schemas import (
    DAILY_ET0,
    DAILY_RAIN,
    DAILY_TEMPERATURE,
    SITE,
    SITE_AGGREGATES,
)
from loamflow.sources.scratch import create_small_dataframe

SITE_AND_TIME = ("site_id", "local_time")

# Sort orders. Ties on time and record id are broken by arrival order if available, otherwise by content.
ARRIVAL_ORDER = ("local_time", "id", "message_id")
CONTENT_ORDER = (
    "local_time",
    "id",
    "soil_value",
    "probe_id",
    "probe_measure",
    "unit",
    "site_name",
    "json_featuretype",
    "row_id",
)

# Hash partitioning balances days or slices evenly when at least this many fit in one task.
_PARTS_PER_TASK = 16


def _row_metrics(
    field_capacity: float = FIELD_CAPACITY, base: float = BASE_TEMPERATURE
) -> dict[str, Column]:
    return {
        "soil_moisture_content": when(has_unit_in(MOISTURE_UNIT), col("value")),
        "soil_salinity": when(has_unit_in(SALINITY_UNIT), col("value")),
        "soil_moisture_deficit": agronomy.moisture_deficit("value", field_capacity),
        "gdd": agronomy.degree_days(DAILY_TEMPERATURE, base),
        "water_stress_index": agronomy.stress_index("value", field_capacity),
    }


def _with_row_metric(rows: DataFrame, name: str, **metric_params: float) -> DataFrame:
    return rows.withColumn(name, _row_metrics(**metric_params)[name])


def soil_moisture_content(rows: DataFrame) -> DataFrame:
    """Add ``soil_moisture_content``: the value for moisture readings, null for other units."""
    return _with_row_metric(ensure_value_column(rows), "soil_moisture_content")


def soil_salinity(rows: DataFrame) -> DataFrame:
    """Add ``soil_salinity``: the value for salinity readings, null for other units."""
    return _with_row_metric(ensure_value_column(rows), "soil_salinity")


def soil_moisture_deficit(
    rows: DataFrame, field_capacity: float = FIELD_CAPACITY
) -> DataFrame:
    """Add ``soil_moisture_deficit``: field capacity minus the value."""
    return _with_row_metric(
        ensure_value_column(rows),
        "soil_moisture_deficit",
        field_capacity=field_capacity,
    )


def growing_degree_days(rows: DataFrame, base: float = BASE_TEMPERATURE) -> DataFrame:
    """Add ``gdd``: the daily mean air temperature minus ``base``."""
    return _with_row_metric(rows, "gdd", base=base)


def water_stress_index(
    rows: DataFrame, field_capacity: float = FIELD_CAPACITY
) -> DataFrame:
    """Add ``water_stress_index``: the value as a fraction of field capacity."""
    return _with_row_metric(
        ensure_value_column(rows), "water_stress_index", field_capacity=field_capacity
    )


def row_metrics(rows: DataFrame) -> DataFrame:
    """Add the five row-level metrics."""
    return ensure_value_column(rows).withColumns(_row_metrics())


def _null_if_missing_key(column: str) -> Column:
    """Return ``column``, or null if the site or timestamp is missing, so those rows get null site aggregates."""
    return expr(f"if(site_id IS NULL OR local_time IS NULL, NULL, {column})")


def average_soil_moisture_content() -> Column:
    """Return the aggregate for the mean value per site and timestamp, across all units."""
    return avg(_null_if_missing_key("value"))


def cumulative_evapotranspiration() -> Column:
    """Return the aggregate that sums daily ET0 per site and timestamp, counting it once per row."""
    return F.sum(_null_if_missing_key(DAILY_ET0))


def cumulative_rainfall() -> Column:
    """Return the aggregate that sums daily rain per site and timestamp, counting it once per row."""
    return F.sum(_null_if_missing_key(DAILY_RAIN))


def _site_aggregate_exprs() -> dict[str, Column]:
    aggregates = (
        average_soil_moisture_content(),
        cumulative_evapotranspiration(),
        cumulative_rainfall(),
    )
    return dict(zip(SITE_AGGREGATES, aggregates))


def site_aggregates(rows: DataFrame) -> DataFrame:
    """Return one row per site and timestamp, with the mean value and the sums of daily ET0 and rain."""
    valid_rows = ensure_value_column(rows.dropna(subset=SITE_AND_TIME))
    return valid_rows.groupBy(*SITE_AND_TIME).agg(
        *alias_columns(**_site_aggregate_exprs())
    )


def site_metrics(
    rows: DataFrame, keys: Sequence[str] = SITE, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Add the depletion rate and the three site aggregates, shuffling the rows once.

    Slicing large sites takes two extra scans of a few columns, so cache ``rows`` if it is
    expensive to compute.
    """
    window = SlicedWindow(keys, order)
    sliced = _with_depletion(
        window, window.cut(ensure_value_column(rows), carry=["value"])
    )
    return window.with_peer_aggregates(sliced, **_site_aggregate_exprs()).drop(
        *SLICE_COLUMNS
    )


def _with_depletion(window: SlicedWindow, sliced: DataFrame) -> DataFrame:
    return sliced.withColumn(
        "soil_moisture_depletion_rate", col("value") - window.previous("value", 0.0)
    )


def _get_sort_columns(rows: DataFrame) -> Sequence[str]:
    columns = rows.columns
    return (
        ARRIVAL_ORDER
        if "message_id" in columns
        else [name for name in CONTENT_ORDER if name in columns]
    )


def soil_moisture_depletion_rate(
    rows: DataFrame, keys: Sequence[str] = SITE, order: Sequence[str] | None = None
) -> DataFrame:
    """Add the difference from the previous value within each ``keys`` partition; the first row subtracts 0.

    By default, messages are ordered by time, id and arrival, and readings without a ``message_id`` by content.
    """
    window = SlicedWindow(keys, order or _get_sort_columns(rows))
    return _with_depletion(
        window, window.cut(ensure_value_column(rows), carry=["value"])
    ).drop(*SLICE_COLUMNS)


def attach_site_aggregates(rows: DataFrame) -> DataFrame:
    """Add the three aggregates for each row's site and timestamp."""
    return site_metrics(rows).drop("soil_moisture_depletion_rate")


def with_row_id(scan: DataFrame) -> DataFrame:
    """Add a ``row_id`` to a Parquet scan from the file path hash and row index, which are stable across scans."""
    return scan.withColumn(
        "row_id",
        expr("(xxhash64(_metadata.file_path) AS file, _metadata.row_index AS row)"),
    )


def enrich(decoded: DataFrame) -> DataFrame:
    """Add all nine metrics to decoded messages, treated as a single batch of any size.

    Rows without a ``message_id`` need a ``row_id`` from :func:`with_row_id` so that heavily
    duplicated rows can be distributed across tasks.
    """
    return row_metrics(site_metrics(decoded, order=_get_sort_columns(decoded))).drop(
        "value"
    )


def with_day_partition(rows: DataFrame) -> DataFrame:
    """Add ``_day``: the date prefix of ``local_time``, as a string that preserves its sort order.

    Malformed timestamps keep their date-like prefix, plus ``~`` if they sort after the dates with that
    prefix. This maps any number of invalid timestamps to few partitions. An existing ``_day`` is preserved.
    """
    if "_day" in rows.columns:
        return rows
    date_prefix = regexp_extract(
        "local_time", r"^([0-9]{4}(-([0-9]{2}(-[0-9]{0,2})?|[0-9]?))?|[0-9]{0,3})", 0
    )
    sorts_after_dates = "substr(local_time, length(_day) + 1, 1) > substr('9999-99-99', length(_day) + 1, 1)"
    day = expr(f"if(length(_day) < 10 AND {sorts_after_dates}, _day || '~', _day)")
    return rows.withColumn("_day", date_prefix).withColumn("_day", day)


def _repartition_for_write(
    sliced: DataFrame, rows: DataFrame, n_rows: int, rows_per_file: int
) -> DataFrame:
    """Repartition the slices of ``rows`` by a new ``_task`` column, targeting up to ``rows_per_file`` rows per task.

    Days that span multiple files get one task per file, and smaller days are bin-packed into shared tasks.
    Task count rather than task size grows with the data, and no task writes two large files.
    """
    spark = rows.sparkSession
    rows_per_task = min(
        rows_per_file, n_rows // spark.sparkContext.defaultParallelism + 1
    )
    # The size of this collect is bounded by the number of tasks.
    large_days = (
        rows.groupBy("_day")
        .count()
        .filter(col("count") * _PARTS_PER_TASK >= rows_per_task)
        .collect()
    )
    layout, n_tasks, remaining_capacity = [], 0, 0
    for day, size in sorted(large_days, key=lambda row: row["_day"] or ""):
        n_files = math.ceil(size / rows_per_file)
        if size > remaining_capacity:
            n_tasks = n_tasks + n_files
            remaining_capacity = rows_per_task
        remaining_capacity -= size
        layout.append((day, n_tasks - n_files, n_files))
    layout = create_small_dataframe(
        spark, layout, "_large_day string, _first long, _n_files long"
    )

    # Per-file overhead dominates for small days, so schedule their tasks first.
    n_small_day_tasks = (
        n_rows - sum(size for _, size in large_days)
    ) // rows_per_task + 1
    small_day_task_sql = f"pmod(xxhash64(_day), {n_small_day_tasks})"
    large_day_task_sql = (
        f"{n_small_day_tasks} + _first + pmod(hash(site_id, _slice), _n_files)"
    )
    return (
        sliced.join(broadcast(layout), expr("_day <=> _large_day"), "left")
        .withColumn(
            "_task", expr(f"int(coalesce({large_day_task_sql}, {small_day_task_sql}))")
        )
        .drop(*layout.columns)
        .repartitionById(n_small_day_tasks + n_tasks, "_task")
    )


def enrich_by_day(decoded: DataFrame, rows_per_file: int) -> DataFrame:
    """Return the same rows as :func:`enrich`, partitioned to write each day in files of about ``rows_per_file`` rows.

    The windows and the write share a single shuffle. Because it splits a site's rows by day, each
    day's last value is carried over to the next day in a temporary row that is dropped afterwards.
    """
    rows = with_day_partition(ensure_value_column(decoded))
    order = _get_sort_columns(decoded)
    last_value = F.max(struct(*order, "value"))["value"]
    site_days = rows.groupBy("site_id", "_day").agg(
        count("*").alias("n_rows"), last_value.alias("value")
    )
    previous_value_sql = (
        "lag(value, 1, 0D) OVER (PARTITION BY site_id ORDER BY _day) AS value"
    )
    # Carry-over rows have a null timestamp, so they sort first within their day.
    carryover_rows = site_days.selectExpr(
        "site_id", "_day", previous_value_sql, "0 AS _slice", "true AS _is_extra"
    )
    carryover_rows = carryover_rows.filter("_day IS NOT NULL")

    n_rows = rows.count()
    n_boundaries = _PARTS_PER_TASK * n_rows // rows_per_file
    # Put site_id first: Spark sorts fastest on the first key's prefix, which barely varies between the days in a task.
    window = SlicedWindow(
        ["site_id", "_day"], order, placed_by=["_task"], wanted_cuts=n_boundaries
    )
    sliced = window.cut(rows, carry=["value"])
    repartitioned = _repartition_for_write(
        sliced.unionByName(carryover_rows, allowMissingColumns=True),
        rows,
        n_rows,
        rows_per_file,
    )
    enriched = window.with_peer_aggregates(
        _with_depletion(window, repartitioned), sliced, **_site_aggregate_exprs()
    )
    temp_columns = ("value", "_day", "_is_extra", "_task", *SLICE_COLUMNS)
    return row_metrics(enriched.filter("_is_extra IS NULL")).drop(*temp_columns)


def assign_count_batches(
    rows: DataFrame, seq_column: str = "message_id", batch_size: int = 1_000
) -> DataFrame:
    """Add ``batch_id``, grouping rows into batches of ``batch_size`` in ``seq_column`` order. The sequence may have gaps.

    Boundaries are computed from ``seq_column`` alone. The rows are then shuffled once by ``batch_group``, a
    contiguous range of whole batches. Operations that include it in their keys need no further shuffle.
    """
    if batch_size < 1:
        raise ValueError(f"A batch needs at least one row, not {batch_size}")
    rows_per_group = f"{batch_size:d} * (n_total DIV {batch_size:d} DIV {get_max_boundaries(rows)} + 1)"
    boundaries = with_global_position(rows.select(seq_column), [seq_column]).filter(
        f"(n_before + 1) % ({rows_per_group}) = 0"
    )
    window = SlicedWindow(["_unordered"], [seq_column])
    null_seq_flag = {"_unordered": isnull(seq_column)}
    grouped = window.cut_at(
        rows.withColumns(null_seq_flag),
        boundaries.withColumns(null_seq_flag),
        carry=["n_before"],
    )
    position = f"coalesce(_opener.n_before, -1) + row_number() OVER (PARTITION BY batch_group ORDER BY `{seq_column}`)"
    grouped = grouped.withColumnRenamed("_slice", "batch_group")
    return grouped.withColumn(
        "batch_id", expr(f"({position}) DIV {batch_size:d}")
    ).drop("_unordered", *SLICE_COLUMNS)


def enrich_batches(decoded: DataFrame) -> DataFrame:
    """Add all nine metrics, computed independently for each ``batch_id`` from :func:`assign_count_batches`.

    The batch size bounds every window partition, so no slicing is needed.
    """
    batch_keys = [
        name for name in ("batch_group", "batch_id") if name in decoded.columns
    ]
    site_window = Window.partitionBy(*batch_keys, *SITE).orderBy(*ARRIVAL_ORDER)
    site_time_window = Window.partitionBy(*batch_keys, *SITE_AND_TIME)
    depletion = col("value") - lag("value", 1, 0.0).over(site_window)
    return (
        ensure_value_column(decoded)
        .withColumn("soil_moisture_depletion_rate", depletion)
        .withColumns(
            {
                name: aggregate.over(site_time_window)
                for name, aggregate in _site_aggregate_exprs().items()
            }
        )
        .transform(row_metrics)
        .drop("value")
    )


def apply_weather(rows: DataFrame, weather: DataFrame) -> DataFrame:
    """Join ``weather`` to ``rows`` by date and add the three weather-derived metrics.

    Existing columns with the same names are replaced.
    """
    counts = rows.groupBy(*SITE_AND_TIME).agg(count("*").alias("_n_rows"))
    rows_without_weather = rows.drop(
        *(name for name in weather.columns if name != "date")
    )
    sums = {
        "cumulative_evapotranspiration": col(DAILY_ET0) * col("_n_rows"),
        "cumulative_rainfall": col(DAILY_RAIN) * col("_n_rows"),
    }
    joined = attach_weather(
        join_skewed(rows_without_weather, counts, SITE_AND_TIME), weather
    )
    return growing_degree_days(joined).withColumns(sums).drop("_n_rows")
