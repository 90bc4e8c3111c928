"""Process a log of lookup requests in a single batch.

A direct join would pair every request for a high-volume site with all of that site's rows. Instead,
rows are first counted per *scope* (a site, a probe, or a probe and unit) and day. Each request uses
its scope's daily counts to fetch only the few days needed to fill its page.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from loamflow.functions.agronomy import KNOWN_UNITS, canonical_unit, has_unit_in
from loamflow.functions.columns import alias_columns, with_computed_columns
from loamflow.functions.parsing import valid_date
from loamflow.operators.enrichment import with_row_id
from loamflow.operators.joins import join_skewed
from loamflow.operators.lookups import PAGE_SIZE, newest_first
from loamflow.operators.ranking import top_n_per_group
from loamflow.sources.scratch import materialize

# Route names encode the lookup key and whether the route takes a single date or a date range.
ROUTES = (
    "site",
    "site_date",
    "site_range",
    "probe",
    "probe_date",
    "probe_range",
    "unit_date",
    "unit_range",
)

OK = 200
UNKNOWN_UNIT = 400
UNKNOWN_ROUTE = 404
BAD_PARAMETER = 422

# Epoch-day sentinels. Null dates sort before all real dates and only match routes without a date filter.
_NO_DAY, _LAST_DAY = -(2**31), 2**31 - 1


def _build_scope_key(
    probe_id: Column | None = None, unit: Column | None = None
) -> Column:
    """Build a (site, probe, unit) struct key, where a null probe or unit means "any"."""
    probe_id, unit = (lit(part).cast("string") for part in (probe_id, unit))
    return struct("site_id", probe_id.alias("probe_id"), unit.alias("unit"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate each request and return its HTTP-style ``status``, ``scope``, ``first_day`` and ``last_day``."""
    route = col("route")
    requires_probe = ~route.startswith("site")
    requires_unit = route.startswith("unit")

    def get_day_bound(range_col: str, default: int) -> Column:
        return (
            when(route.endswith("_date"), unix_date(valid_date("on_date")))
            .when(route.endswith("_range"), unix_date(valid_date(range_col)))
            .otherwise(default)
        )

    missing_parameter = (
        expr("site_id IS NULL OR first_day IS NULL OR last_day IS NULL")
        | (requires_probe & isnull("probe_id"))
        | (requires_unit & isnull("unit"))
    )
    status = (
        when(route.isNull() | ~route.isin(*ROUTES), UNKNOWN_ROUTE)
        .when(missing_parameter, BAD_PARAMETER)
        .when(requires_unit & ~has_unit_in(*KNOWN_UNITS), UNKNOWN_UNIT)
        .otherwise(OK)
    )
    scope = _build_scope_key(
        when(requires_probe, col("probe_id")), when(requires_unit, canonical_unit())
    )
    with_bounds = with_computed_columns(
        requests,
        first_day=get_day_bound("start_date", _NO_DAY),
        last_day=get_day_bound("end_date", _LAST_DAY),
    )
    return with_bounds.select(
        "request_id",
        "first_day",
        "last_day",
        *alias_columns(status=status, scope=scope),
    )


def _explode_scopes(readings: DataFrame) -> DataFrame:
    """Explode each reading into one row per ``scope`` it belongs to, and add its epoch ``day``."""
    probe_id = col("probe_id")
    scopes = array(
        _build_scope_key(),
        when(probe_id.isNotNull(), _build_scope_key(probe_id)),
        when(
            probe_id.isNotNull() & has_unit_in(*KNOWN_UNITS),
            _build_scope_key(probe_id, canonical_unit()),
        ),
    )
    epoch_day = coalesce(unix_date("date"), lit(_NO_DAY))
    exploded = readings.select(
        "*", *alias_columns(scope=explode(scopes), day=epoch_day)
    )
    return exploded.filter("site_id IS NOT NULL AND scope IS NOT NULL")


def _with_matching_days(
    validated_requests: DataFrame, readings: DataFrame
) -> DataFrame:
    """Add ``days``, an array of the scope's days within the request's date range, latest first.

    Each entry has the day's row count (``n_rows``) and the scope's row count on later days (``n_newer``).
    """
    scope_window = Window.partitionBy("scope").orderBy(desc("day"))
    daily_counts = (
        _explode_scopes(readings)
        .groupBy("scope", "day")
        .agg(count("*").alias("n_rows"))
        .withColumn("n_newer", F.sum("n_rows").over(scope_window) - col("n_rows"))
        .groupBy("scope")
        .agg(
            sort_array(
                collect_list(struct("day", "n_rows", "n_newer")), asc=False
            ).alias("days")
        )
    )
    days_in_range = expr(
        "filter(coalesce(days, array()), d -> d.day BETWEEN first_day AND last_day)"
    )
    return join_skewed(validated_requests, daily_counts, ["scope"]).withColumn(
        "days", days_in_range
    )


def request_outcomes(
    requests: DataFrame, readings: DataFrame, n: int = PAGE_SIZE
) -> DataFrame:
    """Return each request's status and, if valid, its match count and whether the result is truncated.

    ``readings`` only needs ``site_id``, ``probe_id``, ``unit`` and a typed ``date``.
    """
    matched = _with_matching_days(validate_requests(requests), readings)
    return matched.withColumn(
        "days", expr(f"if(status = {OK}, days, NULL)")
    ).selectExpr(
        "request_id",
        "status",
        "aggregate(days, 0L, (total, d) -> total + d.n_rows) AS n_matching",
        f"date_from_unix_date(nullif(get(days, 0).day, {_NO_DAY})) AS newest_date",
        f"n_matching > {n:d} AS truncated",
    )


def answer_requests(
    requests: DataFrame, table: DataFrame, n: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest ``n`` sensor table rows for each valid request, matching the individual lookups.

    Ranking uses only the key columns, and the selected rows are then joined back on ``row_id``. This
    requires ``table`` to be a scan of the stored table, as returned by ``read_table``.
    """
    matched = _with_matching_days(
        validate_requests(requests).filter(col("status") == OK), table
    )
    day_offsets = "transform(days, d -> named_struct('day', d.day, 'offset', d.n_newer - days[0].n_newer))"
    request_days = materialize(
        matched.selectExpr(
            "request_id",
            "scope",
            f"inline(filter({day_offsets}, d -> d.offset < {n:d}))",
        )
    )

    join_keys = ["scope", "day"]
    table_with_ids = with_row_id(table)
    row_keys = _explode_scopes(table_with_ids).select(
        *join_keys, "date", "local_time", "id", "message_id", "row_id"
    )
    candidates = join_skewed(
        row_keys, request_days.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    daily_top_n = top_n_per_group(
        candidates, join_keys, [*newest_first(), "row_id"], n, "rank_in_day"
    )
    result_ids = (
        join_skewed(request_days, daily_top_n, join_keys, "inner")
        .selectExpr("request_id", "int(offset + rank_in_day) AS row_rank", "row_id")
        .filter(col("row_rank") <= n)
    )
    return (
        materialize(result_ids)
        .join(table_with_ids, "row_id")
        .select("request_id", "row_rank", *table.columns)
    )
