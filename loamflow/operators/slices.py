"""Ordered window functions that stay exact and parallel on skewed data.

``Window.partitionBy(site)`` sends a whole site to one task. Here each group is first range-partitioned
into slices of consecutive rows, each ending at a randomly sampled *boundary row*. Larger groups get
more boundaries, so all slices are of similar size. Windows run per slice, and only a small amount
of data has to cross a boundary:

* a lag needs the row before the slice, which is the previous boundary row;
* a running aggregate needs one partial result per slice;
* run detection needs the partial runs at both ends of each slice.

Boundary rows are sampled by a hash of their values, so a retried task produces the same slices.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from loamflow.functions.columns import alias_columns, with_computed_columns

# Minimum average rows per slice, and target number of slices per shuffle partition.
MIN_SLICE_ROWS = 1_000
SLICES_PER_PARTITION = 32

# A group with fewer boundaries than this is a small fraction of one partition and is not split.
MIN_GROUP_BOUNDARIES = 3

# Every broadcast here has one entry per boundary or slice. This caps total boundary size for any input.
MAX_CUT_BYTES = 512 * 2**20
_BOUNDARY_OVERHEAD_BYTES = 64

# Columns added by ``cut``: the slice index within its group, and the boundary rows before it and at its end.
SLICE_COLUMNS = ("_slice", "_opener", "_closer")

AggregateFunction = Callable[[Column | str], Column]


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-resistant equivalent of ``Window.partitionBy(*keys).orderBy(*order)``.

    ``order`` sorts ascending with nulls first and must be unique within a group. Null keys are
    treated like any other value. Call :meth:`cut` first and pass its result to the other methods.

    If the data is already partitioned by columns derived from the keys and slice, pass them as
    ``placed_by`` to avoid another shuffle. If it spans more tasks than the session has shuffle
    partitions, set ``wanted_cuts`` to allow more boundaries than :func:`get_max_boundaries`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    placed_by: Sequence[str] = ()
    wanted_cuts: int = 0

    def cut(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Assign rows to slices by adding ``SLICE_COLUMNS``. Boundaries keep their ``order`` and ``carry`` columns.

        ``df`` is scanned a second time to sample the boundaries. If it is an aggregate, including all
        its result columns in ``carry`` lets Spark reuse one shuffle for both scans.
        """
        return self.cut_at(df, self._draw_cuts(df, carry), carry, MIN_GROUP_BOUNDARIES)

    def cut_at(
        self,
        df: DataFrame,
        boundary_rows: DataFrame,
        carry: Sequence[str] = (),
        min_boundaries: int = 1,
    ) -> DataFrame:
        """Like :meth:`cut`, with explicit ``boundary_rows`` (at most :func:`get_max_boundaries`).

        Only groups with at least ``min_boundaries`` boundaries are split.
        """
        boundary = struct(struct(*self.order).alias("position"), *carry)
        boundaries = boundary_rows.groupBy(struct(*self.keys).alias("_key"))
        boundaries = boundaries.agg(
            sort_array(collect_list(boundary)).alias("_cuts")
        ).filter(size("_cuts") >= min_boundaries)
        search_depth = self._most_cuts(df).bit_length()
        joined = _broadcast_lookup(df, self.keys, boundaries).select(
            "*", *alias_columns(_position=struct(*self.order), _passed=lit(0))
        )
        # Binary search for the number of boundaries before each row, unrolled to allow code generation.
        for step in (2**level for level in reversed(range(search_depth))):
            is_past_boundary = (
                f"try_element_at(_cuts, _passed + {step}).position < _position"
            )
            joined = joined.withColumn(
                "_passed", expr(f"_passed + if({is_past_boundary}, {step}, 0)")
            )
        return with_computed_columns(
            joined,
            _slice=col("_passed"),
            _opener=expr("get(_cuts, _passed - 1)"),
            _closer=expr("get(_cuts, _passed)"),
        ).drop("_cuts", "_position", "_passed")

    def previous(self, column: str, default: float | None = None) -> Column:
        """Return the ``lag`` of an ``order`` or ``carry`` column, or ``default`` for a group's first row."""
        boundary_value = col(
            f"_opener.position.{column}"
            if column in self.order
            else f"_opener.{column}"
        )
        slice_window = self._in_slice()
        return (
            when(row_number().over(slice_window) > 1, lag(column).over(slice_window))
            .when(isnotnull("_opener"), boundary_value)
            .otherwise(default)
        )

    def with_running_count(self, sliced: DataFrame, weight: Column) -> DataFrame:
        """Add the sum of ``weight`` over the group's preceding rows (``n_before``) and all its rows (``n_total``)."""
        preceding_sum = F.sum(weight).over(_before(self._in_slice()))
        slice_total = F.sum(weight).over(_unbounded_window(self._in_slice()))
        with_partials = sliced.select(
            "*", *alias_columns(n_before=preceding_sum, n_total=slice_total)
        )
        per_slice = self._per_slice(sliced, n=F.sum(weight)).select(
            "_key",
            F.sum("n").over(_before(self._across_slices())).alias("_before"),
            F.sum("n").over(_unbounded_window(self._across_slices())).alias("_total"),
        )
        totals = {
            "n_before": expr("coalesce(_before, 0) + coalesce(n_before, 0)"),
            "n_total": coalesce("_total", "n_total"),
        }
        joined = _broadcast_lookup(with_partials, (*self.keys, "_slice"), per_slice)
        return joined.withColumns(totals).drop("_before", "_total")

    def with_earlier_max(self, sliced: DataFrame, **values: Column) -> DataFrame:
        """Add the maximum of each of ``values`` over the group's preceding rows."""
        maxima = {name: F.max(value) for name, value in values.items()}
        preceding_rows = _before(self._in_slice())
        preceding_slices = _before(self._across_slices())
        with_partials = sliced.withColumns(
            {name: maximum.over(preceding_rows) for name, maximum in maxima.items()}
        )
        per_slice = self._per_slice(sliced, **maxima).select(
            "_key",
            struct(
                *(F.max(name).over(preceding_slices).alias(name) for name in values)
            ).alias("_before"),
        )
        joined = _broadcast_lookup(with_partials, (*self.keys, "_slice"), per_slice)
        merged_maxima = {name: greatest(name, f"_before.{name}") for name in values}
        return joined.withColumns(merged_maxima).drop("_before")

    def with_peer_aggregates(
        self, sliced: DataFrame, source: DataFrame | None = None, **aggregates: Column
    ) -> DataFrame:
        """Add ``aggregates`` over each row's peers: rows of its group that tie on the first ``order`` column.

        Peers are adjacent, so a window within the slice covers them unless one of them is a boundary
        row. Only those few peer groups are aggregated separately. Pass ``source`` if it provides the
        same sliced rows more cheaply for that aggregation.
        """
        leading_column = self.order[0]
        peer_keys = (*self.keys, leading_column)
        is_boundary_peer = " OR ".join(
            f"({boundary} IS NOT NULL AND {boundary}.position.{leading_column} <=> {leading_column})"
            for boundary in ("_opener", "_closer")
        )
        boundary_peers = (
            (sliced if source is None else source)
            .filter(is_boundary_peer)
            .groupBy(struct(*peer_keys).alias("_key"))
        )
        boundary_peers = boundary_peers.agg(
            struct(*alias_columns(**aggregates)).alias("_divided")
        )
        peer_window = Window.partitionBy(
            *self.keys, *self.placed_by, "_slice", leading_column
        )
        with_partials = sliced.withColumns(
            {name: value.over(peer_window) for name, value in aggregates.items()}
        )
        final_aggregates = {
            name: expr(f"if(_divided IS NULL, {name}, _divided.{name})")
            for name in aggregates
        }
        return (
            _broadcast_lookup(with_partials, peer_keys, boundary_peers)
            .withColumns(final_aggregates)
            .drop("_divided")
        )

    def runs(
        self,
        sliced: DataFrame,
        starts: Column,
        keep: Column,
        **aggregates: tuple[AggregateFunction, Column],
    ) -> DataFrame:
        """Return one row per run of consecutive rows (gaps and islands); ``starts`` marks each run's first row.

        Each aggregate pairs ``F.sum``, ``F.min`` or ``F.max`` with its input column. ``keep`` filters
        runs by their aggregated values.
        """
        slice_window = self._in_slice()
        agg_columns = [
            agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()
        ]
        numbered = sliced.withColumn("_starts", starts).select(
            *self.keys,
            "_slice",
            "_starts",
            count_if("_starts").over(slice_window).alias("_run"),
            lead("_starts").over(slice_window).alias("_ends"),
            *(value.alias(name) for name, (_, value) in aggregates.items()),
        )
        # Most runs are single rows, which equal their own aggregates and can be filtered before grouping.
        partial_runs = (
            numbered.filter(expr("(_starts AND _ends) IS NOT TRUE") | keep)
            .groupBy(*self.keys, "_slice", "_run")
            .agg(
                expr("_run = 0 OR bool_or(_ends IS NULL)").alias("_at_edge"),
                *agg_columns,
            )
            .filter(col("_at_edge") | keep)
        )
        # Interior runs are complete and stay partitioned by slice. A group's runs at slice edges share
        # one window partition, where a partial run with no start row is merged into the preceding one.
        merge_window = Window.partitionBy(*self.keys, "_lane").orderBy("_slice", "_run")
        return (
            partial_runs.withColumn("_lane", expr("if(_at_edge, -1, _slice)"))
            .withColumn("_whole_run", expr("count_if(_run > 0)").over(merge_window))
            .groupBy(*self.keys, "_lane", "_whole_run")
            .agg(*agg_columns)
            .filter(keep)
            .drop("_lane", "_whole_run")
        )

    def _most_cuts(self, df: DataFrame) -> int:
        return max(get_max_boundaries(df), self.wanted_cuts)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, *self.placed_by, "_slice").orderBy(
            *self.order
        )

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*(f"_key.{key}" for key in self.keys)).orderBy(
            "_key._slice"
        )

    def _per_slice(self, sliced: DataFrame, **aggregates: Column) -> DataFrame:
        split_group_rows = sliced.filter("_opener IS NOT NULL OR _closer IS NOT NULL")
        return split_group_rows.groupBy(struct(*self.keys, "_slice").alias("_key")).agg(
            *alias_columns(**aggregates)
        )

    def _draw_cuts(self, df: DataFrame, carry: Sequence[str]) -> DataFrame:
        """Sample boundary rows uniformly, one per hash bucket, with one bucket per allowed boundary.

        The nth bucket accepts rows up to 1/n of the first bucket's size, which keeps the total within
        the byte limit. Wide rows therefore map to fewer buckets and yield fewer boundaries, but are
        never excluded entirely.
        """
        n_buckets = self._most_cuts(df)
        first_bucket_bytes = int(MAX_CUT_BYTES / (1 + math.log(n_buckets)))
        n_eligible_buckets = expr(
            f"{first_bucket_bytes} DIV (octet_length(string(drawn)) + {_BOUNDARY_OVERHEAD_BYTES})"
        )
        bucket = pmod(
            "drawn._draw",
            least(
                greatest(n_eligible_buckets, lit(MIN_GROUP_BOUNDARIES)), lit(n_buckets)
            ),
        )
        return (
            with_computed_columns(df, _draw=xxhash64(*self.keys, *self.order))
            .filter(col("_draw") <= 2**64 // MIN_SLICE_ROWS - 2**63 - 1)
            .select(
                struct(
                    "_draw", *dict.fromkeys((*self.keys, *self.order, *carry))
                ).alias("drawn")
            )
            .groupBy(bucket)
            .agg(F.min("drawn").alias("drawn"))
            .select("drawn.*")
        )


def get_max_boundaries(df: DataFrame) -> int:
    """Return the maximum number of slice boundaries, which scales with the session's shuffle partitions."""
    return (
        SLICES_PER_PARTITION
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        - 1
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _broadcast_lookup(
    df: DataFrame, join_keys: Sequence[str], lookup: DataFrame
) -> DataFrame:
    """Broadcast ``lookup`` and left join on its ``_key`` struct. Struct comparison is null-safe."""
    return df.join(broadcast(lookup), struct(*join_keys) == col("_key"), "left").drop(
        "_key"
    )


def with_global_position(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's zero-based global position (``n_before``) and the row count (``n_total``).

    Rows whose first ``order`` column is null are excluded from the ordering and counted separately.
    """
    window = SlicedWindow(["_unordered"], order)
    sliced = window.cut(df.withColumn("_unordered", isnull(order[0])))
    return window.with_running_count(sliced, lit(1)).drop("_unordered", *SLICE_COLUMNS)
