"""Window functions that scale to groups of any size, up to the whole table.

A standard window sorts each group in a single task. Here, rows are range-partitioned into slices
of roughly equal size, regardless of group. Each slice is windowed independently, and the few groups
that span a slice boundary are combined with partial aggregates from their other slices.

For example, to compute ``lag(pay)`` and ``row_number() - 1`` over ``PARTITION BY id ORDER BY day``::

    order_rows(df, ["day"], within=["id"]).add(old=last_before("pay"), ahead=count_before()).rows
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from driftload.sources.scratch import stage

# Inputs up to this size are not worth range partitioning.
_SINGLE_SLICE_MAX_ROWS = 10_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over each row's preceding (or following) rows that can be computed per slice.

    ``over_rows`` aggregates the values in a window frame. ``over_slice`` aggregates a whole slice,
    given each row's sort key. ``combine`` merges the result from the row's own slice with the
    result from the other slices; either may be null.
    """

    value: Column | str
    over_rows: Callable[[Column | str], Column]
    over_slice: Callable[[Column | str, Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum the values in the preceding rows, or return 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda v, _: F.sum(v), lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    """Return the maximum value in the preceding rows."""
    return RunningAggregate(value, F.max, lambda v, _: F.max(v), greatest)


def min_before(value: Column | str) -> RunningAggregate:
    """Return the minimum value in the preceding rows."""
    return RunningAggregate(value, F.min, lambda v, _: F.min(v), least)


def last_before(value: Column | str) -> RunningAggregate:
    """Return the nearest preceding non-null value. Wrap the value in a struct to include nulls."""
    return RunningAggregate(
        value,
        _last,
        lambda v, sort_key: max_by(v, when(isnotnull(v), sort_key)),
        coalesce,
    )


def first_after(value: Column | str) -> RunningAggregate:
    """Return the nearest following non-null value."""
    return RunningAggregate(
        value,
        _last,
        lambda v, sort_key: min_by(v, when(isnotnull(v), sort_key)),
        coalesce,
        True,
    )


@dataclass(frozen=True)
class OrderedRows:
    """Ordered rows that support running aggregates. Created by ``order_rows``."""

    _sliced: DataFrame
    _by: list[str]
    _is_cut: bool
    _groups_at_cuts: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._sliced.drop("_slice", "_group")

    def where(self, condition: Column) -> Self:
        """Filter rows by the condition. Subsequent aggregates see only the matching rows."""
        return replace(self, _sliced=self._sliced.where(condition))

    def add(self, **aggregates: RunningAggregate) -> Self:
        """Add one column per running aggregate."""
        if self._is_cut:
            # Each slice has at most two boundary groups, which bounds the broadcast size.
            carryover = broadcast(self._from_other_slices(aggregates))
            df = self._sliced.join(carryover, ["_slice", "_group"], "left")
        else:
            df = self._sliced.withColumns(
                {f"_carried_{name}": lit(None) for name in aggregates}
            )
        results = {
            name: agg.combine(
                agg.over_rows(agg.value).over(
                    _window_frame(["_slice", "_group"], self._by, agg)
                ),
                col(f"_carried_{name}"),
            )
            for name, agg in aggregates.items()
        }
        df = df.withColumns(results).select(*self._sliced.columns, *aggregates)
        return replace(self, _sliced=df)

    def _from_other_slices(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        boundary_rows = self._sliced
        if self._groups_at_cuts is not None:
            boundary_groups = broadcast(self._groups_at_cuts)
            boundary_rows = boundary_rows.join(
                boundary_groups, ["_slice", "_group"], "left_semi"
            )
        sort_key = struct(*self._by)
        partial_aggs = boundary_rows.groupBy("_slice", "_group").agg(
            *(
                agg.over_slice(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        carryover_cols = (
            agg.over_rows(name)
            .over(_window_frame(["_group"], ["_slice"], agg))
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        )
        return partial_aggs.select("_slice", "_group", *carryover_cols)


def order_rows(
    df: DataFrame,
    by: Sequence[str],
    within: Sequence[str] = (),
    row_count: int | None = None,
) -> OrderedRows:
    """Order rows ``by`` the given columns, either ``within`` groups or globally.

    The columns must uniquely identify a row. Nulls sort first and form their own group. Slices are
    staged eagerly because Spark recomputes the boundaries each time it evaluates a range
    partitioning. If ``row_count`` is known to be small, a single slice is used.
    """
    group_key = struct(*within) if within else lit(0)
    if row_count is not None and row_count <= _SINGLE_SLICE_MAX_ROWS:
        return OrderedRows(
            df.withColumns({"_slice": lit(0), "_group": group_key}), list(by), False
        )

    partitioned = df.repartitionByRange(*within, *by)
    sliced = stage(
        partitioned.withColumns({"_slice": spark_partition_id(), "_group": group_key})
    )
    has_multiple_slices = len(sliced.inputFiles()) > 1
    if not (has_multiple_slices and within):
        return OrderedRows(sliced, list(by), has_multiple_slices)
    bounds = sliced.groupBy("_slice").agg(
        array(F.min("_group"), F.max("_group")).alias("ends")
    )
    return OrderedRows(
        sliced, list(by), True, bounds.select("_slice", explode("ends").alias("_group"))
    )


def _last(value: Column | str) -> Column:
    return last(value, ignorenulls=True)


def _window_frame(
    partition_cols: list[str], order_cols: list[str], agg: RunningAggregate
) -> WindowSpec:
    direction = desc if agg.backwards else asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))
    return window.rowsBetween(Window.unboundedPreceding, -1)
