"""Skew-tolerant window functions.

A standard window sorts each group in a single task, and one station, run or region can account
for a third of all rows. ``OrderedGroups`` checks group sizes first. Groups that fit in one task
use a standard window. Hot groups are range-partitioned into slices, each with its own window, and
values cross slice boundaries through a table with one summary row per slice. Results are exact.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dockledger.operators.hot_keys import detect_hot_groups
from dockledger.operators.joins import join_back
from dockledger.session import checkpoint, materialize

_SLICE_COLUMN = "slice_number"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per slice.

    ``within`` evaluates the function over one slice. ``summary`` aggregates a slice, given the
    sort key. ``carry`` derives each slice's carry-over value from its group's slice summaries,
    and ``combine`` merges that value with the result of ``within``.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_struct(*columns: str) -> SlicedWindowFunction:
    """Return the previous row's ``columns`` as a struct, or null for a group's first row."""
    value = F.struct(*columns)
    return SlicedWindowFunction(
        within=lambda window: F.lag(value).over(window),
        summary=lambda order: F.max_by(value, order),
        carry=lambda last_value, window: F.lag(last_value).over(window),
    )


def lead_struct(*columns: str) -> SlicedWindowFunction:
    """Return the next row's ``columns`` as a struct, or null for a group's last row."""
    value = F.struct(*columns)
    return SlicedWindowFunction(
        within=lambda window: F.lead(value).over(window),
        summary=lambda order: F.min_by(value, order),
        carry=lambda first_value, window: F.lead(first_value).over(window),
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda order: F.max_by(value, F.when(value.isNotNull(), order)),
        carry=lambda last_value, window: F.last(last_value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum, including the current row. ``value`` must not be null."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda order: F.sum(value),
        carry=lambda total, window: F.sum(total).over(_cumulative_frame(window))
        - total,
        combine=operator.add,
    )


def running_count(condition: Column) -> SlicedWindowFunction:
    """Count the rows matching ``condition``, up to and including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within each group."""
    return running_count(F.lit(True))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must have no ties."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        origin: DataFrame | None = None,
    ) -> OrderedGroups:
        """Eagerly count rows per group and slice groups that exceed a shuffle partition's share.

        If ``df`` is expensive to compute, pass its upstream DataFrame as ``origin`` to count
        that instead.
        """
        hot_groups = detect_hot_groups(origin or df, keys)
        if hot_groups is None:
            return cls(keys, order, df)
        # Range partitioning samples its bounds. Materialize first so sampling does not recompute
        # the input, and checkpoint afterwards so rows and summaries use the same bounds.
        sliced = materialize(df.where(hot_groups.holds)).repartitionByRange(
            hot_groups.pieces, *keys, *order
        )
        sliced = checkpoint(sliced.withColumn(_SLICE_COLUMN, F.spark_partition_id()))
        return cls(keys, order, df.where(~hot_groups.holds), sliced)

    def annotate(self, **values: SlicedWindowFunction) -> OrderedGroups:
        """Add one column per window function, named after its keyword argument."""
        group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
        unsliced = self.whole.withColumns(
            {name: func.within(group_window) for name, func in values.items()}
        )
        sliced = None if self.sliced is None else self._annotate_slices(values)
        return replace(self, whole=unsliced, sliced=sliced)

    def _annotate_slices(self, values: dict[str, SlicedWindowFunction]) -> DataFrame:
        slice_keys = [*self.keys, _SLICE_COLUMN]
        sort_key = F.struct(*self.order)
        summaries = self.sliced.groupBy(*slice_keys).agg(
            *(func.summary(sort_key).alias(name) for name, func in values.items())
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carry_columns = [
            func.carry(F.col(name), summary_window).alias(name)
            for name, func in values.items()
        ]
        carry_values = summaries.select(
            *slice_keys, F.struct(*carry_columns).alias("carried")
        )

        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        columns = {
            name: func.combine(func.within(slice_window), F.col("carried")[name])
            for name, func in values.items()
        }
        # The lookup is small: one row per slice and hot group, at most five per shuffle partition.
        joined = join_back(self.sliced, carry_values, slice_keys, is_small=True)
        return joined.withColumns(columns).drop("carried")

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add columns that depend only on the current row."""
        return self._each(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows. Subsequent window functions see only the remaining rows."""
        return self._each(lambda df: df.where(condition))

    def _each(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        sliced = None if self.sliced is None else transform(self.sliced)
        return replace(self, whole=transform(self.whole), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame, including any added columns."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE_COLUMN))


def with_rank(df: DataFrame, order: Sequence[str], rank_column: str) -> DataFrame:
    """Add a global 1-based row number, slicing large inputs. ``order`` must have no ties."""
    global_group = OrderedGroups.of(
        df.withColumn("all_rows", F.lit(0)), ["all_rows"], order
    )
    return global_group.annotate(**{rank_column: row_number()}).rows().drop("all_rows")
