"""Skew-resistant ranking and window operations that never send an entire large group to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from loadwright.operators.skew import build_hot_group_predicate
from loadwright.scratch import snapshot
from loadwright.session import get_shuffle_partitions

_SLICE_COLUMN = "_slice"


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows of each group, ranked from 1.

    Spark applies a limit of up to 1,000 within each map task before the shuffle, so each task shuffles
    only `n` rows of a hot group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, rank).where(col(rank_column) <= n)


def get_sorted_page(
    df: DataFrame, order: Sequence[Column | str], page: int = 0, size: int = 100
) -> DataFrame:
    """Return one zero-indexed page of sorted rows. Each task keeps only the rows up to the end of that page."""
    return df.orderBy(*order).offset(page * size).limit(size)


@dataclass(frozen=True)
class OrderedGroups:
    """Lag, lead and running totals over groups of any size.

    A window sends an entire group to one task, so only the `small` groups use a plain window. Hot groups
    are range-partitioned into slices, held in `sliced`. The window runs on each slice separately, and the
    results are then adjusted across slice boundaries using one summary row per slice.

    The `order` columns sort ascending, nulls first, and must uniquely identify a row within a group.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    small: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot_from: int | None = None,
    ) -> OrderedGroups:
        """Group `df` by `keys`, slicing groups of about `hot_from` rows or more. Without keys, `df` is one group."""
        small_df, hot_df = None, df
        if keys:
            is_hot = build_hot_group_predicate(df, keys, hot_from)
            if is_hot is None:
                return cls(tuple(keys), tuple(order), df, None)
            small_df = df.where(~is_hot)
            hot_df = df.where(is_hot)
        partitioned_df = hot_df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order
        )
        # Range bounds are sampled and can change on recomputation, so materialize the slices before using them.
        return cls(
            tuple(keys),
            tuple(order),
            small_df,
            snapshot(
                partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id())
            ).rows,
        )

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.small
        hot_df = self.sliced.drop(_SLICE_COLUMN)
        return hot_df if self.small is None else self.small.unionByName(hot_df)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter by `condition`. Subsequent window operations see only the matching rows."""
        return replace(
            self,
            small=None if self.small is None else self.small.where(condition),
            sliced=None if self.sliced is None else self.sliced.where(condition),
        )

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's `value` (lag), or null for the first row of a group."""
        return self._with_neighbour(name, value, lag, max_by)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's `value` (lead), or null for the last row of a group."""
        return self._with_neighbour(name, value, lead, min_by)

    def with_running_total(self, name: str, value: Column) -> OrderedGroups:
        """Add the cumulative sum of the non-null `value` within each group, including the current row."""
        return self._with_column(
            name,
            within=lambda window: F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            summary=F.sum(value),
            across=lambda slice_sum, window: F.sum(slice_sum).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            combine=lambda local, carry: (
                local if carry is None else local + coalesce(carry, lit(0))
            ),
        )

    def with_latest(self, name: str, value: Column) -> OrderedGroups:
        """Add the group's last non-null `value` up to and including the current row (forward fill)."""
        return self._with_column(
            name,
            within=lambda window: last(value, True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            summary=max_by(value, when(value.isNotNull(), struct(*self.order))),
            across=lambda latest, window: last(latest, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            combine=lambda local, carry: (
                local if carry is None else coalesce(local, carry)
            ),
        )

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> OrderedGroups:
        # Wrap the value in a struct to distinguish a null value from having no adjacent row in this slice.
        value_struct = struct(value.alias("value"))
        return self._with_column(
            name,
            within=lambda window: offset_fn(value_struct).over(window),
            summary=boundary_agg(value_struct, struct(*self.order)),
            across=lambda boundary_value, window: offset_fn(boundary_value).over(
                window
            ),
            combine=lambda local, carry: (
                local if carry is None else coalesce(local, carry)
            )["value"],
        )

    def _with_column(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column | None], Column],
    ) -> OrderedGroups:
        small_df, sliced_df = self.small, self.sliced
        if small_df is not None:
            small_df = small_df.withColumn(
                name,
                combine(
                    within(Window.partitionBy(*self.keys).orderBy(*self.order)), None
                ),
            )
        if sliced_df is not None:
            slice_keys = [*self.keys, _SLICE_COLUMN]
            summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
            carry_df = (
                sliced_df.groupBy(*slice_keys)
                .agg(summary.alias("_summary"))
                .select(
                    struct(*slice_keys).alias("_part"),
                    across(col("_summary"), summary_window).alias("_carried"),
                )
            )
            local_result = within(Window.partitionBy(*slice_keys).orderBy(*self.order))
            # Safe to broadcast: one row per slice plus one per hot group, at most twice the shuffle partition count.
            sliced_df = (
                sliced_df.join(broadcast(carry_df), struct(*slice_keys) == col("_part"))
                .withColumn(name, combine(local_result, col("_carried")))
                .drop("_part", "_carried")
            )
        return replace(self, small=small_df, sliced=sliced_df)
