"""Skew-tolerant window functions over groups of any size.

A regular window processes each group in one task. Here that applies only to groups without a hot
key. Hot groups are range-partitioned at sampled boundaries into slices that run in parallel. One
summary row per slice then carries state across the slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    rand,
    rank,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from waybill.operators import skew
from waybill.operators.joins import broadcast_if_small
from waybill.sources.storage import checkpoint, snapshot

_SLICE = "_slice"
_SORT_KEY = "_place"
_GLOBAL_KEY = "_all"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by keys and ordered within each group. Every method returns a new value."""

    _keys: Sequence[str]
    _order: Sequence[str]
    _whole: DataFrame
    _sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        distinct: bool = False,
    ) -> "OrderedGroups":
        """Group rows by `keys`, sorted ascending by `order_by`. Ties are ordered arbitrarily.

        `df` is scanned once to detect hot keys, so checkpoint it if it is expensive. With
        `distinct`, rows are deduplicated; the only ties must then be exact duplicates.
        """
        is_hot = skew.detect_hot_keys(df, keys)
        unsliced, sliced = df, None
        if is_hot is not None:
            unsliced = df.where(~is_hot)
            hot_df = df.where(is_hot)
            sliced = _assign_slices(
                checkpoint(hot_df.distinct()) if distinct else hot_df, keys, order_by
            )
        if distinct:
            # Duplicates are adjacent once sorted, so this is much cheaper than hashing every row.
            window = Window.partitionBy(*keys).orderBy(*order_by)
            is_first = rank().over(window) == row_number().over(window)
            unsliced = (
                unsliced.withColumn("_first", is_first).where("_first").drop("_first")
            )
        return cls(keys, order_by, unsliced, sliced)

    @classmethod
    def single(cls, df: DataFrame, order_by: Sequence[str]) -> "OrderedGroups":
        """Treat all rows as one group, for global rankings. `df` is evaluated once."""
        # Materialise the constant key so that Spark can't fold it out of joins and windows.
        keys = [_GLOBAL_KEY]
        df = snapshot(df.withColumn(_GLOBAL_KEY, lit(0)))
        if skew.is_tiny(df):
            return cls(keys, order_by, df, None)
        return cls(keys, order_by, df.limit(0), _assign_slices(df, keys, order_by))

    @property
    def rows(self) -> DataFrame:
        df = self._whole
        if self._sliced is not None:
            df = df.unionByName(self._sliced.drop(_SLICE, _SORT_KEY))
        return df.drop(_GLOBAL_KEY)

    def where(self, condition: Column) -> "OrderedGroups":
        sliced = None if self._sliced is None else self._sliced.where(condition)
        return replace(self, _whole=self._whole.where(condition), _sliced=sliced)

    def with_previous(self, name: str, *columns: str) -> "OrderedGroups":
        """Add a struct of the previous row's columns, which is null on a group's first row."""
        row = struct(*columns)
        return self._add(
            name,
            within=lambda window: lag(row).over(window),
            summary=max_by(row, _SORT_KEY),
            across=lambda window: lag(name).over(window),
        )

    def with_next(self, name: str, *columns: str) -> "OrderedGroups":
        """Add a struct of the next row's columns, which is null on a group's last row."""
        row = struct(*columns)
        return self._add(
            name,
            within=lambda window: lead(row).over(window),
            summary=min_by(row, _SORT_KEY),
            across=lambda window: lead(name).over(window),
        )

    def with_running_sum(self, name: str, value: Column) -> "OrderedGroups":
        """Add the group's running sum of a non-null value, including the current row."""
        return self._add(
            name,
            within=lambda window: F.sum(value).over(_cumulative_frame(window)),
            summary=F.sum(value),
            across=lambda window: F.sum(name).over(_preceding_frame(window)),
            combine=lambda local, carry: local + zeroifnull(carry),
        )

    def with_running_max(self, name: str, value: Column) -> "OrderedGroups":
        """Add the group's running maximum, including the current row and ignoring nulls."""
        return self._add(
            name,
            within=lambda window: F.max(value).over(_cumulative_frame(window)),
            summary=F.max(value),
            across=lambda window: F.max(name).over(_preceding_frame(window)),
            combine=greatest,
        )

    def with_row_number(self, name: str) -> "OrderedGroups":
        """Add the 1-based row number within the group, as a bigint."""
        return self.with_running_sum(name, lit(1))

    def with_total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum of a value over the whole group."""
        return self._add(
            name,
            within=lambda window: F.sum(value).over(_unbounded_frame(window)),
            summary=F.sum(value),
            across=lambda window: F.sum(name).over(_unbounded_frame(window)),
            combine=lambda local, carry: carry,
        )

    def aggregate(
        self, within: Sequence[Column], across: Sequence[Column]
    ) -> DataFrame:
        """Return one row per group with the `within` aggregates.

        Hot groups are aggregated per slice, and `across` merges those partial results into the
        same columns. Each partial result has a `slice_no` that increases with the sort order.
        """
        unsliced = self._whole.groupBy(*self._keys).agg(*within)
        if self._sliced is None:
            return unsliced
        partials = self._sliced.groupBy(*self._keys, col(_SLICE).alias("slice_no")).agg(
            *within
        )
        return unsliced.unionByName(partials.groupBy(*self._keys).agg(*across))

    def _add(
        self,
        name: str,
        within: Callable[[WindowSpec], Column],
        summary: Column,
        across: Callable[[WindowSpec], Column],
        combine: Callable[[Column, Column], Column] = coalesce,
    ) -> "OrderedGroups":
        """Add a column that `within` computes over a whole group or a single slice.

        `summary` reduces a slice to one value, `across` derives each slice's carry value from the
        group's summaries, and `combine` merges the carry with the slice's local result.
        """
        group_window = Window.partitionBy(*self._keys)
        unsliced = self._whole.withColumn(
            name, within(group_window.orderBy(*self._order))
        )
        if self._sliced is None:
            return replace(self, _whole=unsliced)

        slice_id = struct(*self._keys, _SLICE)
        summaries = self._sliced.groupBy(*self._keys, _SLICE).agg(summary.alias(name))
        carry_values = checkpoint(
            summaries.select(
                slice_id.alias("_heir"),
                across(group_window.orderBy(_SLICE)).alias("_carry"),
            )
        )
        slice_window = Window.partitionBy(*self._keys, _SLICE).orderBy(_SORT_KEY)
        sliced = (
            self._sliced.withColumn(name, within(slice_window))
            .join(broadcast_if_small(carry_values), slice_id == col("_heir"))
            .withColumn(name, combine(col(name), col("_carry")))
            .drop("_heir", "_carry")
        )
        return replace(self, _whole=unsliced, _sliced=sliced)


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign each row a slice: the number of its group's sampled boundaries at or before it.

    A random tiebreaker in the sort key spreads tied rows across slices. Checkpointing fixes both
    the sample and the tiebreaker, so a retried task sees the same slices.
    """
    keyed = df.withColumns(
        {
            "_group": xxhash64(*keys),
            _SORT_KEY: struct(*order_by, rand(29).alias("_tie")),
        }
    )
    boundaries = checkpoint(
        skew.marks(keyed.select("_group", _SORT_KEY))
        .groupBy("_group")
        .agg(sort_array(collect_list(_SORT_KEY)).alias("_cuts"))
    )
    max_boundaries = boundaries.agg(F.max(size("_cuts"))).first()[0] or 0

    # Unroll the binary search to keep it in generated code,
    # where the array isn't copied for each row.
    sliced = keyed.join(broadcast_if_small(boundaries), "_group", "left").withColumn(
        _SLICE, lit(0)
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = col(_SLICE) + 2**bit
        should_advance = get("_cuts", candidate - 1) <= col(_SORT_KEY)
        sliced = sliced.withColumn(
            _SLICE, when(should_advance, candidate).otherwise(col(_SLICE))
        )
    return checkpoint(sliced.drop("_group", "_cuts"))


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
