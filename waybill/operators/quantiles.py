"""Exact quantiles for groups of any size.

Spark's `percentile` holds all of a group's distinct values in one task's memory. This module builds
a histogram, ranks it with `OrderedGroups`, and selects quantiles with ordinary aggregates:

    ranked = rank_histogram(build_histogram(df, keys, value), keys)
    ranked.groupBy(*keys).agg(discrete(50), continuous(90))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from waybill.operators.ordered import OrderedGroups
from waybill.sources.storage import snapshot


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | None = None
) -> DataFrame:
    """Materialise the `frequency` of each `value` per group. Null counts as a value."""
    frequency = count("*") if weight is None else F.sum(weight)
    return snapshot(
        df.groupBy(*keys, value.alias("value")).agg(frequency.alias("frequency"))
    )


def rank_histogram(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each value's cumulative frequency as `rank` and its group's total as `population`.

    Rows with a null value are kept but don't count towards either.
    """
    non_null_count = when(col("value").isNotNull(), col("frequency")).otherwise(0)
    groups = OrderedGroups.of(histogram, keys, ["value"])
    return (
        groups.with_running_sum("rank", non_null_count)
        .with_total("population", non_null_count)
        .rows
    )


def discrete(percent: int) -> Column:
    """Aggregate: the smallest value with at least `percent` percent of the group at or below it."""
    return _min_where(col("rank") * 100 >= col("population") * percent)


def continuous(percent: int) -> Column:
    """Aggregate: the percentile, linearly interpolated between the two adjacent values."""
    scaled_index = (col("population") - 1) * percent
    lower = _min_where(col("rank") * 100 > scaled_index)
    upper = _min_where((col("rank") - 1) * 100 >= scaled_index)
    return lower + (upper - lower) * (F.max(scaled_index % 100) / 100)


def mean() -> Column:
    """Aggregate: the mean of a ranked histogram of integers."""
    total = F.sum(col("value").cast("decimal(19,0)") * col("frequency"))
    return try_divide(total.cast("double"), F.max("population"))


def count_where(condition: Column) -> Column:
    """Aggregate: the total frequency of the histogram values that satisfy `condition`."""
    return F.sum(when(condition, col("frequency")).otherwise(0))


def _min_where(condition: Column) -> Column:
    return F.min(when(condition, col("value")))
