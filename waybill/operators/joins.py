"""Joins for large, possibly skewed tables that check the other side's size to pick a strategy."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from waybill import settings
from waybill.operators.sizes import estimate_bytes, measure_bytes
from waybill.operators.skew import detect_hot_keys
from waybill.sources.storage import checkpoint

_ESTIMATE_MARGIN = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast.

    The size is measured unless Spark's estimate is far enough below the threshold to be trusted.
    """
    threshold = settings.get_broadcast_bytes(df.sparkSession)
    return (
        estimate_bytes(df) * _ESTIMATE_MARGIN <= threshold
        or measure_bytes(df) <= threshold
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough; otherwise leave it to a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def make_join_hint(largest_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Check the size of `largest_df` once and return a join hint for tables up to that size."""
    return broadcast if fits_broadcast(largest_df) else lambda df: df


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
) -> DataFrame:
    """Join with a lookup table, broadcasting it if it is small and using `skew_join` otherwise.

    The lookup may be evaluated twice, so checkpoint it if it is expensive.
    """
    if fits_broadcast(lookup):
        return _join(facts, broadcast(lookup), keys, how, condition)
    return skew_join(facts, lookup, keys, how, condition=condition)


def skew_join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: Column | None = None,
) -> DataFrame:
    """Join two large tables (inner, left, semi or anti), where `facts` may have hot keys.

    Fact rows with hot keys aren't shuffled; their few matching rows are broadcast instead. Adaptive
    query execution can't handle the skew when the other side is an aggregate, as it usually is here.
    """
    is_hot = detect_hot_keys(facts, keys)
    if is_hot is None:
        return _join(facts, other, keys, how, condition)
    hot_lookup = broadcast_if_small(checkpoint(other.where(is_hot)))
    unskewed = _join(facts.where(~is_hot), other.where(~is_hot), keys, how, condition)
    return unskewed.unionByName(
        _join(facts.where(is_hot), hot_lookup, keys, how, condition)
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    right_aliases = {key: f"_partner_{key}" for key in keys}
    predicates = [col(key) == col(alias) for key, alias in right_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(right_aliases), predicates, how).drop(
        *right_aliases.values()
    )
