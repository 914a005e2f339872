"""Deterministic pseudorandom column expressions.

`F.rand` depends on the partitioning. These expressions hash the seed, a salt and the row key
instead, so results are reproducible across clusters and task retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit, shiftrightunsigned, xxhash64


def random_unit(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniform double in [0, 1). Different salts produce independent values."""
    return shiftrightunsigned(xxhash64(*key_cols, lit(f"{seed}:{salt}")), 11) / float(
        2**53
    )


def scale_to_range(uniform: Column, low: float, high: float) -> Column:
    """Scale a uniform value from [0, 1) to the range from `low` to `high`."""
    return uniform * (high - low) + low


def random_index(uniform: Column, count: int) -> Column:
    """Map a uniform value in [0, 1) to an index from 0 to `count - 1`."""
    return floor(uniform * count)


def random_index_excluding(uniform: Column, excluded: Column, count: int) -> Column:
    """Return a uniform index other than `excluded`, using a random offset modulo `count`."""
    return (excluded + 1 + random_index(uniform, count - 1)) % count


def item_at(values: tuple[str, ...], index: Column) -> Column:
    """Return the element at a zero-based index in a small literal array."""
    return get(lit(list(values)), index.cast("int"))
