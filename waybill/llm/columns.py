"""Column expressions shared by the operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    from_json,
    get,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    transform,
    zeroifnull,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def word_count(name: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(name), lit(_WORD_PATTERN)).cast("long")


def temp_column_name(df: DataFrame, label: str) -> str:
    """Return a temporary column name that is not a substring of any existing column name."""
    name = f"_{label}"
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def constant(value: list, data_type: str) -> Column:
    """Build a large array as a single literal. `F.lit` would create one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` and its nested lambdas reference it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array, using recursive doubling for efficiency."""

    def add_shifted(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - offset)))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), floor(log2(size(values))))
        return aggregate(steps, values, add_shifted)

    return let(numbers, scan)
