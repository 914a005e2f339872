"""Bounded, deterministic sampling for model fitting."""

from pyspark.sql import DataFrame

from waybill.functions.draws import random_unit


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample at most `max_rows` rows deterministically by hashing `key_cols`.

    With a plain `orderBy().limit()`, every task would send `max_rows` rows to a single partition.
    Pre-filtering by the sampling fraction leaves only about twice `max_rows` rows in total.
    """
    random_value = random_unit(0, "sample", *key_cols)
    return (
        df.where(random_value * df.count() < 2 * max_rows)
        .orderBy(random_value)
        .limit(max_rows)
    )
