"""Cleansing of the history's text columns, so that reports and billing don't drop shipments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat_ws,
    equal_null,
    length,
    lit,
    lower,
    struct,
    translate,
    trim,
    when,
)

from waybill import domain
from waybill.history import regions
from waybill.operators.joins import lookup_join
from waybill.quality.city_names import suggest_city_names
from waybill.sources.storage import snapshot

_CITY_COLUMNS = ("origin_city", "destination_city")
_REPAIRED_COLUMNS = (*_CITY_COLUMNS, "region", "status")

# Lowercase placeholder values that senders enter for a missing city.
_PLACEHOLDERS = ("", "-", "?", "n/a", "na", "nan", "none", "null", "tbd", "unknown")
_LETTERS_PER_EDIT = 5


def repaired_history(
    history: DataFrame, cities: DataFrame, members: DataFrame
) -> DataFrame:
    """Return all rows with their text columns cleaned, listing the changed columns in `repaired`.

    An unknown city is corrected only if it has a unique closest match in the city list, within one
    edit per five characters and two edits in total. The region is derived from the destination, and
    status case and punctuation are normalised. A false match would bill the wrong surcharge, so
    any other unknown city is left unchanged and its column is listed in `to_review`.
    """
    mapping = regions.region_mapping(cities, members)
    trimmed_city = trim("raw_city")
    is_confident_match = (
        ~col("is_tied")
        & (col("distance") * _LETTERS_PER_EDIT <= length("suggested_city"))
        & ~lower(trimmed_city).isin(*_PLACEHOLDERS)
    )
    correction = struct(when(is_confident_match, col("suggested_city")).alias("meant"))
    unlisted = suggest_city_names(history, cities).select(
        col("raw_city").alias("city"), correction
    )
    corrections = snapshot(
        unlisted.toDF("city", "unknown").join(mapping, "city", "left_anti")
    )

    df = history.withColumns(
        {"reported": struct(*_REPAIRED_COLUMNS), "doubts": array()}
    )
    for name in _CITY_COLUMNS:
        df = lookup_join(
            df, corrections.withColumnRenamed("city", name), [name], "left"
        )
        unresolved = when(
            col("unknown").isNotNull() & col("unknown.meant").isNull(), name
        )
        df = df.withColumn("doubts", array_append("doubts", unresolved))
        df = df.withColumn(name, coalesce("unknown.meant", name)).drop("unknown")
    df = regions.with_region(df, mapping, name="expected").withColumns(
        {
            "region": coalesce("expected", "region"),
            "status": _normalise_status(col("status")),
        }
    )
    changes = [
        when(~equal_null(name, f"reported.{name}"), name) for name in _REPAIRED_COLUMNS
    ]
    return df.select(
        *history.columns,
        concat_ws(",", *changes).alias("repaired"),
        array_join("doubts", ",").alias("to_review"),
    )


def _normalise_status(status: Column) -> Column:
    def to_match_key(text: Column) -> Column:
        return lower(translate(text, " -_", ""))

    matches = [
        when(to_match_key(status) == to_match_key(lit(name)), name)
        for name in domain.STATUSES
    ]
    return coalesce(when(status.isin(*domain.STATUSES), status), *matches, status)
