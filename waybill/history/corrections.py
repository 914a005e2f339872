"""Process the history's change feed, which contains late, duplicate and out-of-order records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

UPSERT = "upsert"
DELETE = "delete"


def is_applicable() -> Column:
    return col("change_type").isin(UPSERT, DELETE)


def get_latest_corrections(change_feed: DataFrame, *tie_breakers: Column) -> DataFrame:
    """Return the latest upsert or delete per parcel, by `changed_at` and then `correction_id`."""
    values = struct(*[name for name in change_feed.columns if name != "package_id"])
    version = struct("changed_at", "correction_id", *tie_breakers)
    return (
        change_feed.where(is_applicable())
        .groupBy("package_id")
        .agg(max_by(values, version).alias("deciding"))
        .select("package_id", "deciding.*")
    )
