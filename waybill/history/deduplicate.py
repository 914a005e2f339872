"""Deduplicate the history to one row per parcel to prevent double counting and double billing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from waybill import schemas
from waybill.operators.skew import aggregate_distinct

# Keep the latest record. The other columns are deterministic tie-breakers; nulls sort lowest.
_PRECEDENCE_COLUMNS = (
    "shipped_at",
    "origin_city",
    "destination_city",
    "region",
    "status",
    "weight_kg",
    "shipping_cost",
    "account_id",
)


def get_latest_reports(history: DataFrame) -> DataFrame:
    """Return each parcel's latest row with total (`copies`) and distinct (`versions`) counts."""
    parcels = aggregate_distinct(
        history.select(*schemas.HISTORY_COLUMNS),
        ["package_id"],
        F.max(struct(*_PRECEDENCE_COLUMNS)).alias("kept"),
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
    )
    return parcels.select("*", "kept.*").select(
        *schemas.HISTORY_COLUMNS, "copies", "versions"
    )
