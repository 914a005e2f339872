"""Shared predicates and transformations for the scan table, which is unordered and contains duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from waybill.functions.shipments import has_known_status
from waybill.functions.time import hours
from waybill.operators.ordered import OrderedGroups

# Sort key for a parcel's scans. `scan_id` breaks ties between equal timestamps.
SCAN_ORDER = ("scanned_at", "scan_id")

LATE_HOURS = 24


def is_traceable() -> Column:
    """Check whether a scan has the package ID and timestamp needed to assign it to a journey."""
    return col("package_id").isNotNull() & col("scanned_at").isNotNull()


def is_late() -> Column:
    """Check whether the carrier received a scan more than `LATE_HOURS` after `scanned_at`."""
    return col("received_at") > col("scanned_at") + hours(LATE_HOURS)


def build_scan_sequences(scans: DataFrame, *extra_columns: str) -> OrderedGroups:
    """Return each parcel's traceable scans, deduplicated and ordered, including `extra_columns`."""
    traceable_scans = scans.where(is_traceable()).select(
        "package_id", *SCAN_ORDER, *extra_columns
    )
    return OrderedGroups.of(traceable_scans, ["package_id"], SCAN_ORDER, distinct=True)


def get_latest_scans(
    scans: DataFrame, extra_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the timestamp, ID and `extra_columns` of each parcel's latest scan with a known status.

    Any `aggregates` are computed over all of the parcel's traceable scans with a known status.
    """
    return (
        scans.where(is_traceable() & has_known_status())
        .groupBy("package_id")
        .agg(F.max(struct(*SCAN_ORDER, *extra_columns)).alias("latest"), *aggregates)
        .select("*", "latest.*")
        .drop("latest")
    )
