"""Audits of region membership and of the regions recorded by senders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from waybill.history import regions
from waybill.operators.joins import lookup_join


def find_unmapped_cities(history: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return origins and destinations with no region, including nulls, with a sample parcel."""
    endpoints = history.select(
        "package_id",
        col("origin_city").alias("origin"),
        col("destination_city").alias("destination"),
    ).unpivot("package_id", ["origin", "destination"], "city_role", "city")
    return (
        lookup_join(endpoints, mapping.select("city"), ["city"], "left_anti")
        .groupBy("city_role", "city")
        .agg(
            count("*").alias("shipments"), F.min("package_id").alias("first_package_id")
        )
    )


def find_region_overlaps(members: DataFrame, history: DataFrame) -> DataFrame:
    """Return cities assigned to both the west and south regions, with inbound shipment counts."""
    overlaps = regions.memberships(members).where(col("west") & col("south"))
    return _with_inbound_counts(overlaps.select("city"), history)


def find_coverage_gaps(
    cities: DataFrame, members: DataFrame, history: DataFrame
) -> DataFrame:
    """Return cities that appear in only one of the region sets and the city list.

    The finding is `unlisted` for a region member missing from the city list, and `defaulted` for
    a listed city that falls back to the north region.
    """
    is_assigned = col("west") | col("south")
    finding = when(is_assigned, "unlisted").otherwise("defaulted")
    gaps = regions.memberships(members, cities).where(is_assigned != col("listed"))
    return _with_inbound_counts(gaps.select("city", finding.alias("finding")), history)


def find_region_mismatches(history: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return shipments to a known city whose region is null or differs from the mapping."""
    expected = mapping.select(
        col("city").alias("destination_city"), col("region").alias("expected_region")
    )
    is_mismatch = ~col("region").eqNullSafe(col("expected_region"))
    return lookup_join(
        history, expected, ["destination_city"], condition=is_mismatch
    ).select(
        "package_id",
        "destination_city",
        col("region").alias("recorded_region"),
        "expected_region",
        "shipping_cost",
    )


def _with_inbound_counts(cities: DataFrame, history: DataFrame) -> DataFrame:
    inbound_counts = history.groupBy(col("destination_city").alias("city")).agg(
        count("*").alias("shipments")
    )
    return cities.join(inbound_counts, "city", "left").fillna({"shipments": 0})
