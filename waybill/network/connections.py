"""Transport legs and earliest arrival times derived from tracking scans."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from waybill.functions.time import timestamp_literal
from waybill.network.lanes import find_busiest_source, build_city_nodes
from waybill.operators import graph
from waybill.operators.joins import lookup_join
from waybill.sources.storage import snapshot
from waybill.tracking.scans import build_scan_sequences


def extract_legs(scans: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each parcel's `src` to `dst` legs between known cities, with their timestamps."""
    known_city_scans = lookup_join(scans, cities.select("city"), ["city"], "left_semi")
    scan_pairs = (
        build_scan_sequences(known_city_scans, "city")
        .with_next("after", "city", "scanned_at")
        .rows
    )
    return scan_pairs.where(col("city") != col("after.city")).select(
        col("city").alias("src"),
        col("after.city").alias("dst"),
        col("scanned_at").alias("departs_at"),
        col("after.scanned_at").alias("arrives_at"),
    )


def find_earliest_arrivals(
    scans: DataFrame, cities: DataFrame, ready_at: datetime, hub: str | None = None
) -> DataFrame:
    """Find the earliest arrival in each reachable city for a parcel ready at `hub` at `ready_at`.

    Routes may combine legs from any parcels, with no limit on waiting time. `hub` defaults to the
    city with the most departing legs.
    """
    timetable = snapshot(extract_legs(scans, cities))
    hub = (
        find_busiest_source(timetable.withColumn("weight", lit(1)))
        if hub is None
        else hub
    )
    arrival = col("arrives_at")
    reachable = graph.bellman_ford(
        build_city_nodes(cities),
        timetable.where(col("departs_at") >= timestamp_literal(ready_at)),
        hub,
        start=timestamp_literal(ready_at),
        offer=when(col("departs_at") >= col("label"), arrival),
        floor=arrival,
    )
    return reachable.where(col("id") != hub).select(
        col("id").alias("city"),
        lit(hub).cast("string").alias("hub"),
        col("label").alias("earliest_at"),
    )
