"""Build parcel journeys and find delay episodes from scans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from waybill.functions.shipments import has_known_status, is_delayed, is_delivered
from waybill.functions.time import hours_between
from waybill.tracking.scans import SCAN_ORDER, build_scan_sequences

_REASON_COLUMNS = ("city", "note")


def build_journeys(scans: DataFrame) -> DataFrame:
    """Return one row per parcel with its scan count, time range, `route`, delivery time and delay flag.

    Only scans where the parcel enters a city are collected for the route. For hot keys, a partial
    route is aggregated per slice, so the final aggregation only has to concatenate those strings.
    """
    location = when(col("city").isNotNull(), struct(*SCAN_ORDER, "city"))
    scan_sequences = (
        build_scan_sequences(scans, "city", "status")
        .with_running_max("last_place", location)
        .with_previous("before", "last_place")
    )
    city_changed = ~col("city").eqNullSafe(col("before.last_place.city"))
    return scan_sequences.aggregate(
        within=[
            count("*").alias("scans"),
            F.min("scanned_at").alias("first_scan_at"),
            F.max("scanned_at").alias("last_scan_at"),
            _aggregate_route(when(city_changed, col("city")), *SCAN_ORDER),
            F.min(when(is_delivered(), col("scanned_at"))).alias("delivered_at"),
            (count_if(is_delayed()) > 0).alias("was_delayed"),
        ],
        across=[
            F.sum("scans").alias("scans"),
            F.min("first_scan_at").alias("first_scan_at"),
            F.max("last_scan_at").alias("last_scan_at"),
            _aggregate_route(col("route"), "slice_no"),
            F.min("delivered_at").alias("delivered_at"),
            bool_or("was_delayed").alias("was_delayed"),
        ],
    )


def _aggregate_route(stop: Column, *order_columns: str) -> Column:
    """Return an aggregate that concatenates non-null stops in order, or is null if there are none."""
    stops = collect_list(
        when(stop.isNotNull(), struct(*order_columns, stop.alias("stop")))
    )
    route = array_join(sort_array(stops)["stop"], " > ")
    return when(count(stop) > 0, route).alias("route")


def find_delay_episodes(scans: DataFrame) -> DataFrame:
    """Return one row per run of consecutive delayed scans, with its initial city, reason and time range.

    Scans with an unknown status neither start nor end an episode. Episodes are computed from
    state transitions, which avoids collecting their scans.
    """
    valid_scans = scans.where(has_known_status()).withColumn("held", is_delayed())
    scans_with_reasons = valid_scans.withColumns(
        {name: when(col("held"), col(name)) for name in _REASON_COLUMNS}
    )
    transitions = (
        build_scan_sequences(scans_with_reasons, "held", *_REASON_COLUMNS)
        .with_previous("before", "held")
        .with_row_number("step")
        .with_total("steps", lit(1))
        .where(col("held") != coalesce("before.held", lit(False)))
        .with_next("release", "scanned_at", "step")
        .with_running_sum("episode_no", col("held").cast("int"))
        .rows
    )
    return transitions.where("held").select(
        "package_id",
        col("episode_no").cast("int"),
        col("scanned_at").alias("started_at"),
        *_REASON_COLUMNS,
        (coalesce("release.step", col("steps") + 1) - col("step")).alias("scans"),
        col("release.scanned_at").alias("ended_at"),
        hours_between(col("scanned_at"), col("release.scanned_at")).alias("held_hours"),
    )
