"""City-level tracking metrics: dwell times, backlog and scanner latency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, posexplode, struct, when

from waybill.functions.shipments import is_delivered
from waybill.functions.time import MICROS_PER_HOUR, micros_between
from waybill.operators import quantiles
from waybill.tracking.scans import (
    LATE_HOURS,
    SCAN_ORDER,
    is_traceable,
    build_scan_sequences,
)


def stays(scans: DataFrame) -> DataFrame:
    """Return one row per stay: a run of consecutive scans of a parcel in the same city.

    `dwell_micros` is null for stays with a single scan.
    """
    is_arrival = ~col("city").eqNullSafe(col("before.city"))
    is_departure = ~col("city").eqNullSafe(col("after.city"))
    sequenced_scans = (
        build_scan_sequences(scans.dropna(subset="city"), "city")
        .with_previous("before", "city")
        .with_next("after", "city")
        .with_running_max("arrived_at", when(is_arrival, col("scanned_at")))
        .rows
    )
    dwell_micros = when(
        ~is_arrival, micros_between(col("arrived_at"), col("scanned_at"))
    )
    return sequenced_scans.where(is_departure).select(
        "package_id", "city", "arrived_at", dwell_micros.alias("dwell_micros")
    )


def compute_dwell_times(scans: DataFrame) -> DataFrame:
    """Compute stay counts and the mean and exact p90 of non-null dwell times (hours) per city."""
    dwell_histogram = quantiles.build_histogram(
        stays(scans), ["city"], col("dwell_micros")
    )
    return (
        quantiles.rank_histogram(dwell_histogram, ["city"])
        .groupBy("city")
        .agg(
            F.sum("frequency").alias("stays"),
            F.max("population").alias("timed_stays"),
            (quantiles.mean() / MICROS_PER_HOUR).alias("avg_hours"),
            (quantiles.discrete(90) / MICROS_PER_HOUR).alias("p90_hours"),
        )
    )


def compute_daily_backlog(scans: DataFrame) -> DataFrame:
    """Compute `opened` and `closed` parcel counts and the end-of-day `backlog` per city and day.

    A parcel is attributed to the city of its first scan and is closed by its first delivery scan.
    """
    parcels = (
        scans.where(is_traceable())
        .groupBy("package_id")
        .agg(
            F.min(struct(*SCAN_ORDER, "city")).alias("first"),
            F.min(when(is_delivered(), col("scanned_at"))).alias("delivered_at"),
        )
    )
    event_times = array("first.scanned_at", "delivered_at")
    events = parcels.select("first.city", posexplode(event_times).alias("closes", "at"))
    daily_counts = (
        events.dropna(subset="at")
        .groupBy("city", col("at").cast("date").alias("scan_day"))
        .agg(F.sum(1 - col("closes")).alias("opened"), F.sum("closes").alias("closed"))
    )
    cumulative_window = Window.partitionBy("city").orderBy("scan_day")
    return daily_counts.withColumn(
        "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )


def compute_scanner_latency(scans: DataFrame) -> DataFrame:
    """Compute the ingestion latency of deduplicated scans per city to detect faulty scanners.

    `late` counts scans received over a day after their scan time, and `ahead` counts those
    received at least a second before it. Lags are rounded up to whole seconds and indicate how
    long streaming views must wait for a city's data.
    """
    distinct_scans = scans.select(
        "scan_id", "city", "scanned_at", "received_at"
    ).distinct()
    lag_seconds = ceil(
        micros_between(col("scanned_at"), col("received_at")) / 1_000_000
    )
    return (
        quantiles.rank_histogram(
            quantiles.build_histogram(distinct_scans, ["city"], lag_seconds), ["city"]
        )
        .groupBy("city")
        .agg(
            F.sum("frequency").alias("scans"),
            quantiles.count_where(col("value").isNull()).alias("untimed"),
            quantiles.count_where(col("value") > LATE_HOURS * 3600).alias("late"),
            quantiles.count_where(col("value") < 0).alias("ahead"),
            quantiles.discrete(50).alias("median_lag"),
            quantiles.discrete(99).alias("p99_lag"),
        )
    )
