"""Sessionization of each city's delay scans into incidents (bursts)."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
)

from waybill.functions.shipments import is_delayed
from waybill.functions.time import (
    day_range,
    epoch_day,
    epoch_hour,
    hours,
    timestamp_literal,
)
from waybill.operators.joins import lookup_join
from waybill.sources.batch_table import KeyedTable
from waybill.sources.storage import checkpoint
from waybill.streaming.event_log import EventLog
from waybill.streaming.job import StreamJob

_DELAY_SCHEMA = (
    "scan_id bigint, package_id string, city string, scanned_at timestamp_ntz"
)
_BURST_SCHEMA = "city string, started_at timestamp_ntz, ended_at timestamp_ntz, scans bigint, parcels bigint"


class DelayBursts(StreamJob):
    """Maintains bursts of delay scans per city. A gap of more than one hour ends a burst.

    A late scan can extend a burst or merge two, and a session window cannot retract emitted
    results. Each batch therefore finds the affected bursts and recomputes them from the scan log.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._delays = EventLog(
            spark, f"{folder}/delays", _DELAY_SCHEMA, "scanned_at", ["scan_id"]
        )
        end_day = epoch_day(col("ended_at"))
        self.bursts = KeyedTable(
            spark, f"{folder}/bursts", _BURST_SCHEMA, ["city", "started_at"], end_day
        )

    def prepare(self, scans: DataFrame) -> DataFrame:
        delays = scans.where(is_delayed()).dropna(subset=["city", "scanned_at"])
        return delays.select(*self._delays.batches.columns)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_scans = self._delays.add(batch_id, batch)
        start, end = new_scans.agg(F.min("scanned_at"), F.max("scanned_at")).first()
        if start is None:
            return
        intervals = checkpoint(
            _find_affected_intervals(
                new_scans, self._within_reach(new_scans, start, end, batch_id)
            )
        )
        start, end = intervals.agg(F.min("started_at"), F.max("ended_at")).first()
        updated_bursts = _aggregate_bursts(intervals, self._delays.between(start, end))
        self.bursts.upsert(
            batch_id, updated_bursts, delete=intervals.where(~col("is_new"))
        )

    def read(self) -> DataFrame:
        return self.bursts.read()

    def _within_reach(
        self, scans: DataFrame, start: datetime, end: datetime, batch_id: int
    ) -> DataFrame:
        """Return stored bursts in the scans' cities within one hour of the scans' time range.

        Bursts only grow, so if an old version passes the filter, its latest version does too.
        """
        lower_bound = start - min(timedelta(hours=1), start - datetime.min)
        changes = self.bursts.batches.read_unmerged(
            batch_id, day_range(lower_bound, date.max)
        ).where(
            (col("ended_at") >= timestamp_literal(lower_bound))
            & (col("started_at") <= timestamp_literal(end) + hours(1))
        )
        cities = checkpoint(scans.select("city").distinct())
        return self.bursts.current(lookup_join(changes, cities, ["city"], "left_semi"))


def _find_affected_intervals(scans: DataFrame, bursts: DataFrame) -> DataFrame:
    """Return the new and stored intervals of every burst that contains a new scan.

    New scans are pre-aggregated to one interval per clock hour, which cannot span two bursts. This
    limits each city's window partition to two rows per hour, regardless of scan volume.
    """
    new_intervals = scans.groupBy("city", epoch_hour(col("scanned_at"))).agg(
        F.min("scanned_at").alias("started_at"), F.max("scanned_at").alias("ended_at")
    )
    interval_columns = ("city", "started_at", "ended_at")
    intervals = new_intervals.select(
        *interval_columns, lit(True).alias("is_new")
    ).unionByName(bursts.select(*interval_columns, lit(False).alias("is_new")))
    city_window = Window.partitionBy("city").orderBy("started_at", "is_new")
    max_previous_end = F.max("ended_at").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", col("started_at") > max_previous_end + hours(1))
        .withColumn("burst_no", count_if("opens").over(city_window))
        .withColumn(
            "changed", bool_or("is_new").over(Window.partitionBy("city", "burst_no"))
        )
        .where("changed")
        .select(*interval_columns, "is_new", "burst_no")
    )


def _aggregate_bursts(intervals: DataFrame, scans: DataFrame) -> DataFrame:
    """Aggregate scans per burst. The join key is (city, hour), which no two bursts share."""
    covered_hours = sequence(epoch_hour(col("started_at")), epoch_hour(col("ended_at")))
    burst_hours = intervals.select(
        "city", "burst_no", explode(covered_hours).alias("hour")
    ).distinct()
    scans = scans.withColumn("hour", epoch_hour(col("scanned_at")))
    return (
        lookup_join(scans, burst_hours, ["city", "hour"])
        .groupBy("city", "burst_no")
        .agg(
            F.min("scanned_at").alias("started_at"),
            F.max("scanned_at").alias("ended_at"),
            count("*").alias("scans"),
            count_distinct("package_id").alias("parcels"),
        )
    )
