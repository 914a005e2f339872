"""Tracking scan ingestion and incrementally aggregated views."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from waybill import schemas
from waybill.functions.shipments import has_known_status, is_delayed
from waybill.functions.time import hour_start
from waybill.sources.batch_table import BatchTable
from waybill.streaming.event_log import create_scan_log
from waybill.streaming.job import StreamJob
from waybill.tracking.scans import is_late, is_traceable, get_latest_scans

_FLAGGED_SCAN_SCHEMA = f"{schemas.SCAN}, scan_day date, is_late boolean"
_CITY_SCAN_SCHEMA = (
    "scan_id bigint, received_at timestamp_ntz, city string, status string, "
    "scanned_at timestamp_ntz"
)
_STATUS_SCHEMA = (
    "package_id string, status string, city string, scanned_at timestamp_ntz, scan_id bigint, "
    "scans bigint, delayed_scans bigint"
)
_HOURLY_SCHEMA = (
    "city string, hour_start timestamp_ntz, scans bigint, delayed_scans bigint"
)


class ScanIngest(StreamJob):
    """Deduplicates scans and flags late ones. Those missing an ID or time go to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.scans = create_scan_log(spark, f"{folder}/scans", _FLAGGED_SCAN_SCHEMA)
        self.quarantine = create_scan_log(spark, f"{folder}/quarantine", schemas.SCAN)

    def prepare(self, scans: DataFrame) -> DataFrame:
        derived_columns = {
            "scan_day": col("scanned_at").cast("date"),
            "is_late": is_late(),
        }
        return scans.withColumns(derived_columns)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.scans.add(batch_id, batch.where(is_traceable()))
        self.quarantine.add(batch_id, batch.where(~is_traceable()))

    def read(self) -> DataFrame:
        return self.scans.read()


class CurrentStatus(StreamJob):
    """Maintains one row per parcel with its latest status, location and scan counts.

    Upserts are ordered by event time rather than arrival time, so an out-of-order scan is counted
    but does not overwrite a newer status.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._scans = create_scan_log(
            spark, f"{folder}/scans", f"{_CITY_SCAN_SCHEMA}, package_id string"
        )
        self.parcels = BatchTable(
            spark, f"{folder}/parcels", _STATUS_SCHEMA, _aggregate_parcel_statuses
        )

    def prepare(self, scans: DataFrame) -> DataFrame:
        return scans.where(is_traceable() & has_known_status()).drop("note")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_scans = self._scans.add(batch_id, batch)
        self.parcels.commit(
            batch_id, _aggregate_parcel_statuses(_with_counts(new_scans))
        )

    def read(self) -> DataFrame:
        return self.parcels.read().drop("scan_id")


class HourlyCityDelays(StreamJob):
    """Counts scans and delays per city and hour. Scans over a day late go to `late_scans`.

    With a watermark on `scanned_at`, one scanner's fast clock could close every city's windows.
    Windows are therefore never finalized: each batch writes partial counts, which the table sums.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._scans = create_scan_log(spark, f"{folder}/scans", _CITY_SCAN_SCHEMA)
        self.late_scans = create_scan_log(spark, f"{folder}/late_scans", schemas.SCAN)
        self.hours = BatchTable(
            spark, f"{folder}/hours", _HOURLY_SCHEMA, _aggregate_hourly_counts
        )

    def prepare(self, scans: DataFrame) -> DataFrame:
        return scans.dropna(subset="scanned_at")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.late_scans.add(batch_id, batch.where(is_late()))
        new_scans = self._scans.add(
            batch_id, batch.where(col("city").isNotNull() & ~is_late())
        )
        scan_counts = _with_counts(new_scans).withColumn(
            "hour_start", hour_start(col("scanned_at"))
        )
        self.hours.commit(batch_id, _aggregate_hourly_counts(scan_counts))

    def read(self) -> DataFrame:
        return self.hours.read().withColumn(
            "delay_rate", col("delayed_scans") / col("scans")
        )


def _with_counts(scans: DataFrame) -> DataFrame:
    delay_indicator = when(is_delayed(), 1).otherwise(0)
    return scans.withColumns({"scans": lit(1), "delayed_scans": delay_indicator})


def _count_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("scans", "delayed_scans")]


def _aggregate_parcel_statuses(counted: DataFrame) -> DataFrame:
    return get_latest_scans(counted, ["status", "city"], *_count_sums())


def _aggregate_hourly_counts(counted: DataFrame) -> DataFrame:
    return counted.groupBy("city", "hour_start").agg(*_count_sums())
