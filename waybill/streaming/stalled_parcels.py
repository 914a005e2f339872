"""Inactivity alerts for undelivered parcels with no recent scans."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    floor,
    lead,
    lit,
    pmod,
    regexp_extract,
    struct,
    zeroifnull,
)

from waybill.functions.shipments import is_delivered
from waybill.functions.time import (
    day_range,
    epoch_day,
    epoch_hour,
    hours,
    timestamp_literal,
)
from waybill.operators.joins import broadcast_if_small
from waybill.sources.batch_table import BatchTable, KeyedTable
from waybill.sources.storage import checkpoint
from waybill.streaming.job import StreamJob
from waybill.tracking.scans import SCAN_ORDER, is_traceable

INACTIVITY_HOURS = 48

_NUM_BUCKETS = 1024

# Per parcel and time slot: the earliest scan time, the latest scan and whether any is a delivery.
_SLOT_SCHEMA = (
    "package_id string, slot bigint, first_at timestamp_ntz, "
    "scanned_at timestamp_ntz, scan_id bigint, city string, delivered boolean"
)
_PENDING_SCHEMA = "package_id string, scanned_at timestamp_ntz"
_ALERT_SCHEMA = (
    "scan_id bigint, package_id string, city string, "
    "silent_from timestamp_ntz, resumed_at timestamp_ntz"
)


class StalledParcels(StreamJob):
    """Maintains an alert for each scan of an undelivered parcel followed by an inactivity timeout.

    The current time is the latest arrival time across all scans, so an alert fires even if the
    parcel is never scanned again. `resumed_at` is set when scanning resumes, and the alert is
    retracted if a late scan invalidates it.

    Time is divided into tumbling windows (slots) of `INACTIVITY_HOURS`. No gap within a slot can
    exceed the timeout, so one summary per parcel and slot is enough and duplicates have no effect.

    Slots and alerts are partitioned into buckets of `bucket_parcels` consecutive serial numbers;
    few buckets are active at once. Parcels that may still time out are partitioned by day. A batch
    therefore reads only the days with expiring timeouts and the buckets of the affected parcels.
    """

    def __init__(
        self, spark: SparkSession, folder: str, bucket_parcels: int = 1_000_000
    ):
        super().__init__(spark, folder)
        bucket = _parcel_bucket(bucket_parcels)
        day = epoch_day(col("scanned_at"))
        self._slots = BatchTable(
            spark, f"{folder}/slots", _SLOT_SCHEMA, partition=bucket
        )
        self._waiting = BatchTable(
            spark, f"{folder}/waiting", _PENDING_SCHEMA, partition=day
        )
        self._clock = BatchTable(
            spark, f"{folder}/clock", "before timestamp_ntz, now timestamp_ntz"
        )
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", _ALERT_SCHEMA, ["scan_id"], bucket
        )

    def prepare(self, scans: DataFrame) -> DataFrame:
        return scans.drop("note")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        previous_time, current_time = self._advance_clock(batch, batch_id)
        self._slots.commit(
            batch_id, _merge_slots(_assign_time_slots(batch.where(is_traceable())))
        )
        new_slots = self._slots.read_batch(batch_id)
        is_within_timeout = col("scanned_at") + hours(
            INACTIVITY_HOURS
        ) >= timestamp_literal(current_time)
        self._waiting.commit(
            batch_id, new_slots.where(~col("delivered") & is_within_timeout)
        )

        affected_ids = new_slots.select("package_id")
        if previous_time is not None:
            affected_ids = affected_ids.union(
                self._falling_due(previous_time, current_time, batch_id)
            )
        affected_ids = checkpoint(affected_ids)
        parcels = broadcast_if_small(affected_ids)
        buckets = self._slots.parts_of(affected_ids)

        # Each parcel has few slots and fewer alerts, so neither join is skewed by a hot key.
        existing_slots = self._slots.read(batch_id, buckets).join(
            parcels, "package_id", "left_semi"
        )
        existing_alerts = self.alerts.batches.read_unmerged(batch_id, buckets)
        slots = _merge_slots(
            new_slots.unionByName(existing_slots).repartition("package_id")
        )
        stale_alerts = existing_alerts.join(parcels, "package_id", "left_semi")
        self.alerts.upsert(
            batch_id,
            _build_alerts(slots, timestamp_literal(current_time)),
            delete=stale_alerts,
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _advance_clock(
        self, batch: DataFrame, batch_id: int
    ) -> tuple[datetime, datetime]:
        """Store and return the latest arrival times before and after a batch (None if absent)."""
        previous_clock = self._clock.read(before=batch_id).select(
            col("now").alias("before"), "now"
        )
        times = previous_clock.unionByName(
            batch.select(col("received_at").alias("now")), True
        )
        self._clock.replace(
            batch_id, times.agg(*[F.max(name).alias(name) for name in times.columns])
        )
        return self._clock.read().first()

    def _falling_due(
        self, previous_time: datetime, current_time: datetime, batch_id: int
    ) -> DataFrame:
        """Return parcels with an earlier scan whose timeout expires between the two times."""
        timeout = timedelta(hours=INACTIVITY_HOURS)
        start, end = (
            time - min(timeout, time - datetime.min)
            for time in (previous_time, current_time)
        )
        pending_scans = self._waiting.read(batch_id, day_range(start, end))
        is_expired = col("scanned_at").between(
            timestamp_literal(start), timestamp_literal(end)
        )
        return pending_scans.where(is_expired).select("package_id")


def _parcel_bucket(bucket_size: int) -> Column:
    serial_number = regexp_extract("package_id", "[0-9]{1,15}", 0).try_cast("long")
    return pmod(floor(zeroifnull(serial_number) / bucket_size), lit(_NUM_BUCKETS))


def _assign_time_slots(scans: DataFrame) -> DataFrame:
    return scans.withColumns(
        {
            "slot": floor(epoch_hour(col("scanned_at")) / INACTIVITY_HOURS),
            "first_at": col("scanned_at"),
            "delivered": coalesce(is_delivered(), lit(False)),
        }
    )


def _merge_slots(slots: DataFrame) -> DataFrame:
    merged = slots.groupBy("package_id", "slot").agg(
        F.min("first_at").alias("first_at"),
        F.max(struct(*SCAN_ORDER, "city")).alias("last"),
        bool_or("delivered").alias("delivered"),
    )
    return merged.select("package_id", "slot", "first_at", "last.*", "delivered")


def _build_alerts(slots: DataFrame, current_time: Column) -> DataFrame:
    parcel_window = Window.partitionBy("package_id").orderBy("slot")
    gaps = slots.select(
        "scan_id",
        "package_id",
        "city",
        col("scanned_at").alias("silent_from"),
        lead("first_at").over(parcel_window).alias("resumed_at"),
        bool_or("delivered").over(parcel_window).alias("closed"),
    )
    exceeds_timeout = coalesce("resumed_at", current_time) > col("silent_from") + hours(
        INACTIVITY_HOURS
    )
    return gaps.where(~col("closed") & exceeds_timeout).drop("closed")
