"""Streaming join of shipments with delivery scans."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from waybill.functions.time import hours
from waybill.operators.joins import skew_join
from waybill.sources.batch_table import BatchTable
from waybill.sources.storage import checkpoint
from waybill.streaming.event_log import EventLog
from waybill.streaming.job import StreamJob
from waybill.tracking.deliveries import (
    PROMISED_HOURS,
    filter_delivery_scans,
    with_delivered_at,
)

_EVENT_SCHEMA = "package_id string, at timestamp_ntz, is_delivery boolean"
_OUTCOME_SCHEMA = (
    "package_id string, shipped_at timestamp_ntz, delivered_at timestamp_ntz"
)


class DeliveryMatch(StreamJob):
    """Matches each shipment with its earliest delivery scan within `PROMISED_HOURS`.

    A stream-stream outer join requires a watermark, which would drop late rows and delay output
    for recent shipments. Instead, both streams are logged and each batch recomputes the matches
    for its own parcels and time range. Shipments are emitted immediately; later batches can only
    set the delivery time or move it earlier.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._events = EventLog(spark, f"{folder}/events", _EVENT_SCHEMA, "at")
        self.outcomes = BatchTable(
            spark, f"{folder}/outcomes", _OUTCOME_SCHEMA, _get_earliest_deliveries
        )

    def prepare(self, shipments: DataFrame, scans: DataFrame) -> DataFrame:
        shipment_events = shipments.select(
            "package_id", "shipped_at", lit(False)
        ).dropna()
        delivery_events = filter_delivery_scans(scans).select(
            "package_id", "scanned_at", lit(True)
        )
        return shipment_events.union(delivery_events).toDF(
            "package_id", "at", "is_delivery"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_events = self._events.add(batch_id, batch)
        start, end = new_events.agg(F.min("at"), F.max("at")).first()
        if start is None:
            return
        sla = timedelta(hours=PROMISED_HOURS)
        start = max(start, datetime.min + sla)
        end = min(end, datetime.max - sla)
        candidates = self._events.between(start - sla, end + sla, before=batch_id)
        related_events = skew_join(
            candidates,
            new_events.select("package_id").distinct(),
            ["package_id"],
            "left_semi",
        )
        events = new_events.unionByName(checkpoint(related_events))

        def select_events(is_delivery: bool, time_alias: str) -> DataFrame:
            filtered_events = events.where(col("is_delivery") == is_delivery)
            return filtered_events.select("package_id", col("at").alias(time_alias))

        matched = with_delivered_at(
            select_events(False, "shipped_at"), select_events(True, "scanned_at")
        )
        delivered_at = col("delivered_at")
        on_time_delivered_at = when(
            delivered_at <= col("shipped_at") + hours(PROMISED_HOURS), delivered_at
        )
        self.outcomes.commit(
            batch_id, matched.withColumn("delivered_at", on_time_delivered_at)
        )

    def read(self) -> DataFrame:
        return self.outcomes.read().withColumn(
            "on_time", col("delivered_at").isNotNull()
        )


def _get_earliest_deliveries(outcomes: DataFrame) -> DataFrame:
    by_shipment = outcomes.groupBy("package_id", "shipped_at")
    return by_shipment.agg(F.min("delivered_at").alias("delivered_at"))
