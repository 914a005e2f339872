"""Entry points that backfill each streaming job from a dataset into scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from waybill.sources.dataset import Dataset
from waybill.sources.storage import create_scratch_folder
from waybill.streaming.delay_bursts import DelayBursts
from waybill.streaming.delivery_match import DeliveryMatch
from waybill.streaming.feeds import StoredFeed, replay
from waybill.streaming.scans import CurrentStatus, HourlyCityDelays, ScanIngest
from waybill.streaming.shipments import LiveDelayReport, LiveInvoicing, LiveRepricing
from waybill.streaming.stalled_parcels import StalledParcels


def stream_scan_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate tracking scans, quarantining invalid ones and flagging late ones."""
    job = ScanIngest(spark, create_scratch_folder(spark, "stream"))
    return replay(job, _load_scan_feed(spark, data_dir))


def stream_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each parcel's current status and location."""
    job = CurrentStatus(spark, create_scratch_folder(spark, "stream"))
    return replay(job, _load_scan_feed(spark, data_dir))


def stream_hourly_city_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scans and delays per city and hour, accepting scans up to a day late."""
    job = HourlyCityDelays(spark, create_scratch_folder(spark, "stream"))
    return replay(job, _load_scan_feed(spark, data_dir))


def stream_delay_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's delay scans into incidents using a one-hour inactivity gap."""
    job = DelayBursts(spark, create_scratch_folder(spark, "stream"))
    return replay(job, _load_scan_feed(spark, data_dir))


def stream_stalled_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on undelivered parcels without a scan for more than 48 hours."""
    job = StalledParcels(spark, create_scratch_folder(spark, "stream"))
    return replay(job, _load_scan_feed(spark, data_dir))


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match shipments with delivery scans and flag those delivered within 72 hours."""
    job = DeliveryMatch(spark, create_scratch_folder(spark, "stream"))
    return replay(
        job, _load_shipment_feed(spark, data_dir), _load_scan_feed(spark, data_dir)
    )


def stream_delayed_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the delayed-by-origin report as shipments arrive."""
    job = LiveDelayReport(spark, create_scratch_folder(spark, "stream"))
    return replay(job, _load_shipment_feed(spark, data_dir))


def stream_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice shipments as they arrive, billing duplicate rows only once."""
    dataset = Dataset(spark, data_dir)
    job = LiveInvoicing(
        spark, create_scratch_folder(spark, "stream"), lambda: dataset.fuel_index
    )
    return replay(job, _load_shipment_feed(spark, data_dir))


def stream_live_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update current surcharges and regional invoice totals as surcharge changes arrive."""
    dataset = Dataset(spark, data_dir)
    job = LiveRepricing(spark, create_scratch_folder(spark, "stream"), dataset.history)
    return replay(job, StoredFeed(dataset.surcharge_changes, "recorded_at"))


def _load_scan_feed(spark: SparkSession, data_dir: str) -> StoredFeed:
    return StoredFeed(Dataset(spark, data_dir).scans, "received_at")


def _load_shipment_feed(spark: SparkSession, data_dir: str) -> StoredFeed:
    return StoredFeed(Dataset(spark, data_dir).history, "shipped_at")
