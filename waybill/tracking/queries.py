"""Entry points for running the tracking reports on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from waybill.sources.dataset import Dataset
from waybill.tracking import cities, deliveries, journeys


def parcel_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each parcel's route, time range, delivery time and delay flag from its scans."""
    return journeys.build_journeys(Dataset(spark, data_dir).scans)


def delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each parcel's delay episodes, with their location, reason and duration."""
    return journeys.find_delay_episodes(Dataset(spark, data_dir).scans)


def city_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute parcel dwell times per city to identify slow hubs."""
    return cities.compute_dwell_times(Dataset(spark, data_dir).scans)


def daily_parcel_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered parcels per day, grouped by the city where they entered the network."""
    return cities.compute_daily_backlog(Dataset(spark, data_dir).scans)


def lane_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipment-to-delivery hours and the number of deliveries within 72 hours per lane."""
    dataset = Dataset(spark, data_dir)
    return deliveries.compute_lane_transit_times(dataset.history, dataset.scans)


def scanner_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scan ingestion latency per city to identify slow uplinks and clock skew."""
    return cities.compute_scanner_latency(Dataset(spark, data_dir).scans)
