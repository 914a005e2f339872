"""Named queries that run the operational reports on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from waybill.reports import costs, traffic
from waybill.sources.catalog import Lakehouse
from waybill.sources.dataset import Dataset


def cost_percentiles_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, p50, p90, p99 and max shipping cost per origin."""
    return costs.compute_cost_percentiles(Dataset(spark, data_dir).history)


def cost_outliers_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments whose cost is an outlier for their origin and weight."""
    return costs.find_cost_outliers(Dataset(spark, data_dir).history)


def city_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outbound and inbound volume per city."""
    return traffic.compute_flow_balance(Dataset(spark, data_dir).history)


def approx_heavy_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lanes that carry more than 0.1% of all shipments."""
    return traffic.find_heavy_lanes(Dataset(spark, data_dir).history)


def approx_parcels_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HyperLogLog sketches per city and month, and estimate distinct parcels from them."""
    sketches = traffic.parcel_sketches(Dataset(spark, data_dir).scans)
    return traffic.estimate_distinct_parcels(
        Lakehouse.scratch(spark).replace("parcel_sketches", sketches)
    )
