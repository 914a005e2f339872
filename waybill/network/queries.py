"""Network analysis queries over a dataset folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.network import connections, lanes
from waybill.sources.dataset import Dataset


def city_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each city's centrality in the lane graph using PageRank."""
    data = Dataset(spark, data_dir)
    return lanes.rank_hubs(data.history, data.cities)


def lane_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lane graph's connected components to identify disconnected and inactive cities."""
    data = Dataset(spark, data_dir)
    return lanes.find_network_components(data.history, data.cities)


def cheapest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest route from the main depot to every reachable city."""
    data = Dataset(spark, data_dir)
    return lanes.find_cheapest_routes(data.history, data.cities)


def pricing_zone_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose pricing zones by detecting communities of cities that mostly ship to each other."""
    data = Dataset(spark, data_dir)
    return lanes.detect_pricing_zones(data.history, data.cities)


def earliest_arrivals(
    spark: SparkSession, data_dir: str, ready_at: datetime = datetime(2024, 2, 1)
) -> DataFrame:
    """Find the earliest arrival in each city from the main hub, using observed transport legs."""
    data = Dataset(spark, data_dir)
    return connections.find_earliest_arrivals(data.scans, data.cities, ready_at)
