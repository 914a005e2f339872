"""The graph of shipping lanes between known cities, built from the shipment history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from waybill.functions.money import exact_sum
from waybill.operators import graph
from waybill.operators.communities import detect_communities
from waybill.operators.joins import broadcast_if_small
from waybill.sources.storage import snapshot


def build_city_nodes(cities: DataFrame) -> DataFrame:
    """Return one node per distinct city, with the city name as `id`."""
    return snapshot(cities.select(col("city").alias("id")).distinct())


def find_busiest_source(edges: DataFrame) -> str | None:
    """Return the city with the highest total outgoing `weight`, breaking ties by name."""
    totals = edges.groupBy("src").agg(F.sum("weight").alias("weight"))
    busiest = totals.orderBy(desc("weight"), "src").first()
    return busiest.src if busiest else None


def rank_hubs(history: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute each known city's PageRank `score`, weighting lanes by shipment count."""
    nodes = build_city_nodes(cities)
    return graph.page_rank(nodes, _build_lane_edges(history, nodes)).withColumnRenamed(
        "id", "city"
    )


def find_network_components(history: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each known city's connected component (`network`) and its city and shipment counts."""
    nodes = build_city_nodes(cities)
    lanes = _build_lane_edges(history, nodes)
    components = graph.connected_components(nodes, lanes).toDF("city", "network")
    outbound_counts = lanes.groupBy(col("src").alias("city")).agg(
        F.sum("weight").alias("sent")
    )
    component_sizes = (
        components.join(outbound_counts, "city", "left")
        .groupBy("network")
        .agg(
            count("*").alias("network_cities"),
            zeroifnull(F.sum("sent")).alias("network_shipments"),
        )
    )
    with_sizes = components.join(component_sizes, "network")
    return with_sizes.select("city", "network", "network_cities", "network_shipments")


def find_cheapest_routes(
    history: DataFrame, cities: DataFrame, depot: str | None = None
) -> DataFrame:
    """Find the cheapest route to each city from `depot`, which defaults to the busiest origin.

    A lane's price is the mean of its positive shipping costs. `previous_city` is the predecessor
    on the route, and `direct_cost` is the price of the direct lane from the depot, if one exists.
    """
    nodes = build_city_nodes(cities)
    price = (exact_sum("shipping_cost") / count("*")).alias("price")
    lanes = _build_lane_edges(history.where(col("shipping_cost") > 0), nodes, price)
    depot = find_busiest_source(lanes) if depot is None else depot
    path_cost = col("label") + col("price")
    costs = graph.bellman_ford(
        nodes, lanes, depot, lit(0.0), path_cost, floor=col("price")
    )
    return (
        lanes.where(col("dst") != depot)
        .join(broadcast_if_small(costs), col("src") == col("id"))
        .groupBy(col("dst").alias("city"))
        .agg(
            lit(depot).cast("string").alias("depot"),
            F.min(path_cost).alias("route_cost"),
            F.min(when(col("src") == depot, col("price"))).alias("direct_cost"),
            min_by("src", struct(path_cost, "src")).alias("previous_city"),
        )
    )


def detect_pricing_zones(history: DataFrame, cities: DataFrame) -> DataFrame:
    """Group cities into zones by community detection, naming each zone after its first city."""
    return detect_communities(
        _build_lane_edges(history, build_city_nodes(cities))
    ).toDF("city", "zone_name")


def _build_lane_edges(
    history: DataFrame, nodes: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate shipments into directed edges between distinct known cities, weighted by count.

    This is the only scan of the history; the graph algorithms then run on the edges.
    """
    known_cities = broadcast_if_small(nodes)
    return snapshot(
        history.withColumnsRenamed({"origin_city": "src", "destination_city": "dst"})
        .where(col("src") != col("dst"))
        .join(known_cities, col("src") == col("id"), "left_semi")
        .join(known_cities, col("dst") == col("id"), "left_semi")
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"), *extra_aggs)
    )
