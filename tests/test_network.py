"""Tests comparing the network analyses with single-machine reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    collect_rows,
    get_sample_data_dir,
    make_scan,
    make_shipment,
    fetch_sql_rows,
)
from waybill import schemas, settings
from waybill.network import connections, lanes, queries
from waybill.sources.dataset import Dataset

EDGES_SQL = """
    SELECT origin_city, destination_city, shipping_cost FROM shipping_history
    WHERE origin_city <> destination_city
      AND origin_city IN (FROM city_list) AND destination_city IN (FROM city_list)
"""


def network(spark, edges, cost=1.0):
    """Return history and city DataFrames, with one shipment per (origin, destination) edge."""
    rows = [
        make_shipment(origin_city=src, destination_city=dst, shipping_cost=cost)
        for src, dst in edges
    ]
    cities = [(city,) for edge in edges for city in edge]
    return create_df(spark, rows, schemas.HISTORY), create_df(
        spark, cities, schemas.CITY
    )


def build_flow_matrix(data_dir, cities):
    city_index = {city: i for i, city in enumerate(cities)}
    matrix = np.zeros((len(cities), len(cities)))
    for origin, destination, _ in fetch_sql_rows(data_dir, EDGES_SQL):
        matrix[city_index[origin], city_index[destination]] += 1
    return matrix


def test_hub_rank_matches_exact_pagerank(spark, data_dir):
    cities = [
        city
        for (city,) in fetch_sql_rows(data_dir, "SELECT DISTINCT city FROM city_list")
    ]
    transitions = build_flow_matrix(data_dir, cities)
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(cities)) - 0.85 * transitions.T, np.ones(len(cities))
    )
    scores = dict(collect_rows(queries.city_hub_rank(spark, data_dir)))
    assert scores == pytest.approx(dict(zip(cities, ranks / ranks.sum())), rel=1e-4)


def test_cheapest_routes_match_dijkstra(spark, data_dir):
    lane_prices_sql = (
        f"SELECT #1, #2, avg(#3), count(*) FROM ({EDGES_SQL}) WHERE #3 > 0 GROUP BY ALL"
    )
    prices = defaultdict(dict)
    outbound_counts = Counter()
    for origin, destination, price, count in fetch_sql_rows(data_dir, lane_prices_sql):
        prices[origin][destination] = price
        outbound_counts[origin] += count
    depot = min(
        outbound_counts, key=lambda city: (-outbound_counts[city], city), default=None
    )
    costs, queue = {}, [(0.0, depot)]
    while queue:
        cost, city = heapq.heappop(queue)
        if city not in costs:
            costs[city] = cost
            for neighbour, price in prices[city].items():
                heapq.heappush(queue, (cost + price, neighbour))

    routes = queries.cheapest_routes(spark, data_dir)
    expected = [(c, depot, costs[c], prices[depot].get(c)) for c in costs if c != depot]
    assert_rows_equal(routes.drop("previous_city"), expected)
    for city, _, cost, _, predecessor in collect_rows(routes):
        assert costs[predecessor] + prices[predecessor][city] == pytest.approx(cost)


def test_cheaper_multi_hop_route_is_preferred_to_direct_lane(spark):
    stops = [f"stop {i:02d}" for i in range(14)]
    multi_hop_df, cities = network(spark, list(pairwise(stops)))
    direct_df, _ = network(spark, [(stops[0], stops[-1])], cost=99.0)
    routes = lanes.find_cheapest_routes(multi_hop_df.union(direct_df), cities)
    assert max(collect_rows(routes)) == (stops[-1], stops[0], 13.0, 99.0, stops[-2])


def test_each_long_chain_is_one_connected_component(spark):
    names = [f"city {i:03d}" for i in range(600)]
    random.Random(1).shuffle(names)
    chains = [names[:400], sorted(names[400:])]
    history, cities = network(
        spark, [edge for chain in chains for edge in pairwise(chain)]
    )
    expected = [(city, min(c), len(c), len(c) - 1) for c in chains for city in c]
    assert_rows_equal(lanes.find_network_components(history, cities), expected)


def test_earliest_arrivals_exclude_already_departed_legs(spark):
    legs = [("H", 0, "A", 5), ("A", 5, "B", 6), ("A", 4, "C", 5)]
    legs += [("H", -1, "D", 1), ("H", 1, "B", 9)]
    scans = [
        make_scan(
            2 * i + endpoint,
            f"parcel {i}",
            leg[2 * endpoint + 1],
            city=leg[2 * endpoint],
        )
        for i, leg in enumerate(legs)
        for endpoint in (0, 1)
    ]
    cities = create_df(spark, [(city,) for city in "HABCD"], schemas.CITY)
    arrivals = connections.find_earliest_arrivals(
        create_df(spark, scans, schemas.SCAN), cities, at(0)
    )
    assert_rows_equal(arrivals, [("A", "H", at(5)), ("B", "H", at(6))])


def assert_modularity_near_greedy_baseline(zones, flow_matrix):
    weights = (flow_matrix + flow_matrix.T) / (2 * flow_matrix.sum())
    modularity_matrix = weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))
    labels = np.array(list(zones.values()))
    modularity = modularity_matrix[labels[:, None] == labels].sum()

    greedy_modularity = np.trace(modularity_matrix)
    np.fill_diagonal(modularity_matrix, -np.inf)
    while modularity_matrix.max() > 0:
        i, j = np.unravel_index(modularity_matrix.argmax(), modularity_matrix.shape)
        greedy_modularity += 2 * modularity_matrix[i, j]
        modularity_matrix[i] = modularity_matrix[:, i] = (
            modularity_matrix[i] + modularity_matrix[j]
        )
        modularity_matrix[j] = modularity_matrix[:, j] = -np.inf
    assert modularity >= 0.9 * greedy_modularity - 1e-12


def test_zone_modularity_is_near_greedy_baseline(spark, data_dir):
    zones = dict(collect_rows(queries.pricing_zone_discovery(spark, data_dir)))
    assert zones.keys() == {
        city for edge in fetch_sql_rows(data_dir, EDGES_SQL) for city in edge[:2]
    }
    assert all(zones[label] == label <= city for city, label in zones.items())
    if zones:
        assert_modularity_near_greedy_baseline(
            zones, build_flow_matrix(data_dir, list(zones))
        )


def random_lanes(seed):
    rng = random.Random(seed)
    cities = "abcdefghijklmno"[: rng.randint(6, 15)]
    return " ".join("".join(rng.sample(cities, 2)) for _ in range(3 * len(cities)))


# On the first network, a single search that never revisits a city reaches only 75% of the baseline modularity.
@pytest.mark.parametrize(
    "lanes_text",
    ["da ba db af bd fe fd eb fg ed be fa df ec fg da", *map(random_lanes, range(3))],
)
def test_zone_detection_avoids_poor_local_optima_on_small_networks(spark, lanes_text):
    edges = lanes_text.split()
    zones = dict(collect_rows(lanes.detect_pricing_zones(*network(spark, edges))))
    flow_matrix = np.array(
        [[edges.count(src + dst) for dst in zones] for src in zones], float
    )
    assert_modularity_near_greedy_baseline(zones, flow_matrix)


def test_ring_of_cliques_yields_one_zone_per_clique(spark):
    cliques = [[f"{group}{member}" for member in range(5)] for group in "abcde"]
    edges = [edge for clique in cliques for edge in combinations(clique, 2)]
    edges += [
        (clique[0], next_clique[1])
        for clique, next_clique in pairwise([*cliques, cliques[0]])
    ]
    expected = [(city, clique[0]) for clique in cliques for city in clique]
    assert_rows_equal(lanes.detect_pricing_zones(*network(spark, edges)), expected)


def test_zones_are_independent_of_partitioning(spark):
    dataset = Dataset(spark, get_sample_data_dir("sf0.001"))
    expected = collect_rows(lanes.detect_pricing_zones(dataset.history, dataset.cities))
    with settings.overridden(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_rows_equal(
            lanes.detect_pricing_zones(dataset.history.repartition(5), dataset.cities),
            expected,
        )
