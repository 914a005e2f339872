"""Tests for the tracking reports against hand-computed results for one parcel's scan history."""

import re
from datetime import date
from itertools import groupby

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    at,
    create_df,
    get_executed_plan,
    make_scan,
    make_shipment,
)
from waybill import schemas, settings
from waybill.tracking import cities, deliveries, journeys


@pytest.fixture(scope="module")
def scans(spark):
    parcel_scans = [
        make_scan(1, "A", 1),
        make_scan(2, "A", 2, "Delayed", city=None, note="snow"),
        make_scan(3, "A", 4, "Delayed"),
        make_scan(4, "A", 4, "lost?", city="Paris"),
        make_scan(5, "A", 8.5, city="Oslo"),
        make_scan(6, "A", 72, "Delivered", city="Paris"),
        make_scan(7, "A", 80, "Delayed", city="Paris"),
    ]
    invalid_scans = [
        make_scan(8, "A", None, city="Rome"),
        make_scan(9, None, 3, city="Rome"),
    ]
    return create_df(
        spark, parcel_scans[::-1] + invalid_scans + parcel_scans, schemas.SCAN
    )


def test_build_journeys(scans):
    route = "Oslo > Paris > Oslo > Paris"
    assert_rows_equal(
        journeys.build_journeys(scans), [("A", 7, at(1), at(80), route, at(72), True)]
    )


def test_skewed_parcel_route_is_aggregated_in_slices(spark):
    scan_cities = [None if 100 <= i < 200 else f"city {i // 3 % 5}" for i in range(400)]
    rows = [make_scan(i, "A", i, city=city) for i, city in enumerate(scan_cities)]
    with settings.overridden(spark, LARGE_DATA_CONF):
        routes = journeys.build_journeys(create_df(spark, rows, schemas.SCAN)).select(
            "route"
        )
        assert re.search(
            r"keys=\[package_id#\d+, _slice#\d+\], functions=.*collect",
            get_executed_plan(routes),
        )
        assert_rows_equal(
            routes,
            [(" > ".join(city for city, _ in groupby(filter(None, scan_cities))),)],
        )


def test_find_delay_episodes(scans):
    assert_rows_equal(
        journeys.find_delay_episodes(scans),
        [
            ("A", 1, at(2), None, "snow", 2, at(8.5), 6.5),
            ("A", 2, at(80), "Paris", None, 1, None, None),
        ],
    )


def test_compute_dwell_times(scans):
    assert_rows_equal(
        cities.compute_dwell_times(scans),
        [("Oslo", 2, 1, 3.0, 3.0), ("Paris", 2, 1, 8.0, 8.0)],
    )


def test_compute_daily_backlog(scans):
    expected = [
        ("Oslo", date(2024, 3, 1), 1, 0, 1),
        ("Oslo", date(2024, 3, 4), 0, 1, 0),
    ]
    assert_rows_equal(cities.compute_daily_backlog(scans), expected)


def test_compute_lane_transit_times(spark, scans):
    shipments = [make_shipment("A", shipped_at=at(hour)) for hour in (-1, 0, 0, 72.5)]
    lanes = deliveries.compute_lane_transit_times(
        create_df(spark, shipments, schemas.HISTORY), scans
    )
    assert_rows_equal(lanes, [("Oslo", "Paris", 3, 2, 1, 72.5, 72.5)])
