"""Tests for report results and the error bounds of approximate aggregations."""

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import assert_rows_equal, create_df, collect_rows, fetch_sql_rows
from waybill.reports import queries, traffic


@pytest.fixture(scope="module")
def shipments(spark):
    rows = [
        ("Kraków", "Delayed", 10.0),
        ("Kraków", "Delayed", 30.0),
        ("Paris", "Delayed", 50.0),
        ("Paris", "Delayed", None),
        ("Rome", "Delivered", 20.0),
        ("Rome", "delayed", 40.0),
        ("Oslo", "Delayed", 15.0),
        ("Oslo", None, 25.0),
    ]
    return create_df(
        spark, rows, "origin_city string, status string, shipping_cost double"
    )


def test_heavy_lanes_match_exact_counts_above_threshold(spark, data_dir):
    expected_sql = """
        SELECT origin_city, destination_city, count(*) AS n FROM shipping_history
        WHERE origin_city IS NOT NULL AND destination_city IS NOT NULL
        GROUP BY origin_city, destination_city QUALIFY n * 1000 > sum(n) OVER ()
    """
    assert_rows_equal(
        queries.approx_heavy_lanes(spark, data_dir),
        fetch_sql_rows(data_dir, expected_sql),
    )


def test_lane_just_above_threshold_is_detected_among_singletons(spark):
    city = when(col("id") % 990 == 989, "Rome").otherwise(col("id").cast("string"))
    lanes = (
        spark.range(99_000)
        .select(lit("Oslo"), city)
        .toDF("origin_city", "destination_city")
    )
    assert_rows_equal(traffic.find_heavy_lanes(lanes), [("Oslo", "Rome", 100)])


def test_approx_parcel_counts_are_within_tolerance(spark, data_dir):
    exact_counts_sql = """
        SELECT city, date_trunc('month', scanned_at)::DATE AS month, count(DISTINCT package_id)
        FROM parcel_scans
        WHERE package_id IS NOT NULL AND city IS NOT NULL AND scanned_at IS NOT NULL
        GROUP BY GROUPING SETS ((city, month), (city))
    """
    result = queries.approx_parcels_per_city(spark, data_dir)
    estimates = {row[:2]: row[2] for row in collect_rows(result)}
    exact_counts = {
        row[:2]: row[2] for row in fetch_sql_rows(data_dir, exact_counts_sql)
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sketches_have_bounded_size_and_deduplicate_across_months(spark):
    scans = spark.range(600_000).selectExpr(
        "string(id % 400000) AS package_id",
        "'Oslo' AS city",
        "make_timestamp_ntz(2024, int(id div 300000) + 1, 1, 0, 0, 0) AS scanned_at",
    )
    sketches = traffic.parcel_sketches(scans)
    assert all(len(sketch) < 17_000 for *_, sketch in collect_rows(sketches))
    estimates = sorted(
        parcels
        for *_, parcels in collect_rows(traffic.estimate_distinct_parcels(sketches))
    )
    assert estimates == pytest.approx([300_000, 300_000, 400_000], rel=0.03)
