import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    get_file_mtimes,
    create_df,
    make_scan,
    make_shipment,
    stopping_at_marker,
)
from waybill import domain, equivalent_sql, schemas
from waybill.history import combine, generate, queries, residency
from waybill.history.standard_cities import standard_cities
from waybill.history.stored import StoredHistory
from waybill.sources.dataset import Dataset


@pytest.fixture(scope="module")
def cities(spark):
    return standard_cities(spark)


@pytest.fixture
def intake(spark):
    parcels = [
        (7, "Oslo", "Paris", "Delayed", 105, 0),
        (1_234_567, None, "Rome", None, 295, 100),
        (0, "Rome", "Oslo", "Delivered", None, 5),
        (9, "Oslo", "Atlantis", "Delayed", 1_000, None),
    ]
    return create_df(spark, parcels, schemas.INTAKE)


def test_corrections_tolerate_out_of_order_batches_crashes_and_replays(
    spark, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    history = StoredHistory(spark, str(tmp_path))
    history.load(dataset.history)
    batches = [
        dataset.corrections.where(col("correction_id") % 3 == n) for n in range(3)
    ] * 2
    random.Random(2).shuffle(batches)

    with stopping_at_marker(1):
        history.apply_corrections(batches[0])
    assert_matches_sql(history.read(), awkward_dir, "FROM shipping_history")

    for batch_index, batch_df in enumerate(batches):
        history.apply_corrections(batch_df)
        if batch_index == 1:
            history.compact()
    merge_sql = equivalent_sql.load("history", "shipping_corrections_merge")
    quarantine_sql = """
        SELECT DISTINCT * FROM shipping_corrections WHERE change_type IN ('UPSERT', 'review')
    """
    assert_matches_sql(history.read(), awkward_dir, merge_sql)
    assert_matches_sql(history.quarantine.read(), awkward_dir, quarantine_sql)


def test_status_updates_and_corrections_do_not_overwrite_each_other(spark, tmp_path):
    history = StoredHistory(spark, str(tmp_path))
    history.load(
        create_df(
            spark,
            [make_shipment("A"), make_shipment("A"), make_shipment("B")],
            schemas.HISTORY,
        )
    )
    changes = [
        (1, "delete", at(5), *make_shipment("B")),
        (2, "upsert", at(5), *make_shipment("C")),
    ]
    corrections_df = create_df(spark, changes, schemas.CORRECTION)
    history.apply_corrections(corrections_df)

    scans = [
        make_scan(n, package_id, 9, "Delivered") for n, package_id in enumerate("ABCD")
    ]
    history.update_status(create_df(spark, scans, schemas.SCAN))
    expected = [make_shipment(package_id, status="Delivered") for package_id in "AAC"]
    assert_rows_equal(history.read(), expected)

    mtimes_before = get_file_mtimes(tmp_path)
    history.update_status(create_df(spark, scans, schemas.SCAN))
    assert get_file_mtimes(tmp_path) == mtimes_before

    stale_upsert_df = create_df(
        spark, [(3, "upsert", at(4), *make_shipment("B"))], schemas.CORRECTION
    )
    history.apply_corrections(corrections_df.union(stale_upsert_df))
    assert_rows_equal(history.read(), expected)


def test_reexporting_one_area_leaves_others_unchanged(spark, tmp_path):
    output_dir = str(tmp_path)
    west_row = make_shipment(shipped_at=datetime(1500, 1, 1))
    invalid_region_row = make_shipment(region="eu_west")
    residency.export_areas(
        create_df(spark, [west_row, west_row, invalid_region_row], schemas.HISTORY),
        output_dir,
    )
    west_path = residency.get_area_path(output_dir, domain.WEST)
    west_mtimes = get_file_mtimes(west_path)

    null_region_row = make_shipment(region=None)
    residency.export_area(
        create_df(spark, [west_row, null_region_row], schemas.HISTORY),
        output_dir,
        "UNASSIGNED",
    )
    assert get_file_mtimes(west_path) == west_mtimes
    assert_rows_equal(spark.read.parquet(west_path), [west_row, west_row])
    assert_rows_equal(
        spark.read.parquet(residency.get_area_path(output_dir, "UNASSIGNED")),
        [null_region_row],
    )


def test_reloading_source_overwrites_only_its_rows(spark, lakehouse):
    history_row = ("new", *make_shipment("PKG-1")[:7])
    combine.load_source(
        lakehouse, "new", create_df(spark, [make_shipment("PKG-1")], schemas.HISTORY)
    )
    for cost in (10, 11):
        legacy_df = create_df(
            spark, [("PKG-1", "EU_WEST", cost)], schemas.LEGACY_SHIPMENT
        )
        combined_df = combine.load_source(lakehouse, "old", legacy_df)
    assert_rows_equal(
        combined_df,
        [history_row, ("old", "PKG-1", None, None, "EU_WEST", None, None, 11.0)],
    )
    assert_rows_equal(
        combine.load_source(lakehouse, "old", legacy_df.limit(0)), [history_row]
    )
