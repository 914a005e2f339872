"""Tests for streaming jobs: out-of-order input, restart recovery and state between batches."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    create_df,
    make_scan,
    make_shipment,
    stopping_at_marker,
)
from waybill import equivalent_sql, schemas
from waybill.sources.dataset import Dataset
from waybill.streaming.delay_bursts import DelayBursts
from waybill.streaming.delivery_match import DeliveryMatch
from waybill.streaming.event_log import create_scan_log
from waybill.streaming.feeds import read_file_stream
from waybill.streaming.scans import CurrentStatus, HourlyCityDelays, ScanIngest
from waybill.streaming.shipments import LiveDelayReport, LiveInvoicing, LiveRepricing
from waybill.streaming.stalled_parcels import StalledParcels

SCANS = ["parcel_scans"]
HISTORY = ["shipping_history"]

# Job class, input tables and, for each batch, the commit marker before which to inject a failure.
JOBS = {
    "stream_scan_ingest": (ScanIngest, SCANS, [0, 1, 1]),
    "stream_current_status": (CurrentStatus, SCANS, [1, 0, 1]),
    "stream_hourly_city_delays": (HourlyCityDelays, SCANS, [0, 1, 2]),
    "stream_delay_bursts": (DelayBursts, SCANS, [1, 0, 1]),
    "stream_stalled_parcels": (StalledParcels, SCANS, [1, 2, 3]),
    "stream_delivery_match": (DeliveryMatch, HISTORY + SCANS, [1, 0, 1]),
    "stream_delayed_by_origin": (LiveDelayReport, HISTORY, [0, 0, 0]),
    "stream_invoices": (LiveInvoicing, HISTORY, [0, 1, 2]),
    "stream_live_repricing": (LiveRepricing, ["surcharge_changes"], [0, 1, 1]),
}


class StreamHarness:
    """An input directory and the file stream that reads from it."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self.stream = read_file_stream(spark, self._folder, schema)

    def receive(self, rows):
        rows = (
            create_df(self._spark, rows, self._schema)
            if isinstance(rows, list)
            else rows
        )
        rows.coalesce(1).write.parquet(self._folder, mode="append")
        return self.stream


@pytest.fixture
def scans(spark, tmp_path):
    return StreamHarness(spark, tmp_path / "scans", schemas.SCAN)


@pytest.fixture
def shipments(spark, tmp_path):
    return StreamHarness(spark, tmp_path / "shipments", schemas.HISTORY)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_with_out_of_order_input_and_restarts(
    spark, awkward_dir, tmp_path, folder, name
):
    job_cls, tables, stop_markers = JOBS[name]
    data = Dataset(spark, awkward_dir)
    extra_args = {
        LiveInvoicing: [lambda: data.fuel_index],
        LiveRepricing: [data.history],
    }.get(job_cls, [])
    sources = [
        StreamHarness(spark, tmp_path / table, schemas.TABLES[table])
        for table in tables
    ]

    # Rows are in random order, so this splits duplicates across batches and delivers events out of order.
    for batch_id, stop_marker in enumerate(stop_markers):
        in_batch = col("_metadata.row_index") % 3 == batch_id
        batch_dfs = [data.table(table).where(in_batch) for table in tables]
        streams = [source.receive(df) for source, df in zip(sources, batch_dfs)]
        with stopping_at_marker(stop_marker):
            job_cls(spark, folder, *extra_args).catch_up(*streams)
        job = job_cls(spark, folder, *extra_args)
        job.catch_up(*streams)
    assert_matches_sql(job.read(), awkward_dir, equivalent_sql.load("streaming", name))


@contextmanager
def files_read():
    """Collect the input files of every Parquet read planned inside the context."""
    files = set()
    original_parquet = DataFrameReader.parquet

    def record_input_files(reader, *paths, **options):
        df = original_parquet(reader, *paths, **options)
        files.update(df.inputFiles())
        return df

    with mock.patch.object(DataFrameReader, "parquet", record_input_files):
        yield files


def read_distinct_values(spark, files, column_ddl):
    return {
        row[0]
        for row in spark.read.schema(column_ddl).parquet(*files).dropna().collect()
    }


def test_compacted_log_reads_only_dates_in_batch(spark, folder, tmp_path):
    log = create_scan_log(spark, folder, schemas.SCAN)
    for day in range(36):
        log.batches.commit(
            day, create_df(spark, [make_scan(day, "A", 24 * day + 1)], schemas.SCAN)
        )
    assert log.batches.superseded_folders()
    assert len(list(tmp_path.glob("job/_committed/batches-*"))) < 5

    duplicates = [make_scan(3, "A", 73), make_scan(20, "A", 481)]
    new_scan = make_scan(99, "A", 74)
    with files_read() as files:
        assert_rows_equal(
            log.add(
                36, create_df(spark, [*duplicates, new_scan, new_scan], schemas.SCAN)
            ),
            [new_scan],
        )
    assert read_distinct_values(spark, files, "scan_id bigint") == {3, 20, 99}


def test_delay_bursts_prunes_bursts_ended_on_earlier_days(spark, folder):
    job = DelayBursts(spark, folder)
    first_batch = [
        make_scan(1, "A", 1, "Delayed", city="Rome"),
        make_scan(2, "A", 239.5, "Delayed"),
    ]
    job.store(create_df(spark, first_batch, schemas.SCAN), 0)
    with files_read() as files:
        job.store(
            create_df(spark, [make_scan(3, "B", 240.5, "Delayed")], schemas.SCAN), 1
        )
    assert read_distinct_values(spark, files, "city string") == {"Oslo"}
    assert_rows_equal(
        job.read(), [("Rome", at(1), at(1), 1, 1), ("Oslo", at(239.5), at(240.5), 2, 2)]
    )


def test_stalled_parcels_reads_only_updated_or_newly_due_parcels(spark, folder):
    job = StalledParcels(spark, folder, bucket_parcels=100)
    job.store(
        create_df(
            spark,
            [make_scan(1, "PKG-001", 1), make_scan(2, "PKG-101", 500)],
            schemas.SCAN,
        ),
        0,
    )
    with files_read() as files:
        job.store(create_df(spark, [make_scan(3, "PKG-201", 600)], schemas.SCAN), 1)
    assert read_distinct_values(spark, files, "package_id string") == {
        "PKG-101",
        "PKG-201",
    }
    assert_rows_equal(job.read().select("scan_id"), [(1,), (2,)])


def test_current_status_uses_latest_scan_by_event_time(spark, scans, folder):
    job = CurrentStatus(spark, folder)
    latest = make_scan(5, "A", 9, "Delivered", city=None)
    job.catch_up(
        scans.receive(
            [latest, make_scan(4, "A", 9, "Delayed"), make_scan(6, "A", 10, "delayed")]
        )
    )
    job.catch_up(
        scans.receive(
            [
                latest,
                make_scan(7, "A", 1, "Delayed", received=99),
                make_scan(8, "B", None),
            ]
        )
    )
    assert_rows_equal(job.read(), [("A", "Delivered", None, at(9), 3, 2)])


def test_backdated_change_does_not_overwrite_current_rate(spark, tmp_path, folder):
    rows = [make_shipment(), make_shipment(), make_shipment(shipping_cost=None)]
    job = LiveRepricing(spark, folder, create_df(spark, rows, schemas.HISTORY))
    changes = StreamHarness(spark, tmp_path / "changes", schemas.SURCHARGE_CHANGE)
    job.catch_up(
        changes.receive([(n, "EU_WEST", n + 0.1, at(9), at(0)) for n in (1, 2)])
    )
    later_changes = [
        (3, "EU_WEST", 7.0, at(8), at(5)),
        (4, "EU_WEST", None, at(99), at(5)),
    ]
    job.catch_up(changes.receive([*later_changes, (5, "EU_ISLES", 1.0, at(0), at(5))]))
    assert_rows_equal(
        job.read(), [("EU_WEST", at(9), 2.1, 2, 44.2), ("EU_ISLES", at(0), 1.0, 0, 0.0)]
    )


def test_invalid_scans_are_quarantined_once(spark, scans, folder):
    job = ScanIngest(spark, folder)
    invalid_scans = [make_scan(1, None, 1), make_scan(2, "A", None)]
    job.catch_up(scans.receive(invalid_scans * 2))
    job.catch_up(scans.receive([*invalid_scans, make_scan(3, "A", 1, received=25.5)]))
    assert_rows_equal(job.quarantine.read(), invalid_scans)
    assert_rows_equal(job.read().select("scan_id", "is_late"), [(3, True)])


def test_clock_skew_does_not_close_windows_and_late_scans_are_stored_separately(
    spark, scans, folder
):
    job = HourlyCityDelays(spark, folder)
    late_scan = make_scan(4, "A", 1, received=25.01)
    job.catch_up(
        scans.receive([make_scan(1, "A", 1.5), make_scan(2, "A", 9_000, received=2)])
    )
    job.catch_up(
        scans.receive(
            [make_scan(3, None, 1, "Delayed", received=25), late_scan, late_scan]
        )
    )
    assert_rows_equal(
        job.read(), [("Oslo", at(1), 2, 1, 0.5), ("Oslo", at(9_000), 1, 0, 0.0)]
    )
    assert_rows_equal(job.late_scans.read(), [late_scan])


def test_late_scan_merges_two_bursts(spark, scans, folder):
    job = DelayBursts(spark, folder)
    job.catch_up(
        scans.receive(
            [make_scan(1, "A", 1, "Delayed"), make_scan(2, "A", 3, "Delayed")]
        )
    )
    assert_rows_equal(
        job.read(), [("Oslo", at(1), at(1), 1, 1), ("Oslo", at(3), at(3), 1, 1)]
    )
    job.catch_up(scans.receive([make_scan(3, None, 2, "Delayed", received=900)]))
    assert_rows_equal(job.read(), [("Oslo", at(1), at(3), 3, 1)])


def test_stall_alert_is_raised_resolved_and_retracted(spark, scans, folder):
    job = StalledParcels(spark, folder)
    job.catch_up(
        scans.receive([make_scan(1, "A", 1), make_scan(2, None, None, received=49)])
    )
    assert_rows_equal(job.read(), [])
    job.catch_up(scans.receive([make_scan(3, None, None, received=49.01)]))
    assert_rows_equal(job.read(), [(1, "A", "Oslo", at(1), None)])
    job.catch_up(scans.receive([make_scan(4, "A", 60, "Delivered")]))
    assert_rows_equal(job.read(), [(1, "A", "Oslo", at(1), at(60))])
    job.catch_up(scans.receive([make_scan(5, "A", 30, received=500)]))
    assert_rows_equal(job.read(), [])


def test_deliveries_match_regardless_of_arrival_order(spark, shipments, scans, folder):
    job = DeliveryMatch(spark, folder)
    job.catch_up(
        shipments.receive([make_shipment("A")]),
        scans.receive([make_scan(1, "B", 72, "Delivered")]),
    )
    assert_rows_equal(job.read(), [("A", at(0), None, False)])
    job.catch_up(shipments.receive([make_shipment("B")]), scans.stream)
    for scan_id, hour in enumerate([72, 5, 73, -1], start=2):
        job.catch_up(
            shipments.stream,
            scans.receive([make_scan(scan_id, "A", hour, "Delivered")]),
        )
    assert_rows_equal(
        job.read(), [("A", at(0), at(5), True), ("B", at(0), at(72), True)]
    )


def test_each_batch_is_invoiced_at_processing_time_surcharge(spark, shipments, folder):
    fuel_index = [("EU_WEST", 1.0)]
    job = LiveInvoicing(
        spark, folder, lambda: create_df(spark, fuel_index, schemas.FUEL_INDEX)
    )
    null_region_shipment = make_shipment("C", region=None, shipped_at=None)
    job.catch_up(shipments.receive([make_shipment("A"), null_region_shipment]))
    fuel_index[0] = ("EU_WEST", 2.0)
    job.catch_up(
        shipments.receive(
            [make_shipment("A"), make_shipment("B"), null_region_shipment]
        )
    )
    assert_rows_equal(
        job.read().select("package_id", "total_invoice"), [("A", 21.0), ("B", 22.0)]
    )
    assert_rows_equal(job.unpriced.read(), [null_region_shipment])


def test_unpriced_shipment_is_billed_once_when_surcharge_becomes_available(
    spark, shipments, folder
):
    fuel_index = []
    job = LiveInvoicing(
        spark, folder, lambda: create_df(spark, fuel_index, schemas.FUEL_INDEX)
    )
    unmatched_shipment = make_shipment("I", region="EU_ISLES")
    job.catch_up(shipments.receive([make_shipment("A"), unmatched_shipment]))
    assert_rows_equal(job.read(), [])

    fuel_index.append(("EU_WEST", 1.0))
    with stopping_at_marker(0):
        job.catch_up(shipments.stream)
    job.catch_up(shipments.stream)
    fuel_index.clear()
    job.catch_up(shipments.receive([make_shipment("A"), make_shipment("B")]))
    fuel_index.append(("EU_WEST", 2.0))
    job.catch_up(shipments.receive([make_shipment("B")]))
    assert_rows_equal(
        job.read().select("package_id", "total_invoice"), [("A", 21.0), ("B", 22.0)]
    )
    assert_rows_equal(job.unpriced.read(), [unmatched_shipment])


def test_job_runs_with_processing_time_trigger(spark, shipments, folder):
    job = LiveDelayReport(spark, folder)
    query = job.start(shipments.stream, every="100 milliseconds")
    try:
        for expected_count in (1, 2):
            shipments.receive([make_shipment()])
            query.processAllAvailable()
            assert_rows_equal(job.read(), [("Oslo", expected_count, 20.0, at(0))])
    finally:
        query.stop()
