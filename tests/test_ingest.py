"""Test ingestion from files on disk. The malformed lines are synthetic test data."""

import gzip
import os
import re
from unittest import mock

import pytest

from tests.support import (
    assert_rows_equal,
    drop_cached_blocks,
    get_file_mtimes,
    create_df,
    get_executed_plan,
    collect_rows,
    stopping_at_marker,
)
from waybill import schemas, settings
from waybill.ingest.landing import LandingFolder
from waybill.ingest.load import IncrementalLoad, load_and_report_delays, load_deliveries
from waybill.ingest.validation import HEADER, CheckedLines
from waybill.sources.catalog import RowCountMismatchError

VALID_LINE = 'P1,"Kraków, ""Old""",,EU_WEST,Delayed,1.5,20'
VALID_ROW = ("P1", 'Kraków, "Old"', None, "EU_WEST", "Delayed", 1.5, 20.0)


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing + 100%"
    (landing_dir / "sender").mkdir(parents=True)
    return landing_dir


def write_delivery(path, *lines, end="\n"):
    path.write_bytes("".join(line + end for line in lines).encode())


def test_loads_valid_lines_and_quarantines_invalid_lines(lakehouse, landing):
    write_delivery(
        landing / "a.csv", HEADER, VALID_LINE, "", "P2,,,,,1 kg,2", end="\r\n"
    )
    write_delivery(landing / "sender" / "a.csv", VALID_LINE, HEADER)
    write_delivery(landing / "empty.csv")
    (landing / "b c+d.csv").write_text(
        f"{HEADER}\n,,,,,,\n{VALID_LINE}", encoding="utf-8-sig"
    )
    (landing / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{VALID_LINE}\n".encode())
    )
    for _ in range(2):
        report_df = load_and_report_delays(lakehouse, str(landing), "parcels")
    assert_rows_equal(report_df, [(VALID_ROW[1], 3, 20.0)])
    assert_rows_equal(lakehouse.read("parcels"), [VALID_ROW] * 3)
    assert_rows_equal(
        lakehouse.read("parcels_quarantine"),
        [
            ("a.csv", 3, "bad_shape", ""),
            ("a.csv", 4, "bad_number", "P2,,,,,1 kg,2"),
            ("b c+d.csv", 2, "missing_id", ",,,,,,"),
            ("sender/a.csv", 1, "bad_header", VALID_LINE),
            ("sender/a.csv", 2, "bad_header", HEADER),
        ],
    )


def test_row_count_mismatch_raises_and_leaves_both_tables_unchanged(lakehouse, landing):
    write_delivery(landing / "a.csv", HEADER, VALID_LINE, VALID_LINE)
    load_deliveries(lakehouse, str(landing))
    write_delivery(landing / "b.csv", HEADER, VALID_LINE, "cut")
    original_shipments = CheckedLines.shipments
    with mock.patch.object(
        CheckedLines, "shipments", lambda lines: original_shipments(lines).limit(1)
    ):
        with pytest.raises(RowCountMismatchError):
            load_deliveries(lakehouse, str(landing))
    assert_rows_equal(lakehouse.read("shipping"), [VALID_ROW] * 2)
    assert_rows_equal(lakehouse.read("shipping_quarantine"), [])


def read_numbered_lines(folder):
    return folder.checked(folder.read()).lines.select(
        "file_name", "line_no", "line_text"
    )


def test_line_numbers_are_preserved_across_file_splits(spark, landing):
    lines = [f"line {line_no} " + "é" * (line_no % 40) for line_no in range(1, 501)]
    write_delivery(landing / "long.csv", *lines, end="\r\n")
    folder = LandingFolder(spark, str(landing))
    with settings.overridden(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        assert folder.read().select("block").distinct().count() > 20
        lines_df = read_numbered_lines(folder)
    assert not re.search(
        "InMemoryTableScan|FileScan text|RLIKE", get_executed_plan(lines_df)
    )

    # Executor loss clears the cache and changes how Spark splits subsequent file scans.
    drop_cached_blocks(spark)
    assert_rows_equal(
        lines_df, [("long.csv", *line) for line in enumerate(lines, start=1)]
    )


def test_chunked_delivery_round_trips(spark, landing):
    lines = [
        ("big/α 1%.csv", line_no, f"\N{BOM}line {line_no}\r")
        for line_no in range(1, 40)
    ]
    folder = LandingFolder(spark, str(landing))
    folder.restore(create_df(spark, lines[::-1], schemas.CSV_LINE), piece_lines=3)
    assert len(list(landing.rglob("*.txt"))) == 13
    assert_rows_equal(read_numbered_lines(folder), lines)


def test_arbitrary_file_names_and_line_numbers_round_trip(spark, landing):
    file_names = [
        "",
        " ",
        "..",
        "Αποστολές_Θεσσαλονίκης_Ιανουαρίου_τελική_έκδοση.csv",
        "x" * 5_000,
    ]
    lines = [
        (name, line_no, f"line {line_no}")
        for name in file_names
        for line_no in (0, 1, 5, 6, 9)
    ]
    folder = LandingFolder(spark, str(landing))
    folder.restore(create_df(spark, lines, schemas.CSV_LINE))
    assert_rows_equal(read_numbered_lines(folder), lines)


@pytest.mark.parametrize("stop", [0, 1, 2])
def test_incremental_load_ingests_each_file_exactly_once_after_crash(
    spark, landing, tmp_path, stop
):
    def create_job():
        return IncrementalLoad(spark, str(landing), str(tmp_path / "tables"))

    write_delivery(landing / "first.csv", HEADER, VALID_LINE, "cut")
    create_job().run()

    write_delivery(landing / "first.csv", "a finished file is never read again")
    write_delivery(landing / "resent.csv", HEADER, VALID_LINE, "cut")
    os.utime(landing / "resent.csv", (1e9, 1e9))
    with stopping_at_marker(stop):
        create_job().run()
    write_delivery(landing / "headless.csv", VALID_LINE)
    create_job().run()

    assert_rows_equal(
        create_job().shipments.read(),
        [(*VALID_ROW, "first.csv"), (*VALID_ROW, "resent.csv")],
    )
    assert len(collect_rows(create_job().quarantine.read())) == 3
    assert_rows_equal(
        create_job().ledger.read(),
        [
            ("first.csv", True, 3, 1, 20.0),
            ("resent.csv", True, 3, 1, 20.0),
            ("headless.csv", False, 1, 0, None),
        ],
    )
    mtimes_before = get_file_mtimes(tmp_path / "tables")
    create_job().run()
    assert get_file_mtimes(tmp_path / "tables") == mtimes_before
