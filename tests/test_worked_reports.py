"""Tests for audits and reports on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    make_correction,
    create_df,
    make_scan,
    make_shipment,
)
from waybill import schemas
from waybill.history import queries as history
from waybill.history.versions import VersionedHistory
from waybill.ingest import queries as ingest
from waybill.models import queries as models
from waybill.quality import queries as quality
from waybill.reports import queries as reports
from waybill.tracking import queries as tracking

CITY_TABLES = {
    "city_list": [("Oslo",), ("Oslo",), ("Paris",), ("Rome",)],
    "region_members": [
        *[(city, "EU_WEST") for city in ("Paris", "Paris", "Nice", None)],
        *[(city, "EU_SOUTH") for city in ("Paris", "Rome", "Rome", "Nice", None)],
        ("Lund", "EU_NORTH"),
    ],
}


def csv_lines(**files):
    return [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def test_deduplicate_keeps_entire_latest_row_and_breaks_ties_by_code_point(run):
    latest = make_shipment("A", origin_city="oslo", shipping_cost=None)
    duplicates = [
        make_shipment("A"),
        make_shipment("A"),
        make_shipment("A", origin_city="z", shipped_at=None),
    ]
    result = run(
        history.shipping_deduplicate,
        shipping_history=[*duplicates, latest, make_shipment("a")],
    )
    assert_rows_equal(result, [(*latest, 4, 3), (*make_shipment("a"), 1, 1)])


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 1)])
def test_versioned_history_is_independent_of_batch_order(spark, tmp_path, order):
    batches = [
        [
            make_correction(1, "upsert", 10, "A", status="first"),
            make_correction(2, "upsert", 30, "A"),
        ],
        [make_correction(3, "delete", 20, "A"), make_correction(9, "review", 5, "A")],
        [make_correction(4, "upsert", 30, "A", status="last")],
    ]
    versions = VersionedHistory(spark, str(tmp_path))
    versions.load(
        create_df(spark, [make_shipment("A", status="loaded")] * 2, schemas.HISTORY)
    )
    for batch_index in order:
        versions.compact()
        versions.apply_corrections(
            create_df(spark, batches[batch_index], schemas.CORRECTION)
        )
    assert_rows_equal(
        versions.read().select(
            "status", "correction_id", "valid_from", "valid_to", "ended_by"
        ),
        [
            *[("loaded", None, None, at(10), "upsert")] * 2,
            ("first", 1, at(10), at(20), "delete"),
            ("last", 4, at(30), None, None),
        ],
    )
    versions.compact()
    for hour, statuses in {9: ["loaded"] * 2, 10: ["first"], 20: []}.items():
        assert_rows_equal(versions.as_of(at(hour)).select("status"), zip(statuses))


def test_type_inference_picks_narrowest_type_that_fits_all_values(run):
    lines = ["a,b,c,d,e", f'-1,1,{"9" * 19},1e3,', '"2",2.5,,1,""', "a,b,c,d,e", "x,x"]
    assert_rows_equal(
        run(ingest.csv_type_inference, shipping_csv=csv_lines(f=lines, g=['"a', "1"])),
        [
            ("f", 1, "a", 2, "bigint"),
            ("f", 2, "b", 2, "double"),
            ("f", 3, "c", 1, "double"),
            ("f", 4, "d", 2, "string"),
            ("f", 5, "e", 0, "string"),
        ],
    )


def test_resent_file_detection_requires_same_lines_in_same_order(run):
    lines = csv_lines(
        c="xy", a="xy", d="xy", swapped="yx", longer="xyy", p="xx", q="yy"
    )
    assert_rows_equal(
        run(ingest.csv_resent_files, shipping_csv=lines), [("c", "a", 2), ("d", "a", 2)]
    )


def test_overlap_audit_reports_only_cities_in_both_regions(run):
    overlaps = run(
        quality.region_overlap_audit,
        shipping_history=[make_shipment()] * 2,
        **CITY_TABLES,
    )
    assert_rows_equal(overlaps, [("Paris", 2), ("Nice", 0)])


def test_coverage_audit_reports_unlisted_and_defaulted_cities(run):
    rows = [make_shipment(destination_city="Nice"), make_shipment()]
    gaps = run(quality.region_coverage_audit, shipping_history=rows, **CITY_TABLES)
    assert_rows_equal(gaps, [("Nice", "unlisted", 1), ("Oslo", "defaulted", 0)])


def test_join_audit_classifies_each_region_by_first_matching_rule(run):
    rows = [
        make_shipment(region=name) for name in (None, "lost", "twice", "twice", "blank")
    ]
    rows += [make_shipment(region="fine", shipping_cost=None)]
    fuel_index = [
        (None, 1.0),
        ("idle", 1.0),
        ("twice", None),
        ("twice", None),
        ("blank", None),
    ]
    assert_rows_equal(
        run(
            quality.surcharge_join_audit,
            shipping_history=rows,
            fuel_index=[*fuel_index, ("fine", 0.0)],
        ),
        [
            (None, 1, 1, 0, 20.0, "dropped"),
            ("lost", 1, 0, 0, 20.0, "dropped"),
            ("idle", 0, 1, 0, None, "unused"),
            ("twice", 2, 2, 4, 40.0, "repeated"),
            ("blank", 1, 1, 1, 20.0, "no_amount"),
            ("fine", 1, 1, 1, None, "ok"),
        ],
    )


def test_reconciliation_reports_multiple_discrepancies_per_parcel(run):
    rows = [
        *[make_shipment("both", status="Delivered")] * 2,
        make_shipment("unseen", status="Delivered"),
    ]
    scans = [
        *[make_scan(1, "both", None, "Delayed")] * 2,
        make_scan(2, "stray", 1, "Delayed"),
        make_scan(3, None, 1),
    ]
    scans += [make_scan(4, "fine", 1, "Delayed")]
    tables = {"shipping_history": [*rows, make_shipment("fine")], "parcel_scans": scans}
    assert_rows_equal(
        run(quality.scan_history_reconciliation, **tables),
        [
            ("both", "delivery_unproven", 2, 1),
            ("both", "delay_unreported", 2, 1),
            ("unseen", "no_scans", 1, 0),
            ("stray", "no_shipment", 0, 1),
        ],
    )


def test_percentiles_use_linear_interpolation(run):
    rows = [
        make_shipment(shipping_cost=cost) for cost in (110.0, -10.0, 10.0, 0.0, None)
    ]
    assert_rows_equal(
        run(
            reports.cost_percentiles_by_origin,
            shipping_history=[*rows, make_shipment(origin_city=None)],
        ),
        [("Oslo", 4, -10.0, 5.0, 80.0, 107.0, 110.0), (None, 1, *[20.0] * 5)],
    )


def test_outliers_are_more_than_five_mads_from_lower_median(run):
    # The base tariff at 10 kg is 13. The median extra charge is 11, with a median absolute deviation (MAD) of 1.
    extra_charges = {"Oslo": (10, 10, 11, 12, 16, 16.01), "Rome": (1, 1, 1, 900)}
    rows = [
        make_shipment(origin_city=c, shipping_cost=13.0 + x)
        for c in extra_charges
        for x in extra_charges[c]
    ]
    outliers = run(reports.cost_outliers_by_origin, shipping_history=rows)
    assert_rows_equal(outliers, [("PKG-000001", "Oslo", 29.01, 16.01, 11.0, 1.0)])


def test_flow_balance_counts_all_rows_but_sums_only_valid_weights(run):
    rows = [
        make_shipment(weight_kg=0.25),
        make_shipment(weight_kg=75.01),
        make_shipment(destination_city="Oslo"),
    ]
    assert_rows_equal(
        run(
            reports.city_flow_balance,
            shipping_history=[*rows, make_shipment(origin_city=None)],
        ),
        [("Oslo", 3, 1, 10.25, 10.0, 0.25), ("Paris", 0, 3, 0.0, 10.25, -10.25)],
    )


def test_tariff_regression_fits_least_squares_line_when_defined(run):
    points = {
        "sloped": [(1.0, 5.0), (2.0, 7.0), (3.0, 6.0), (80.0, 9.0), (4.0, 4.7)],
        "flat": [(0.25, 4.71), (75.0, 4.71)],
        "upright": [(1.0, 5.0), (1.0, 188.25)],
    }
    rows = [
        make_shipment(region=r, weight_kg=x, shipping_cost=y)
        for r in points
        for x, y in points[r]
    ]
    assert_rows_equal(
        run(models.tariff_regression, shipping_history=rows),
        [
            ("sloped", 3, 5.0, 0.5, 0.25),
            ("flat", 2, 4.71, 0.0, None),
            ("upright", 2, *[None] * 3),
        ],
    )


def test_scan_is_late_only_when_lag_exceeds_one_day(run):
    scans = [
        make_scan(n, "A", 5, received=hour) for n, hour in enumerate((4, 5, 29, 29.5))
    ]
    audit = run(
        tracking.scanner_timing_audit,
        parcel_scans=[*scans, scans[3], make_scan(9, None, None)],
    )
    assert_rows_equal(audit, [("Oslo", 5, 1, 1, 1, 0, 88_200)])
