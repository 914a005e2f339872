"""Tests for the billing queries on small inputs with hand-computed expected results."""

from dataclasses import astuple
from datetime import date, datetime
from unittest import mock

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    make_correction,
    make_scan,
    make_shipment,
    write_dataset,
)
from waybill.billing import closing, credits, queries
from waybill.sources.catalog import RowCountMismatchError
from waybill.sources.dataset import Dataset

MARCH = date(2024, 3, 1)
WEST_FUEL_INDEX = [("EU_WEST", 5.0)]


def change(change_id, amount, effective, recorded=-999, region="EU_WEST"):
    return (change_id, region, amount, at(effective), at(recorded))


def test_revenue_rank_breaks_ties_by_account_and_includes_negative_revenue(run):
    costs = {9: 25.0, 2: 25.0, 5: -25.0, None: 999.0}
    rows = [
        make_shipment(account_id=account, shipping_cost=cost)
        for account, cost in costs.items()
    ]
    assert_rows_equal(
        run(
            queries.account_revenue_concentration,
            shipping_history=rows,
            fuel_index=WEST_FUEL_INDEX,
        ),
        [(2, 5.0, 30.0, 1, 0.75), (9, 5.0, 30.0, 2, 1.5), (5, 5.0, -20.0, 3, 1.0)],
    )


def test_correction_credits_all_old_rows_and_charges_new_row_once(run):
    rows = [
        make_shipment("A"),
        make_shipment("A"),
        make_shipment("B", account_id=None),
        make_shipment("C"),
    ]
    transfer = make_correction(2, "upsert", 5, "A", account_id=2, shipping_cost=7.0)
    corrections = [
        make_correction(1, "delete", 5, "A"),
        transfer,
        transfer,
        make_correction(9, "delete", 4, "A"),
    ]
    corrections += [
        make_correction(3, "delete", 1, "B"),
        make_correction(4, "UPSERT", 1, "C", shipping_cost=1.0),
    ]
    tables = {
        "shipping_history": rows,
        "shipping_corrections": corrections,
        "fuel_index": WEST_FUEL_INDEX,
    }
    assert_rows_equal(
        run(queries.correction_invoice_adjustments, **tables),
        [(1, 50.0, 0.0, -50.0), (2, 0.0, 12.0, 12.0), (None, 25.0, 0.0, -25.0)],
    )


RATE_CHANGES = [
    change(1, 1.0, 0),
    change(2, 1.0, 5),
    change(9, 7.0, 10, recorded=1),
    change(3, 8.0, 10, recorded=20),
    *[change(4, 2.0, 10, recorded=20)] * 2,
    change(5, None, 15),
    change(6, 9.0, 15, region=None),
]
TIMESTAMPED_SHIPMENTS = [
    make_shipment(shipped_at=at(hour)) for hour in (None, -1, 0, 9.99, 10, 20)
]


def test_validity_period_starts_only_when_amount_changes(run):
    assert_rows_equal(
        run(
            queries.surcharge_validity_periods,
            shipping_history=TIMESTAMPED_SHIPMENTS,
            surcharge_changes=RATE_CHANGES,
        ),
        [("EU_WEST", at(0), at(10), 1.0, 2), ("EU_WEST", at(10), None, 2.0, 2)],
    )


def test_shipment_is_priced_at_effective_rate_even_if_backdated(run):
    invoices = run(
        queries.invoices_at_ship_time,
        shipping_history=TIMESTAMPED_SHIPMENTS,
        surcharge_changes=RATE_CHANGES,
    )
    totals = {None: None, -1: None, 0: 21.0, 9.99: 21.0, 10: 22.0, 20: 22.0}
    expected = [(at(hour), total) for hour, total in totals.items()]
    assert_rows_equal(invoices.select("shipped_at", "total_invoice"), expected)


def test_rebills_only_shipments_sent_before_backdated_change_was_recorded(run):
    rows = [*TIMESTAMPED_SHIPMENTS, make_shipment(region="EU_SOUTH", account_id=None)]
    changes = [*RATE_CHANGES, change(7, 4.2, -1, recorded=1, region="EU_SOUTH")]
    assert_rows_equal(
        run(
            queries.backdated_surcharge_rebilling,
            shipping_history=rows,
            surcharge_changes=changes,
        ),
        [(1, "EU_WEST", 1, 7.0, 2.0, -5.0), (None, "EU_SOUTH", 1, 0.0, 4.2, 4.2)],
    )


def test_change_drivers_compare_only_consecutive_months(run):
    rows = [
        make_shipment(shipped_at=datetime(2024, month, 1))
        for month in (2, 2, 3, 3, 3, 5)
    ]
    changes = [change(1, 2.0, -999), change(2, 3.0, 0)]
    assert_rows_equal(
        run(
            queries.surcharge_change_drivers,
            shipping_history=rows,
            surcharge_changes=changes,
        ),
        [
            ("EU_WEST", date(2024, 2, 1), 2, 4.0, None, None),
            ("EU_WEST", MARCH, 3, 9.0, 2.0, 3.0),
            ("EU_WEST", date(2024, 5, 1), 1, 3.0, None, None),
        ],
    )


def test_late_and_overdue_parcels_are_credited_once(spark, tmp_path):
    rows = [
        make_shipment("on time"),
        *[make_shipment("late")] * 2,
        make_shipment("late", shipping_cost=3.0),
    ]
    rows += [
        make_shipment("overdue", shipping_cost=-4.0),
        make_shipment("young", shipped_at=at(1)),
    ]
    rows += [
        make_shipment("unbilled", region="EU_ISLES"),
        make_shipment("fine", account_id=2),
    ]
    delivery_hours = {"on time": 72, "late": 72.01, "overdue": -1, "fine": 1}
    scans = [
        make_scan(n, *delivery, "Delivered", received=73)
        for n, delivery in enumerate(delivery_hours.items())
    ]
    tables = {
        "shipping_history": rows,
        "parcel_scans": scans,
        "fuel_index": WEST_FUEL_INDEX,
    }
    data_dir = write_dataset(tmp_path, tables)
    assert_rows_equal(
        queries.late_delivery_credits(spark, data_dir), [(1, MARCH, 4, 1, 1, 20.0)]
    )

    data = Dataset(spark, data_dir)
    strict_sla_credits = credits.late_delivery_credits(
        data.history, data.scans, data.fuel_index, 48, 0.25
    )
    assert_rows_equal(strict_sla_credits, [(1, MARCH, 4, 2, 2, 15.0)])


def test_close_books_bills_or_holds_each_parcel_and_publishes_only_if_counts_reconcile(
    lakehouse, tmp_path
):
    rows = [
        make_shipment("A", region="EU_SOUTH"),
        make_shipment("A", shipped_at=None),
        make_shipment("gone"),
    ]
    rows += [
        make_shipment("B", destination_city="Atlantis"),
        make_shipment("C", account_id=None),
    ]
    tables = {
        "shipping_history": rows,
        "shipping_corrections": [
            make_correction(1, "delete", 1, "gone"),
            make_correction(
                2, "upsert", 1, "new", shipped_at=at(10), shipping_cost=0.1
            ),
        ],
        "region_members": [("Paris", "EU_WEST")],
        "surcharge_changes": RATE_CHANGES,
    }
    data = Dataset(lakehouse.spark, write_dataset(tmp_path, tables))
    for table in astuple(closing.Sources()):
        lakehouse.attach(table, data.path_of(table))
    expected_totals = [
        (1, MARCH, 2, 1, 20.1, 3.0, 23.1),
        (None, MARCH, 0, 1, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(closing.close_books(lakehouse), expected_totals)

    original_with_rate = closing.with_rate
    with mock.patch.object(
        closing, "with_rate", lambda *args: original_with_rate(*args).limit(0)
    ):
        with pytest.raises(RowCountMismatchError):
            closing.close_books(lakehouse)
    lines, held = (lakehouse.read(table) for table in ("invoice_lines", "held_parcels"))
    assert_rows_equal(
        lines.select("package_id", "total_invoice"), [("A", 21.0), ("new", 2.1)]
    )
    expected_missing = [("B", ["region", "fuel_surcharge"]), ("C", ["account_id"])]
    assert_rows_equal(held.select("package_id", "lacks"), expected_missing)
    assert_rows_equal(lakehouse.read("monthly_totals"), expected_totals)
