from datetime import date, datetime

import pytest

from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    create_df,
    get_executed_plan,
    collect_rows,
    get_sample_data_dir,
    make_shipment,
)
from waybill import schemas
from waybill.billing import accounts, queries, sampling
from waybill.billing.invoices import standard_fuel_index
from waybill.history.generate import generate_cyclic_shipments
from waybill.sources.dataset import Dataset


@pytest.mark.parametrize("query", [queries.invoices_at_ship_time])
def test_pricing_does_not_shuffle_or_broadcast_history(spark, query):
    plan = get_executed_plan(query(spark, get_sample_data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan
    assert "Exchange hashpartitioning" not in plan


def test_audit_sample_is_deterministic_for_given_seed(spark, either_route):
    dataset = Dataset(spark, get_sample_data_dir("sf0.01"))

    def collect_sample_keys(history_df, **options):
        sample_df = sampling.draw_audit_sample(
            history_df, dataset.fuel_index, **options
        )
        return {row[:2] for row in collect_rows(sample_df)}

    baseline = collect_sample_keys(dataset.history)
    assert (
        baseline
        == collect_sample_keys(dataset.history.repartition(7))
        != collect_sample_keys(dataset.history, seed=1)
    )
    assert baseline < collect_sample_keys(dataset.history, size=1_500)


def test_rerunning_month_overwrites_only_its_partition(spark, lakehouse):
    def write_statements(rows, month=None):
        history_df = create_df(spark, rows, schemas.HISTORY)
        statements_df = accounts.build_monthly_statements(
            history_df, standard_fuel_index(spark)
        )
        stored_df = accounts.store_statements(statements_df, lakehouse, month)
        return stored_df.select("ship_month", "parcels", "running_total")

    december = make_shipment(shipped_at=datetime(2023, 12, 31, 23, 59))
    january = make_shipment(shipped_at=datetime(2024, 1, 1))
    write_statements([december, january])
    december_partition = f"{lakehouse.folder_of('statements')}/ship_month=2023-12-01"
    mtimes_before = get_file_mtimes(december_partition)

    december_statement = (date(2023, 12, 1), 1, 26.1)
    result_df = write_statements([december, january, january], month=date(2024, 1, 15))
    assert_rows_equal(result_df, [december_statement, (date(2024, 1, 1), 2, 78.3)])
    assert_rows_equal(
        write_statements([december, december], month=date(2024, 1, 1)),
        [december_statement],
    )
    assert mtimes_before and get_file_mtimes(december_partition) == mtimes_before
