"""Tests for model accuracy on held-out data and for the absence of target leakage."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    collect_rows,
    get_sample_data_dir,
    make_shipment,
    fetch_sql_rows,
    write_dataset,
)
from waybill import equivalent_sql, schemas, settings
from waybill.models import (
    convergence,
    delay_risk,
    outlook,
    queries,
    segments,
    transit_time,
)
from waybill.models.queries import CUTOFF
from waybill.models.volume_forecast import forecast_volume
from waybill.sources.dataset import Dataset

SCALES = ["sf0.01", "sf0.1"]

TRANSIT_TIMES_SQL = """
    SELECT package_id, shipped_at, delivered_at,
           date_diff('microsecond', shipped_at, delivered_at) / 3600e6 AS actual_hours
    FROM (SELECT *, (
        SELECT min(scanned_at) FROM parcel_scans s
        WHERE s.package_id = h.package_id AND s.status = 'Delivered' AND scanned_at >= shipped_at
    ) AS delivered_at FROM shipping_history h)
"""


@pytest.mark.parametrize("scale", SCALES)
def test_delay_risk_meets_auc_and_calibration_thresholds(spark, scale):
    scored = (
        queries.delay_risk_model(spark, get_sample_data_dir(scale))
        .dropna(subset="delayed")
        .toPandas()
    )
    num_positive = scored.delayed.sum()
    num_negative = (~scored.delayed).sum()
    auc = (
        scored.risk.rank()[scored.delayed].mean() - (num_positive + 1) / 2
    ) / num_negative
    assert auc >= 0.62
    assert scored.risk.mean() == pytest.approx(scored.delayed.mean(), abs=0.05)


@pytest.mark.parametrize("scale", SCALES)
def test_transit_time_model_beats_median_baseline(spark, scale):
    sample_dir = get_sample_data_dir(scale)
    median_sql = f"SELECT median(actual_hours) FROM ({TRANSIT_TIMES_SQL}) WHERE delivered_at < '{CUTOFF}'"
    [(median,)] = fetch_sql_rows(sample_dir, median_sql)
    scored = queries.transit_time_model(spark, sample_dir).dropna().toPandas()
    mae = (scored.predicted_hours - scored.actual_hours).abs().mean()
    assert mae <= 0.92 * (median - scored.actual_hours).abs().mean()


def test_every_holdout_row_is_scored(spark, awkward_dir):
    holdout_filter = f"WHERE shipped_at >= '{CUTOFF}'"
    risk_df = queries.delay_risk_model(spark, awkward_dir)
    labels_sql = f"""
        SELECT package_id, origin_city, shipped_at, CASE WHEN status = 'Delayed' THEN true
            WHEN status IN ('Delivered', 'In-Transit') THEN false END AS delayed
        FROM shipping_history {holdout_filter}
    """
    assert_matches_sql(risk_df.drop("risk"), awkward_dir, labels_sql)
    assert all(0 <= row[-1] <= 1 for row in collect_rows(risk_df))

    transit_df = queries.transit_time_model(spark, awkward_dir)
    transit_sql = (
        f"SELECT * EXCLUDE delivered_at FROM ({TRANSIT_TIMES_SQL}) {holdout_filter}"
    )
    assert_matches_sql(transit_df.drop("predicted_hours"), awkward_dir, transit_sql)
    assert all(0 <= row[-1] < math.inf for row in collect_rows(transit_df))


def test_models_fall_back_to_defaults_without_training_data(spark, empty_dir, tmp_path):
    empty_dataset = Dataset(spark, empty_dir)
    model_dir = str(tmp_path)
    null_features_df = create_df(
        spark, [("A", *[None] * 6, datetime(2024, 5, 1), None)], schemas.HISTORY
    )
    delay_risk.train(empty_dataset.history, model_dir)
    transit_time.train(empty_dataset.history, empty_dataset.scans, CUTOFF, model_dir)
    assert_rows_equal(
        delay_risk.score(null_features_df, model_dir).select("risk"), [(0.5,)]
    )
    prediction_df = transit_time.score(
        null_features_df, empty_dataset.scans, CUTOFF, model_dir
    )
    assert_rows_equal(
        prediction_df.select("actual_hours", "predicted_hours"), [(None, 72.0)]
    )


def test_delay_risk_ignores_status_when_scoring(spark, awkward_dir, tmp_path):
    delay_risk.train(Dataset(spark, awkward_dir).history, str(tmp_path))
    status_variants = [
        make_shipment(status=status) for status in ("Delayed", "Delivered", None)
    ]
    scored = delay_risk.score(
        create_df(spark, status_variants, schemas.HISTORY), str(tmp_path)
    )
    assert len({row[-1] for row in collect_rows(scored)}) == 1


def sum_squared_errors(points, labels):
    return sum(
        points[labels == n].var(axis=0).sum() * sum(labels == n) for n in set(labels)
    )


def run_lloyd_kmeans(points, seed):
    centroids, labels = (
        np.random.default_rng(seed).choice(points, 4, replace=False),
        None,
    )
    while True:
        new_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels
        centroids = np.array([points[labels == n].mean(0) for n in np.unique(labels)])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_have_low_sse_and_are_deterministic(spark, scale):
    history = Dataset(spark, get_sample_data_dir(scale)).history
    rows = collect_rows(segments.segment_accounts(history))
    features = np.array([(math.log(row[1]), *row[2:5]) for row in rows])
    points = (features - features.mean(0)) / features.std(0)
    best_sse = min(
        sum_squared_errors(points, run_lloyd_kmeans(points, seed)) for seed in range(10)
    )
    assert {row[5] for row in rows} == {0, 1, 2, 3}
    assert (
        sum_squared_errors(points, np.array([row[5] for row in rows]))
        <= 1.25 * best_sse
    )
    with settings.overridden(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_rows_equal(segments.segment_accounts(history.repartition(5)), rows)


@pytest.mark.parametrize("accounts", [0, 1, 2, 6])
def test_accounts_with_identical_features_share_a_segment(spark, accounts):
    rows = [make_shipment(account_id=i) for i in range(accounts)]
    excluded_rows = [
        make_shipment(account_id=None),
        make_shipment(weight_kg=80.0),
        make_shipment(shipping_cost=None),
    ]
    result = segments.segment_accounts(
        create_df(spark, rows + excluded_rows, schemas.HISTORY)
    )
    assert_rows_equal(result, [(i, 1, 10.0, 20.0, 1.0, 0) for i in range(accounts)])


@pytest.mark.parametrize("scale", SCALES)
def test_volume_forecast_beats_trailing_mean_baseline(spark, scale):
    sample_dir = get_sample_data_dir(scale)
    daily_counts_sql = (
        "SELECT region, shipped_at::DATE, count(*) FROM shipping_history GROUP BY ALL"
    )
    trailing_mean_sql = f"""
        SELECT region, count(*) / 28 FROM shipping_history
        WHERE shipped_at >= DATE '{CUTOFF}' - 28 AND shipped_at < '{CUTOFF}' GROUP BY region
    """
    counts = {row[:2]: row[2] for row in fetch_sql_rows(sample_dir, daily_counts_sql)}
    means = dict(fetch_sql_rows(sample_dir, trailing_mean_sql))
    rows = collect_rows(queries.regional_volume_forecast(spark, sample_dir))
    assert len({row[:2] for row in rows}) == len(rows) == 84
    assert all(row[2] == counts.get(row[:2], 0) for row in rows)
    total_abs_error = sum(abs(forecast - actual) for *_, actual, forecast in rows)
    assert total_abs_error <= 0.85 * sum(
        abs(means[region] - actual) for region, _, actual, _ in rows
    )


def test_volume_forecast_does_not_leak_future_data(spark, data_dir):
    history = Dataset(spark, data_dir).history
    train_df = history.where(
        (col("shipped_at") < CUTOFF) & (col("region") != "EU_SOUTH")
    )
    baseline = collect_rows(forecast_volume(train_df, CUTOFF).drop("actual"))
    with_future_df = train_df.union(history.where(col("shipped_at") >= CUTOFF))
    assert_rows_equal(forecast_volume(with_future_df, CUTOFF).drop("actual"), baseline)
    assert all(0 <= forecast < math.inf for *_, forecast in baseline)
    assert [row[2] for row in baseline if row[0] == "EU_SOUTH"] == [0.0] * 28


def test_outlook_interval_coverage_on_holdout_month(spark):
    sample_dir = get_sample_data_dir("sf0.01")
    dataset = Dataset(spark, sample_dir)
    actual_bills_sql = f"""
        SELECT account_id, sum(shipping_cost + coalesce(fuel_surcharge, 0))
        FROM shipping_history h
        ASOF LEFT JOIN ({equivalent_sql.load("billing", "surcharge_validity_periods")}) p
            ON h.region = p.region AND shipped_at >= valid_from
        WHERE date_trunc('month', shipped_at) = '{CUTOFF}'
          AND account_id IS NOT NULL AND shipping_cost IS NOT NULL
        GROUP BY account_id
    """
    bills = outlook.forecast_account_bills(
        dataset.history, dataset.surcharge_changes, CUTOFF
    ).toPandas()
    actual_bills = dict(fetch_sql_rows(sample_dir, actual_bills_sql))
    actual = bills.account_id.map(actual_bills).fillna(0)
    assert 0.75 <= actual.between(bills.bill_low, bills.bill_high).mean() <= 0.95
    assert bills.bill.sum() == pytest.approx(actual.sum(), rel=0.1)

    backtest = queries.surcharge_outlook_backtest(spark, sample_dir).toPandas()
    num_covered = actual.between(bills.bill_low, bills.bill_high).sum()
    assert backtest.accounts.sum() == len({*bills.account_id, *actual_bills})
    assert backtest.actual_total.sum() == pytest.approx(sum(actual_bills.values()))
    assert (backtest.coverage * backtest.accounts).sum() == pytest.approx(num_covered)


def test_surcharge_forecast_uses_only_changes_announced_before_cutoff(spark):
    changes = [
        (1, "EU_WEST", 6.0, datetime(2024, 1, 1), datetime(2024, 1, 1)),
        (2, "EU_WEST", 9.0, datetime(2024, 4, 21), datetime(2024, 3, 31)),
        (3, "EU_WEST", 50.0, datetime(2024, 3, 1), datetime(2024, 4, 1)),
    ]
    forecast = outlook.forecast_surcharges(
        create_df(spark, changes, schemas.SURCHARGE_CHANGE), CUTOFF
    )
    assert_rows_equal(forecast, [("EU_WEST", CUTOFF, 7.0, 7.0, 7.0)])


def test_outlook_covers_every_account_with_valid_intervals(spark, data_dir):
    bills = queries.surcharge_outlook(spark, data_dir).toPandas()
    accounts_sql = """
        SELECT DISTINCT account_id FROM shipping_history
        WHERE account_id IS NOT NULL AND shipped_at IS NOT NULL AND shipping_cost IS NOT NULL
    """
    assert sorted(bills.account_id) == sorted(
        row[0] for row in fetch_sql_rows(data_dir, accounts_sql)
    )
    assert bills.notna().all(axis=None)
    assert bills.bill.between(bills.bill_low, bills.bill_high).all()
    assert bills.surcharge.between(bills.surcharge_low, bills.surcharge_high).all()
    assert np.allclose(bills.parcels * bills.surcharge, bills.surcharge_total)
    assert np.allclose(bills.base_total + bills.surcharge_total, bills.bill)
    assert (bills.parcels > 0).all()


def test_forecasts_include_old_shipments_and_low_volume_months(spark, tmp_path):
    rows = [make_shipment(shipped_at=datetime(2024, 3, 9))] * 1_000
    rows += [make_shipment(shipped_at=datetime(2024, 4, 2), account_id=2)]
    rows += [
        make_shipment(shipped_at=datetime(2021, 1, 1), account_id=3, region="EU_SOUTH")
    ]
    dataset_dir = write_dataset(tmp_path, {"shipping_history": rows})
    bills = queries.surcharge_outlook(spark, dataset_dir).where(
        "parcels > 0 AND bill > 0"
    )
    assert_rows_equal(
        bills.select("account_id", "forecast_month"),
        [(n, date(2024, 5, 1)) for n in (1, 2, 3)],
    )

    new_accounts_df = queries.surcharge_outlook_backtest(spark, dataset_dir).where(
        "parcels_from IS NULL"
    )
    assert_rows_equal(new_accounts_df, [(CUTOFF, None, 1, 0.0, 20.0, 20.0, 0.0)])
    south_forecast_df = queries.regional_volume_forecast(spark, dataset_dir).where(
        "region = 'EU_SOUTH'"
    )
    assert sum(row[-1] for row in collect_rows(south_forecast_df)) > 0


@pytest.mark.parametrize("query", [queries.delay_risk_model, queries.account_segments])
def test_fit_raises_when_not_converged(spark, monkeypatch, query):
    monkeypatch.setattr(convergence, "MAX_ITERATIONS", 1)
    with pytest.raises(convergence.ConvergenceError):
        query(spark, get_sample_data_dir("sf0.001"))
