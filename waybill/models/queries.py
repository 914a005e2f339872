"""Model queries over a dataset folder. Models train on data before a cutoff and score the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waybill.functions.time import timestamp_literal
from waybill.models import delay_risk, outlook, segments, tariff, transit_time
from waybill.models.volume_forecast import forecast_volume
from waybill.sources.dataset import Dataset
from waybill.sources.storage import create_scratch_folder

CUTOFF = date(2024, 4, 1)


def tariff_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's base fee and price per kilogram from the shipment history."""
    return tariff.fit_effective_tariffs(Dataset(spark, data_dir).history)


def delay_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train the delay risk model and score shipments on or after the cutoff."""
    history = Dataset(spark, data_dir).history
    folder = create_scratch_folder(spark, "models")
    delay_risk.train(
        history.where(col("shipped_at") < timestamp_literal(cutoff)), folder
    )
    return delay_risk.score(
        history.where(col("shipped_at") >= timestamp_literal(cutoff)), folder
    )


def transit_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train the transit time model and predict hours for shipments on or after the cutoff."""
    data = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "models")
    transit_time.train(data.history, data.scans, cutoff, folder)
    return transit_time.score(data.history, data.scans, cutoff, folder)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment accounts by shipment count, average weight, average cost and delay rate."""
    return segments.segment_accounts(Dataset(spark, data_dir).history)


def regional_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each region's daily shipments for four weeks."""
    return forecast_volume(Dataset(spark, data_dir).history, cutoff)


def surcharge_outlook(
    spark: SparkSession, data_dir: str, month: date | None = None
) -> DataFrame:
    """Forecast next month's surcharge and bill per account, with prediction intervals.

    `month` is any day in the forecast month. It defaults to the month after the latest shipment.
    """
    data = Dataset(spark, data_dir)
    month = month or outlook.month_after(outlook.get_latest_month(data.history))
    return outlook.forecast_account_bills(
        data.history, data.surcharge_changes, month.replace(day=1)
    )


def surcharge_outlook_backtest(
    spark: SparkSession, data_dir: str, month: date | None = None
) -> DataFrame:
    """Backtest the bill forecast on the latest month and report prediction interval coverage."""
    data = Dataset(spark, data_dir)
    month = month or outlook.get_latest_month(data.history)
    return outlook.backtest(data.history, data.surcharge_changes, month.replace(day=1))
