"""Entry points that run the billing jobs on a dataset directory."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from waybill.billing import accounts, closing, credits, invoices, rate_history, sampling
from waybill.sources.catalog import Lakehouse
from waybill.sources.dataset import Dataset


def invoice_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary invoice lines as a preview of the joined data."""
    data = Dataset(spark, data_dir)
    return invoices.invoice_lines(data.history, data.fuel_index).limit(10)


def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of 200 billed parcels per region."""
    data = Dataset(spark, data_dir)
    return sampling.draw_audit_sample(data.history, data.fuel_index)


def account_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's monthly statement, with a running total."""
    data = Dataset(spark, data_dir)
    statements = accounts.build_monthly_statements(data.history, data.fuel_index)
    return accounts.store_statements(statements, Lakehouse.scratch(spark))


def account_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by billable total, with their cumulative revenue share."""
    data = Dataset(spark, data_dir)
    return accounts.compute_revenue_concentration(data.history, data.fuel_index)


def correction_invoice_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's credit or debit from the shipment corrections."""
    data = Dataset(spark, data_dir)
    return accounts.compute_correction_adjustments(
        data.history, data.corrections, data.fuel_index
    )


def surcharge_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each region's surcharge validity periods, with the shipment count per period."""
    data = Dataset(spark, data_dir)
    periods = rate_history.count_shipments_per_period(
        data.surcharge_changes, data.history
    )
    return Lakehouse.scratch(spark).replace("surcharge_periods", periods)


def invoices_at_ship_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each shipment using the surcharge in effect at ship time."""
    data = Dataset(spark, data_dir)
    return rate_history.price_at_ship_time(data.history, data.surcharge_changes)


def backdated_surcharge_rebilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's credit or debit from backdated surcharge changes."""
    data = Dataset(spark, data_dir)
    return rate_history.compute_backdated_rebilling(
        data.history, data.surcharge_changes
    )


def surcharge_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month change in each region's surcharge total into volume and rate effects."""
    data = Dataset(spark, data_dir)
    return rate_history.compute_monthly_change_effects(
        data.history, data.surcharge_changes
    )


def late_delivery_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each account's monthly credit for parcels that missed the 72-hour delivery SLA."""
    data = Dataset(spark, data_dir)
    refunds = credits.late_delivery_credits(data.history, data.scans, data.fuel_index)
    return Lakehouse.scratch(spark).replace("late_delivery_credits", refunds)


def billing_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections, bill or hold each parcel once, and publish the monthly totals."""
    data = Dataset(spark, data_dir)
    lakehouse = Lakehouse.scratch(spark)
    for table in astuple(closing.Sources()):
        lakehouse.attach(table, data.path_of(table))
    return closing.close_books(lakehouse)
