"""Account-level billing: statements, revenue rankings and adjustments."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit, try_divide, when

from waybill.billing.invoices import (
    get_billable_shipments,
    aggregate_billable_totals,
    rebilling_aggregates,
)
from waybill.functions.money import to_hundredths
from waybill.functions.time import month_start
from waybill.history import corrections
from waybill.history.regions import with_region
from waybill.operators.joins import lookup_join
from waybill.operators.ordered import OrderedGroups
from waybill.sources.catalog import Lakehouse
from waybill.sources.storage import checkpoint


def build_monthly_statements(history: DataFrame, fuel_index: DataFrame) -> DataFrame:
    """Return billable totals per account and calendar month, with each account's running total."""
    monthly_totals = aggregate_billable_totals(
        history.dropna(subset=["account_id", "shipped_at"]),
        fuel_index,
        "account_id",
        month_start(col("shipped_at")).alias("ship_month"),
    )
    running_window = Window.partitionBy("account_id").orderBy("ship_month")
    return monthly_totals.select(
        "account_id",
        "ship_month",
        col("lines").alias("parcels"),
        (col("base_cents") / 100).alias("base_total"),
        (col("surcharge_cents") / 100).alias("surcharge_total"),
        (col("invoice_cents") / 100).alias("invoice_total"),
        (F.sum("invoice_cents").over(running_window) / 100).alias("running_total"),
    )


def store_statements(
    statements: DataFrame,
    lakehouse: Lakehouse,
    month: date | None = None,
    table: str = "statements",
) -> DataFrame:
    """Write statements partitioned by month and return the table.

    If `month` is given, overwrite only that partition.
    """
    # Rebalance by month to avoid a small file per task and month; large months are still split.
    statements = statements.hint("rebalance", "ship_month")
    if month is None:
        return lakehouse.replace(table, statements, partition_by="ship_month")
    partition_value = month.replace(day=1).isoformat()
    return lakehouse.replace_partition(table, statements, "ship_month", partition_value)


def compute_revenue_concentration(
    history: DataFrame, fuel_index: DataFrame
) -> DataFrame:
    """Rank all accounts by billable total and compute the cumulative revenue share at each rank."""
    totals = aggregate_billable_totals(
        history.dropna(subset="account_id"), fuel_index, "account_id"
    )
    revenue = col("invoice_cents")
    accounts = totals.select(
        "account_id", "surcharge_cents", revenue, (-revenue).alias("falling")
    )
    return (
        OrderedGroups.single(accounts, ["falling", "account_id"])
        .with_row_number("revenue_rank")
        .with_running_sum("cents_so_far", revenue)
        .with_total("all_cents", revenue)
        .rows.select(
            "account_id",
            (col("surcharge_cents") / 100).alias("surcharge_total"),
            (revenue / 100).alias("invoice_total"),
            "revenue_rank",
            try_divide("cents_so_far", "all_cents").alias("cumulative_share"),
        )
    )


def compute_correction_adjustments(
    history: DataFrame, correction_feed: DataFrame, fuel_index: DataFrame
) -> DataFrame:
    """Return the amounts `credited` and newly `charged` per account for corrected parcels.

    A correction that reassigns a parcel credits the old account and charges the new one.
    """
    billing_columns = ["account_id", "region", "shipping_cost"]
    changes = correction_feed.select(
        "package_id", "correction_id", "change_type", "changed_at", *billing_columns
    )
    latest_corrections = checkpoint(corrections.get_latest_corrections(changes))
    old_rows = lookup_join(
        history, latest_corrections.select("package_id"), ["package_id"], "left_semi"
    )
    new_rows = latest_corrections.where(col("change_type") == corrections.UPSERT)
    adjustment_rows = old_rows.select(
        *billing_columns, lit(False).alias("is_new")
    ).unionByName(new_rows.select(*billing_columns, lit(True).alias("is_new")))

    def sum_cents_if(condition: Column) -> Column:
        return F.sum(when(condition, col("invoice_cents")).otherwise(0))

    credited = sum_cents_if(~col("is_new"))
    charged = sum_cents_if(col("is_new"))
    return (
        get_billable_shipments(adjustment_rows, fuel_index)
        .groupBy("account_id")
        .agg(
            (credited / 100).alias("credited"),
            (charged / 100).alias("charged"),
            ((charged - credited) / 100).alias("adjustment"),
        )
    )


def compute_region_rebilling(
    history: DataFrame, mapping: DataFrame, fuel_index: DataFrame
) -> DataFrame:
    """Return each account's surcharge `billed_total` and `due_total` for shipments with a wrong region.

    A region's surcharge is the sum of its fuel index rows, as on the invoice, or zero if it has none.
    Shipments with a null cost are not billable in any region, so nothing is owed or refunded.
    """
    rates = fuel_index.groupBy("region").agg(F.sum(to_hundredths("fuel_surcharge")))
    billable = history.dropna(subset="shipping_cost")
    with_expected_region = with_region(billable, mapping, name="expected").dropna(
        subset="expected"
    )
    mismatched = with_expected_region.where(~equal_null("region", "expected"))
    for join_key, amount_col in (("region", "billed"), ("expected", "due")):
        mismatched = lookup_join(
            mismatched, rates.toDF(join_key, amount_col), [join_key], "left"
        ).fillna({amount_col: 0})
    return mismatched.groupBy("account_id").agg(
        *rebilling_aggregates(col("billed"), col("due"))
    )
