"""Surcharge rate history, derived from rate change events.

A change applies from `effective_at`, but may be recorded later, at `recorded_at`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    greatest,
    lag,
    struct,
    when,
    zeroifnull,
)

from waybill.billing.invoices import invoice_amount_columns, rebilling_aggregates
from waybill.functions.money import to_hundredths
from waybill.functions.time import month_start
from waybill.operators.ordered import OrderedGroups
from waybill.operators.periods import period_join
from waybill.sources.storage import checkpoint


def get_latest_rate_changes(changes: DataFrame, *keys: Column) -> DataFrame:
    """Return the latest rate change per region and `keys`, as a `change` struct.

    Changes are ordered by `effective_at`, then `recorded_at`. Rows with a null region or
    surcharge are ignored.
    """
    change = struct("effective_at", "recorded_at", "change_id", "fuel_surcharge")
    valid_changes = changes.dropna(subset=["region", "fuel_surcharge"])
    return valid_changes.groupBy("region", *keys).agg(F.max(change).alias("change"))


def build_rate_periods(changes: DataFrame, as_then_known: bool = False) -> DataFrame:
    """Build and checkpoint each region's contiguous rate periods (`valid_from` to `valid_to`).

    Consecutive periods with the same rate are merged, and the last period is open-ended. With
    `as_then_known`, a change applies only once it is recorded, which reproduces the billed rates.
    """
    start = (
        greatest("effective_at", "recorded_at")
        if as_then_known
        else col("effective_at")
    )
    change_points = get_latest_rate_changes(changes, start.alias("valid_from"))
    amount = col("in_force.fuel_surcharge")
    periods = (
        OrderedGroups.of(change_points, ["region"], ["valid_from"])
        .with_running_max("in_force", col("change"))
        .with_previous("before", "in_force")
        .where(~amount.eqNullSafe(col("before.in_force.fuel_surcharge")))
        .with_next("after", "valid_from")
        .rows
    )
    valid_to = col("after.valid_from").alias("valid_to")
    return checkpoint(periods.select("region", "valid_from", valid_to, amount))


def count_shipments_per_period(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Return each rate period with its shipment count in `shipments`."""
    periods = build_rate_periods(changes)
    counts = (
        period_join(history, periods, ["region"], "shipped_at")
        .groupBy("region", "valid_from")
        .agg(count("*").alias("shipments"))
    )
    return periods.join(counts, ["region", "valid_from"], "left").fillna(
        {"shipments": 0}
    )


def with_rate(
    history: DataFrame, periods: DataFrame, name: str = "fuel_surcharge"
) -> DataFrame:
    """Add the surcharge in effect at `shipped_at` as column `name`; null if no period matches."""
    rates = periods.withColumnRenamed("fuel_surcharge", name)
    rated = period_join(history, rates, ["region"], "shipped_at", "left")
    return rated.drop("valid_from", "valid_to")


def price_at_ship_time(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Price each shipment using the surcharge in effect at `shipped_at`."""
    rated = with_rate(history, build_rate_periods(changes))
    return rated.select("package_id", "region", "shipped_at", *invoice_amount_columns())


def compute_backdated_rebilling(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute billing adjustments for backdated rate changes, per account and region.

    Compares the billed rate, as known at ship time, with the rate due after late-arriving changes
    are applied. A missing rate is treated as zero.
    """
    rated = with_rate(history, build_rate_periods(changes), "due")
    rated = with_rate(rated, build_rate_periods(changes, as_then_known=True), "billed")
    billed = zeroifnull(to_hundredths("billed"))
    due = zeroifnull(to_hundredths("due"))
    rebilled = rated.where(billed != due)
    return rebilled.groupBy("account_id", "region").agg(
        *rebilling_aggregates(billed, due)
    )


def compute_monthly_change_effects(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute monthly surcharge totals per region and decompose the month-over-month change.

    `volume_effect` is the change in parcel count at the previous month's mean rate; `rate_effect`
    is the remainder.
    """
    monthly_totals = (
        period_join(history, build_rate_periods(changes), ["region"], "shipped_at")
        .groupBy("region", month_start(col("shipped_at")).alias("ship_month"))
        .agg(
            count("*").alias("parcels"),
            F.sum(to_hundredths("fuel_surcharge")).alias("cents"),
        )
    )
    prev_row = lag(struct("ship_month", "parcels", "cents")).over(
        Window.partitionBy("region").orderBy("ship_month")
    )
    prev_month = when(prev_row["ship_month"] == add_months("ship_month", -1), prev_row)

    # Cast to decimal because multiplying a total by a count can overflow a bigint.
    factors = ("parcels", "cents", "old.parcels", "old.cents")
    parcels, cents, prev_parcels, prev_cents = (
        col(name).cast("decimal(18,0)") for name in factors
    )

    def to_effect_amount(numerator: Column) -> Column:
        return numerator.cast("double") / col("old.parcels") / 100

    return monthly_totals.withColumn("old", prev_month).select(
        "region",
        "ship_month",
        "parcels",
        (col("cents") / 100).alias("surcharge_total"),
        to_effect_amount((parcels - prev_parcels) * prev_cents).alias("volume_effect"),
        to_effect_amount(cents * prev_parcels - prev_cents * parcels).alias(
            "rate_effect"
        ),
    )
