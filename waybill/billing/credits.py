"""Refunds for parcels that missed the delivery SLA."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    rint,
    struct,
    when,
)

from waybill.functions.money import to_hundredths
from waybill.functions.time import hours, timestamp_literal, month_start
from waybill.operators.joins import lookup_join
from waybill.sources.storage import snapshot
from waybill.tracking.deliveries import (
    PROMISED_HOURS,
    filter_delivery_scans,
    with_delivered_at,
)


def late_delivery_credits(
    history: DataFrame,
    scans: DataFrame,
    fuel_index: DataFrame,
    sla_hours: int = PROMISED_HOURS,
    refund_fraction: float = 1.0,
) -> DataFrame:
    """Return SLA breach counts and the resulting `credit_total` per account and month.

    Billed parcels are deduplicated to their latest report. A parcel is `late` if it was delivered
    after its deadline, and `overdue` if it is undelivered and the maximum `received_at` across all
    scans is past its deadline. The credit is `refund_fraction` of these parcels' positive base
    rates, excluding surcharges, rounded to the cent.
    """
    billed = history.dropna(subset=["account_id", "shipped_at", "shipping_cost"])
    billed = lookup_join(
        billed, fuel_index.dropna().select("region"), ["region"], "left_semi"
    )
    latest_report = F.max(struct("shipped_at", "shipping_cost", "account_id")).alias(
        "report"
    )
    parcels = snapshot(
        billed.groupBy("package_id").agg(latest_report).select("package_id", "report.*")
    )

    max_received_at = timestamp_literal(scans.agg(F.max("received_at")).first()[0])
    deadline = col("shipped_at") + hours(sla_hours)
    delivered_at = col("delivered_at")
    is_late = delivered_at > deadline
    is_overdue = delivered_at.isNull() & (max_received_at > deadline)
    refundable_cents = when(
        is_late | is_overdue, greatest(to_hundredths("shipping_cost"), lit(0))
    )
    return (
        with_delivered_at(parcels, filter_delivery_scans(scans))
        .groupBy("account_id", month_start(col("shipped_at")).alias("ship_month"))
        .agg(
            count("*").alias("parcels"),
            count_if(is_late).alias("late"),
            count_if(is_overdue).alias("overdue"),
            (rint(F.sum(refundable_cents) * float(refund_fraction)) / 100).alias(
                "credit_total"
            ),
        )
        .where(col("late") + col("overdue") > 0)
    )
