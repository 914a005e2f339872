"""Invoice lines priced with the surcharges in the fuel index.

A line is a shipment joined to a fuel index row on an exact region match. The index has no unique
key: a missing region produces no line, and a region listed twice produces two. A line is billable
if its base rate and surcharge are both non-null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, struct

from waybill import domain
from waybill.functions.money import to_hundredths
from waybill.operators.joins import lookup_join


def standard_fuel_index(spark: SparkSession) -> DataFrame:
    """Build a fuel index from each region's standard surcharge."""
    rates = [
        struct(lit(region).alias("region"), lit(amount).alias("fuel_surcharge"))
        for region, amount in domain.STANDARD_SURCHARGES.items()
    ]
    return spark.tvf.inline(array(*rates))


def invoice_amount_columns() -> list[Column]:
    """Return the columns `base_rate`, `fuel_surcharge` and their unrounded sum, `total_invoice`."""
    base = col("shipping_cost")
    surcharge = col("fuel_surcharge")
    return [
        base.alias("base_rate"),
        surcharge,
        (base + surcharge).alias("total_invoice"),
    ]


def invoice_lines(shipments: DataFrame, fuel_index: DataFrame) -> DataFrame:
    """Return all invoice lines, including unbillable ones, regardless of shipment status."""
    lines = lookup_join(shipments, fuel_index, ["region"])
    return lines.select("package_id", "region", *invoice_amount_columns())


def get_billable_shipments(shipments: DataFrame, fuel_index: DataFrame) -> DataFrame:
    """Return one row per billable shipment, with its billable `lines` count and totals in cents.

    The totals are `base_cents`, `surcharge_cents` and `invoice_cents`. The fuel index is aggregated
    by region before the join, so duplicate regions increase the totals without fanning out rows.
    """
    rates = (
        fuel_index.dropna()
        .groupBy("region")
        .agg(
            count("*").alias("lines"),
            F.sum(to_hundredths("fuel_surcharge")).alias("surcharge_cents"),
        )
    )
    return (
        lookup_join(shipments.dropna(subset="shipping_cost"), rates, ["region"])
        .withColumn("base_cents", to_hundredths("shipping_cost") * col("lines"))
        .withColumn("invoice_cents", col("base_cents") + col("surcharge_cents"))
    )


def aggregate_billable_totals(
    shipments: DataFrame, fuel_index: DataFrame, *keys: Column | str
) -> DataFrame:
    """Sum the measures from `get_billable_shipments` by `keys`, keeping their column names."""
    measures = ("lines", "base_cents", "surcharge_cents", "invoice_cents")
    grouped = get_billable_shipments(shipments, fuel_index).groupBy(*keys)
    return grouped.agg(*[F.sum(name).alias(name) for name in measures])


def rebilling_aggregates(billed_cents: Column, due_cents: Column) -> list[Column]:
    """Return aggregates for rebilled shipments. A positive `adjustment` is owed by the customer."""
    return [
        count("*").alias("rebilled"),
        (F.sum(billed_cents) / 100).alias("billed_total"),
        (F.sum(due_cents) / 100).alias("due_total"),
        (F.sum(due_cents - billed_cents) / 100).alias("adjustment"),
    ]
