"""Billing close: apply corrections, then bill each parcel once or hold it with a reason."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    size,
    when,
    zeroifnull,
)

from waybill import schemas
from waybill.billing.invoices import invoice_amount_columns
from waybill.billing.rate_history import build_rate_periods, with_rate
from waybill.functions.money import to_hundredths
from waybill.functions.time import month_start
from waybill.history import corrections
from waybill.history.deduplicate import get_latest_reports
from waybill.history.regions import region_mapping, with_region
from waybill.operators.joins import lookup_join
from waybill.sources.catalog import Lakehouse
from waybill.sources.storage import snapshot

_REQUIRED_COLUMNS = (
    "account_id",
    "shipping_cost",
    "region",
    "shipped_at",
    "fuel_surcharge",
)


@dataclass(frozen=True)
class Sources:
    """Names of the tables read by the billing close."""

    history: str = "shipping_history"
    corrections: str = "shipping_corrections"
    cities: str = "city_list"
    region_members: str = "region_members"
    surcharge_changes: str = "surcharge_changes"


@dataclass(frozen=True)
class Targets:
    """Names of the tables overwritten by the billing close."""

    lines: str = "invoice_lines"
    held: str = "held_parcels"
    totals: str = "monthly_totals"


def close_books(
    lakehouse: Lakehouse, sources: Sources = Sources(), targets: Targets = Targets()
) -> DataFrame:
    """Bill each parcel at its destination's surcharge as of ship time and return the published totals.

    The region recorded by the sender is ignored. Unbillable parcels are held, with their null
    required columns listed in `lacks`. Nothing is published until all three tables are staged and
    the invoice line and held parcel counts sum to the parcel count after corrections.
    """
    read = lakehouse.read
    parcels = snapshot(
        resolve_current_parcels(read(sources.history), read(sources.corrections))
    )
    mapping = region_mapping(read(sources.cities), read(sources.region_members))
    parcels_with_region = with_region(parcels.drop("region"), mapping)
    parcels_with_rate = with_rate(
        parcels_with_region, build_rate_periods(read(sources.surcharge_changes))
    )

    null_columns = array_compact(
        array(*[when(col(name).isNull(), name) for name in _REQUIRED_COLUMNS])
    )
    parcel_columns = (
        "package_id",
        "account_id",
        "destination_city",
        "region",
        "shipped_at",
    )
    validated = parcels_with_rate.select(
        *parcel_columns, *invoice_amount_columns(), null_columns.alias("lacks")
    )
    lines = lakehouse.draft(
        targets.lines, validated.where(size("lacks") == 0).drop("lacks")
    )
    held = lakehouse.draft(
        targets.held, validated.where(size("lacks") > 0).drop("total_invoice")
    )
    lines.check_row_count(parcels.count() - held.rows.count())
    totals = lakehouse.draft(
        targets.totals, _aggregate_monthly_totals(lines.rows, held.rows)
    )

    lakehouse.publish(lines)
    lakehouse.publish(held)
    return lakehouse.publish(totals)


def resolve_current_parcels(
    history: DataFrame, correction_feed: DataFrame
) -> DataFrame:
    """Return one row per parcel: its latest correction, falling back to its latest report.

    Parcels whose latest correction is a delete are dropped.
    """
    corrected_ids = correction_feed.where(corrections.is_applicable()).select(
        "package_id"
    )
    uncorrected = get_latest_reports(
        lookup_join(history, corrected_ids, ["package_id"], "left_anti")
    )
    latest_corrections = corrections.get_latest_corrections(correction_feed)
    upserts = latest_corrections.where(col("change_type") == corrections.UPSERT)
    columns = schemas.HISTORY_COLUMNS
    return uncorrected.select(*columns).union(upserts.select(*columns))


def _aggregate_monthly_totals(lines: DataFrame, held: DataFrame) -> DataFrame:
    def sum_amount(cents: Column) -> Column:
        return zeroifnull(F.sum(cents)) / 100

    base_cents = to_hundredths("base_rate")
    surcharge_cents = to_hundredths("fuel_surcharge")
    held_without_amounts = held.select("account_id", "shipped_at", "lacks")
    return (
        lines.unionByName(held_without_amounts, allowMissingColumns=True)
        .groupBy("account_id", month_start(col("shipped_at")).alias("ship_month"))
        .agg(
            count("base_rate").alias("billed"),
            count("lacks").alias("held"),
            sum_amount(base_cents).alias("base_total"),
            sum_amount(surcharge_cents).alias("surcharge_total"),
            sum_amount(base_cents + surcharge_cents).alias("invoice_total"),
        )
    )
