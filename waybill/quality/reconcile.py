"""Reconciliation checks between the shipment history and the tables that billing depends on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from waybill.functions.money import exact_sum
from waybill.functions.shipments import is_delayed, is_delivered
from waybill.operators.skew import aggregate_distinct


def check_surcharge_coverage(history: DataFrame, fuel_index: DataFrame) -> DataFrame:
    """Report, per region, the outcome of joining shipments to fuel surcharges.

    The `verdict` is `unused` (no shipments), `dropped` (no surcharge row), `repeated` (billed
    more than once), `no_amount` (null surcharge) or `ok`.
    """
    combined = history.select(
        "region", "shipping_cost", lit(True).alias("shipped")
    ).unionByName(
        fuel_index.withColumn("shipped", lit(False)), allowMissingColumns=True
    )
    region_stats = combined.groupBy("region").agg(
        count_if("shipped").alias("shipments"),
        count_if(~col("shipped")).alias("index_rows"),
        count("fuel_surcharge").alias("amounts"),
        exact_sum("shipping_cost").alias("base_total"),
    )
    line_count = when(col("region").isNull(), 0).otherwise(
        col("shipments") * col("index_rows")
    )
    verdict = (
        when(col("shipments") == 0, "unused")
        .when(line_count == 0, "dropped")
        .when(col("index_rows") > 1, "repeated")
        .when(col("amounts") == 0, "no_amount")
        .otherwise("ok")
    )
    return region_stats.select(
        "region",
        "shipments",
        "index_rows",
        line_count.alias("invoice_lines"),
        "base_total",
        verdict.alias("verdict"),
    )


def find_scan_discrepancies(history: DataFrame, scans: DataFrame) -> DataFrame:
    """Return one row per discrepancy between a parcel's scans and its history rows.

    The findings are `no_shipment`, `no_scans`, `delivery_unproven` and `delay_unreported`.
    """
    combined = history.select("package_id", "status").unionByName(
        scans.select("package_id", "status", "scan_id"), allowMissingColumns=True
    )
    is_history = col("scan_id").isNull()
    is_scan = col("scan_id").isNotNull()
    parcel_stats = aggregate_distinct(
        combined.dropna(subset="package_id"),
        ["package_id"],
        F.sum(when(is_history, col("count")).otherwise(0)).alias("history_rows"),
        count("scan_id").alias("scans"),
        (count_if(is_history & is_delivered()) > 0).alias("delivery_reported"),
        (count_if(is_scan & is_delivered()) > 0).alias("delivery_scanned"),
        (count_if(is_history & is_delayed()) > 0).alias("delay_reported"),
        (count_if(is_scan & is_delayed()) > 0).alias("delay_scanned"),
    )
    has_history = col("history_rows") > 0
    has_scans = col("scans") > 0
    conditions = {
        "no_shipment": ~has_history,
        "no_scans": ~has_scans,
        "delivery_unproven": has_scans
        & col("delivery_reported")
        & ~col("delivery_scanned"),
        "delay_unreported": has_history & col("delay_scanned") & ~col("delay_reported"),
    }
    finding = explode(array(*[when(cond, name) for name, cond in conditions.items()]))
    findings = parcel_stats.select(
        "package_id", finding.alias("finding"), "history_rows", "scans"
    )
    return findings.dropna(subset="finding")
