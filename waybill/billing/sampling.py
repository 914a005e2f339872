"""Stratified sampling of billed parcels for invoice audits."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, greatest, lit, row_number

from waybill.billing.invoices import aggregate_billable_totals
from waybill.functions.draws import random_unit
from waybill.operators.joins import lookup_join
from waybill.sources.storage import checkpoint, snapshot


def draw_audit_sample(
    shipments: DataFrame, fuel_index: DataFrame, size: int = 200, seed: int = 42
) -> DataFrame:
    """Uniformly sample `size` billed parcels per region, or all of them if a region has fewer.

    Parcels are ranked by a seeded hash of their id and the lowest are selected, so the sample is
    deterministic. The sum of `billed_total * sample_weight` estimates the region's total.
    """
    parcels = snapshot(
        aggregate_billable_totals(shipments, fuel_index, "region", "package_id").select(
            "region", "package_id", (col("invoice_cents") / 100).alias("billed_total")
        )
    )
    populations = checkpoint(
        parcels.groupBy("region").agg(count("*").alias("population"))
    )

    # Pre-filter to likely candidates so the shuffle and sort stay small for any region size. The
    # probability that fewer than `size` rows pass is below 1e-21 (Meng, ICML 2013).
    expected_candidates = size + 10 * math.sqrt(size) + 100
    rank_window = Window.partitionBy("region").orderBy("lot", "package_id")
    weight = greatest(col("population") / size, lit(1.0))
    return (
        lookup_join(parcels, populations, ["region"])
        .withColumn("lot", random_unit(seed, "audit", "region", "package_id"))
        .where(col("lot") * col("population") <= expected_candidates)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= size)
        .select("region", "package_id", "billed_total", weight.alias("sample_weight"))
    )
