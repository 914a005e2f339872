"""Percentiles and outliers of base shipping costs by origin."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from waybill.functions.shipments import (
    EXTRA_CHARGE_SCALE,
    extra_charge_units,
    has_plausible_weight,
)
from waybill.operators import quantiles
from waybill.operators.joins import lookup_join
from waybill.sources.storage import checkpoint

_ORIGIN_KEYS = ["origin_city"]


def compute_cost_percentiles(shipments: DataFrame) -> DataFrame:
    """Compute the exact min, p50, p90, p99 and max shipping cost per origin."""
    priced = shipments.dropna(subset="shipping_cost")
    cost_histogram = quantiles.build_histogram(
        priced, _ORIGIN_KEYS, col("shipping_cost")
    )
    return (
        quantiles.rank_histogram(cost_histogram, _ORIGIN_KEYS)
        .groupBy(*_ORIGIN_KEYS)
        .agg(
            F.sum("frequency").alias("priced"),
            F.min("value").alias("min_cost"),
            *[
                quantiles.continuous(percent).alias(f"p{percent}")
                for percent in (50, 90, 99)
            ],
            F.max("value").alias("max_cost"),
        )
    )


def find_cost_outliers(
    shipments: DataFrame, mad_threshold: int = 5, min_shipments: int = 5
) -> DataFrame:
    """Return shipments whose extra charge over the tariff is an outlier for their origin.

    An outlier is more than `mad_threshold` median absolute deviations (MAD, reported as `spread`)
    from the median. Both statistics are robust to the outliers themselves. Origins with fewer than
    `min_shipments` valid shipments are excluded.
    """
    charges = (
        shipments.dropna(subset=["origin_city", "shipping_cost"])
        .where(has_plausible_weight())
        .withColumn("extra", extra_charge_units())
    )
    charge_histogram = quantiles.build_histogram(charges, _ORIGIN_KEYS, col("extra"))
    medians = checkpoint(
        quantiles.rank_histogram(charge_histogram, _ORIGIN_KEYS)
        .where(col("population") >= min_shipments)
        .groupBy(*_ORIGIN_KEYS)
        .agg(quantiles.discrete(50).alias("usual"))
    )
    deviations = lookup_join(charge_histogram, medians, _ORIGIN_KEYS).withColumn(
        "value", F.abs(col("value") - col("usual"))
    )
    origin_stats = checkpoint(
        quantiles.rank_histogram(deviations, _ORIGIN_KEYS)
        .groupBy(*_ORIGIN_KEYS, "usual")
        .agg(quantiles.discrete(50).alias("spread"))
    )
    is_outlier = F.abs(col("extra") - col("usual")) > mad_threshold * col("spread")
    return lookup_join(
        charges, origin_stats, _ORIGIN_KEYS, condition=is_outlier
    ).select(
        "package_id",
        "origin_city",
        "shipping_cost",
        (col("extra") / EXTRA_CHARGE_SCALE).alias("extra_charge"),
        (col("usual") / EXTRA_CHARGE_SCALE).alias("usual_extra"),
        (col("spread") / EXTRA_CHARGE_SCALE).alias("spread"),
    )
