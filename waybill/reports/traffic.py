"""Traffic volume by city and lane."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from waybill.functions.money import to_hundredths
from waybill.functions.shipments import has_plausible_weight
from waybill.functions.time import month_start
from waybill.sources.storage import checkpoint

_LANE_KEYS = ["origin_city", "destination_city"]

# Dimensions of the count-min sketch of lane frequencies.
_SKETCH_DEPTH, _SKETCH_WIDTH = 3, 2**16

# A HyperLogLog sketch of 2**14 registers takes at most 16 KB, for a standard error of 0.8%.
_REGISTER_BITS = 14
_MERGE_PARTITIONS = 128


def compute_flow_balance(shipments: DataFrame) -> DataFrame:
    """Compute outbound and inbound volume per city. A large `net_kg` means vehicles return empty.

    Shipments with implausible weights are included in parcel counts but not in weight totals.
    """
    endpoints = shipments.select(
        when(has_plausible_weight(), to_hundredths("weight_kg"))
        .otherwise(0)
        .alias("weight"),
        posexplode(array(*_LANE_KEYS)).alias("end", "city"),
    )
    is_origin = col("end") == 0
    sent_weight = F.sum(when(is_origin, col("weight")).otherwise(0))
    received_weight = F.sum(when(~is_origin, col("weight")).otherwise(0))
    return (
        endpoints.dropna(subset="city")
        .groupBy("city")
        .agg(
            count_if(is_origin).alias("sent"),
            count_if(~is_origin).alias("received"),
            (sent_weight / 100).alias("sent_kg"),
            (received_weight / 100).alias("received_kg"),
            ((sent_weight - received_weight) / 100).alias("net_kg"),
        )
    )


def find_heavy_lanes(shipments: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the lanes that carry more than `min_share` of all shipments, in bounded memory.

    The first pass builds a fixed-size count-min sketch. A lane is a candidate if all its buckets
    exceed the threshold, which catches every heavy hitter with few false positives. The second
    pass counts only the candidates, so the results are exact.
    """
    lanes = shipments.select(*_LANE_KEYS).dropna()
    buckets = [
        pmod(xxhash64(*_LANE_KEYS, lit(row)), _SKETCH_WIDTH) + row * _SKETCH_WIDTH
        for row in range(_SKETCH_DEPTH)
    ]
    sketch = checkpoint(lanes.select(explode(array(*buckets))).groupBy("col").count())
    threshold = min_share * (
        (sketch.agg(F.sum("count")).first()[0] or 0) // _SKETCH_DEPTH
    )
    heavy_buckets = (
        sketch.where(col("count") > threshold).agg(collect_list("col")).first()[0]
    )
    for bucket in buckets:
        lanes = lanes.where(bucket.isin(heavy_buckets))
    counts = lanes.groupBy(*_LANE_KEYS).agg(count("*").alias("shipments"))
    return counts.where(col("shipments") > threshold)


def parcel_sketches(scans: DataFrame) -> DataFrame:
    """Build a storable HyperLogLog `sketch` of the parcels scanned per city and month.

    The hub city is a hot key with a partial sketch in every task, so sketches are merged in two
    stages to avoid a single-task bottleneck.
    """
    month = month_start(col("scanned_at")).alias("scan_month")
    return (
        scans.dropna(subset=["package_id", "city", "scanned_at"])
        .select(
            "package_id",
            "city",
            month,
            (spark_partition_id() % _MERGE_PARTITIONS).alias("merger"),
        )
        .groupBy("city", "scan_month", "merger")
        .agg(hll_sketch_agg(xxhash64("package_id"), _REGISTER_BITS).alias("sketch"))
        .groupBy("city", "scan_month")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_distinct_parcels(sketches: DataFrame) -> DataFrame:
    """Estimate distinct `parcels` per city and month, plus a city total with a null month."""
    city_totals = sketches.groupBy("city").agg(hll_union_agg("sketch").alias("sketch"))
    return sketches.unionByName(city_totals, allowMissingColumns=True).select(
        "city", "scan_month", hll_sketch_estimate("sketch").alias("parcels")
    )
