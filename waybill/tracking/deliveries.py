"""Match shipments to delivery scans and compute service-level metrics per lane."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from waybill.functions.shipments import is_delivered
from waybill.functions.time import MICROS_PER_HOUR, epoch_micros, micros_between
from waybill.operators import quantiles
from waybill.operators.ordered import OrderedGroups
from waybill.tracking.scans import is_traceable

PROMISED_HOURS = 72

_LANE_KEYS = ["origin_city", "destination_city"]


def filter_delivery_scans(scans: DataFrame) -> DataFrame:
    """Return `package_id` and `scanned_at` for traceable scans with a delivered status."""
    return scans.where(is_traceable() & is_delivered()).select(
        "package_id", "scanned_at"
    )


def with_delivered_at(
    shipments: DataFrame, deliveries: DataFrame, distinct: bool = False
) -> DataFrame:
    """Add `delivered_at`: the parcel's earliest delivery scan at or after `shipped_at`, if any.

    This is a forward as-of join. A `package_id` may have many shipments and many scans, so to avoid
    a many-to-many join, the inputs are unioned and a running max in reverse time order finds the
    next delivery. If `distinct` is true, shipments are deduplicated.
    """
    timeline = shipments.withColumn("is_shipment", lit(True)).unionByName(
        deliveries.withColumn("is_shipment", lit(False)), allowMissingColumns=True
    )
    timeline = timeline.withColumn(
        "age", -epoch_micros(coalesce("shipped_at", "scanned_at"))
    )
    delivery_struct = when(~col("is_shipment"), struct("age", "scanned_at"))
    order_columns = ["age", "is_shipment"]
    if distinct:
        order_columns += [
            name
            for name in shipments.columns
            if name not in ("package_id", "shipped_at")
        ]
    return (
        OrderedGroups.of(timeline, ["package_id"], order_columns, distinct)
        .with_running_max("nearest", delivery_struct)
        .rows.where("is_shipment")
        .select(*shipments.columns, col("nearest.scanned_at").alias("delivered_at"))
    )


def compute_lane_transit_times(history: DataFrame, scans: DataFrame) -> DataFrame:
    """Compute distinct shipment and delivery counts, and mean and exact median transit hours per lane."""
    shipments = history.select("package_id", *_LANE_KEYS, "shipped_at").dropna()
    matched = with_delivered_at(shipments, filter_delivery_scans(scans), distinct=True)
    transit_micros = micros_between(col("shipped_at"), col("delivered_at"))
    is_on_time = col("value") <= PROMISED_HOURS * MICROS_PER_HOUR
    return (
        quantiles.rank_histogram(
            quantiles.build_histogram(matched, _LANE_KEYS, transit_micros), _LANE_KEYS
        )
        .groupBy(*_LANE_KEYS)
        .agg(
            F.sum("frequency").alias("shipments"),
            F.max("population").alias("delivered"),
            quantiles.count_where(is_on_time).alias("within_72h"),
            (quantiles.mean() / MICROS_PER_HOUR).alias("avg_hours"),
            (quantiles.continuous(50) / MICROS_PER_HOUR).alias("median_hours"),
        )
    )
