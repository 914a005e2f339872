"""Generate synthetic shipment datasets of any size for demos and load tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from waybill import domain, schemas
from waybill.functions import draws
from waybill.functions.shipments import package_id
from waybill.operators.joins import make_join_hint
from waybill.operators.ordered import OrderedGroups
from waybill.sources.storage import checkpoint

_ROWS_PER_TASK = 2_000_000

# Costs cycle through 10, 11, ... 59.
_MIN_CYCLIC_COST = 10
_NUM_CYCLIC_COSTS = 50


def generate_seeded_history(
    mapping: DataFrame, num_rows: int = 10_000, seed: int = 42
) -> DataFrame:
    """Generate random shipments between a region mapping's listed cities, priced by the tariff.

    Lane, status, weight and extra charge are sampled uniformly and independently, except that
    origin and destination always differ. Each row is deterministic given the seed and row number.
    """
    listed_cities = mapping.where("listed").select("city", "region")
    cities = checkpoint(
        OrderedGroups.single(listed_cities, ["city"]).with_row_number("city_no").rows
    )
    city_count = cities.count()
    if city_count < 2:
        raise ValueError(
            f"A shipment needs two cities, but only {city_count} are listed"
        )

    def sample_uniform(salt: str) -> Column:
        return draws.random_unit(seed, salt, "id")

    origin_index = draws.random_index(sample_uniform("origin"), city_count)
    status_index = draws.random_index(sample_uniform("status"), len(domain.STATUSES))
    weight = _round_to_hundredths(
        draws.scale_to_range(
            sample_uniform("weight"), domain.MIN_WEIGHT_KG, domain.MAX_WEIGHT_KG
        )
    )
    extra_charge = draws.scale_to_range(
        sample_uniform("extra"), 0, float(domain.MAX_EXTRA_CHARGE)
    )
    cost = float(domain.BASE_FEE) + float(domain.PRICE_PER_KG) * weight + extra_charge
    parcels = _partitioned_range(mapping.sparkSession, 1, num_rows).select(
        package_id(col("id")).alias("package_id"),
        origin_index.alias("origin"),
        draws.random_index_excluding(
            sample_uniform("destination"), origin_index, city_count
        ).alias("destination"),
        draws.item_at(domain.STATUSES, status_index).alias("status"),
        weight.alias("weight_kg"),
        _round_to_hundredths(cost).alias("shipping_cost"),
    )

    hint = make_join_hint(cities)
    city_index = col("city_no") - 1
    origins = cities.select(
        city_index.alias("origin"), col("city").alias("origin_city")
    )
    destinations = cities.select(
        city_index.alias("destination"), col("city").alias("destination_city"), "region"
    )
    shipments = parcels.join(hint(origins), "origin").join(
        hint(destinations), "destination"
    )
    return shipments.select(*schemas.SHIPMENT_COLUMNS)


def generate_cyclic_shipments(spark: SparkSession, num_rows: int = 1_000) -> DataFrame:
    """Generate shipments that cycle through regions and costs, so totals are predictable."""
    row_id = col("id")
    return _partitioned_range(spark, 0, num_rows).select(
        package_id(row_id, digits=1).alias("package_id"),
        draws.item_at(domain.REGIONS, row_id % len(domain.REGIONS)).alias("region"),
        (row_id % _NUM_CYCLIC_COSTS + _MIN_CYCLIC_COST).alias("shipping_cost"),
    )


def _partitioned_range(spark: SparkSession, start: int, count: int) -> DataFrame:
    if count < 0:
        raise ValueError(f"Cannot make {count} rows")
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    return spark.range(start, start + count, numPartitions=num_partitions)


def _round_to_hundredths(value: Column) -> Column:
    return rint(value * 100) / 100
