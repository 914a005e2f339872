"""Export each region's shipments to a separate location to support data residency policies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from waybill import domain, schemas
from waybill.functions.money import exact_sum

UNASSIGNED = "UNASSIGNED"
AREAS = (*domain.REGIONS, UNASSIGNED)


def area() -> Column:
    """Return the row's region if it is valid, otherwise `UNASSIGNED`."""
    return when(col("region").isin(*domain.REGIONS), col("region")).otherwise(
        UNASSIGNED
    )


def get_area_path(folder: str, name: str) -> str:
    """Return an area's partition path, which can be read as a standalone Parquet dataset."""
    if name not in AREAS:
        raise ValueError(f"Unknown area {name!r}; choose from {', '.join(AREAS)}")
    return f"{folder}/areas/area={name}"


def export_areas(history: DataFrame, folder: str) -> None:
    """Write all area partitions in one pass without a shuffle, overwriting any previous export."""
    df = history.select(*schemas.HISTORY_COLUMNS, area().alias("area"))
    writer = df.write.option("partitionOverwriteMode", "static").partitionBy("area")
    writer.parquet(f"{folder}/areas", mode="overwrite")


def export_area(history: DataFrame, folder: str, name: str) -> None:
    """Write or overwrite one area partition. Each area may use a different storage system."""
    df = history.where(area() == name).select(*schemas.HISTORY_COLUMNS)
    df.write.parquet(get_area_path(folder, name), mode="overwrite")


def summarise_exported_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row and parcel counts, total cost and time range per area from the exported files."""
    exported_df = spark.read.schema(f"{schemas.HISTORY}, area string").parquet(
        f"{folder}/areas"
    )
    return exported_df.groupBy("area").agg(
        count("*").alias("row_count"),
        count_distinct("package_id").alias("parcels"),
        exact_sum("shipping_cost").alias("cost_total"),
        F.min("shipped_at").alias("first_shipped_at"),
        F.max("shipped_at").alias("last_shipped_at"),
    )
