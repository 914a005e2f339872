"""Combine shipments from sources with different schemas and id formats into one table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from waybill import schemas
from waybill.sources.catalog import Lakehouse


def load_source(
    lakehouse: Lakehouse, source: str, df: DataFrame, table: str = "all_shipments"
) -> DataFrame:
    """Overwrite one source's partition in the combined table, and return the full table.

    Columns are matched by name, and missing columns are filled with null. Ids are scoped to their
    `source_table`, so they are neither reformatted nor merged.
    """
    shipments = df.to(StructType.fromDDL(schemas.SHIPMENT))
    partition_df = shipments.select(lit(source).alias("source_table"), "*")
    return lakehouse.replace_partition(table, partition_df, "source_table", source)
