"""History jobs that read a dataset folder and write their outputs to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from waybill import schemas
from waybill.functions.time import epoch_micros
from waybill.history import combine, deduplicate, generate, residency
from waybill.history.stored import StoredHistory
from waybill.history.versions import VersionedHistory
from waybill.operators.batches import split_into_batches
from waybill.sources import files
from waybill.sources.catalog import Lakehouse
from waybill.sources.dataset import Dataset
from waybill.sources.storage import create_scratch_folder


def cyclic_shipments_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export synthetic shipments with predictable totals, matching the legacy table's row count."""
    folder = create_scratch_folder(spark, "export")
    files.export(
        generate.generate_cyclic_shipments(
            spark, Dataset(spark, data_dir).legacy.count()
        ),
        folder,
    )
    return files.read_export(spark, folder, "csv", schemas.LEGACY_SHIPMENT)


def history_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history as CSV and Parquet, then read both back and return their union."""
    folder = create_scratch_folder(spark, "export")
    files.export(
        Dataset(spark, data_dir).history.select(*schemas.SHIPMENT_COLUMNS),
        folder,
        "both",
    )

    def read_back(file_format: str) -> DataFrame:
        df = files.read_export(spark, folder, file_format, schemas.SHIPMENT)
        return df.select(lit(file_format).alias("file_format"), "*")

    return read_back("csv").unionByName(read_back("parquet"))


def shipping_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history by parcel and write it to a table."""
    deduplicated = deduplicate.get_latest_reports(Dataset(spark, data_dir).history)
    return Lakehouse.scratch(spark).replace("parcels", deduplicated)


def shipping_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history table and merge the change feed into it in batches."""
    dataset = Dataset(spark, data_dir)
    history_table = StoredHistory(spark, create_scratch_folder(spark, "history"))
    history_table.load(dataset.history)
    for batch in split_into_batches(
        dataset.corrections, epoch_micros(col("changed_at")), 2
    ):
        history_table.apply_corrections(batch)
    history_table.compact()
    return history_table.read()


def shipment_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every shipment version with its validity period (SCD Type 2), in batches."""
    dataset = Dataset(spark, data_dir)
    history_table = VersionedHistory(spark, create_scratch_folder(spark, "history"))
    history_table.load(dataset.history)
    for batch in split_into_batches(dataset.corrections, col("correction_id"), 2):
        history_table.apply_corrections(batch)
    history_table.compact()
    return history_table.read()


def status_update_from_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history table and update shipment statuses from the tracking scans."""
    dataset = Dataset(spark, data_dir)
    history_table = StoredHistory(spark, create_scratch_folder(spark, "history"))
    history_table.load(dataset.history)
    return history_table.update_status(dataset.scans)


def regional_residency_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history to one location per region, and summarise each export."""
    folder = create_scratch_folder(spark, "residency")
    residency.export_areas(Dataset(spark, data_dir).history, folder)
    return residency.summarise_exported_areas(spark, folder)


def combine_shipment_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and the legacy shipments into one table."""
    dataset = Dataset(spark, data_dir)
    lakehouse = Lakehouse.scratch(spark)
    combine.load_source(lakehouse, "shipping_history", dataset.history)
    return combine.load_source(lakehouse, "legacy_shipments", dataset.legacy)
