"""Ingestion jobs that run on the archived deliveries in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.ingest import load, profile
from waybill.ingest.landing import LandingFolder
from waybill.ingest.validation import CheckedLines
from waybill.operators.batches import split_into_batches
from waybill.sources.catalog import Lakehouse
from waybill.sources.dataset import Dataset
from waybill.sources.storage import create_scratch_folder


def shipping_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into a lakehouse table, rejecting invalid files and lines."""
    return load.load_deliveries(
        Lakehouse.scratch(spark), _restore_deliveries(spark, data_dir)
    )


def csv_to_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files, then rank their origins by delayed shipments."""
    folder = _restore_deliveries(spark, data_dir)
    return load.load_and_report_delays(Lakehouse.scratch(spark), folder)


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid line, with its file name, line number and rejection reason."""
    rejected = CheckedLines.of(Dataset(spark, data_dir).csv_lines).rejected()
    return Lakehouse.scratch(spark).replace("shipping_quarantine", rejected)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each delivered file."""
    return profile.infer_columns(Dataset(spark, data_dir).csv_lines)


def csv_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that were resent under a different name."""
    return profile.find_duplicate_files(Dataset(spark, data_dir).csv_lines)


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivered file exactly once over incremental runs, and return the ledger."""
    folder = create_scratch_folder(spark, "landing")
    job = load.IncrementalLoad(spark, folder, create_scratch_folder(spark, "tables"))
    for batch in split_into_batches(
        Dataset(spark, data_dir).csv_lines, F.hash("file_name"), 2
    ):
        LandingFolder(spark, folder).restore(batch)
        job.run()
    return job.ledger.read()


def _restore_deliveries(spark: SparkSession, data_dir: str) -> str:
    folder = create_scratch_folder(spark, "landing")
    LandingFolder(spark, folder).restore(Dataset(spark, data_dir).csv_lines)
    return folder
