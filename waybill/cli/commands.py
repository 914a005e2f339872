"""CLI command handlers. Docstrings are used as help text, and returned DataFrames are printed."""

import os
from argparse import Namespace
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from waybill import schemas
from waybill.billing.accounts import build_monthly_statements, store_statements
from waybill.billing.closing import Sources, Targets, close_books
from waybill.billing.credits import late_delivery_credits
from waybill.billing.federation import SurchargeTable
from waybill.billing.invoices import standard_fuel_index
from waybill.history import residency
from waybill.history.build import build_and_export
from waybill.history.generate import generate_cyclic_shipments, generate_seeded_history
from waybill.history.regions import region_mapping
from waybill.history.standard_cities import standard_cities
from waybill.history.stored import StoredHistory
from waybill.history.versions import VersionedHistory
from waybill.ingest.load import IncrementalLoad, load_and_report_delays
from waybill.plans.full_run import FullRun
from waybill.registry import get_named_queries
from waybill.reports.stored import StoredShipments
from waybill.sources import files
from waybill.sources.catalog import Lakehouse
from waybill.sources.database import Database
from waybill.sources.dataset import Dataset
from waybill.streaming.delay_bursts import DelayBursts
from waybill.streaming.delivery_match import DeliveryMatch
from waybill.streaming.feeds import read_file_stream
from waybill.streaming.job import StreamJob
from waybill.streaming.scans import CurrentStatus, HourlyCityDelays, ScanIngest
from waybill.streaming.shipments import LiveDelayReport, LiveInvoicing, LiveRepricing
from waybill.streaming.stalled_parcels import StalledParcels

# Read the password from the environment: command-line arguments are visible to other users.
PASSWORD_ENV_VAR = "WAYBILL_DB_PASSWORD"

SCAN_JOBS = {
    "ingest": ScanIngest,
    "status": CurrentStatus,
    "hourly": HourlyCityDelays,
    "bursts": DelayBursts,
    "stalled": StalledParcels,
}


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a named query on a dataset folder, and show or export its result."""
    result = get_named_queries()[args.name](spark, args.data)
    if args.output is None:
        return result
    files.export(result, args.output, args.format)
    return None


def generate(spark: SparkSession, args: Namespace) -> None:
    """Export a synthetic history of shipments between the standard cities."""
    cities = standard_cities(spark)
    history = generate_seeded_history(
        region_mapping(cities, cities), args.rows, args.seed
    )
    files.export(history, args.output, args.format)


def generate_cyclic(spark: SparkSession, args: Namespace) -> None:
    """Export synthetic three-column shipments with predictable totals."""
    files.export(generate_cyclic_shipments(spark, args.rows), args.output, args.format)


def build(spark: SparkSession, args: Namespace) -> None:
    """Price a dataset's accepted parcels and export them as shipments."""
    dataset = Dataset(spark, args.data)
    build_and_export(
        dataset.intake,
        dataset.cities,
        dataset.region_members,
        args.output,
        args.format,
        args.strict,
    )


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV files from a landing folder into a table, and show delays by origin."""
    return load_and_report_delays(
        _create_lakehouse(spark, args), args.landing, args.table
    )


def load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load any well-formed CSV files into a table, inferring the schema."""
    return _create_lakehouse(spark, args).load_csv(args.table, args.landing)


def ingest_new(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally load new files from the landing folder, and show the load ledger."""
    load = IncrementalLoad(spark, args.landing, args.folder)
    load.run()
    return load.ledger.read()


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the database surcharge table with a dataset's rates or the standard rates."""
    fuel_index = (
        Dataset(spark, args.data).fuel_index
        if args.data
        else standard_fuel_index(spark)
    )
    return _get_surcharge_table(spark, args).publish(fuel_index)


def invoices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show invoices for a lakehouse table, using the current database surcharges."""
    return _get_surcharge_table(spark, args).invoices(
        _create_lakehouse(spark, args).read(args.table)
    )


def delays(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show delayed shipment counts by origin for a stored table, in descending order."""
    return StoredShipments(_create_lakehouse(spark, args), args.table).delays()


def regions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show invoice totals by region for a stored table, using the database surcharges."""
    shipments = StoredShipments(_create_lakehouse(spark, args), args.table)
    return shipments.regional_totals(_get_surcharge_table(spark, args))


def store(spark: SparkSession, args: Namespace) -> None:
    """Write tables from a dataset folder to lakehouse tables of the same name."""
    for table in args.tables:
        _create_lakehouse(spark, args).replace(
            table, Dataset(spark, args.data).table(table)
        )


def close(spark: SparkSession, args: Namespace) -> DataFrame:
    """Close the books on stored tables: bill or hold each parcel, and show the monthly totals."""
    sources, targets = (
        cls(*[getattr(args, field.name) for field in fields(cls)])
        for cls in (Sources, Targets)
    )
    return close_books(_create_lakehouse(spark, args), sources, targets)


def credit_late(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each account's monthly credit for parcels that missed the delivery SLA."""
    dataset = Dataset(spark, args.data)
    credits_df = late_delivery_credits(
        dataset.history, dataset.scans, dataset.fuel_index, args.hours, args.share
    )
    return _create_lakehouse(spark, args).replace(args.table, credits_df)


def versions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a dataset's corrections to the versioned history, or show it as of a timestamp."""
    history_table = VersionedHistory(spark, args.folder)
    if args.data:
        dataset = Dataset(spark, args.data)
        if not history_table.exists():
            history_table.load(dataset.history)
        history_table.apply_corrections(dataset.corrections)
        history_table.compact()
    return history_table.as_of(args.as_of) if args.as_of else history_table.read()


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume the full pipeline, from parcel intake to reporting."""
    dataset = Dataset(spark, args.data)
    lakehouse = _create_lakehouse(spark, args)
    return FullRun(
        dataset, args.folder, lakehouse, _get_surcharge_table(spark, args), args.table
    ).run()


def statements(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write customer statements for all months, or reprocess a single month."""
    dataset = Dataset(spark, args.data)
    statements_df = build_monthly_statements(dataset.history, dataset.fuel_index)
    return store_statements(
        statements_df, _create_lakehouse(spark, args), args.month, args.table
    )


def update_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply a dataset's corrections and scans to the history table, initialising it if needed."""
    dataset = Dataset(spark, args.data)
    history_table = StoredHistory(spark, args.folder)
    if not history_table.exists():
        history_table.load(dataset.history)
    history_table.apply_corrections(dataset.corrections)
    history_table.update_status(dataset.scans)
    history_table.compact()
    return history_table.read()


def export_areas(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export the history to one location per region, or re-export a single area."""
    history = Dataset(spark, args.data).history
    if args.area:
        residency.export_area(history, args.output, args.area)
    else:
        residency.export_areas(history, args.output)
    return residency.summarise_exported_areas(spark, args.output)


def watch_scans(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update a tracking table from a Parquet file stream of scans."""
    return _run_streaming_job(
        SCAN_JOBS[args.job](spark, args.folder), args, {args.landing: schemas.SCAN}
    )


def watch_delays(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the delay report from a Parquet file stream of shipments."""
    return _run_streaming_job(
        LiveDelayReport(spark, args.folder), args, {args.landing: schemas.HISTORY}
    )


def watch_invoices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Invoice a stream of shipments, using the database surcharges at processing time."""
    job = LiveInvoicing(spark, args.folder, _get_surcharge_table(spark, args).read)
    return _run_streaming_job(job, args, {args.landing: schemas.HISTORY})


def watch_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Join the shipment stream with the delivery scan stream."""
    inputs = {args.landing: schemas.HISTORY, args.scans: schemas.SCAN}
    return _run_streaming_job(DeliveryMatch(spark, args.folder), args, inputs)


def watch_surcharges(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reprice a lakehouse table from a stream of surcharge changes."""
    job = LiveRepricing(
        spark, args.folder, _create_lakehouse(spark, args).read(args.table)
    )
    return _run_streaming_job(job, args, {args.landing: schemas.SURCHARGE_CHANGE})


def _run_streaming_job(
    job: StreamJob, args: Namespace, schema_by_folder: dict[str, str]
) -> DataFrame:
    streams = [
        read_file_stream(job.spark, folder, schema, args.max_batch_bytes)
        for folder, schema in schema_by_folder.items()
    ]
    if args.every:
        job.start(*streams, every=args.every).awaitTermination()
    else:
        job.catch_up(*streams)
    return job.read()


def _create_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    return Lakehouse(spark, args.schema, args.catalog, args.location, args.provider)


def _get_surcharge_table(spark: SparkSession, args: Namespace) -> SurchargeTable:
    password = os.environ.get(PASSWORD_ENV_VAR)
    database = Database(
        args.db_url, args.db_user, password, args.db_catalog, args.db_schema
    )
    return SurchargeTable(database.attach(spark), args.db_table)
