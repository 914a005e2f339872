"""The commands and their options."""

import argparse
from collections.abc import Callable
from dataclasses import fields
from datetime import date, datetime

from waybill import schemas
from waybill.billing import closing
from waybill.billing.federation import SurchargeTable
from waybill.cli import commands
from waybill.history.residency import AREAS
from waybill.registry import get_named_queries
from waybill.sources import files
from waybill.sources.catalog import Lakehouse
from waybill.sources.database import Database
from waybill.tracking.deliveries import PROMISED_HOURS


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="waybill", description="Run the shipment jobs."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )
    choices = parser.add_subparsers(required=True, metavar="command")
    choices.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add(command: Callable, *option_sets: Callable) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        options = choices.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for add_options in option_sets:
            add_options(options)
        return options

    query = add(commands.query, _data_options)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("--output", help="folder to export the result to")
    query.add_argument("--format", choices=files.FORMAT_CHOICES, default="parquet")

    seeded = add(commands.generate, _export_options)
    seeded.add_argument("--rows", type=int, default=10_000)
    seeded.add_argument("--seed", type=int, default=42)

    cyclic = add(commands.generate_cyclic, _export_options)
    cyclic.add_argument("--rows", type=int, default=1_000)

    build = add(commands.build, _data_options, _export_options)
    build.add_argument(
        "--strict", action="store_true", help="fail on an unknown destination"
    )

    add(commands.ingest, _landing_options, _lakehouse_options)
    add(commands.load_csv, _landing_options, _lakehouse_options)
    add(commands.ingest_new, _landing_options, _progress_options)
    add(commands.publish, _database_options).add_argument(
        "--data", help="dataset folder"
    )
    add(commands.invoices, _lakehouse_options, _database_options)
    add(commands.delays, _lakehouse_options)
    add(commands.regions, _lakehouse_options, _database_options)
    add(
        commands.run,
        _data_options,
        _progress_options,
        _lakehouse_options,
        _database_options,
    )
    add(commands.update_history, _data_options, _progress_options)

    statements = add(commands.statements, _data_options, _lakehouse_options)
    statements.add_argument(
        "--month", type=date.fromisoformat, help="a day of the month to redo"
    )
    statements.set_defaults(table="statements")

    store = add(commands.store, _data_options, _schema_options)
    store.add_argument("tables", nargs="+", choices=schemas.TABLES, metavar="table")

    close = add(commands.close, _schema_options)
    for table in fields(closing.Sources) + fields(closing.Targets):
        option = f"--{table.name.replace('_', '-')}"
        close.add_argument(
            option, default=table.default, help="table name (%(default)s)"
        )

    credit = add(commands.credit_late, _data_options, _lakehouse_options)
    credit.add_argument(
        "--hours", type=int, default=PROMISED_HOURS, help="the promised hours"
    )
    credit.add_argument(
        "--share", type=float, default=1.0, help="share of the base rate to refund"
    )
    credit.set_defaults(table="late_delivery_credits")

    versions = add(commands.versions, _progress_options)
    versions.add_argument("--data", help="dataset folder")
    versions.add_argument(
        "--as-of", type=datetime.fromisoformat, help="a moment, in UTC"
    )

    areas = add(commands.export_areas, _data_options)
    areas.add_argument("--output", required=True, help="folder of the export")
    areas.add_argument("--area", choices=AREAS, help="the only area to export")

    add(commands.watch_scans, _stream_options).add_argument(
        "job", choices=commands.SCAN_JOBS
    )
    add(commands.watch_delays, _stream_options)
    add(commands.watch_invoices, _stream_options, _database_options)
    add(commands.watch_surcharges, _stream_options, _lakehouse_options)
    deliveries = add(commands.watch_deliveries, _stream_options)
    deliveries.add_argument(
        "--scans", required=True, help="folder in which the scans arrive"
    )
    return parser


def _data_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--data", required=True, help="dataset folder")


def _export_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--output", required=True, help="folder of the export")
    options.add_argument("--format", choices=files.FORMAT_CHOICES, default="csv")


def _landing_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--landing", required=True, help="folder in which the files arrive"
    )


def _progress_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--folder", required=True, help="folder for outputs and saved progress"
    )


def _stream_options(options: argparse.ArgumentParser) -> None:
    _landing_options(options)
    _progress_options(options)
    options.add_argument(
        "--every", help="batch interval such as '1 minute'; else stop when done"
    )
    options.add_argument(
        "--max-batch-bytes", type=int, help="most input to take in one batch"
    )


def _lakehouse_options(options: argparse.ArgumentParser) -> None:
    _schema_options(options)
    options.add_argument("--table", default="shipping")


def _schema_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--catalog", default=Lakehouse.catalog)
    options.add_argument("--schema", default=Lakehouse.schema)
    options.add_argument("--location", help="storage location of the schema")
    options.add_argument("--provider", default=Lakehouse.provider, help="table format")


def _database_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--db-url", required=True, help="JDBC address of the surcharge database"
    )
    options.add_argument(
        "--db-user", help=f"login; its password is ${commands.PASSWORD_ENV_VAR}"
    )
    options.add_argument("--db-catalog", default=Database.catalog)
    options.add_argument("--db-schema", default=Database.schema)
    options.add_argument("--db-table", default=SurchargeTable.name)
