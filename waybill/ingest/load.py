"""Full and incremental loads from a landing folder into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from waybill import schemas
from waybill.ingest.landing import LandingFolder
from waybill.ingest.validation import REJECTED_LINE_SCHEMA
from waybill.operators.concurrency import side_by_side
from waybill.reports.delays import delayed_by_origin
from waybill.sources.batch_table import BatchTable
from waybill.sources.catalog import Lakehouse

_LEDGER_SCHEMA = "file_name string, accepted boolean, line_count bigint, loaded_rows bigint, cost_total double"


def load_deliveries(
    lakehouse: Lakehouse, folder: str, table: str = "shipping"
) -> DataFrame:
    """Overwrite a table with the valid lines from a landing folder, and return it.

    Rejected lines overwrite `<table>_quarantine`. The load fails, leaving both tables unchanged,
    unless the new rows plus the accepted headers reconcile with the delivered line count.
    """
    landing = LandingFolder(lakehouse.spark, folder)
    validated = landing.checked(landing.read())
    data_line_count = F.sum(col("line_count") - col("accepted").cast("long"))
    lakehouse.create_schema()
    shipments, quarantine, source_count = side_by_side(
        lakehouse.spark,
        lambda: lakehouse.draft(table, validated.shipments().drop("file_name")),
        lambda: lakehouse.draft(f"{table}_quarantine", validated.rejected()),
        lambda: validated.files.agg(data_line_count).first()[0] or 0,
    )
    shipments.check_row_count(source_count - quarantine.rows.count())
    lakehouse.publish(quarantine)
    return lakehouse.publish(shipments)


def load_and_report_delays(
    lakehouse: Lakehouse, folder: str, table: str = "shipping"
) -> DataFrame:
    """Load a landing folder, and rank the origins in the stored table by delayed shipments."""
    return delayed_by_origin(load_deliveries(lakehouse, folder, table))


class IncrementalLoad:
    """Appends each delivery in a landing folder to `shipments` exactly once across runs.

    Spark's file source checkpoints a batch's file list before the batch starts, and replays the
    batch until it completes. Table commits are idempotent by batch ID, so a run can be interrupted
    at any point. The `ledger`, with one row per file, is written last.
    """

    def __init__(self, spark: SparkSession, landing_folder: str, folder: str):
        self._landing = LandingFolder(spark, landing_folder)
        self._progress = f"{folder}/progress"
        self.shipments = BatchTable(
            spark, f"{folder}/shipments", f"{schemas.SHIPMENT}, file_name string"
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", REJECTED_LINE_SCHEMA
        )
        self.ledger = BatchTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def run(self) -> None:
        """Load the files not fully processed by a previous run."""
        writer = self._landing.watch().writeStream.foreachBatch(self._load)
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=self._progress
        )
        query.awaitTermination()

    def _load(self, raw: DataFrame, batch_id: int) -> None:
        validated = self._landing.checked(raw)
        self.shipments.commit(batch_id, validated.shipments())
        self.quarantine.commit(batch_id, validated.rejected())
        committed = self.shipments.read_batch(batch_id)
        load_stats = committed.groupBy("file_name").agg(
            count("*").alias("loaded_rows"), F.sum("shipping_cost").alias("cost_total")
        )
        entries = validated.files.join(load_stats, "file_name", "left").fillna(
            {"loaded_rows": 0}
        )
        self.ledger.commit(batch_id, entries)
