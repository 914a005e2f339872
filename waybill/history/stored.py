"""The persisted shipping history, updated from corrections and tracking scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from waybill import schemas
from waybill.history import corrections
from waybill.operators.joins import lookup_join, skew_join
from waybill.sources.batch_table import BatchTable
from waybill.sources.storage import checkpoint
from waybill.tracking.scans import get_latest_scans


class StoredHistory:
    """A shipping history table with atomic updates.

    Corrected rows retain their correction metadata, and deleted parcels leave a tombstone.
    Applying corrections is therefore idempotent and order-independent: after an interruption,
    replay the unfinished batches, or all of them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(
            spark, f"{folder}/history", schemas.CORRECTION, _apply_corrections
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", schemas.CORRECTION, _deduplicate_corrections
        )

    def exists(self) -> bool:
        return self.table.next_batch_id() > 0

    def load(self, history: DataFrame) -> None:
        """Overwrite the table with the given history."""
        null_metadata = {
            "correction_id": lit(None).cast("long"),
            "change_type": lit(None).cast("string"),
            "changed_at": lit(None).cast("timestamp_ntz"),
        }
        self.table.replace(
            self.table.next_batch_id(), history.withColumns(null_metadata)
        )

    def read(self) -> DataFrame:
        return _drop_tombstones(self.table.read()).select(*schemas.HISTORY_COLUMNS)

    def apply_corrections(self, feed: DataFrame) -> None:
        """Apply a change feed batch, quarantining rows that are neither upserts nor deletes.

        Only the batch is written. `compact` merges many batches into the history in one rewrite.
        """
        rejected = _deduplicate_corrections(feed.where(~corrections.is_applicable()))
        self.quarantine.commit(self.quarantine.next_batch_id(), rejected)
        self.table.commit(
            self.table.next_batch_id(), corrections.get_latest_corrections(feed)
        )

    def compact(self) -> None:
        self.table.compact()

    def update_status(self, scans: DataFrame) -> DataFrame:
        """Update each row's status from its parcel's latest scan; skip the write if none change.

        Returns every row's `package_id`, `old_status`, `status` and the scan's `status_at`.
        """
        latest_scans = get_latest_scans(scans, ["status"]).select(
            "package_id",
            col("status").alias("scanned_status"),
            col("scanned_at").alias("status_at"),
        )
        updated = checkpoint(
            skew_join(self.table.read(), latest_scans, ["package_id"], "left")
            .withColumnRenamed("status", "old_status")
            .withColumn("status", coalesce("scanned_status", "old_status"))
            .drop("scanned_status")
        )
        report = _drop_tombstones(updated).select(
            "package_id", "old_status", "status", "status_at"
        )
        if not report.where(~col("status").eqNullSafe(col("old_status"))).isEmpty():
            self.table.replace(self.table.next_batch_id(), updated)
        return report


def _apply_corrections(rows: DataFrame) -> DataFrame:
    # Keep the earliest copy of a duplicated correction, since its status may have been updated.
    latest = corrections.get_latest_corrections(rows, -col("batch_id"))
    corrected_ids = rows.where(corrections.is_applicable()).select("package_id")
    original = rows.where(col("change_type").isNull())
    return lookup_join(
        original, corrected_ids, ["package_id"], "left_anti"
    ).unionByName(latest)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.where(~col("change_type").eqNullSafe(corrections.DELETE))


def _deduplicate_corrections(rows: DataFrame) -> DataFrame:
    return rows.drop("batch_id").distinct()
