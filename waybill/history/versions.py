"""Versioned shipment history (SCD Type 2), supporting point-in-time reads for audits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from waybill import schemas
from waybill.functions.time import timestamp_literal
from waybill.history import corrections
from waybill.operators.joins import lookup_join
from waybill.operators.ordered import OrderedGroups
from waybill.sources.batch_table import BatchTable
from waybill.sources.storage import snapshot

_VERSION_SCHEMA = f"{schemas.CORRECTION}, valid_to timestamp_ntz, ended_by string"
_VERSION_END_COLUMNS = ("changed_at", "change_type")


class VersionedHistory:
    """A table of shipment versions, each valid over the interval [`valid_from`, `valid_to`).

    Rows from the initial load predate every correction. Deletes are kept as tombstones, so a
    late-arriving correction is ordered between the stored ones, and replaying one is a no-op.
    A batch writes only its own rows; `compact` merges them into the full table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(
            spark, f"{folder}/versions", _VERSION_SCHEMA, _merge_batch_versions
        )

    def exists(self) -> bool:
        return self._table.next_batch_id() > 0

    def load(self, history: DataFrame) -> None:
        """Overwrite the table, using the given history as the initial versions."""
        empty_df = self._table.read_unmerged().limit(0)
        initial_versions = empty_df.unionByName(history, allowMissingColumns=True)
        self._table.replace(self._table.next_batch_id(), initial_versions)

    def apply_corrections(self, feed: DataFrame) -> None:
        """Append a change feed batch, ignoring rows that are neither upserts nor deletes."""
        self._table.commit(
            self._table.next_batch_id(), _build_versions(_deduplicate_corrections(feed))
        )

    def compact(self) -> None:
        self._table.compact()

    def read(self) -> DataFrame:
        """Return all versions. Null bounds are open-ended; `ended_by` is the next change type."""
        versions = self._table.read().where(
            ~col("change_type").eqNullSafe(corrections.DELETE)
        )
        valid_from = col("changed_at").alias("valid_from")
        return versions.select(
            *schemas.HISTORY_COLUMNS,
            "correction_id",
            valid_from,
            "valid_to",
            "ended_by",
        )

    def as_of(self, time: datetime) -> DataFrame:
        """Return the history as of the given time."""
        started = col("valid_from").isNull() | (
            col("valid_from") <= timestamp_literal(time)
        )
        not_expired = col("valid_to").isNull() | (
            col("valid_to") > timestamp_literal(time)
        )
        return self.read().where(started & not_expired).select(*schemas.HISTORY_COLUMNS)


def _deduplicate_corrections(rows: DataFrame) -> DataFrame:
    """Keep the upsert or delete with the highest `correction_id` per parcel and timestamp."""
    values = struct("correction_id", "change_type", *schemas.HISTORY_COLUMNS[1:])
    grouped = rows.where(corrections.is_applicable()).groupBy(
        "package_id", "changed_at"
    )
    deduplicated = grouped.agg(max_by(values, "correction_id").alias("kept"))
    return snapshot(deduplicated.select("package_id", "changed_at", "kept.*"))


def _build_versions(changes: DataFrame) -> DataFrame:
    ordered = OrderedGroups.of(changes, ["package_id"], ["changed_at"])
    return _close_versions(ordered.with_next("next", *_VERSION_END_COLUMNS).rows)


def _merge_batch_versions(rows: DataFrame) -> DataFrame:
    """Merge batches, closing each version at its parcel's next correction in any batch."""
    changes = _deduplicate_corrections(rows)
    earliest = changes.groupBy("package_id").agg(
        F.min(struct(*_VERSION_END_COLUMNS)).alias("next")
    )
    original = rows.where(col("change_type").isNull()).drop("batch_id")
    initial_versions = _close_versions(
        lookup_join(original, earliest, ["package_id"], "left")
    )
    return initial_versions.unionByName(_build_versions(changes))


def _close_versions(rows: DataFrame) -> DataFrame:
    end_columns = {
        "valid_to": col("next.changed_at"),
        "ended_by": col("next.change_type"),
    }
    return rows.withColumns(end_columns).drop("next")
