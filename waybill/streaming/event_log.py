"""Stream deduplication that handles arbitrarily late duplicates."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from waybill.functions.time import day_range, epoch_day, timestamp_literal
from waybill.sources.batch_table import BatchTable

_UNDATED_PARTITIONS = 16


class EventLog:
    """An append-only table that deduplicates on write.

    Streaming `dropDuplicates` either keeps unbounded state or, with a watermark, drops late rows.
    This log deduplicates against its stored rows instead. Duplicates share a `time_column` value
    and the log is partitioned by day, so a batch reads only its own partitions, regardless of log
    size. Rows with a null timestamp are hash-partitioned.

    `key_columns` is the deduplication key and defaults to all columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        time_column: str,
        key_columns: Sequence[str] = (),
    ):
        self._time = col(time_column)
        self._identity = list(key_columns or StructType.fromDDL(schema).names)
        bucket_offset = day_range(date.min, date.max).stop
        bucket = bucket_offset + pmod(
            xxhash64(*self._identity), lit(_UNDATED_PARTITIONS)
        )
        partition_key = coalesce(epoch_day(self._time), bucket)
        self.batches = BatchTable(spark, folder, schema, partition=partition_key)

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append and return the rows not already in the log. Idempotent per batch ID."""
        next_batch_id = self.batches.next_batch_id()
        if batch_id >= next_batch_id:
            new_rows = df.select(*self.batches.columns).distinct()
            if next_batch_id:
                existing_rows = self.batches.read(parts=self.batches.parts_of(df))
                existing_keys = existing_rows.select(*self._identity)
                join_condition = [
                    new_rows[name].eqNullSafe(existing_keys[name])
                    for name in self._identity
                ]
                new_rows = new_rows.join(existing_keys, join_condition, "left_anti")
            self.batches.commit(batch_id, new_rows)
        return self.batches.read_batch(batch_id)

    def between(
        self, start: datetime, end: datetime, before: int | None = None
    ) -> DataFrame:
        """Return rows with a timestamp between `start` and `end`, inclusive."""
        candidates = self.batches.read(before, day_range(start, end))
        return candidates.where(
            self._time.between(timestamp_literal(start), timestamp_literal(end))
        )

    def read(self) -> DataFrame:
        return self.batches.read()


def create_scan_log(spark: SparkSession, folder: str, schema: str) -> EventLog:
    """Create a scan log. Scans arrive roughly in `received_at` order, so batches barely overlap."""
    return EventLog(spark, folder, schema, "received_at", ["scan_id"])
