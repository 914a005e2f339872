"""File stream sources and replay of stored tables for backfills."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from waybill.functions.time import epoch_hour
from waybill.operators.batches import batch_number
from waybill.sources import storage
from waybill.sources.files import FILE_STREAM_OPTIONS
from waybill.streaming.job import StreamJob

_REPLAY_BATCHES = 3
_REPLAY_BATCH_ROWS = 2_000_000_000
_MAX_ROWS_PER_FILE = 500_000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read a directory of Parquet files as a stream. Files must be added atomically."""
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return (
        spark.readStream.schema(schema)
        .options(**FILE_STREAM_OPTIONS, **options)
        .parquet(folder)
    )


@dataclass(frozen=True)
class StoredFeed:
    """A feed's historical rows and the name of its arrival timestamp column."""

    rows: DataFrame
    arrival: str


def replay(
    job: StreamJob, *feeds: StoredFeed, num_batches: int | None = None
) -> DataFrame:
    """Backfill a new job from stored feeds in arrival order and return its output table.

    Each batch is delivered as files and processed in a separate run to simulate live input.
    """
    if num_batches is None:
        max_row_count = max(feed.rows.count() for feed in feeds)
        num_batches = max(_REPLAY_BATCHES, max_row_count // _REPLAY_BATCH_ROWS + 1)
    staging_folders = [
        _stage_batches(feed.rows, epoch_hour(col(feed.arrival)), num_batches)
        for feed in feeds
    ]
    streams = [
        read_file_stream(job.spark, f"{folder}/arrived", feed.rows.schema)
        for feed, folder in zip(feeds, staging_folders)
    ]
    for batch_index in range(num_batches):
        for folder in staging_folders:
            staged_path = f"{folder}/waiting/batch={batch_index}"
            if storage.exists(job.spark, staged_path):
                storage.move(
                    job.spark, staged_path, f"{folder}/arrived/batch-{batch_index}"
                )
        job.catch_up(*streams)
    return job.read()


def _stage_batches(df: DataFrame, sort_key: Column, num_batches: int) -> str:
    """Write all batches to a new staging directory in one pass and return its path."""
    folder = storage.create_scratch_folder(df.sparkSession, "replay")
    storage.make_folder(df.sparkSession, f"{folder}/arrived")
    writer = df.withColumn("batch", batch_number(df, sort_key, num_batches)).write
    writer.option("maxRecordsPerFile", _MAX_ROWS_PER_FILE).partitionBy("batch").parquet(
        f"{folder}/waiting"
    )
    return folder
