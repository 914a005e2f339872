"""Library settings, read from the Spark session config. They never affect query results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.waybill.broadcastBytes"
SLICE_ROWS = "spark.waybill.sliceRows"
TASK_ROWS = "spark.waybill.taskRows"
SCRATCH_DATABASE_URL = "spark.waybill.scratchDatabase.url"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold, which applies to a table's measured, uncompressed size."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def get_slice_rows(spark: SparkSession) -> int:
    """Return the rows per slice of a hot key. Keys under about four slices are never split."""
    return int(spark.conf.get(SLICE_ROWS, "50000"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum rows per task for in-memory deduplication."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
