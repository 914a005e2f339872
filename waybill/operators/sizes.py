"""DataFrame size estimation and partition sizing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

_ROW_BYTES = 32
_VALUE_BYTES = 8
_MIN_TASK_BYTES = 2**17


def estimate_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate without running a job.

    The estimate is based on compressed file sizes and is very large when the size is unknown.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of `df` with a full scan."""
    row_size = lit(_ROW_BYTES + _VALUE_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_size += zeroifnull(octet_length(to_json(field.name)))
    return df.agg(F.sum(row_size)).first()[0] or 0


def choose_num_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or a lower one for a small table.

    Intended for cached tables, whose partitions adaptive query execution doesn't coalesce.
    """
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(configured, estimate_bytes(df) // _MIN_TASK_BYTES + 1)
