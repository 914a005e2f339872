"""Detect hot keys, which have too many rows for a single task.

Sampling only determines the execution strategy. Every strategy gives the same result, so false
positives and false negatives affect performance but not correctness.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    rand,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from waybill import settings
from waybill.operators.sizes import estimate_bytes

MAX_SAMPLES = 2**15 - 1
_MIN_HOT_SAMPLES = 4


def marks(df: DataFrame) -> DataFrame:
    """Return a uniform sample of about one row per slice, capped at `MAX_SAMPLES` rows."""
    sample = df.sample(1 / settings.get_slice_rows(df.sparkSession), seed=17)
    return (
        sample.withColumn("_lot", rand(71))
        .orderBy("_lot")
        .limit(MAX_SAMPLES)
        .drop("_lot")
    )


def is_tiny(df: DataFrame) -> bool:
    """Return whether `df` is too small to have a hot key, even at one byte per row."""
    return estimate_bytes(df) < _MIN_HOT_SAMPLES * settings.get_slice_rows(
        df.sparkSession
    )


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches rows with a hot key, or None if there are no hot keys.

    A key is hot if its rows fill several slices and a whole shuffle partition. Detection scans the
    key columns once, and the predicate lists at most `MAX_SAMPLES / 4` hashes.
    """
    return _hot_key_condition(
        keys, *_sample_key_frequencies(df, keys), _shuffle_partitions(df)
    )


def aggregate_distinct(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the distinct rows of each key; `count` holds each row's number of occurrences.

    Deduplication and aggregation share one shuffle on `keys`. The partition count scales with the
    row count to bound each task's hash tables. Hot keys are spread across partitions instead.
    """
    spark = df.sparkSession
    sample_size, frequent_keys = _sample_key_frequencies(df, keys)
    row_count = (
        sample_size * settings.get_slice_rows(spark)
        if sample_size < MAX_SAMPLES
        else df.count()
    )
    min_partitions = math.ceil(row_count / settings.get_task_rows(spark))
    num_partitions = max(min_partitions, _shuffle_partitions(df))

    def aggregate_by_key(unskewed: DataFrame) -> DataFrame:
        # Without an explicit count, adaptive query execution coalesces partitions by compressed size.
        partitioned = (
            unskewed.repartition(num_partitions, *keys)
            if min_partitions > 1
            else unskewed.repartition(*keys)
        )
        return partitioned.groupBy(*df.columns).count().groupBy(*keys).agg(*aggregates)

    is_hot = _hot_key_condition(keys, sample_size, frequent_keys, num_partitions)
    if is_hot is None:
        return aggregate_by_key(df)
    hot_result = (
        _count_with_preaggregation(df.where(is_hot), num_partitions)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return aggregate_by_key(df.where(~is_hot)).unionByName(hot_result)


def _count_with_preaggregation(df: DataFrame, num_partitions: int) -> DataFrame:
    """Count each distinct row, pre-aggregating per source partition to handle heavy duplication."""
    group_cols = ["_digest", *df.columns]
    shuffle_keys = {"_digest": xxhash64(*df.columns), "_source": spark_partition_id()}
    partitioned = df.withColumns(shuffle_keys).repartition(
        num_partitions, "_digest", "_source"
    )
    partial_counts = (
        partitioned.groupBy(*group_cols, "_source")
        .count()
        .repartition(num_partitions, "_digest")
    )
    return (
        partial_counts.groupBy(*group_cols)
        .agg(F.sum("count").alias("count"))
        .drop("_digest")
    )


def _sample_key_frequencies(
    df: DataFrame, keys: Sequence[str]
) -> tuple[int, list[Row]]:
    """Return the sample size, and the hash and sample count of each frequently sampled key."""
    if is_tiny(df):
        return 0, []
    count = col("count")
    key_counts = (
        marks(df.select(xxhash64(*keys).alias("group"))).groupBy("group").count()
    )
    frequent_keys = collect_list(
        when(count >= _MIN_HOT_SAMPLES, struct("group", count))
    )
    sample_size, candidates = key_counts.agg(F.sum(count), frequent_keys).first()
    return sample_size or 0, candidates


def _hot_key_condition(
    keys: Sequence[str],
    sample_size: int,
    frequent_keys: Sequence[Row],
    num_partitions: int,
) -> Column | None:
    hashes = [
        key_hash
        for key_hash, count in frequent_keys
        if count * num_partitions >= sample_size
    ]
    return xxhash64(*keys).isin(hashes) if hashes else None


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
