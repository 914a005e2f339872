"""As-of join between events and the validity periods that contain them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from waybill.functions.time import epoch_micros
from waybill.operators.joins import lookup_join

_BUCKETS_PER_PERIOD = 4


def period_join(
    events: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join each event to the period with the same key where `valid_from <= time_col < valid_to`.

    A null `valid_to` marks an open-ended period. A time bucket is added to the join key, so each
    event is compared with one or two periods rather than its key's whole history. Events aren't
    shuffled unless the periods are too large to broadcast.

    `periods` is evaluated several times, so checkpoint it if it is expensive.
    """
    to_bucket, last_bucket = _time_buckets(periods, keys)
    start = col("valid_from")
    end = col("valid_to")
    event_time = col(time_col)
    period_buckets = sequence(
        to_bucket(start), coalesce(to_bucket(end), lit(last_bucket))
    )
    return lookup_join(
        events.withColumn("_bucket", to_bucket(event_time)),
        periods.withColumn("_bucket", explode(period_buckets)),
        [*keys, "_bucket"],
        how,
        condition=(start <= event_time) & (end.isNull() | (event_time < end)),
    ).drop("_bucket")


def _time_buckets(
    periods: DataFrame, keys: Sequence[str]
) -> tuple[Callable[[Column], Column], int]:
    """Return a function that maps timestamps to buckets, and the index of the last bucket.

    The bucket count scales with the mean number of periods per key, which bounds the row count
    after exploding. Outlier dates are clamped to the outer buckets and don't affect the width.
    """
    period_count, key_count, percentile_range = periods.agg(
        count("*"),
        approx_count_distinct(xxhash64(*keys), 0.2),
        percentile_approx(epoch_micros(col("valid_from")), [0.01, 0.99]),
    ).first()
    lower, upper = percentile_range or (0, 0)
    num_buckets = max(1, _BUCKETS_PER_PERIOD * period_count // max(1, key_count))
    width = (upper - lower) // num_buckets + 1
    margin = num_buckets // 8 + 1

    def to_bucket(timestamp: Column) -> Column:
        bucket = floor((epoch_micros(timestamp) - lower) / width)
        clamped = least(greatest(bucket, lit(-margin)), lit(num_buckets + margin))
        return when(timestamp.isNotNull(), clamped)

    return to_bucket, num_buckets + margin
