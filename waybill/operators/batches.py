"""Split a table into ordered batches for jobs that process their input incrementally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, when


def batch_number(df: DataFrame, order_col: Column, num_batches: int) -> Column:
    """Assign each row to one of `num_batches` similarly sized batches, ordered by `order_col`.

    Batch numbers start at 0. Rows with a null `order_col` go in the last batch.
    """
    if num_batches < 2:
        return lit(0)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        df.agg(percentile_approx(order_col, quantiles, 10 * num_batches)).first()[0]
        or []
    )
    batch_id = when(order_col.isNull(), len(bounds))
    for index, bound in enumerate(bounds):
        batch_id = batch_id.when(order_col <= bound, index)
    return batch_id.otherwise(len(bounds))


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split `df` by `batch_number`, so that every row is in exactly one batch."""
    batch_id = batch_number(df, order_col, num_batches)
    return [df.where(batch_id == index) for index in range(num_batches)]
