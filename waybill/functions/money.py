"""Exact arithmetic on amounts stored as doubles with two decimal places.

Floating-point sums depend on the order of addition, and therefore on the partitioning. Summing
integer hundredths is exact, and much cheaper than summing decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint


def to_hundredths(col_name: str) -> Column:
    """Convert an amount or weight to integer hundredths: 12.34 becomes 1234."""
    return rint(col(col_name) * 100).cast("long")


def exact_sum(col_name: str) -> Column:
    """Return the exact sum of a two-decimal column, or null if all values are null."""
    return F.sum(to_hundredths(col_name)) / 100
