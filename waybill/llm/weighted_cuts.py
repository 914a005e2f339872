"""Exact weighted quantiles for groups of any size, using iterative histogram refinement.

The input rows are never sorted or shuffled. Each pass builds a weighted histogram over the current
search range, then narrows the range to the bin where the cumulative weight reaches the target.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, lit, when

from waybill.operators.joins import lookup_join
from waybill.sources.storage import snapshot

KEY_BITS = 62

_NUM_BINS = 256


def find_weighted_cuts(points: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the `cut` per group that brings the total weight of `key <= cut` closest to `goal`.

    `points` has columns `(group, key, weight)`, with `KEY_BITS`-bit keys and non-negative weights.
    `targets` has columns `(group, goal, rows)`, where `rows` is the group's point count. `points`
    is scanned up to eight times, so it should be materialized first.
    """
    full_range = [lit(0).cast("long").alias("low"), lit(2**KEY_BITS - 1).alias("high")]
    searches = targets.select("group", col("goal").cast("double"), "rows", *full_range)
    cuts = None
    while True:
        narrowed = snapshot(_narrow_searches(points, searches))
        is_resolved = col("low") == col("high")
        exclude_boundary = (2 * col("goal") < col("weight")) | (col("goal") <= 0)
        cut = col("low") - exclude_boundary.cast("long")
        resolved = narrowed.where(is_resolved).select("group", cut.alias("cut"))
        cuts = resolved if cuts is None else cuts.union(resolved)
        searches = narrowed.where(~is_resolved).drop("weight")
        if searches.isEmpty():
            return cuts


def _narrow_searches(points: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each group's target bin, with `goal` reduced by the weight of the preceding bins."""
    in_range = lookup_join(points, searches, ["group"]).where(
        col("key").between(col("low"), col("high"))
    )
    equal_width_bin = expr(f"(key - low) div ((high - low) div {_NUM_BINS} + 1)")
    bin_id = when(col("rows") <= _NUM_BINS, col("key")).otherwise(equal_width_bin)
    bins = in_range.groupBy("group", bin_id.alias("bin")).agg(
        F.max("goal").alias("goal"),
        count("*").alias("rows"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.sum("weight").alias("weight"),
    )
    bin_window = Window.partitionBy("group").orderBy("bin")
    cumulative_weight = F.sum("weight").over(bin_window)
    remaining = col("goal") - (cumulative_weight - col("weight"))
    starts_below_target = (remaining > 0) | lag("bin").over(bin_window).isNull()
    reaches_target = (cumulative_weight >= col("goal")) | lead("bin").over(
        bin_window
    ).isNull()
    flagged = bins.withColumns(
        {"goal": remaining, "decides": starts_below_target & reaches_target}
    )
    return flagged.where("decides").drop("bin", "decides")
