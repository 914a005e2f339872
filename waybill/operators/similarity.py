"""String similarity join on edit distance, without a cross join.

If a string is split into `k + 1` segments, up to `k` edits leave at least one segment unchanged and
near its original position. An equi-join on segments therefore generates candidates with no false
negatives (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    named_struct,
)

from waybill.operators.joins import lookup_join


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    probe_col: str,
    target_col: str,
    max_distance: int,
) -> DataFrame:
    """Return all row pairs whose `probe_col` and `target_col` are within `max_distance` edits.

    Adds the Levenshtein `distance`: the number of code point insertions, deletions and
    substitutions. A pair appears once per matching segment, so aggregate or deduplicate the result.
    """
    num_segments = max_distance + 1
    segment_indices = lit(list(range(num_segments)))
    target_segments = targets.select(
        "*",
        length(target_col).alias("_length"),
        explode(segment_indices).alias("_piece_no"),
    ).withColumn("_piece", _piece(col(target_col), num_segments, shift=lit(0)))

    # Edits before the unchanged segment shift it; later edits cover the remaining length difference.
    alignments = [
        named_struct(
            *map(lit, ("_growth", length_diff, "_piece_no", index, "_shift", shift))
        )
        for length_diff in range(-max_distance, max_distance + 1)
        for index in range(num_segments)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_distance - index
    ]
    probe_segments = (
        probes.select("*", inline(array(*alignments)))
        .withColumn("_length", length(probe_col) - col("_growth"))
        .withColumn("_piece", _piece(col(probe_col), num_segments, col("_shift")))
    )
    return (
        lookup_join(probe_segments, target_segments, ["_length", "_piece_no", "_piece"])
        .withColumn("distance", levenshtein(probe_col, target_col, max_distance))
        .where(col("distance") >= 0)
        .select(*probes.columns, *targets.columns, "distance")
    )


def _piece(text: Column, num_segments: int, shift: Column) -> Column:
    """Extract segment `_piece_no`, offset by `shift`, as if `text` had length `_length`."""
    start = floor(col("_length") * col("_piece_no") / num_segments).cast("int")
    end = floor(col("_length") * (col("_piece_no") + 1) / num_segments).cast("int")
    return text.substr(start + shift + 1, end - start)
