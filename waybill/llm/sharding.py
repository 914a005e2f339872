"""Partition a table into shards of equal byte size with a k-d tree, using only built-in functions.

Each node is split at the weighted median of its widest metadata dimension, which clusters similar
rows and lets readers skip irrelevant shards. The tree is built on a materialised copy of just the
metadata. The full rows are shuffled once, to assign row numbers.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from waybill import settings
from waybill.llm.columns import constant, temp_column_name
from waybill.llm.weighted_cuts import KEY_BITS, find_weighted_cuts
from waybill.operators.joins import lookup_join
from waybill.sources.storage import snapshot

MAX_SHARDS = 2**20

# Sort key layout, from high to low bits: coordinate, row or group hash, part index within the group.
_COORDINATE_BITS, _PART_BITS = 16, 16
_HASH_BITS = KEY_BITS - _COORDINATE_BITS - _PART_BITS
_PARTS_PER_SHARD = 32


@dataclass(frozen=True)
class _TreeLevel:
    """The split axis and split point of each node at one depth. Node n has children 2n and 2n + 1."""

    axes: list[int]
    cuts: list[int]


def assign_shards(
    df: DataFrame,
    size: Column,
    dimensions: Sequence[Column | str],
    key_cols: Sequence[Column | str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add a zero-based `shard` id and a `slot`, the zero-based consecutive row number in the shard.

    Pass either `target_bytes` or the number of `shards` to divide the total size evenly across.
    The tree has one or two nodes per shard and is embedded in the query plan, so the shard count is
    capped at `MAX_SHARDS`. Numeric dimensions are split by value, nulls first; others by a hash of
    the value. Each dimension is normalised to its range over the whole table. A hash of `key_cols`
    breaks ties and randomises slot order, so the result is independent of the input partitioning.

    Rows with the same non-null `group` get the same coordinates and so share a shard. A group can
    only be split if it is larger than both the largest row and 1/32 of a shard.

    Null or negative sizes count as 0. Duplicate rows share a shard but get distinct slots. With few
    or very large rows some shards may be empty, and empty input gives empty output. Existing
    `shard` and `slot` columns are overwritten; others pass through.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError(
            "Give either a positive target_bytes or a positive number of shards"
        )
    numeric_flags = [
        isinstance(f.dataType, NumericType) for f in df.select(*dimensions).schema
    ]
    meta_col, node_col, group_info_col = (
        temp_column_name(df, label) for label in ("facts", "node", "bundle")
    )
    with_meta = df.withColumn(
        meta_col, _build_row_metadata(size, dimensions, numeric_flags, key_cols, group)
    )
    meta_df = snapshot(with_meta.select(meta_col))

    coordinates = [col("position")[axis] for axis in range(len(dimensions))]
    row_count, total_bytes, max_row_bytes, min_values, max_values = (
        meta_df.select(f"{meta_col}.*")
        .agg(
            F.count("*"),
            zeroifnull(F.sum("weight")),
            zeroifnull(F.max("weight")),
            array(*map(F.min, coordinates)),
            array(*map(F.max, coordinates)),
        )
        .first()
    )
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    if shards > MAX_SHARDS:
        raise ValueError(f"{shards} shards are more than {MAX_SHARDS}")

    if group is not None:
        part_bytes = max(1, max_row_bytes, total_bytes // (shards * _PARTS_PER_SHARD))
        groups = snapshot(
            _compute_group_positions(meta_df.select(f"{meta_col}.*"), part_bytes)
        )
        meta_df, with_meta = (
            _colocate_groups(t, meta_col, group_info_col, groups)
            for t in (meta_df, with_meta)
        )
    keys = _sort_keys(col(meta_col), min_values, max_values)
    with_meta = with_meta.withColumn(meta_col, col(meta_col).withField("keys", keys))
    # Materialise the root id so Spark cannot constant-fold it out of joins and windows.
    root = lit(0).alias("group")
    meta_df = snapshot(
        meta_df.select(
            root, keys.alias("keys"), f"{meta_col}.weight", f"{meta_col}.lot"
        )
    )

    levels, leaf_shards = _build_kd_tree(meta_df, len(dimensions), shards)
    get_shard = partial(get, constant(leaf_shards, "array<int>"))
    sharded_df = _traverse_tree(
        with_meta.withColumn(node_col, root), col(meta_col)["keys"], node_col, levels
    )
    sharded_df = sharded_df.withColumn("shard", get_shard(node_col))
    sharded_meta = _traverse_tree(meta_df, col("keys"), "group", levels).withColumn(
        "shard", get_shard("group")
    )
    return _with_slots(
        sharded_df, col(meta_col)["lot"], sharded_meta, row_count, shards
    ).drop(meta_col, node_col)


def write_shards(sharded_df: DataFrame, output_dir: str, run_rows: int = 2**16) -> None:
    """Write the materialised result of `assign_shards` to a new directory, partitioned by shard.

    Rows are range-partitioned in runs of `run_rows` slots, so no single task writes all of a large
    shard. Reading a shard's files in name order gives slot order. A single-run shard is one file.
    """
    repartitioned = sharded_df.repartitionByRange(
        "shard", floor(col("slot") / run_rows)
    )
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _build_row_metadata(
    size: Column,
    dimensions: Sequence[Column | str],
    numeric_flags: Sequence[bool],
    key_cols: Sequence[Column | str],
    group: Column | None,
) -> Column:
    """Build a struct of the per-row metadata needed by the k-d tree."""

    def to_coordinate(dimension: Column | str, is_numeric: bool) -> Column:
        if not is_numeric:
            return xxhash64(dimension).cast("double")
        value = coalesce(dimension).cast("double")
        return when(F.abs(value) < math.inf, value)

    row_hash = xxhash64(*key_cols)
    tiebreaker = (
        row_hash
        if group is None
        else when(group.isNull(), row_hash).otherwise(xxhash64(group))
    )
    return struct(
        greatest(size.cast("long"), lit(0)).alias("weight"),
        array(*map(to_coordinate, dimensions, numeric_flags)).alias("position"),
        row_hash.alias("lot"),
        tiebreaker.alias("tie"),
        lit(0).cast("long").alias("part"),
    )


def _compute_group_positions(points: DataFrame, part_bytes: int) -> DataFrame:
    """Compute each multi-row group's position and the number of parts it may be split into."""
    num_parts = least(floor((F.sum("weight") - 1) / part_bytes) + 1, lit(2**_PART_BITS))
    groups = points.groupBy("tie").agg(
        F.min(struct("lot", "position"))["position"].alias("position"),
        greatest(num_parts, lit(1)).alias("parts"),
        F.count("*").alias("rows"),
    )
    return groups.where(col("rows") > 1).select(
        "tie", struct("position", "parts").alias("at")
    )


def _colocate_groups(
    df: DataFrame, meta_col: str, group_info_col: str, groups: DataFrame
) -> DataFrame:
    """Assign each grouped row its group's position and a part index."""
    join_key = f"{group_info_col}key"
    row_meta = col(meta_col)
    group_info = col(group_info_col)
    joined = lookup_join(
        df.withColumn(join_key, row_meta["tie"]),
        groups.toDF(join_key, group_info_col),
        [join_key],
        "left",
    )
    updated_meta = row_meta.withField(
        "position", coalesce(group_info["position"], row_meta["position"])
    )
    updated_meta = updated_meta.withField(
        "part", zeroifnull(pmod(row_meta["lot"], group_info["parts"]))
    )
    return joined.withColumn(meta_col, updated_meta).drop(join_key, group_info_col)


def _sort_keys(
    row_meta: Column, min_values: Sequence[float], max_values: Sequence[float]
) -> Column:
    """Return the row's sort key for each axis."""
    tiebreaker = shiftleft(
        shiftrightunsigned(row_meta["tie"], 64 - _HASH_BITS), _PART_BITS
    )

    def build_key(axis: int, low: float | None, high: float | None) -> Column:
        normalised = try_divide(
            row_meta["position"][axis] - lit(low), lit(high) - lit(low)
        )
        coordinate = floor(zeroifnull(normalised) * (2**_COORDINATE_BITS - 1))
        return (
            shiftleft(coordinate, _HASH_BITS + _PART_BITS)
            + tiebreaker
            + row_meta["part"]
        )

    return array(*map(build_key, range(len(min_values)), min_values, max_values))


def _build_kd_tree(
    points: DataFrame, num_axes: int, shards: int
) -> tuple[list[_TreeLevel], list[int]]:
    """Build the k-d tree level by level, returning the levels and each leaf's shard id.

    All nodes at a depth are split together until none covers more than one shard. A node with an
    odd shard count is split in proportion to its children's shard counts instead of at the median.
    """
    levels, nodes = [], [range(shards)]
    while any(len(node) > 1 for node in nodes):
        assigned = _traverse_tree(points, col("keys"), "group", levels)
        left_shard_counts = [(len(node) + 1) // 2 for node in nodes]
        left_fractions = [
            count / max(len(node), 1) for count, node in zip(left_shard_counts, nodes)
        ]
        left_fraction = get(constant(left_fractions, "array<double>"), col("group"))
        split_targets = snapshot(
            assigned.where(left_fraction < 1)
            .groupBy("group")
            .agg(
                (F.sum("weight") * left_fraction).alias("goal"),
                F.count("*").alias("rows"),
                _widest_axis(num_axes).alias("axis"),
            )
        )
        level = _TreeLevel([0] * len(nodes), [2**KEY_BITS] * len(nodes))
        for node, axis in split_targets.select("group", "axis").collect():
            level.axes[node] = axis
        key = _split_axis_key(col("keys"), col("group"), level).alias("key")
        for node, split_point in find_weighted_cuts(
            assigned.select("group", key, "weight"), split_targets
        ).collect():
            level.cuts[node] = split_point
        levels.append(level)
        nodes = [
            child
            for n, node in zip(left_shard_counts, nodes)
            for child in (node[:n], node[n:])
        ]
    return levels, [node.start for node in nodes]


def _widest_axis(num_axes: int) -> Column:
    """Return an aggregate expression for the first axis with the largest coordinate range."""
    coordinates = [
        shiftright(col("keys")[axis], _HASH_BITS + _PART_BITS)
        for axis in range(num_axes)
    ]
    widths = array(
        *[F.max(coordinate) - F.min(coordinate) for coordinate in coordinates]
    )
    return array_position(widths, array_max(widths)) - 1


def _split_axis_key(keys: Column, node: Column, level: _TreeLevel) -> Column:
    return get(keys, get(constant(level.axes, "array<int>"), node))


def _traverse_tree(
    df: DataFrame, keys: Column, node_col: str, levels: Sequence[_TreeLevel]
) -> DataFrame:
    """Traverse `levels` from the root, updating each row's node id in `node_col`."""
    node = col(node_col)
    for level in levels:
        is_right_child = _split_axis_key(keys, node, level) > get(
            constant(level.cuts, "array<bigint>"), node
        )
        df = df.withColumn(node_col, 2 * node + is_right_child.cast("int"))
    return df


def _with_slots(
    sharded_df: DataFrame,
    row_hash: Column,
    sharded_meta: DataFrame,
    row_count: int,
    shards: int,
) -> DataFrame:
    """Add `slot` by numbering rows per hash bucket and adding the bucket's offset in its shard."""
    spark = sharded_df.sparkSession
    target_buckets = max(
        8 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        row_count / settings.get_slice_rows(spark),
    )
    buckets_per_shard = math.ceil(target_buckets / shards)
    bucket_col = temp_column_name(sharded_df, "slice")
    offset_col = temp_column_name(sharded_df, "offset")

    def get_bucket(hash_value: Column) -> Column:
        return col("shard").cast("long") * buckets_per_shard + pmod(
            hash_value, lit(buckets_per_shard)
        )

    bucket_counts = sharded_meta.groupBy(
        "shard", get_bucket(col("lot")).alias(bucket_col)
    ).count()
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_col)
    ) - col("count")
    offsets = snapshot(
        bucket_counts.select(bucket_col, preceding_rows.alias(offset_col))
    )
    with_offsets = lookup_join(
        sharded_df.withColumn(bucket_col, get_bucket(row_hash)), offsets, [bucket_col]
    )
    slot = (
        col(offset_col)
        + row_number().over(Window.partitionBy(bucket_col).orderBy(row_hash))
        - 1
    )
    return with_offsets.withColumn("slot", slot).drop(bucket_col, offset_col)
