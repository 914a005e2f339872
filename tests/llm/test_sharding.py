import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.support import read_sample_rows
from tests.support import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    collect_rows,
    get_sample_data_dir,
)
from waybill import settings
from waybill.llm import queries
from waybill.llm.sharding import assign_shards, write_shards
from waybill.llm.weighted_cuts import KEY_BITS, find_weighted_cuts

POINT_SCHEMA = "id bigint, size bigint, x double, kind string"


def assert_contiguous_positions(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_cuts_minimize_distance_to_target_weights(spark, either_route):
    rng = random.Random(1)
    keys = {
        "even": [rng.getrandbits(KEY_BITS) for _ in range(2000)],
        "crowded": [2**KEY_BITS - 1, *(rng.randrange(700) for _ in range(2000))],
        "one": [5] * 300,
        "nothing": [0, 1],
        "all": [0, 1],
    }
    points = [
        (group, key, rng.randrange(1, 9))
        for group, group_keys in keys.items()
        for key in group_keys
    ]
    targets = {
        "even": 3000.5,
        "crowded": 4000.0,
        "one": 100.0,
        "nothing": 0.0,
        "all": 99.0,
    }
    target_rows = [
        (group, target, len(keys[group])) for group, target in targets.items()
    ]
    cuts_df = find_weighted_cuts(
        create_df(spark, points, "group string, key bigint, weight bigint"),
        create_df(spark, target_rows, "group string, goal double, rows bigint"),
    )

    def absolute_error(group, cut):
        return abs(
            sum(w for g, key, w in points if g == group and key <= cut) - targets[group]
        )

    cuts = collect_rows(cuts_df)
    assert sorted(group for group, _ in cuts) == sorted(targets)
    for group, cut in cuts:
        assert absolute_error(group, cut) == min(
            absolute_error(group, other) for other in {-1, *keys[group]}
        )


def test_grid_is_sharded_into_quadrants_regardless_of_partitioning(spark):
    grid_df = spark.range(400).selectExpr(
        "id", "id % 20 AS x", "id div 20 AS y", "10 AS size"
    )
    results = [
        collect_rows(
            assign_shards(df, col("size"), ["x", "y"], ["id"], target_bytes=1000)
        )
        for df in (grid_df, grid_df.repartition(7))
    ]
    assert all(
        shard == 2 * (x >= 10) + (y >= 10) for _, x, y, _, shard, _ in results[0]
    )
    assert sorted(results[0]) == sorted(results[1])


def test_splits_skewed_group_and_keeps_small_groups_intact(spark, either_route):
    rows = [
        (n, 10, float(n % 7), "hot" if n < 400 else f"pair {n // 2}")
        for n in range(900)
    ]
    points_df = create_df(spark, rows, POINT_SCHEMA)
    sharded_df = assign_shards(
        points_df, col("size"), ["x"], ["id"], shards=3, group=col("kind")
    )
    assignments = collect_rows(sharded_df.select("kind", "shard", "slot"))
    assert all(
        abs(count - 300) <= 15
        for count in Counter(row[1] for row in assignments).values()
    )
    assert len({row[:2] for row in assignments if row[0] != "hot"}) == 250
    assert_contiguous_positions(row[1:] for row in assignments)


def test_assigns_shard_and_slot_to_all_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (1, -5, float("nan"), ""),
        (2, 10**12, float("inf"), "a"),
    ]
    rows += [(3, 7, 1.0, "b")] * 3
    points_df = create_df(spark, rows, POINT_SCHEMA).selectExpr(
        "*", "'old' AS shard", "1 AS _facts", "2 AS key"
    )
    sharded_df = assign_shards(points_df, col("size"), ["x", "kind"], ["id"], shards=2)
    assert sharded_df.columns == [*points_df.columns, "slot"]
    assert not re.search("Python|Arrow", get_executed_plan(sharded_df))
    assignments = collect_rows(sharded_df.select("shard", "slot", "_facts", "key"))
    assert len(assignments) == 6 and all(
        row[0] in (0, 1) and row[2:] == (1, 2) for row in assignments
    )
    assert_contiguous_positions(row[:2] for row in assignments)


def test_accepts_empty_input_and_requires_shard_count_or_target_bytes(spark):
    args = (create_df(spark, [], POINT_SCHEMA), col("size"), ["x", "kind"], ["id"])
    assert_rows_equal(assign_shards(*args, shards=2, group=col("kind")), [])
    assert_rows_equal(assign_shards(*args, target_bytes=5), [])
    with pytest.raises(ValueError, match="either"):
        assign_shards(*args)


def test_sample_data_is_balanced_across_sixteen_shards(spark):
    documents = dict(read_sample_rows("documents", "doc_id", "text"))
    rows = collect_rows(queries.shard_assignments(spark, get_sample_data_dir("sf0.01")))
    expected_metadata = [
        (n, len(t.encode()) + 1, zlib.crc32(t.encode())) for n, t in documents.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected_metadata)
    assert_contiguous_positions(row[4:6] for row in rows)
    shard_sizes = [
        sum(row[1] for row in rows if row[4] == shard) for shard in range(16)
    ]
    mean_shard_size = sum(row[1] for row in rows) / 16
    max_doc_size = max(row[1] for row in rows)
    assert all(abs(size - mean_shard_size) <= max_doc_size for size in shard_sizes)


def test_large_shard_is_written_by_multiple_tasks_in_slot_order(spark, tmp_path):
    sizes = {0: 900, 1: 7}
    rows = [(shard, slot) for shard, size in sizes.items() for slot in range(size)]
    sharded_df = create_df(spark, rows, "shard int, slot bigint").repartition(3)
    with settings.overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(sharded_df, str(tmp_path / "shards"), run_rows=10)
    for shard, size in sizes.items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert (len(files) > 1) == (size > 10)
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))
