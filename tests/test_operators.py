"""Tests comparing the generic operators with brute force on the default and hot-key code paths."""

import random
import threading
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, spark_partition_id, when

from tests.support import (
    assert_rows_equal,
    at,
    edit_distance,
    create_df,
    get_executed_plan,
    collect_rows,
    make_scan,
    make_shipment,
)
from waybill import schemas, settings
from waybill.history.deduplicate import get_latest_reports
from waybill.operators import quantiles, skew
from waybill.operators.batches import split_into_batches
from waybill.operators.joins import fits_broadcast, lookup_join, skew_join
from waybill.operators.ordered import OrderedGroups
from waybill.operators.periods import period_join
from waybill.operators.similarity import edit_distance_join
from waybill.quality.reconcile import find_scan_discrepancies


def generate_skewed_keys(rng, count):
    return [
        rng.choice(["hot", None, f"k{rng.randrange(count // 5)}"]) for _ in range(count)
    ]


def create_hot_key_df(spark, num_rows=200_000):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id") % 20_000)
    return spark.range(num_rows).withColumn("key", key)


def max_partition_share(df):
    sizes = [
        count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_ordered_groups_match_python_reference(spark, either_route):
    rng = random.Random(3)
    rows = [
        (key, step, rng.randrange(-9, 99))
        for step, key in enumerate(generate_skewed_keys(rng, 300))
    ]
    duplicated_df = create_df(spark, rows * 2, "key string, step int, value int")
    value = col("value")
    result = (
        OrderedGroups.of(duplicated_df, ["key"], ["step"], distinct=True)
        .where(value % 7 != 0)
        .with_previous("before", "value")
        .with_next("after", "value")
        .with_running_sum("sum", value)
        .with_running_max("max", value)
        .with_total("total", value)
        .rows.select(
            "key", "step", "before.value", "after.value", "sum", "max", "total"
        )
    )
    expected = []
    for key in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == key and row[2] % 7]
        values = [row[2] for row in group_rows]
        lag_values = [None, *values]
        lead_values = [*values[1:], None]
        columns = (lag_values, lead_values, accumulate(values), accumulate(values, max))
        expected += [
            (key, row[1], *rest, sum(values))
            for row, *rest in zip(group_rows, *columns)
        ]
    assert_rows_equal(result, expected)


def test_global_row_numbers_are_consecutive_despite_ties(spark, either_route):
    df = spark.range(500).select((col("id") % 3).alias("grade"))
    numbered_df = OrderedGroups.single(df, ["grade"]).with_row_number("place").rows
    assert [row_number for _, row_number in sorted(collect_rows(numbered_df))] == list(
        range(1, 501)
    )
    assert "SinglePartition" not in get_executed_plan(numbered_df)


@pytest.mark.parametrize("order", ["id", "constant"])
def test_hot_key_group_is_spread_across_partitions(spark, order):
    df = create_hot_key_df(spark).withColumn("constant", lit(0))
    overrides = {
        settings.SLICE_ROWS: 500,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings.overridden(spark, overrides):
        numbered_df = (
            OrderedGroups.of(df, ["key"], [order]).with_row_number("place").rows
        )
        assert max_partition_share(numbered_df.where("place > 0")) < 0.15


def test_detect_hot_keys_flags_only_oversized_groups(spark):
    df = create_hot_key_df(spark)
    with settings.overridden(spark, {settings.SLICE_ROWS: 2_000}):
        assert collect_rows(
            df.where(skew.detect_hot_keys(df, ["key"])).select("key").distinct()
        ) == [(-1,)]
        assert skew.detect_hot_keys(df, ["id"]) is None


def test_aggregate_distinct_matches_python_counter(spark, either_route):
    rng = random.Random(9)
    rows = [
        (key, rng.choice([None, 0.0, -0.0, 1.5, 2.5]))
        for key in generate_skewed_keys(rng, 600)
    ]
    rows += [("hot", float(value)) for value in range(100)]
    counts_by_key = defaultdict(list)
    for (key, _), count in Counter(rows).items():
        counts_by_key[key].append(count)
    agg_exprs = F.count("*"), F.sum("count"), F.max("count")
    with settings.overridden(spark, {settings.TASK_ROWS: 100}):
        df = create_df(spark, rows, "key string, value double")
        result = skew.aggregate_distinct(df, ["key"], *agg_exprs)
        assert_rows_equal(
            result, [(key, len(n), sum(n), max(n)) for key, n in counts_by_key.items()]
        )


@pytest.mark.parametrize("hot_rows", [0, 2_000])
def test_partition_count_scales_with_parcel_count(spark, hot_rows):
    rows = [make_shipment(f"p{i}") for i in range(4_000)] + [
        make_shipment("hot")
    ] * hot_rows
    history = create_df(spark, rows, schemas.HISTORY)
    hot_scans = [make_scan(i, "hot", 1) for i in range(hot_rows)]
    scans = create_df(spark, hot_scans, schemas.TABLES["parcel_scans"])
    with settings.overridden(spark, {settings.SLICE_ROWS: 20, settings.TASK_ROWS: 200}):
        assert max_partition_share(find_scan_discrepancies(history, scans)) < 0.1
        assert max_partition_share(get_latest_reports(history)) < 0.1


def test_skew_join_keeps_hot_key_rows_distributed(spark):
    fact_df = create_hot_key_df(spark).repartition(8)
    overrides = {
        settings.SLICE_ROWS: 2_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings.overridden(spark, overrides):
        assert (
            max_partition_share(
                skew_join(fact_df, fact_df.groupBy("key").count(), ["key"])
            )
            < 0.2
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_route, how):
    keys = generate_skewed_keys(random.Random(5), 200)
    fact_df = create_df(
        spark, [(key, n) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_rows = [
        ("hot", 50),
        ("hot", 90),
        (None, 120),
        ("k1", 0),
        ("k2", None),
        ("unused", 0),
    ]
    lookup_df = create_df(spark, lookup_rows, "key string, bar int")
    above_threshold = col("n") > col("bar")
    keys_match = fact_df.key == lookup_df.key
    expected = collect_rows(
        fact_df.join(lookup_df, keys_match & above_threshold, how).drop(lookup_df.key)
    )
    joined_df = lookup_join(fact_df, lookup_df, ["key"], how, condition=above_threshold)
    assert_rows_equal(joined_df, expected)


def test_broadcast_depends_on_measured_bytes(spark):
    small_df = create_df(spark, [("a",)], "key string")
    large_df = create_df(spark, [("a" * 5_000,)], "key string")
    fact_df = spark.range(10).select(col("id").cast("string").alias("key"))
    overrides = {
        settings.BROADCAST_BYTES: 1_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings.overridden(spark, overrides):
        assert "BroadcastHashJoin" in get_executed_plan(
            lookup_join(fact_df, small_df, ["key"])
        )
        assert "Broadcast" not in get_executed_plan(
            lookup_join(fact_df, large_df, ["key"])
        )
        assert not fits_broadcast(large_df.select(array("key").alias("keys")))


def test_quantiles_match_numpy(spark, either_route):
    rng = random.Random(7)
    rows = [
        (key, rng.choice([None, 5, rng.randrange(-50, 50)]))
        for key in generate_skewed_keys(rng, 600)
    ]
    histogram = quantiles.build_histogram(
        create_df(spark, rows, "key string, x bigint"), ["key"], col("x")
    )
    percentiles = (0, 10, 50, 99, 100)
    quantile_exprs = [
        quantile(p)
        for quantile in (quantiles.discrete, quantiles.continuous)
        for p in percentiles
    ]
    result = (
        quantiles.rank_histogram(histogram, ["key"])
        .groupBy("key")
        .agg(quantiles.mean(), *quantile_exprs)
    )

    groups = defaultdict(list)
    for key, x in rows:
        groups[key] += [] if x is None else [x]
    expected = [(key, *[None] * 11) for key, values in groups.items() if not values]
    for key, values in groups.items():
        if values:
            discrete_quantiles = np.percentile(
                values, percentiles, method="inverted_cdf"
            ).tolist()
            expected.append(
                (
                    key,
                    np.mean(values),
                    *discrete_quantiles,
                    *np.percentile(values, percentiles),
                )
            )
    assert_rows_equal(result, expected)


def test_period_join_matches_linear_search(spark, either_route):
    rng = random.Random(11)
    periods = []
    for key, count in {"hot": 150, "k1": 1, "k2": 3}.items():
        starts = sorted(
            rng.sample(range(1_000), count) + [-(10**6), 10**7] * (key == "hot")
        )
        periods += [
            (key, at(start), at(end)) for start, end in zip(starts, [*starts[1:], None])
        ]
    hours = [None, -(10**6) - 1, -(10**6), 10**7 - 1, 10**7, *range(-200, 1_200, 7)]
    events = [
        (key, at(rng.choice(hours))) for key in generate_skewed_keys(rng, 15) * 40
    ]

    def find_period(key, time):
        candidates = [
            p[1:] for p in periods if p[0] == key and time is not None and p[1] <= time
        ]
        return max(candidates, default=(None, None))

    joined_df = period_join(
        create_df(spark, events, "key string, time timestamp_ntz"),
        create_df(
            spark,
            periods,
            "key string, valid_from timestamp_ntz, valid_to timestamp_ntz",
        ),
        ["key"],
        "time",
        "left",
    )
    assert_rows_equal(joined_df, [(*event, *find_period(*event)) for event in events])


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, limit):
    rng = random.Random(limit)
    words = sorted(
        {"".join(rng.choices("aø𐐀", k=rng.randrange(9))) for _ in range(150)}
    )
    df = create_df(spark, [(word,) for word in words], "a string")
    joined_df = edit_distance_join(df, df.toDF("b"), "a", "b", limit)
    distances = [(a, b, edit_distance(a, b)) for a, b in product(words, words)]
    assert set(collect_rows(joined_df)) == {
        pair for pair in distances if pair[2] <= limit
    }


@pytest.mark.parametrize("values", [[], [None], [4] * 9, [None, *range(30), 7, 7]])
def test_batches_are_ordered_and_contain_each_row_once(spark, values):
    df = create_df(spark, [(value,) for value in values], "x int")
    batches = [
        [x for (x,) in collect_rows(batch)]
        for batch in split_into_batches(df, col("x"), 3)
    ]
    assert Counter(sum(batches, [])) == Counter(values)
    non_null_values = [
        x for batch in batches for x in sorted(x for x in batch if x is not None)
    ]
    assert non_null_values == sorted(non_null_values)
