import re
from collections import Counter

import pytest

from tests.llm.support import read_sample_rows, split_words
from tests.support import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    collect_rows,
    get_sample_data_dir,
)
from waybill.llm import queries
from waybill.llm.mixing import (
    weights_by_source,
    plan_mix,
    round_robin_weights,
    water_fill,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def expected_targets(sizes, weights, budget, max_epochs):
    targets, remaining = {}, set(sizes)
    while remaining:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source
            for source in remaining
            if level * weights[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | {source: level * weights[source] for source in remaining}
        targets |= {source: max_epochs * sizes[source] for source in capped}
        remaining -= capped
    return targets


@pytest.mark.parametrize(
    "volume, targets",
    [
        (0.0, [0, 0, 0]),
        (0.03, [10, 10, 10]),
        (0.3, [20, 120, 160]),
        (9.0, [20, 120, 1000]),
    ],
)
def test_water_fill_redistributes_excess_from_capped_sources(spark, volume, targets):
    rows = [(10, 1.0), (60, 1.0), (500, 1.0), (0, 5.0), (400, 0.0), (30, None)]
    targets_df = water_fill(
        create_df(spark, rows, "source_size bigint, weight double"), volume, 2
    )
    assert_rows_equal(
        targets_df,
        [(*row, float(target)) for row, target in zip(rows, [*targets, 0, 0, 0])],
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(
    spark, either_route
):
    sources = ["", "Z", "a", "￿", "😀", None]
    weighted_df = round_robin_weights([5, 2, 1, 0])(
        create_df(spark, [(source,) for source in sources[::-1]], "source string")
    )
    assert_rows_equal(weighted_df, zip(sources, [5.0, 2.0, 1.0, 0.0, 5.0, 2.0]))


def test_mixed_rows_match_plan_regardless_of_partitioning(spark, either_route):
    rows = [(n, "a b\tc", "big") for n in range(600)] + [
        (n, "x", None) for n in range(600, 700)
    ]
    rows += [
        (700, None, "blank"),
        (701, "left out", ""),
        *[(None, "w " * 50, "twice")] * 2,
    ]
    docs_df = create_df(spark, rows, SOURCE_DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS _rule", "2 AS size", "3 AS group"
    )
    weighting = weights_by_source({"big": 1, None: 5, "blank": 5, "twice": 5})
    mix = plan_mix(docs_df, weighting, volume=0.5, max_epochs=2)
    mixed_rows = collect_rows(mix.rows())
    assert Counter(row[2] for row in mixed_rows) == {"big": 200, None: 200, "twice": 4}
    assert {row[3:] for row in mixed_rows} == {(1, 2, 3)}
    assert not re.search("Python|Arrow", get_executed_plan(mix.rows()))

    allotments_df = plan_mix(
        docs_df.repartition(5), weighting, volume=0.5, max_epochs=2
    ).allotments()
    planned_ids = [
        (doc_id,)
        for doc_id, copies in collect_rows(allotments_df.select("doc_id", "copies"))
        for _ in range(copies)
    ]
    assert Counter(planned_ids) == Counter(row[:1] for row in mixed_rows)


def test_seed_determines_partial_epoch_sample(spark):
    docs_df = create_df(
        spark, [(n, "word", "a") for n in range(40)], SOURCE_DOCUMENT_SCHEMA
    )
    mixes = [
        plan_mix(docs_df, weights_by_source({}, 1), 0.5, seed=seed) for seed in (1, 2)
    ]
    samples = [{row[0] for row in collect_rows(mix.rows())} for mix in mixes]
    assert len(samples[0]) == len(samples[1]) == 20 and samples[0] != samples[1]


def test_empty_input_produces_empty_mix(spark):
    assert_rows_equal(
        plan_mix(
            create_df(spark, [], SOURCE_DOCUMENT_SCHEMA), round_robin_weights([1])
        ).rows(),
        [],
    )


def test_each_sample_source_is_within_half_a_document_of_target(spark):
    documents = read_sample_rows("documents", "doc_id", "text", "source")
    sizes = Counter()
    max_doc_words = Counter()
    sampled_words = Counter()
    for _, text, source in documents:
        sizes[source] += len(split_words(text))
        max_doc_words[source] = max(max_doc_words[source], len(split_words(text)))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    targets = expected_targets(sizes, weights, 1.5 * sizes.total(), 2)

    report_df = queries.source_mix(spark, get_sample_data_dir("sf0.01"))
    assert_rows_equal(
        report_df.select("doc_id", "size", "source_size", "target"),
        [
            (
                doc_id,
                len(split_words(text)),
                sizes[doc_source],
                float(targets[doc_source]),
            )
            for doc_id, text, doc_source in documents
        ],
    )
    for source, size, num_words in collect_rows(
        report_df.select("source", "size", "taken")
    ):
        assert num_words in (0, size, 2 * size)
        sampled_words[source] += num_words
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_words[source] / 2
        for source in sizes
    )
