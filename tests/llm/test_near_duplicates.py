from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from tests.llm.support import (
    apply_random_edits,
    reference_connected_components,
    prose,
    read_sample_rows,
    shingles,
    texts,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    get_sample_data_dir,
)
from waybill.llm import linking, near_duplicates, queries
from waybill.llm.hamming_index import HammingIndex
from waybill.llm.near_duplicates import drop_near_duplicates, find_groups

MEMBER_SCHEMA = "group bigint, id bigint, centrality bigint, payload binary"


def brute_force_groups(rows, threshold):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    nodes = [
        (doc_id, doc_shingles)
        for doc_id, doc_shingles in shingle_sets
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(nodes, 2)
        if not x.isdisjoint(y) and len(x & y) >= Fraction(threshold) * len(x | y)
    ]
    component_ids = reference_connected_components(
        (doc_id for doc_id, _ in nodes), edges
    )
    return [
        (n, len(doc_shingles), component_ids.get(n), component_ids.get(n) == n)
        for n, doc_shingles in shingle_sets
    ]


@pytest.mark.parametrize("errors, bits", [(0, 8), (1, 8), (2, 2)])
def test_signatures_within_hamming_radius_always_share_a_key(errors, bits):
    index = HammingIndex(5, 6, errors, bits)
    rng = np.random.default_rng(errors)
    signature = rng.integers(0, 2**bits, index.symbols, np.uint8)
    interleaved = np.arange(index.symbols).reshape(5, 6).T.ravel()

    def shares_key(positions):
        perturbed = signature.copy()
        perturbed[positions] ^= 1
        return len(np.intersect1d(*index.keys(np.array([signature, perturbed])))) > 0

    assert all(
        shares_key(rng.permutation(index.symbols)[: index.radius]) for _ in range(200)
    )
    assert shares_key(interleaved[: index.radius]) and not shares_key(
        interleaved[: index.radius + 1]
    )


def test_signature_distances_track_jaccard_similarity():
    index = HammingIndex.for_similarity(0.85)
    rng = np.random.default_rng(1)
    unions = rng.integers(0, 2**64, (2000, 40), np.uint64)
    signatures = [
        index.signatures(list(subsets)) for subsets in (unions[:, 3:], unions[:, :-3])
    ]
    distances = (signatures[0] != signatures[1]).sum(axis=1)
    assert index.miss_rate(0.85) <= 1e-5 and distances.max() <= index.radius
    assert distances.mean() == pytest.approx(0.15 * index.symbols, rel=0.03)
    assert distances.var() == pytest.approx(0.15 * 0.85 * index.symbols, rel=0.15)


def test_blocking_preserves_connectivity_with_isolated_pivot(spark):
    def make_consecutive_matcher(payloads):
        numbers = np.array([int(payload) for payload in payloads.to_pylist()])
        return lambda row, candidates: candidates[
            abs(numbers[candidates] - numbers[row]) == 1
        ]

    ids = [*range(30), *range(40, 60), 99]
    members_df = create_df(
        spark, [(0, n, n, str(n).encode()) for n in ids], MEMBER_SCHEMA
    )
    edges = collect_rows(
        linking.spanning_links(members_df, make_consecutive_matcher, block_rows=8)
    )
    assert reference_connected_components(ids, edges) == {
        n: 0 if n < 30 else 40 if n < 60 else 99 for n in ids
    }


def test_fully_connected_group_reduces_to_spanning_tree(spark):
    members_df = spark.range(3000).selectExpr(
        "0L AS group", "id", "id AS centrality", "X'00' payload"
    )
    edges = collect_rows(
        linking.spanning_links(
            members_df, lambda _: lambda row, candidates: candidates, 100
        )
    )
    assert len(edges) < 3000 and set(
        reference_connected_components(range(3000), edges).values()
    ) == {0}


def test_groups_match_brute_force(spark, either_route):
    base_text = prose(1, 150)
    long_text = prose(2, 40_000)
    words = prose(3, 400).split()
    cases = [apply_random_edits(base_text, seed, seed % 6) for seed in range(120)]
    cases += [" ".join(words[start : start + 104]) for start in range(0, 200, 8)]
    cases += [" ".join(words[300:324]), " ".join(words[300:321])]
    cases += [" ".join(words[350:374]), " ".join(words[350:370])]
    cases += [
        long_text,
        apply_random_edits(long_text, 1, 50),
        None,
        None,
        "",
        " \n",
        "a b",
        "A  B",
        "b a",
        "É",
        "é",
    ]
    rows = [((i * 37) % 1009 - 500, text) for i, text in enumerate(cases)]
    rows += [(None, base_text), rows[3], (2000, "x y"), (2000, "a b"), (2001, "x y")]
    groups_df = find_groups(
        texts(spark, rows).selectExpr("*", "1 AS sketch"), 0.85, block_rows=32
    )
    assert_rows_equal(groups_df, brute_force_groups(rows, "0.85"))


def test_shared_boilerplate_does_not_inflate_candidate_groups(spark):
    rows = [(n, f"{prose(0, 300)} {prose(n, 80)}") for n in range(1, 200)]
    rows += [
        (200, apply_random_edits(rows[0][1], 1, 2)),
        (201, prose(0, 300) + " " + prose(2, 30)),
    ]
    with mock.patch.object(
        near_duplicates, "spanning_links", wraps=linking.spanning_links
    ) as spy:
        groups_df = find_groups(texts(spark, rows), 0.85, block_rows=4)
    assert_rows_equal(groups_df, brute_force_groups(rows, "0.85"))
    assert_rows_equal(
        groups_df.where("NOT kept").select("doc_id", "component_id"),
        [(200, 1), (201, 2)],
    )
    candidate_counts_df = spy.call_args_list[0].args[0].groupBy("group").count()
    assert max(count for _, count in collect_rows(candidate_counts_df)) <= 16


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 200)
    schema = "doc_id int, text string, kept string, _id int"
    expected = [
        (1, text, "a", 0),
        (3, None, "c", 0),
        (4, None, "d", 0),
        (None, text, "e", 0),
    ]
    rows = [*expected, expected[0], (2, apply_random_edits(text, 1, 2), "b", 0)]
    assert_rows_equal(drop_near_duplicates(create_df(spark, rows, schema)), expected)


def test_empty_input_produces_no_groups(spark):
    assert_rows_equal(find_groups(texts(spark, [])), [])


def test_sample_groups_match_brute_force(spark):
    expected = brute_force_groups(
        read_sample_rows("documents", "doc_id", "text", scale="sf0.001"), "0.85"
    )
    assert_rows_equal(
        queries.near_duplicate_groups(spark, get_sample_data_dir("sf0.001")), expected
    )
