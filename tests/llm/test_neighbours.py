import math

import numpy as np
import pytest

from tests.llm.support import read_sample_rows
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    get_sample_data_dir,
)
from waybill.llm import queries
from waybill.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from waybill.llm.neighbours import build_index

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_similarity(a, b):
    return math.sumprod(a, b) / math.sqrt(math.sumprod(a, a) * math.sumprod(b, b))


def brute_force_neighbours(rows, query_rows, k):
    for query_id, query in query_rows:
        nearest = sorted(
            (-cosine_similarity(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(nearest, start=1)
        )


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def test_probes_start_at_query_bucket_and_can_cover_all_buckets():
    hasher = CrossPolytopeHash(dimensions=8, tables=2, bits=6)
    vectors = np.random.default_rng(1).normal(size=(20, 8))
    all_probes = hasher.probes(vectors, 99)
    assert (np.sort(all_probes, axis=2) == np.arange(128).reshape(2, 64)).all()
    for num_probes in (1, 5):
        assert (
            hasher.probes(3 * vectors, num_probes) == all_probes[:, :, :num_probes]
        ).all()


def test_blocked_search_of_skewed_bucket_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=6)
    vectors = [centre] * 40 + list(centre + rng.normal(size=(80, 6)) / 50)
    rows = [(n * 37 % 211, vector.tolist()) for n, vector in enumerate(vectors)]
    index = build_index(create_df(spark, rows, VECTOR_SCHEMA), tables=2)
    neighbours_df = index.search(
        create_df(spark, rows[::3], VECTOR_SCHEMA), k=4, probes=16, block_rows=16
    )
    assert_rows_equal(neighbours_df, brute_force_neighbours(rows, rows[::3], 4))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [-1e300, 0.0]), (3, [0.0, 1e-300]), (4, [2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (3, [5.0, 5.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, start=5),
    ]
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS buckets"
    )
    neighbours_df = build_index(vectors_df, tables=1).search(
        vectors_df.where("vec_id % 4 = 1"), k=5, probes=1
    )
    assert_rows_equal(neighbours_df, [(1, 1, 4, 1.0), (1, 2, 3, 0.0), (1, 3, 2, -1.0)])


def test_scaled_vectors_tie_exactly_and_rank_by_lowest_id(spark, either_route):
    direction, query = np.random.default_rng(3).normal(size=(2, 50))
    rows = [(n * 37 % 101, (direction * 2.0 ** (n % 9)).tolist()) for n in range(101)]
    index = build_index(create_df(spark, rows, VECTOR_SCHEMA), tables=3)
    queries_df = create_df(spark, [(500, query.tolist()), rows[0]], VECTOR_SCHEMA)
    neighbours = sorted(
        collect_rows(index.search(queries_df, k=3, probes=128, block_rows=16))
    )
    assert [row[2] for row in neighbours] == [1, 2, 3, 0, 1, 2]
    assert len({row[3] for row in neighbours}) == 2


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(create_df(spark, [], VECTOR_SCHEMA))
    assert_rows_equal(
        index.search(create_df(spark, [(1, [1.0, 2.0])], VECTOR_SCHEMA), k=5), []
    )


def test_sample_search_recall_is_at_least_90_percent(spark):
    rows = read_sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    ground_truth = list(
        brute_force_neighbours(rows, [row for row in rows if row[0] % 50 == 0], 5)
    )
    neighbours = collect_rows(
        queries.nearest_embeddings(spark, get_sample_data_dir("sf0.1"))
    )
    vectors = dict(rows)
    assert sorted(row[:2] for row in neighbours) == sorted(
        row[:2] for row in ground_truth
    )
    assert len(
        {row[::2] for row in neighbours} & {row[::2] for row in ground_truth}
    ) >= 0.9 * len(ground_truth)
    for query_id, _, vec_id, score in neighbours:
        assert score == pytest.approx(
            cosine_similarity(vectors[query_id], vectors[vec_id]), abs=1e-14
        )
