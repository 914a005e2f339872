import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    apply_random_edits,
    prose,
    read_sample_rows,
    shingles,
    texts,
)
from tests.support import assert_rows_equal, create_df, get_sample_data_dir
from waybill.llm import queries
from waybill.llm.decontamination import ContainmentSearch, decontaminate, find_leaks
from waybill.llm.shingles import compute_shingle_sets

ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_leaks(documents, items, threshold=0.8):
    item_sets = [(item_id, shingles(text)) for item_id, text in items]
    max_containment = {}
    for doc_id, text in documents:
        doc_shingles = shingles(text)
        for item_id, item_shingles in item_sets:
            if (
                item_shingles
                and (
                    containment := len(doc_shingles & item_shingles)
                    / len(item_shingles)
                )
                >= threshold
            ):
                max_containment[doc_id, item_id] = max(
                    containment, max_containment.get((doc_id, item_id), 0)
                )
    return [(*pair, containment) for pair, containment in max_containment.items()]


def test_hashing_preserves_shingle_overlap():
    cases = [
        None,
        "",
        " \t\n",
        "a",
        "A",
        "a b",
        "b a",
        "a\0",
        "É x",
        "é x",
        "a\N{NBSP}b",
        "a\x0bb",
    ]
    cases += [
        "a b c d e",
        "a b c d e f",
        "a " * 50,
        "x" * 8,
        "x" * 9,
        "x" * 99 + "y",
        "x" * 100,
    ]
    cases += [
        "abcdefgh" * 2 + "12345678",
        "abcdefgh" + "12345678" + "abcdefgh",
        prose(1, 60_000),
    ]
    hashed_sets = [
        set(hashes.tolist()) for hashes in compute_shingle_sets(pa.array(cases), 5)
    ]
    reference_sets = [shingles(text) for text in cases]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_leaks_match_brute_force(spark, either_route, threshold):
    items = [
        (n, prose(n, num_words))
        for n, num_words in enumerate([3, 5, 14, 14, 40, 59, 400])
    ]
    documents = [
        (
            100 * n + num_edits,
            f"{prose(50 + num_edits, filler_words)} {apply_random_edits(text, num_edits, num_edits)}\nthe end",
        )
        for n, text in items
        for num_edits, filler_words in [(0, 20_000), (1, 5), (2, 900), (3, 0)]
    ]
    documents += [
        (7, None),
        (8, ""),
        (9, items[0][1].upper()),
        *[(None, items[2][1])] * 2,
    ]
    documents += [(10, " ".join(items[3][1].split()[:12])), (10, "clean")]
    items += [(20, None), (21, " "), (None, items[4][1]), items[5]]
    expected = brute_force_leaks(documents, items, threshold)
    assert (10, 3, 0.8) in expected and (9, 0, 1.0) in expected
    search = ContainmentSearch(threshold)
    assert_rows_equal(
        find_leaks(
            texts(spark, documents), create_df(spark, items, ITEM_SCHEMA), search
        ),
        expected,
    )


def test_document_sketch_shrinks_for_longer_items():
    search = ContainmentSearch()
    hashes = np.arange(30_000, dtype=np.uint64)
    lengths = [
        len(search.document_sketch(hashes, partition)) for partition in (4, 9, 12, 18)
    ]
    assert len(hashes) == lengths[0] > lengths[1] > lengths[2] > lengths[3] == 0


def test_drops_rows_by_text_rather_than_doc_id(spark, either_route):
    item_text = prose(1, 20)
    schema = "doc_id int, text string, key int, _leak int"
    clean_rows = [
        (1, "clean", 1, 2),
        (None, None, 1, 2),
        (2, "twice", 1, 2),
        (2, "twice", 1, 2),
    ]
    docs_df = create_df(
        spark,
        [(1, item_text, 0, 0), (None, f"x {item_text}", 0, 0), *clean_rows],
        schema,
    )
    assert_rows_equal(
        decontaminate(docs_df, create_df(spark, [(1, item_text)], ITEM_SCHEMA)),
        clean_rows,
    )


def test_empty_input_produces_no_leaks(spark):
    assert_rows_equal(
        find_leaks(texts(spark, []), create_df(spark, [(1, "a")], ITEM_SCHEMA)), []
    )
    assert_rows_equal(
        decontaminate(texts(spark, [(1, "a")]), create_df(spark, [], ITEM_SCHEMA)),
        [(1, "a")],
    )


def test_sample_leaks_match_brute_force(spark):
    documents = read_sample_rows("documents", "doc_id", "text")
    expected = brute_force_leaks(
        documents, read_sample_rows("benchmark", "item_id", "text")
    )
    assert expected
    assert_rows_equal(
        queries.benchmark_leaks(spark, get_sample_data_dir("sf0.01")), expected
    )
