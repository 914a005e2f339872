import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest

from tests.llm.support import apply_random_edits, prose, read_sample_rows, texts
from tests.support import assert_rows_equal, create_df, get_sample_data_dir
from waybill.llm import queries
from waybill.llm.induced_sorting import permuted_lcp_array, suffix_array
from waybill.llm.repeated_passages import remove_repeats


def brute_force_remove_repeats(rows, window):
    """Yield the document ID, removed spans and retained bytes for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_doc_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(0 if doc_id is None else len(data) - window + 1):
            if first_doc_by_window[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = b"x" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


def fibonacci_word(steps):
    previous, current = b"a", b"ab"
    for _ in range(steps):
        previous, current = current, current + previous
    return current


SUFFIX_ARRAY_CASES = {
    "empty": b"",
    "one byte": b"\0",
    "one run": b"\xff" * 700,
    "periodic": b"ab" * 600,
    "deep recursion": fibonacci_word(15),
    "two symbols": bytes(random.Random(1).choices(b"\0\1", k=4000)),
    "all symbols": random.Random(2).randbytes(4000),
    "copied prose": prose(1, 400).encode() * 2,
}


@pytest.mark.parametrize("name", SUFFIX_ARRAY_CASES)
def test_suffix_and_lcp_arrays_match_brute_force(name):
    text = SUFFIX_ARRAY_CASES[name]
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    order = suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == expected_order
    adjacent_pairs = zip(expected_order, [len(text), *expected_order])
    expected_lcp = [len(commonprefix([text[a:], text[b:]])) for a, b in adjacent_pairs]
    assert (
        permuted_lcp_array(np.frombuffer(text, np.uint8), order)[order].tolist()
        == expected_lcp
    )


@pytest.mark.parametrize("window, shard_bytes", [(50, 2**20), (9, 3000)])
def test_remove_repeats_matches_brute_force(spark, either_route, window, shard_bytes):
    passage = prose(1, 40, "aébc😀")
    long_text = prose(2, 12_000)
    cases = [
        f"{prose(seed, 15)} {passage} {prose(-seed, 9)}" for seed in range(100, 160)
    ]
    cases += [apply_random_edits(passage, seed, 2) for seed in range(20)]
    cases += [
        long_text,
        long_text[60_000:] + long_text[:9000],
        None,
        "",
        "short",
        "short",
        "z" * 300,
        "z" * 120,
    ]
    cases += [
        long_text[20_000 : 20_000 + size] for size in (window - 1, window, window + 1)
    ]
    cases += [
        prose(3, 30) * 2,
        "q" * (window // 2 + 1),
        "q" * (window // 2 + 1),
        "q" * window,
    ]
    cases += [
        f"{seed} {'=' * (window - 5 + 9 * seed)} {'ab' * 6 * seed}"
        for seed in range(30)
    ]
    rows = [((i * 37) % 1009 - 500, text) for i, text in enumerate(cases)]
    rows += [
        (None, passage),
        rows[0],
        (2000, prose(4, 30)),
        (2000, prose(4, 30) + passage),
    ]
    result_df = remove_repeats(texts(spark, rows), window, shard_bytes).drop("text")
    assert_rows_equal(result_df, brute_force_remove_repeats(rows, window))


def test_other_columns_pass_through(spark):
    schema = "doc_id int, text string, kept int, _id int, start int"
    result_df = remove_repeats(
        create_df(spark, [(1, "a" * 50, 0, 1, 2), (2, "a" * 50 + "b", 0, 3, 4)], schema)
    )
    assert_rows_equal(
        result_df.drop("text", "removed"), [(1, b"a" * 50, 1, 2), (2, b"b", 3, 4)]
    )


@pytest.mark.parametrize("rows", [[], [(1, prose(1, 99))]])
def test_removes_nothing_without_repeated_passages(spark, rows):
    assert_rows_equal(
        remove_repeats(texts(spark, rows)).drop("text"),
        brute_force_remove_repeats(rows, 50),
    )


def test_sample_report_matches_brute_force(spark):
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            n,
            sizes[n],
            sizes[n] - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for n, spans, retained_bytes in brute_force_remove_repeats(rows, 50)
    ]
    assert_rows_equal(
        queries.removed_repeats(spark, get_sample_data_dir("sf0.001")), expected
    )
