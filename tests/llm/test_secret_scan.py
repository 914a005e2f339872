"""All credentials in this module are synthetic test data."""

import hashlib
import random
import re
import string

import pytest

from tests.llm.support import read_sample_rows, texts
from tests.support import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    collect_rows,
    get_sample_data_dir,
)
from waybill.llm import queries, secret_scan
from waybill.llm.recipe import read_table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
SAMPLE_SCHEMA = "token string, is_random boolean"


def find_pattern_spans(text, with_names=False):
    spans = [
        (kind, *match.span(0 if with_names else group))
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(df):
    return [
        [tuple(span.values()) for span in row[0]]
        for row in collect_rows(df.select("secrets"))
    ]


@pytest.fixture(scope="module")
def model(spark):
    documents_df = read_table(spark, get_sample_data_dir("sf0.001"), "documents")
    return secret_scan.train(
        secret_scan.build_training_samples(documents_df, phrases=2000)
    )


def test_pattern_spans_match_python_regex(spark, model):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "=",
        ": ",
        '"',
        "AKIA",
        "A1" * 8,
        "0f" * 12,
        " ",
        "😀",
    ]
    parts += ["\n", "é", "abc", "to\N{KELVIN SIGN}en=", "."]
    cases = ["".join(rng.choices(parts, k=40)) for _ in range(150)]
    cases += [None, "", "token=token: abcdefg", "secret=12345", "token=" + "a" * 24]
    cases += ["é token=abcdef " * 5000, "f" * 200_000]
    scanned_df = secret_scan.find_secrets(
        texts(spark, enumerate(cases)), model
    ).orderBy("doc_id")
    for text, spans in zip(cases, collect_findings(scanned_df), strict=True):
        assert [span for span in spans if span[0] != "random"] == find_pattern_spans(
            text
        )


def test_markov_model_distinguishes_unseen_random_strings_from_identifiers(
    spark, model
):
    rng = random.Random(2)
    words = "get user account name retry count limit request factory index buffer parse".split()
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=28))
        for _ in range(200)
    ]
    identifiers = [sep.join(rng.sample(words, 4)) for sep in "_-/" for _ in range(50)]
    identifiers += [
        "".join(word.title() for word in rng.sample(words, 4)) for _ in range(50)
    ]
    rows = [
        (doc_id, f"see {token} here") for doc_id, token in enumerate(keys + identifiers)
    ]
    findings = collect_findings(
        secret_scan.find_secrets(texts(spark, rows), model).orderBy("doc_id")
    )
    assert sum(spans == [("random", 4, 32)] for spans in findings[:200]) >= 196
    assert sum(map(bool, findings[200:])) <= 2


def test_pattern_match_is_not_also_reported_as_random(spark, model):
    scanned_df = secret_scan.find_secrets(
        texts(spark, [(1, "token=x9Kq2LmZ8vB4nR7tY1wE")]), model
    )
    assert collect_findings(scanned_df) == [[("assign", 6, 26)]]


def test_preserves_rows_and_other_columns_without_python_udf_or_shuffle(spark, model):
    input_df = create_df(
        spark,
        [(None, None, "old", 1)] * 2,
        "doc_id int, text string, secrets string, x int",
    )
    scanned_df = secret_scan.find_secrets(input_df, model)
    assert_rows_equal(scanned_df, [(None, None, [], 1)] * 2)
    assert not re.search("Python|Exchange", get_executed_plan(scanned_df))


def test_falls_back_to_patterns_without_valid_training_samples(spark):
    invalid_df = create_df(
        spark, [(None, True), ("abc", None), ("é", False)], SAMPLE_SCHEMA
    )
    empty_model = secret_scan.train(
        invalid_df.union(secret_scan.build_training_samples(texts(spark, [])))
    )
    assert not any(empty_model.log_ratios)
    assert_rows_equal(secret_scan.find_secrets(texts(spark, []), empty_model), [])


def test_report_counts_and_hashes_pattern_spans(spark):
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        spans = find_pattern_spans(text, with_names=True)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind, *_ in RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows_equal(
        queries.secret_findings(spark, get_sample_data_dir("sf0.01")), expected
    )


def test_report_includes_variable_name_in_assignment_span(spark, tmp_path):
    cases = [
        (f'😀 token = "{"0f" * 12}"', (1, 0, 1), "assign:2:35,hex:11:35"),
        (f"AKIA{'A1' * 8}TOKEN=abcdef", (1, 1, 0), "access:0:25,assign:20:32"),
        ("secret=12345 Passwd: 123456", (1, 0, 0), "assign:13:27"),
        (None, (0, 0, 0), ""),
    ]
    documents_df = texts(
        spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized)
        for doc_id, (_, counts, serialized) in enumerate(cases)
    ]
    assert_rows_equal(queries.secret_findings(spark, str(tmp_path)), expected)


def test_with_names_does_not_report_assigned_value_twice(spark, model):
    input_df = texts(spark, [(1, "token=x9Kq2LmZ8vB4nR7tY1wE x9Kq2LmZ8vB4nR7tY1wE")])
    scanned_df = secret_scan.find_secrets(input_df, model, with_names=True)
    assert collect_findings(scanned_df) == [[("assign", 0, 26), ("random", 27, 47)]]
