import random
import zlib

import numpy as np
import pytest

from tests.llm.support import prose, read_sample_rows, texts
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    get_sample_data_dir,
)
from waybill.llm import language_id, queries

LABELLED_SCHEMA = "text string, lang string"
ALPHABETS = {"aa": "aeklmnost", "bb": "aiubdgrsz", "ελ": "αεικλμνος"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(seed, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(30)
    ]
    rows += [(prose(1, 60), None), (None, "cc"), ("12 34", "cc"), *[rows[0]] * 200]
    return language_id.train(create_df(spark, rows, LABELLED_SCHEMA))


def count_greedy_phrases(reference, text):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        count, start = count + 1, end
    return count


@pytest.mark.parametrize("length", [0, 1, 7, 300])
def test_suffix_automaton_matches_naive_substring_search(length):
    rng = random.Random(length)
    reference = bytes(rng.choices(b"abc", k=length))
    inputs = [
        bytes(rng.choices(b"abcd", [9, 9, 9, 1], k=rng.randint(0, 60)))
        for _ in range(50)
    ]
    parser = language_id.CrossParser(
        length, language_id.build_suffix_automaton(reference).tobytes()
    )
    padded_batch = np.array(
        [list(text.ljust(60, b"\0")) for text in inputs], np.uint8
    ).T
    assert parser.phrases(padded_batch).tolist() == [
        count_greedy_phrases(reference, text) for text in inputs
    ]


def test_identify_handles_edge_cases_and_scores_full_text(spark, model):
    mixed_text = (
        prose(7, 2000, ALPHABETS["aa"]) + " " + prose(8, 60_000, ALPHABETS["bb"])
    )
    uppercase_text = prose(9, 20, ALPHABETS["ελ"]).upper().replace(" ", "!! ")
    cases = [
        (None, "und"),
        ("", "und"),
        ("1 + 2 … 😀", "und"),
        (mixed_text, "bb"),
        (uppercase_text, "ελ"),
    ]
    rows = [(None, text, "stale", expected) for text, expected in cases] * 2
    docs_df = create_df(
        spark, rows, "doc_id int, text string, score string, wanted string"
    )
    predictions = collect_rows(
        language_id.identify(docs_df, model).select("wanted", "lang_pred", "score")
    )
    assert model.languages == tuple(ALPHABETS) and len(predictions) == len(rows)
    for expected, predicted, score in predictions:
        assert predicted == expected and (
            score == 0 if expected == "und" else 0.9 < score <= 1
        )


def test_filter_drops_unknown_and_unselected_languages(spark, model):
    rows = [
        (doc_id, prose(99, 40, alphabet))
        for doc_id, alphabet in enumerate([*ALPHABETS.values(), "жфыщю"])
    ]
    docs_df = texts(spark, [*rows, (8, None), (9, "42")])
    assert_rows_equal(language_id.filter_by_language(docs_df, model), rows[:3])
    assert_rows_equal(language_id.filter_by_language(docs_df, model, ["bb"]), rows[1:2])
    assert_rows_equal(language_id.filter_by_language(texts(spark, []), model), [])


def test_trains_on_single_long_text_up_to_size_limit(spark):
    text = prose(1, 1000)
    model = language_id.train(create_df(spark, [(text, "aa")], LABELLED_SCHEMA))
    [(mean_match,)] = collect_rows(
        language_id.identify(texts(spark, [(1, text)]), model).select("mean_match")
    )
    assert mean_match > 400


def test_ties_resolve_to_first_language_in_sort_order(spark):
    tied_model = language_id.train(
        create_df(spark, [("same text", "b"), ("same text", "a")], LABELLED_SCHEMA)
    )
    predictions_df = language_id.identify(texts(spark, [(1, "same")]), tied_model)
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("a", 0.5)])


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_model = language_id.train(create_df(spark, [], LABELLED_SCHEMA))
    docs_df = texts(spark, [(1, "a"), (2, "1")])
    assert_rows_equal(
        language_id.identify(docs_df, empty_model).select("lang_pred"), [("und",)] * 2
    )
    assert_rows_equal(language_id.filter_by_language(docs_df, empty_model), [(1, "a")])


def test_held_out_accuracy_is_at_least_98_percent(spark):
    labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    rows = collect_rows(
        queries.document_languages(spark, get_sample_data_dir("sf0.01"))
    )
    assert sorted(row[0] for row in rows) == sorted(labels)
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 3 == 1) for row in rows)
    assert np.mean([labels[row[0]] == row[2] for row in rows if row[1]]) >= 0.98
