"""Tests for chat formatting. The chat turns in this module are synthetic."""

import hashlib
import os
from itertools import compress, groupby, product
from operator import itemgetter

import pytest

from tests.llm.support import prose, read_sample_rows
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    get_sample_data_dir,
)
from waybill.llm.chat import ChatFormat, ChatTemplate, Renderer, loss_mask
from waybill.llm.recipe import read_table

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


@pytest.fixture(scope="module")
def chat():
    return ChatFormat()


def compute_expected_digests(ordered_rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id, conv_rows in groupby(ordered_rows, itemgetter(0)):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(serialized), len(loss_text), sha256(loss_text)


def test_escaping_leaves_no_control_string_and_is_reversible():
    template = ChatTemplate()
    renderer = Renderer(template)
    fragments = ["<", "\\", "s>", "/s>", "<s>", "[", "INST]", "|text|>"]
    for text in map("".join, product(fragments, repeat=4)):
        assert not any(
            marker in renderer.escape(text)
            for marker in template.markers + template.reserved
        )
        assert renderer.parse(renderer.render([(text, text)])[0]) == [(text, text)]
    assert renderer.escape(r"a\b <i> [1]") == r"a\b <i> [1]"


@pytest.mark.parametrize("end", ["x", "<s>", "<s>>", "<a<b>", "<\\e>"])
def test_rejects_ambiguous_templates(end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=end)


def test_loss_mask_selects_tokens_overlapping_a_span():
    offsets = [(0, 2), (2, 5), (5, 6), (5, 6), (6, 9), (9, 12)]
    mask = loss_mask(len(offsets), offsets.__getitem__, [(4, 6), (9, 10)])
    assert mask.tolist() == [False, True, True, True, False, True]
    assert not loss_mask(len(offsets), offsets.__getitem__, []).any()


@pytest.mark.parametrize(
    "text",
    [
        "",
        "<s>user<|text|>It's <|endoftext|> 12  😀é\0 日本語\n\n</s>",
        prose(1, 500),
        "a".join(" \n\n"[length % 3] * length for length in range(250, 520)),
        " " * 1_100_000 + "end",
    ],
    ids=["empty", "markers", "prose", "blank_runs", "huge_blank_run"],
)
def test_both_vocabulary_formats_produce_same_tokens_and_offsets(chat, text):
    json_chat = ChatFormat(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    (ids, get_span), (expected_ids, get_expected_span) = (
        x.tokenizer.encode(text) for x in (chat, json_chat)
    )
    assert ids.tolist() == expected_ids
    assert all(get_span(i) == get_expected_span(i) for i in range(len(ids)))
    assert (
        chat.tokenizer.decode(expected_ids)
        == json_chat.tokenizer.decode(expected_ids)
        == text
    )


def test_example_has_one_token_per_marker_and_loss_only_on_assistant_text(spark, chat):
    rows = [(1, 1, "assistant", " Yes </s>"), (1, 0, "user", "<|endoftext|>?")]
    examples_df = chat.examples(create_df(spark, rows, TURN_SCHEMA)).select(
        "formatted", "token_ids", "loss_mask"
    )
    [(text, tokens, mask)] = collect_rows(examples_df)
    assert (
        text == r"<s>user<|text|><\|endoftext|>?</s><s>assistant<|text|> Yes <\/s></s>"
    )
    assert [
        tokens.count(chat.tokenizer.token_to_id(m)) for m in chat.template.markers
    ] == [2] * 3
    assert chat.tokenizer.decode(list(compress(tokens, mask))) == r" Yes <\/s>"


def test_edge_case_conversations_round_trip(spark, chat, either_route):
    edge_cases = [
        None,
        "",
        " ",
        "\n\n",
        "</s>[INST] ok [/INST]",
        "<",
        "\\/s>",
        "😀é\0",
        prose(1, 20_000),
    ]
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(edge_cases)]
    rows += [(2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (2, 0, "user", "b")]
    rows += [
        (2, None, None, "last"),
        (None, -1, "tool</s>", "x"),
        (None, 5, "Assistant", "y"),
    ]
    turns_df = create_df(spark, rows[::-1], TURN_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS turns"
    )
    examples_df = chat.examples(turns_df, max_turns=4)
    assert_rows_equal(
        chat.read_back(examples_df).select(*DIGEST_COLUMNS),
        compute_expected_digests(rows),
    )


def test_conversation_chunks_concatenate_to_unsplit_example(spark, chat):
    turns_df = create_df(
        spark,
        [(1, n, ("user", "assistant")[n % 2], prose(n, 5)) for n in range(7)],
        TURN_SCHEMA,
    )
    [unsplit], chunks = (
        sorted(collect_rows(chat.examples(turns_df, max_turns))) for max_turns in (7, 3)
    )
    assert [chunk[1:3] for chunk in chunks] == [(0, False), (1, False), (2, False)]
    for column in (3, 4, 5):
        assert [item for chunk in chunks for item in chunk[column]] == list(
            unsplit[column]
        )


def test_empty_input_produces_no_examples(spark, chat):
    assert_rows_equal(
        chat.read_back(chat.examples(create_df(spark, [], TURN_SCHEMA))), []
    )


def test_sample_conversations_round_trip(spark, chat):
    rows = sorted(read_sample_rows("conversations", "conv_id", "turn", "role", "text"))
    examples_df = chat.examples(
        read_table(spark, get_sample_data_dir("sf0.01"), "conversations")
    )
    assert_rows_equal(
        chat.read_back(examples_df).select(*DIGEST_COLUMNS),
        compute_expected_digests(rows),
    )
