"""Formatting conversations for fine-tuning, with loss masks aligned by token offsets.

A conversation is rendered whole and encoded once, so its tokens are those that the model will see
in use. The character spans of the turns to learn from are then found among the tokens' spans by
binary search.
"""

import hashlib
import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, permutations
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from waybill.llm.columns import text_or_empty
from waybill.llm.tokenizing import Span, Tokenizer, load_tokenizer
from waybill.operators.joins import lookup_join
from waybill.operators.ordered import OrderedGroups
from waybill.sources.storage import snapshot

_DEFAULT_TOKENIZER = "byte_bpe_50k.tiktoken"
_BATCH_ROWS = 128
_EXAMPLE_SCHEMA = pa.schema(
    {
        "formatted": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `turn_start`, its role, `text_start`, its text and `turn_end`.

    Inside roles and texts, these markers and the `reserved` strings get a backslash after their
    first character, or one more if they have some there already. All other text stays as it is.
    """

    turn_start: str = "<s>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        controls = (*self.markers, *self.reserved)
        openers = {c[:1] for c in controls}
        tails = "".join(c[1:] for c in controls)
        if (
            min(map(len, controls)) < 2
            or "\\" in "".join(controls)
            or openers & set(tails)
        ):
            raise ValueError(
                "A control string needs a first character that none has later on"
            )
        if any(one.startswith(other) for one, other in permutations(controls, 2)):
            raise ValueError("No control string may begin with another")

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end


class Renderer:
    """Turns to text and back, by a template."""

    def __init__(self, template: ChatTemplate):
        self._template = template
        parts = [
            (re.escape(c[0]), re.escape(c[1:]))
            for c in template.markers + template.reserved
        ]
        self._unescaped = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in parts)
        )
        self._marker = re.compile("|".join(map(re.escape, template.markers)))

    def escape(self, text: str) -> str:
        return self._unescaped.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, list[Span]]:
        """The text of `(role, text)` turns, and the sorted spans in it to learn from."""
        turn_start, text_start, turn_end = self._template.markers
        pieces, spans, length = [], [], 0
        for role, text in turns:
            header = turn_start + self.escape(role) + text_start
            body = self.escape(text)
            start = length + len(header)
            if body and role in self._template.learned_roles:
                spans.append((start, start + len(body)))
            pieces += [header, body, turn_end]
            length = start + len(body) + len(turn_end)
        return "".join(pieces), spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """The turns that `render` was given."""
        fields = [self.unescape(field) for field in self._marker.split(formatted)]
        return list(zip(fields[1::3], fields[2::3]))


def loss_mask(
    tokens: int, span_of: Callable[[int], Span], spans: Sequence[Span]
) -> np.ndarray:
    """Whether each of a number of tokens overlaps any of some spans. Both are sorted."""
    mask = np.zeros(tokens, bool)
    numbers = range(tokens)
    first = 0
    for start, end in spans:
        first = bisect_right(numbers, start, first, key=lambda token: span_of(token)[1])
        stop = bisect_left(numbers, end, first, key=lambda token: span_of(token)[0])
        mask[first:stop] = True
    return mask


class ChatFormat:
    """A template with a tokenizer, by default the byte-level one in the folder `TOKENIZER_DIR`.

    The file holds BPE ranks or a JSON definition; see `tokenizing`. Each marker is one token, so no
    token straddles the border of a text.
    """

    def __init__(
        self, tokenizer_file: str | None = None, template: ChatTemplate = ChatTemplate()
    ):
        path = tokenizer_file or os.path.join(
            os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER
        )
        self.template = template
        self._definition = Path(path).read_text(encoding="utf-8")
        self.tokenizer = load_tokenizer(self._definition, template.markers)

    def examples(self, turns: DataFrame, max_turns: int = 4096) -> DataFrame:
        """`conv_id, part, is_whole, formatted, token_ids, loss_mask` for each conversation.

        `turns` has `(conv_id, turn, role, text)` rows. A conversation of more than `max_turns` is
        never gathered: it comes as numbered parts which, end to end, are its text and its tokens.

        A null role or text is empty. Rows without a `conv_id` are one conversation. Turns without
        a number come last, ties are ordered by role and text, and repeated rows are repeated
        turns. An empty table has no examples. Other columns are ignored.
        """
        fields = {
            "unnumbered": col("turn").isNull(),
            "turn": col("turn"),
            "role": text_or_empty("role"),
            "text": text_or_empty(),
        }
        rows = turns.select(
            struct(col("conv_id").cast("long").alias("conv_id")).alias("key"),
            *[value.alias(name) for name, value in fields.items()],
        )
        counts = rows.groupBy("key").count()
        long = snapshot(counts.where(col("count") > max_turns).select("key"))
        in_order = sort_array(collect_list(struct(*fields))).alias("turns")
        example = self._example(turns)

        def formatted(own: DataFrame, part: Column, is_whole: bool) -> DataFrame:
            gathered = own.groupBy("key", part.cast("int").alias("part")).agg(in_order)
            encoded = gathered.withColumns(
                {"is_whole": lit(is_whole), "example": example}
            )
            return encoded.select("key.conv_id", "part", "is_whole", "example.*")

        if long.isEmpty():
            return formatted(rows, lit(0), True)
        whole = formatted(lookup_join(rows, long, ["key"], "left_anti"), lit(0), True)
        groups = OrderedGroups.of(
            lookup_join(rows, long, ["key"]), ["key"], list(fields)
        )
        part = floor((col("number") - 1) / max_turns)
        return whole.union(
            formatted(groups.with_row_number("number").rows, part, False)
        )

    def read_back(self, examples: DataFrame) -> DataFrame:
        """Digests of each conversation as its examples hold it, to compare with the source.

        The turns are parsed from the text, and what is learned is decoded from the masked tokens.
        A digest can't be split, so the parts of a long conversation stream through one task.
        """
        template = self.template
        definition = examples.sparkSession.sparkContext.broadcast(self._definition)

        def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenizer = load_tokenizer(definition.value, template.markers)
            renderer, rows = Renderer(template), []
            parts = (
                row
                for batch in batches
                for row in zip(
                    batch["conv_id"].to_pylist(),
                    *batch.select(_EXAMPLE_SCHEMA.names).columns,
                )
            )
            for conv_id, own in groupby(parts, itemgetter(0)):
                rows.append(
                    {"conv_id": conv_id, **_compute_digests(own, renderer, tokenizer)}
                )
                if len(rows) == _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, _DIGEST_SCHEMA)

        split = examples.where(~col("is_whole")).repartition("conv_id")
        in_order = examples.where("is_whole").union(
            split.sortWithinPartitions("conv_id", "part")
        )
        return in_order.mapInArrow(digest, from_arrow_schema(_DIGEST_SCHEMA))

    def _example(self, rows: DataFrame) -> Column:
        """The example made from a column `turns`, for use in the session of `rows`."""
        template = self.template
        definition = rows.sparkSession.sparkContext.broadcast(self._definition)

        @arrow_udf(from_arrow_schema(_EXAMPLE_SCHEMA))
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = load_tokenizer(definition.value, template.markers)
            renderer = Renderer(template)

            def example(turns: list[dict]) -> tuple[str, Sequence[int], np.ndarray]:
                text, spans = renderer.render(map(itemgetter("role", "text"), turns))
                ids, span_of = tokenizer.encode(text)
                return text, ids, loss_mask(len(ids), span_of, spans)

            for batch in batches:
                for start in range(0, len(batch), _BATCH_ROWS):
                    columns = zip(
                        *map(example, batch.slice(start, _BATCH_ROWS).to_pylist())
                    )
                    yield pa.record_batch(
                        list(columns), schema=_EXAMPLE_SCHEMA
                    ).to_struct_array()

        return encode("turns")


def _compute_digests(
    parts: Iterable[tuple], renderer: Renderer, tokenizer: Tokenizer
) -> dict:
    of_turns = hashlib.sha256()
    of_loss = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_tokens"], 0)
    for _, formatted, token_ids, mask in parts:
        text = formatted.as_py()
        tokens = token_ids.values.to_numpy()
        for role, content in renderer.parse(text):
            of_turns.update(f"{role}\n{content}\n".encode())
            counts["n_turns"] += 1
        is_learned = mask.values.to_numpy(zero_copy_only=False)
        borders = np.flatnonzero(np.diff(is_learned, prepend=False, append=False))
        for start, end in borders.reshape(-1, 2):
            learned = renderer.unescape(tokenizer.decode(tokens[start:end].tolist()))
            of_loss.update(learned.encode())
            counts["loss_chars"] += len(learned)
        counts["formatted_chars"] += len(text)
        counts["n_tokens"] += len(tokens)
    return {
        **counts,
        "turns_sha256": of_turns.hexdigest(),
        "loss_sha256": of_loss.hexdigest(),
    }
