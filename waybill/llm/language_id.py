"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is modelled as a suffix automaton of its training text. A document is split greedily
into the longest phrases that the automaton accepts. A phrase costs the bits of a pointer into the
training text, so the phrase count times the log of that text's length estimates the cross-entropy.
The language with the lowest cost is predicted. Inference takes one pass without a shuffle.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    ceil,
    col,
    greatest,
    lit,
    pmod,
    substr,
)

from waybill.functions.draws import random_unit
from waybill.llm.arrays import flatten_to_bytes, row_slices
from waybill.llm.columns import text_or_empty
from waybill.operators.joins import lookup_join
from waybill.sources.storage import snapshot

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, mean_match double"
_EXCERPT_CHARS = 512
_LANE_BYTES = 512
_SLICE_BYTES = 2**21
_PAD, _SPACE = 0, ord(" ")
_BYTE_NORMALISATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages in sorted order, each with its training text length and automaton edges."""

    languages: tuple[str, ...]
    _automata: Broadcast

    def verdict(self, text: Column) -> Column:
        """Return the prediction as a struct column with the fields described in `identify`."""
        languages = self.languages
        automata = self._automata

        @arrow_udf(_PREDICTION_SCHEMA)
        def cross_parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            parsers = None
            for texts in batches:
                parsers = parsers or [
                    CrossParser(*automaton) for automaton in automata.value
                ]
                for row_slice in row_slices(texts, _SLICE_BYTES):
                    yield _predict_languages(texts[row_slice], languages, parsers)

        return cross_parse(text)


def train(
    labelled_df: DataFrame, language_bytes: int = 2**16, model_bytes: int = 2**20
) -> LanguageModel:
    """Train a language identification model on a bounded sample of `(text, lang)` rows.

    The sample consists of excerpts of distinct texts, selected by a hash of the text alone. It is
    capped at `language_bytes` per language and `model_bytes` in total. Each sampled byte takes at
    most 36 bytes in the broadcast model and, in a task, up to eight per distinct byte value in its
    language. Rows with a null language or no letters are ignored.
    """
    text = text_or_empty()
    valid_df = labelled_df.where(
        col("lang").isNotNull() & text.rlike(_LETTER_PATTERN)
    ).select(
        col("lang").cast("string"),
        text.alias("text"),
        random_unit(0, "sample", text).alias("lot"),
    )
    text_counts = snapshot(
        valid_df.groupBy("lang").agg(approx_count_distinct("lot").alias("texts"))
    )
    byte_budget = min(language_bytes, model_bytes // max(1, text_counts.count()))
    if byte_budget < 2:
        raise ValueError(
            f"model_bytes={model_bytes} is too little for so many languages"
        )

    sample_size = 4 * (byte_budget // _EXCERPT_CHARS + 8)
    sampled_df = lookup_join(valid_df, text_counts, ["lang"]).where(
        col("lot") * col("texts") < sample_size
    )
    excerpt_chars = greatest(
        ceil(byte_budget / col("texts")), lit(_EXCERPT_CHARS)
    ).cast("int")
    start = (
        pmod(F.hash("lot"), greatest(F.length("text") - excerpt_chars + 1, lit(1))) + 1
    )
    excerpts = sampled_df.withColumn("text", substr("text", start, excerpt_chars))

    def train_language(sample: pa.Table) -> pa.Table:
        training_text = normalise(sample.sort_by("lot")["text"].combine_chunks())[0][
            :byte_budget
        ]
        edges = build_suffix_automaton(training_text.tobytes()).tobytes()
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "length": [len(training_text)],
                "edges": [edges],
            }
        )

    schema = "lang string, length long, edges binary"
    model_rows = sorted(
        excerpts.distinct()
        .groupBy("lang")
        .applyInArrow(train_language, schema)
        .collect()
    )
    automata = [(row.length, bytes(row.edges)) for row in model_rows]
    sc = labelled_df.sparkSession.sparkContext
    return LanguageModel(tuple(row.lang for row in model_rows), sc.broadcast(automata))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `mean_match` to every row, based only on its full `text`.

    `score` is the predicted language's likelihood, normalised over all trained languages (0 to 1).
    `mean_match` is its mean phrase length in bytes, which is low for text in a language unseen in
    training. Ties resolve to the first language in code point order.

    Text that is null or has no letters gets `und` with score 0, as does all text if the model is
    empty. Duplicate rows are preserved. Existing columns with these names are overwritten; all
    others pass through.
    """
    prediction = model.verdict(text_or_empty())
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "mean_match")}
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    min_mean_match: float = 2.0,
) -> DataFrame:
    """Keep rows confidently identified as one of `languages` (default: any trained language).

    Rows are returned unchanged. An empty model can't classify, so it only drops text without letters.
    """
    if not model.languages:
        return documents.where(text_or_empty().rlike(_LETTER_PATTERN))
    prediction = model.verdict(text_or_empty())
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    is_confident = (prediction["score"] >= min_score) & (
        prediction["mean_match"] >= min_mean_match
    )
    return documents.where(is_allowed & is_confident)


def normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as lower-case UTF-8 with one space after each word, and their byte lengths."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts), empty, space)
    )
    normalised = _BYTE_NORMALISATION_TABLE.take(data)
    keep_mask = normalised != _SPACE
    keep_mask[1:] |= normalised[:-1] != _SPACE
    return normalised[keep_mask], np.add.reduceat(
        keep_mask, offsets[:-1], dtype=np.int64
    )


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Build the minimal suffix automaton of `text` and return its `(state, byte, next state)` edges."""
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(transitions: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(edges) - 1

    for byte in text:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    edge_list = [
        (state, *transition)
        for state, transitions in enumerate(edges)
        for transition in transitions.items()
    ]
    return np.array(edge_list, np.int32).reshape(-1, 3)


class CrossParser:
    """A suffix automaton stored as a flat transition table, to parse many text lanes in lockstep.

    Each entry is the next state's offset in the table. A missing transition points to the state
    that starts a new phrase with that byte, with the lowest bit set so the phrase is counted.
    """

    def __init__(self, length: int, edges: bytes):
        states, symbols, targets = np.frombuffer(edges, np.int32).reshape(-1, 3).T
        alphabet = np.unique(symbols)
        padding_column, unknown_column = 0, 1
        self.phrase_bits = np.log2(length + 2)
        self._columns = np.full(256, unknown_column, np.uint8)
        self._columns[_PAD] = padding_column
        self._columns[alphabet] = 2 + np.arange(len(alphabet))

        width = len(alphabet) + 2 + len(alphabet) % 2
        start_state = targets.max(initial=0) + 1
        self._start = start_state * width
        fallback_row = np.full(width, self._start + 1, np.int32)
        fallback_row[self._columns[symbols[states == 0]]] = (
            targets[states == 0] * width + 1
        )
        fallback_row[padding_column] = self._start
        self._table = np.tile(fallback_row, start_state + 1)
        self._table[states * width + self._columns[symbols]] = targets * width

    def phrases(self, steps: np.ndarray) -> np.ndarray:
        """Count the phrases in each column (lane) of a byte matrix."""
        states = np.full(steps.shape[1], self._start, np.int32)
        counts = np.zeros_like(states)
        for step in steps:
            states = self._table.take(states + self._columns.take(step))
            counts += states & 1
            states &= ~1
        return counts


def _predict_languages(
    texts: pa.Array, languages: Sequence[str], parsers: Sequence[CrossParser]
) -> pa.Array:
    """Predict each text's language. Texts are parsed in full, in lanes that each start a new phrase."""
    data, lengths = normalise(texts)
    lane_counts = lengths // _LANE_BYTES + 1
    first_lanes = np.cumsum(lane_counts) - lane_counts
    lane_lengths = np.full(lane_counts.sum(), _LANE_BYTES)
    lane_lengths[first_lanes + lane_counts - 1] = lengths % _LANE_BYTES
    matrix = np.full((len(lane_lengths), _LANE_BYTES), _PAD, np.uint8)
    matrix[np.arange(_LANE_BYTES) < lane_lengths[:, None]] = data
    steps = np.ascontiguousarray(matrix.T[: lane_lengths.max()])

    best_index = np.full(len(texts), -1)
    score = np.zeros(len(texts))
    mean_match = np.zeros(len(texts))
    if parsers:
        rows = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
        phrase_counts = np.array(
            [np.add.reduceat(p.phrases(steps), first_lanes)[rows] for p in parsers]
        )
        phrase_bits = np.array([[parser.phrase_bits] for parser in parsers])
        costs = phrase_counts * (phrase_bits / phrase_bits.mean())
        best_index[rows] = costs.argmin(axis=0)
        score[rows] = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)
        mean_match[rows] = lengths[rows] / np.maximum(
            phrase_counts[best_index[rows], np.arange(len(rows))], 1
        )
    lang_pred = pa.array([UNDETERMINED, *languages]).take(best_index + 1)
    return pa.StructArray.from_arrays(
        [lang_pred, score, mean_match], ["lang_pred", "score", "mean_match"]
    )
