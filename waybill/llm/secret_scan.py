"""Secret detection in text using only built-in Spark functions.

Three regexes match well-known credential formats. Other long tokens are scored by two
character-level Markov chains, one trained on random strings and one on ordinary identifiers. A token
is flagged if it is much more likely under the first. The scan is a single projection with no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    get,
    initcap,
    inline,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from waybill.llm.columns import constant, let, prefix_sums, text_or_empty
from waybill.llm.sampling import bounded_sample
from waybill.sources.storage import snapshot

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "random")

# Patterns for credential assignments, AWS access keys and long hex strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_AWS_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"
_MIN_VALUE_LENGTH = 6

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/",
    "_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CHAR_CLASS_BY_INDEX = [char_class for char_class in _CHAR_CLASSES for _ in char_class]
_TOKEN_CHARACTERS = "A-Za-z0-9+/_-"
_BACKOFF = 0.2
_SPANS_TYPE = "array<struct<start:bigint,rank:int,end:bigint,match_start:bigint>>"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each character bigram."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the token's mean log-likelihood ratio per transition, or null if it has none."""
        log_ratios = constant(list(self.log_ratios), "array<double>")

        def mean_log_ratio(transitions: Column) -> Column:
            total = aggregate(
                transitions, lit(0.0), lambda acc, idx: acc + get(log_ratios, idx)
            )
            return try_divide(total, size(transitions))

        return let(_transition_indices(token), mean_log_ratio)


def train(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on all `(token, is_random)` rows.

    Rows containing nulls and characters outside the token alphabet are skipped. With no samples,
    the chains are identical and every token scores 0. Only the transition counts are collected to
    the driver, and the alphabet size limits them to 8,712 rows.
    """
    labelled = samples.where(col("is_random").isNotNull())
    transitions = labelled.select(
        "is_random", explode(_transition_indices(col("token"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(transition, len(_ALPHABET))] = count
    prob_pairs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            round(math.log(p_random / p_ordinary), 3)
            for p_random, p_ordinary in prob_pairs
        )
    )


def build_training_samples(
    documents: DataFrame, max_docs: int = 1000, phrases: int = 10_000
) -> DataFrame:
    """Generate synthetic `(token, is_random)` training rows from an unlabelled corpus.

    Up to `phrases` word pairs are sampled by hash from up to `max_docs` documents. Joining them in
    common naming styles gives ordinary identifiers in the corpus's own languages. Their digests, in
    common key encodings, serve as the random strings.
    """
    sampled_docs = bounded_sample(
        documents.select("doc_id", "text"), max_docs, "doc_id", "text"
    )
    pattern = lit(r"(?<!\S)[A-Za-z]{2,24} [A-Za-z]{2,24}(?![^\s.,])")
    word_pairs = sampled_docs.select(
        explode(regexp_extract_all("text", pattern, 0)).alias("phrase")
    )
    sampled_pairs = snapshot(
        word_pairs.distinct().orderBy(xxhash64("phrase"), "phrase").limit(phrases)
    )

    phrase = col("phrase")
    digest = sha2(phrase, 256)
    base64 = F.base64(unhex(digest)).substr(1, 40)
    ordinary_tokens = [
        translate(phrase, " ", "_"),
        translate(upper(phrase), " ", "_"),
        translate(initcap(phrase), " ", ""),
        translate(phrase, " ", "/"),
        concat_ws("-", translate(phrase, " ", "-"), crc32(phrase) % 100_000),
    ]
    random_tokens = [
        digest.substr(1, 40),
        base64,
        translate(reverse(base64), "+/", "-_"),
        translate(upper(base64), "+/", ""),
    ]
    labelled = [
        struct(token.alias("token"), lit(is_random).alias("is_random"))
        for is_random, tokens in ((False, ordinary_tokens), (True, random_tokens))
        for token in tokens
    ]
    return sampled_pairs.select(inline(array(*labelled)))


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    threshold: float = 1.0,
    min_length: int = 16,
    with_names: bool = False,
) -> DataFrame:
    """Add a `secrets` column with the `(kind, start, end)` of each finding in the full `text`.

    Offsets are zero-based code point positions with an exclusive end. Findings are sorted by start,
    then in `SECRET_KINDS` order, and different kinds may overlap. An `assign` finding covers the
    value, or the full match including the name if `with_names` is set. A `random` finding is a token
    of at least `min_length` characters that scores above `threshold` and no pattern has reported.

    Null or empty text has no findings. Rows are scanned independently, so duplicate rows are
    preserved. An existing `secrets` column is overwritten; other columns pass through.
    """
    text = text_or_empty()

    def value_length(match: Column) -> Column:
        length = F.length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2))
        return when(length >= _MIN_VALUE_LENGTH, length)

    def length_if_random(token: Column) -> Column:
        return when(model.score(token) > threshold, F.length(token))

    spans = concat(
        _find_match_spans(text, "assign", _ASSIGNMENT_PATTERN, value_length),
        _find_match_spans(text, "access", _AWS_ACCESS_KEY_PATTERN, F.length),
        _find_match_spans(text, "hex", _HEX_PATTERN, F.length),
        _find_match_spans(
            text, "random", f"[{_TOKEN_CHARACTERS}]{{{min_length},}}", length_if_random
        ),
    )
    secrets = let(
        sort_array(spans),
        lambda sorted_spans: _spans_to_findings(sorted_spans, with_names),
    )
    return documents.withColumn("secrets", secrets)


def _spans_to_findings(spans: Column, with_names: bool) -> Column:
    """Convert sorted spans to findings, dropping model detections that duplicate a pattern match."""

    def should_keep(span: Column, i: Column) -> Column:
        previous = get(spans, i - 1)
        is_duplicate = previous["start"].eqNullSafe(span["start"]) & (
            previous["end"] >= span["end"]
        )
        return (span["rank"] < len(PATTERN_KINDS)) | ~is_duplicate

    def to_finding(span: Column) -> Column:
        kind = get(lit(list(SECRET_KINDS)), span["rank"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    def expand_to_full_match(span: Column) -> Column:
        return span.withField("start", span["match_start"])

    deduplicated = F.filter(spans, should_keep)
    if with_names:
        deduplicated = sort_array(transform(deduplicated, expand_to_full_match))
    return transform(deduplicated, to_finding)


def _find_match_spans(
    text: Column, kind: str, pattern: str, suffix_length: Callable[[Column], Column]
) -> Column:
    """Return spans covering the last `suffix_length(match)` characters of each match.

    Matches with a null suffix length are dropped. Spark does not return match offsets, so they are
    computed as a cumulative sum of match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            end - suffix_length(match),
            lit(SECRET_KINDS.index(kind)),
            end,
            end - F.length(match),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(matches, prefix_sums(offset_deltas), build_span).cast(
            _SPANS_TYPE
        )
        valid_spans = F.filter(spans, lambda span: span["start"].isNotNull())
        return when(size(matches) > 0, valid_spans).otherwise(array().cast(_SPANS_TYPE))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _transition_indices(token: Column) -> Column:
    """Return the transition table index of each character bigram in the token."""
    characters = regexp_extract_all(token, lit(f"[{_TOKEN_CHARACTERS}]"), 0)
    char_codes = transform(
        characters, lambda character: position(character, lit(_ALPHABET)) - 1
    )

    def encode_bigrams(codes: Column) -> Column:
        transitions = transform(
            codes, lambda code, i: code * len(_ALPHABET) + get(codes, i + 1)
        )
        return F.filter(transitions, lambda transition: transition.isNotNull())

    return let(char_codes, encode_bigrams)


def _transition_probabilities(counts: Mapping[tuple[int, int], int]) -> list[float]:
    """Compute transition probabilities, smoothed towards character-class transition probabilities.

    An unseen letter pair is therefore unlikely, but still far more likely than switching from
    letters to digits and back.
    """
    char_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (src, dst), count in counts.items():
        char_totals[src] += count
        class_totals[_CHAR_CLASS_BY_INDEX[src]] += count
        class_pair_counts[_CHAR_CLASS_BY_INDEX[src], _CHAR_CLASS_BY_INDEX[dst]] += count

    def estimate_probability(src: int, dst: int) -> float:
        src_class = _CHAR_CLASS_BY_INDEX[src]
        dst_class = _CHAR_CLASS_BY_INDEX[dst]
        prior = (class_pair_counts[src_class, dst_class] + 1) / (
            class_totals[src_class] + len(_CHAR_CLASSES)
        )
        prior /= len(dst_class)
        bigram_prob = (counts.get((src, dst), 0) + len(_ALPHABET) * prior) / (
            char_totals[src] + len(_ALPHABET)
        )
        return (1 - _BACKOFF) * bigram_prob + _BACKOFF * prior

    return [
        estimate_probability(src, dst)
        for src, dst in product(range(len(_ALPHABET)), repeat=2)
    ]
