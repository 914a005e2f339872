"""Cross-document substring deduplication using one suffix array per shard.

A suffix array only finds duplicates within its own shard, so the data is partitioned such that
identical windows of text are always compared:

1. Fingerprint each window by its anchor (minimizer), the minimum hash of its shorter substrings.
   Identical windows have identical anchors, so anchors unique to one document can be skipped.
2. Route the remaining windows to their anchor's home, the block where it first occurs in the
   corpus. The windows of a copied passage share a home, so the passage is shuffled as one record.
3. Build a suffix array for each shard of homes. Suffixes with a long enough common prefix are
   adjacent, and all except those from the earliest document are duplicates.
4. Salt homes that exceed the shard size across several shards, replicating the home's first passage
   to each. Then compare each shard's first occurrences across those shards.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from waybill.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_to_bytes,
    merge_spans,
    mix64,
    sliding_uint64,
    row_slices,
    find_runs,
)
from waybill.llm.columns import let, temp_column_name, text_or_empty
from waybill.llm.fingerprints import summarise_shared_fingerprints
from waybill.llm.induced_sorting import permuted_lcp_array, suffix_array
from waybill.llm.packing import PACKED_SCHEMA, pack, unpack
from waybill.operators.joins import lookup_join
from waybill.sources.storage import snapshot

_SLICE_BYTES = 2**15
# A home is an 8 KiB block of a document. Passages are split every 64 KiB.
_HOME_BITS, _PASSAGE_BITS = 13, 16
_SPAN_COLUMNS = ("doc_id", "variant", "start", "end")
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def remove_repeats(
    documents: DataFrame, window: int = 50, shard_bytes: int = 2**20
) -> DataFrame:
    """Add `removed` spans and the `kept` bytes to every `(doc_id, text)` row.

    A byte of the UTF-8 text is removed if it is part of a `window`-byte substring that also occurs
    in a document with a smaller id. `removed` lists the merged spans as `(start, end)` byte offsets.
    `kept` is binary because a span may end mid-character. Sorting uses about 100 times
    `shard_bytes` of memory.

    Null text is treated as empty. Rows with a null id are excluded from matching and keep their
    full text. Rows that share an id are not deduplicated against each other, and each is evaluated
    on its own text. Existing `removed` and `kept` columns are overwritten; others pass through.
    """
    if window < 8:
        raise ValueError("A window must have at least 8 bytes")
    join_key = temp_column_name(documents, "id")
    spans_col = temp_column_name(documents, "marks")
    valid_docs = documents.where(col("doc_id").isNotNull())
    texts = valid_docs.select(col("doc_id").cast("long"), col("text").cast("string"))

    candidates = snapshot(_find_candidate_ranges(texts, window))
    total_bytes = candidates.agg(zeroifnull(F.sum(col("end") - col("start")))).first()[
        0
    ]
    num_shards = total_bytes // shard_bytes + 1
    passages = _extract_passages(
        valid_docs, join_key, candidates, num_shards, shard_bytes
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window, num_shards)

    def resolve_duplicates(packed: pa.Table) -> pa.Table:
        return _resolve_cross_shard_repeats(packed, window)

    shard_results = passages.groupBy("shard").applyInArrow(search_shard, PACKED_SCHEMA)
    schema = ", ".join(f"{name} long" for name in _SPAN_COLUMNS)
    duplicates = shard_results.groupBy("bucket", "is_settled").applyInArrow(
        resolve_duplicates, schema
    )
    spans_by_doc = duplicates.groupBy(col("doc_id").alias(join_key)).agg(
        sort_array(collect_list(struct("start", "end", "variant"))).alias(spans_col)
    )
    # This join mirrors the one in `_extract_passages` in the same plan, so they can share a shuffle.
    joined = valid_docs.join(
        spans_by_doc, col("doc_id") == col(join_key), "left"
    ).unionByName(documents.where(col("doc_id").isNull()), allowMissingColumns=True)
    row_spans = let(
        xxhash64("text"),
        lambda text_hash: F.filter(spans_col, lambda s: s["variant"] == text_hash),
    )
    with_removed = joined.withColumn(
        "removed", coalesce(_union_spans(row_spans), array().cast(_SPANS_TYPE))
    )
    return with_removed.withColumn("kept", _bytes_outside_spans(col("removed"))).drop(
        join_key, spans_col
    )


def _find_candidate_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return the `(doc_id, home, start, end)` byte ranges of windows with a shared anchor."""
    anchor = max(8, window * 9 // 16)
    total_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    return summarise_shared_fingerprints(
        texts,
        partial(_extract_anchors, window=window, anchor=anchor),
        2 * total_bytes // (window - anchor + 2),
        partial(_merge_ranges, window=window),
        "doc_id long, home long, start long, end long",
        origin=lambda doc_ids, locations: (doc_ids << 31 - _HOME_BITS)
        + (locations >> 32 + _HOME_BITS),
    )


def _extract_anchors(
    batch: pa.RecordBatch, window: int, anchor: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the hashes, document ids and locations of runs of windows with the same anchor.

    A location packs the run's start and length into 32 bits each.
    """
    for row_slice in row_slices(batch["text"], _SLICE_BYTES):
        data, offsets = flatten_to_bytes(batch["text"][row_slice])
        doc_ids = batch["doc_id"][row_slice].to_numpy()
        window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        breaks = np.concatenate([offsets, window_ends])
        for base in range(0, len(data) - window + 1, 2**_PASSAGE_BITS):
            min_hashes = _window_min_hashes(
                data[base : base + 2**_PASSAGE_BITS + window - 1], window, anchor
            )
            is_boundary = np.ones(len(min_hashes) + 1, bool)
            is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
            is_boundary[np.clip(breaks - base, 0, len(min_hashes))] = True
            boundaries = np.flatnonzero(is_boundary)
            row_idx = np.searchsorted(offsets, base + boundaries[:-1], "right") - 1
            valid_idx = np.flatnonzero(base + boundaries[:-1] < window_ends[row_idx])
            starts = boundaries[valid_idx]
            lengths = np.diff(boundaries)[valid_idx]
            row_idx = row_idx[valid_idx]
            yield mix64(min_hashes[starts]), doc_ids[row_idx], (
                base + starts - offsets[row_idx]
            ) << 32 | lengths


def _window_min_hashes(data: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return the minimum hash of the `anchor`-byte substrings in each window."""
    block_hashes = mix64(sliding_uint64(data).copy())
    count = len(data) - anchor + 1
    hashes = block_hashes[anchor - 8 :][:count].copy()
    for shift in range(0, anchor - 8, 8):
        hashes *= GOLDEN_GAMMA
        hashes += block_hashes[shift : shift + count]
    width, target_width = 1, window - anchor + 1
    while width < target_width:
        step = min(width, target_width - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _merge_ranges(shared: np.ndarray, window: int) -> pa.Table:
    order = np.lexsort((shared["place"], shared["home"], shared["doc_id"]))
    doc_ids, homes, locations = (
        shared[name][order] for name in ("doc_id", "home", "place")
    )
    starts = locations >> 32
    run_lengths = find_runs(doc_ids, homes, starts >> _PASSAGE_BITS)[1]
    group_ids = np.repeat(np.arange(len(run_lengths)), run_lengths)
    row_idx, ends = merge_spans(
        group_ids, starts, starts + (locations & 0xFFFFFFFF) + window - 1
    )
    return pa.table(
        {
            "doc_id": doc_ids[row_idx],
            "home": homes[row_idx],
            "start": starts[row_idx],
            "end": ends,
        }
    )


def _extract_passages(
    documents: DataFrame,
    join_key: str,
    candidates: DataFrame,
    num_shards: int,
    shard_bytes: int,
) -> DataFrame:
    """Extract the text of each candidate range and assign it a `shard`.

    `is_spread` flags passages whose home is salted across shards. `is_earliest` flags those from
    that home's first document.
    """
    length = col("end") - col("start")
    location = struct("doc_id", "start")
    home_stats = candidates.groupBy("home").agg(
        ceil(F.sum(length) / shard_bytes).alias("spread"),
        F.min(location).alias("first"),
    )
    with_stats = lookup_join(
        candidates, snapshot(home_stats.where(col("spread") > 1)), ["home"], "left"
    )
    is_first = location == col("first")
    passage_spec = struct(
        "home",
        when(is_first, 0).otherwise(pmod(xxhash64(location), "spread")).alias("salt"),
        when(is_first, col("spread")).otherwise(1).alias("copies"),
        col("spread").isNotNull().alias("is_spread"),
        col("doc_id").eqNullSafe(col("first.doc_id")).alias("is_earliest"),
        "start",
        length.alias("length"),
    )
    specs_col = temp_column_name(documents, "orders")
    doc_specs = with_stats.groupBy(col("doc_id").alias(join_key)).agg(
        collect_list(passage_spec).alias(specs_col)
    )

    def slice_passages(data: Column, text_hash: Column) -> Column:
        def build_passage(spec: Column) -> Column:
            content = substring(data, spec["start"] + 1, spec["length"])
            return spec.withField("variant", text_hash).withField("content", content)

        return transform(specs_col, build_passage)

    passages = let(
        _text_bytes(), lambda data: let(xxhash64("text"), partial(slice_passages, data))
    )
    joined = documents.join(doc_specs, col("doc_id") == col(join_key))
    shard = pmod(xxhash64("home", col("salt") + col("copy")), lit(num_shards))
    return (
        joined.select(col(join_key).alias("doc_id"), inline(passages))
        .withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
        .withColumn("shard", shard)
        .drop("home", "salt", "copies", "copy", "length")
    )


def _search_shard(shard: pa.Table, window: int, num_buckets: int) -> pa.Table:
    """Find a shard's duplicate spans and the unresolved windows from its salted homes.

    Both are returned packed. Unresolved windows are bucketed by content hash.
    """
    data, offsets = flatten_to_bytes(shard["content"].combine_chunks())
    passage_idx = np.repeat(np.arange(len(shard), dtype=np.int32), np.diff(offsets))
    is_window_start = np.zeros(len(data), bool)
    is_window_start[: 1 - window] = (
        passage_idx[: 1 - window] == passage_idx[window - 1 :]
    )

    suffixes = suffix_array(data)
    group_ids = np.cumsum(
        permuted_lcp_array(data, suffixes)[suffixes] < window, dtype=np.int32
    )
    has_full_window = is_window_start[suffixes]
    suffixes, (group_starts, group_sizes) = suffixes[has_full_window], find_runs(
        group_ids[has_full_window]
    )
    suffix_doc_ids = shard["doc_id"].to_numpy()[passage_idx[suffixes]]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = suffix_doc_ids > np.repeat(
        np.minimum.reduceat(suffix_doc_ids, group_starts), group_sizes
    )

    def to_doc_spans(
        first_windows: np.ndarray, last_windows: np.ndarray
    ) -> list[np.ndarray]:
        """Convert runs of windows to spans with document-relative offsets."""
        passages = shard.select(["doc_id", "variant", "start"]).take(
            passage_idx[first_windows]
        )
        doc_ids, variants, starts = (column.to_numpy() for column in passages.columns)
        shift = starts - offsets[passage_idx[first_windows]]
        return [doc_ids, variants, first_windows + shift, last_windows + window + shift]

    boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    spans = np.rec.fromarrays(
        to_doc_spans(boundaries[::2], boundaries[1::2] - 1), _record_dtype()
    )

    # The earliest document's windows are never removed, so one occurrence of each is enough to match on.
    is_unresolved = (
        ~is_duplicate[suffixes] & shard["is_spread"].to_numpy()[passage_idx[suffixes]]
    )
    positions = suffixes[is_unresolved]
    is_first = np.diff(group_ids[has_full_window][is_unresolved], prepend=-1) != 0
    positions = positions[
        is_first | ~shard["is_earliest"].to_numpy()[passage_idx[positions]]
    ]
    contents = np.ndarray(
        max(len(data) - window + 1, 0), f"V{window}", data, strides=1
    )[positions]
    unresolved = np.rec.fromarrays(
        [*to_doc_spans(positions, positions), contents], _record_dtype(window)
    )
    hashes = (
        _window_min_hashes(data, window, window)[positions]
        if len(positions)
        else positions
    )
    resolved = pack(
        spans, np.full(len(spans), shard["shard"][0].as_py()), is_settled=True
    )
    return pa.Table.from_batches(
        [resolved, pack(unresolved, hashes % num_buckets, is_settled=False)]
    )


def _resolve_cross_shard_repeats(packed: pa.Table, window: int) -> pa.Table:
    """Return resolved spans as is, or the unresolved windows that occur in an earlier document."""
    if packed["is_settled"][0].as_py():
        duplicates = unpack(packed, _record_dtype())
    else:
        candidates = unpack(packed, _record_dtype(window))
        candidates = candidates[np.argsort(candidates["doc_id"])]
        _, first_idx, group_ids = np.unique(
            candidates["content"], return_index=True, return_inverse=True
        )
        duplicates = candidates[
            candidates["doc_id"] > candidates["doc_id"][first_idx[group_ids]]
        ]
    return pa.table({name: duplicates[name].copy() for name in _SPAN_COLUMNS})


def _record_dtype(window: int = 0) -> np.dtype:
    """Return the structured dtype for a span, with a `content` field if `window` is positive."""
    return np.dtype(
        [(name, "<i8") for name in _SPAN_COLUMNS]
        + [("content", f"V{window}")] * (window > 0)
    )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _union_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by start.

    Ends are sorted independently, so a merged span closes wherever an end precedes the next start.
    """

    def merge_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
        )
        return zip_with(
            merged_starts, merged_ends, lambda start, end: struct(start, end)
        ).cast(_SPANS_TYPE)

    def merge_sorted_spans(sorted_spans: Column) -> Column:
        ends = sort_array(sorted_spans["end"])
        return let(
            sorted_spans["start"],
            lambda starts: let(ends, partial(merge_bounds, starts)),
        )

    return let(spans, merge_sorted_spans)


def _bytes_outside_spans(spans: Column) -> Column:
    """Return the bytes of the text not covered by the sorted spans."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], F.length(_text_bytes()).cast("long"))

    def extract_gaps(data: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return array_join(let(_text_bytes(), extract_gaps), "").cast("binary")
