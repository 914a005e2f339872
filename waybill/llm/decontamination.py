"""Benchmark decontamination using size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity, so one sketch length can't suit
all sizes. As in LSH Ensemble (Zhu et al., 2016), items and documents are partitioned by shingle
count, in powers of two. For each pair of partitions, the containment threshold is converted to a
minimum Jaccard similarity, which determines how many of a document's minimum hashes must be looked
up. Sketches are bottom-k: the k smallest hashes under one permutation. Every candidate is then
verified against the full shingle sets.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from waybill.llm.arrays import concat_ranges, row_slices
from waybill.llm.columns import temp_column_name, text_or_empty
from waybill.llm.shingles import compute_shingle_sets
from waybill.operators.joins import fits_broadcast, lookup_join
from waybill.sources.storage import snapshot

_OVERLAP_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in ("doc_id", "doc_key", "item_id", "shared", "item_shingles")
)
_SLICE_BYTES = 2**20
_PREFILTER_BITS = 22


@dataclass(frozen=True)
class ContainmentSearch:
    """Leak detection settings. A leak is a document with at least `threshold` of an item's shingles.

    `miss_rate` bounds the false negative probability for a leak exactly at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-9

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"Invalid settings: {self}")

    def item_sketch(self, shingles: np.ndarray) -> tuple[int, np.ndarray]:
        """Return an item's size partition and bottom-k sketch.

        The sketch has more hashes than a leaking document can be missing, so it always contains
        the smallest hash that the two share.
        """
        partition = len(shingles).bit_length()
        return partition, shingles[: int((1 - self.threshold) * 2**partition) + 1]

    def document_sketch(self, shingles: np.ndarray, item_partition: int) -> np.ndarray:
        """Return a document's bottom-k sketch, sized to meet `miss_rate` for one item partition."""
        item_size = 2 ** (item_partition - 1)
        document_size = 2 ** len(shingles).bit_length()
        min_overlap = self.threshold * item_size
        if min_overlap >= document_size:
            return shingles[:0]
        jaccard = min_overlap / (document_size + item_size - min_overlap)
        return shingles[: math.ceil(math.log(self.miss_rate) / math.log1p(-jaccard))]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Return `(doc_id, item_id, containment)` for every benchmark item contained in a document.

    `documents` has columns `(doc_id, text)` and `benchmark` has `(item_id, text)`. A benchmark that
    fits the broadcast budget is searched in one pass without a shuffle. A larger one is joined to
    the documents on their sketch hashes; the result is the same.

    Texts that are null or have no words match nothing, and an item shorter than a shingle matches
    only a document of exactly those words. Null ids are reported as null. Results are deduplicated
    by id pair, keeping the maximum containment. Other columns are ignored.
    """
    leaks = _find_keyed_leaks(documents, benchmark, search)
    return leaks.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
) -> DataFrame:
    """Drop rows whose own text contains a benchmark item, keeping all columns. See `find_leaks`."""
    key_column = temp_column_name(documents, "leak")
    leaks = _find_keyed_leaks(documents, benchmark, search)
    leaked_keys = snapshot(
        leaks.select(struct("doc_id", "doc_key").alias(key_column)).distinct()
    )
    doc_id = col("doc_id").cast("long")
    join_key = struct(
        doc_id.alias("doc_id"), xxhash64(doc_id, text_or_empty()).alias("doc_key")
    )
    return lookup_join(
        documents.withColumn(key_column, join_key),
        leaked_keys,
        [key_column],
        "left_anti",
    ).drop(key_column)


def _find_keyed_leaks(
    documents: DataFrame, benchmark: DataFrame, search: ContainmentSearch
) -> DataFrame:
    documents = _with_row_key(documents, "doc_id")
    items = _with_row_key(benchmark, "item_id")
    find_overlaps = (
        _overlaps_by_broadcast if fits_broadcast(items) else _overlaps_by_join
    )
    containment = col("shared") / col("item_shingles")
    overlaps = find_overlaps(documents, items, search).withColumn(
        "containment", containment
    )
    return overlaps.where(col("containment") >= search.threshold)


def _with_row_key(df: DataFrame, id_column: str) -> DataFrame:
    """Select `(id, key, text)`, where `key` distinguishes rows with duplicate or null ids."""
    row_id = col(id_column).cast("long")
    text = text_or_empty()
    return df.select(
        row_id.alias("id"), xxhash64(row_id, text).alias("key"), text.alias("text")
    )


class _PartitionIndex:
    """Sorted index of one partition's item sketch hashes, with a prefilter on their low bits."""

    def __init__(self, sketches: dict[int, np.ndarray]):
        hashes = np.concatenate(list(sketches.values()))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = np.repeat(list(sketches), [len(s) for s in sketches.values()])[
            order
        ]
        self._sieve = np.zeros(
            2 ** min(len(hashes).bit_length() + 7, _PREFILTER_BITS), bool
        )
        self._sieve[self._low_bits(hashes)] = True

    def candidates(self, sketches: list[np.ndarray]) -> Iterable[tuple[int, int]]:
        """Return the `(sketch index, item index)` pairs that share a hash."""
        hashes = np.concatenate(sketches)
        positions = np.flatnonzero(self._sieve[self._low_bits(hashes)])
        starts = np.searchsorted(self._hashes, hashes[positions])
        counts = np.searchsorted(self._hashes, hashes[positions], "right") - starts
        sketch_indices = np.searchsorted(
            np.cumsum([len(s) for s in sketches]), positions, "right"
        )
        return zip(
            np.repeat(sketch_indices, counts).tolist(),
            self._items[concat_ranges(starts, counts)].tolist(),
        )

    def _low_bits(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._sieve) - 1)


def _overlaps_by_broadcast(
    documents: DataFrame, items: DataFrame, search: ContainmentSearch
) -> DataFrame:
    item_table = items.toArrow()
    shingle_sets = list(
        compute_shingle_sets(item_table["text"].combine_chunks(), search.shingle_words)
    )
    sketches_by_partition = defaultdict(dict)
    for item_index, (partition, sketch) in enumerate(
        map(search.item_sketch, shingle_sets)
    ):
        if len(sketch):
            sketches_by_partition[partition][item_index] = sketch
    sc = documents.sparkSession.sparkContext
    benchmark_broadcast = sc.broadcast(
        (item_table["id"].to_pylist(), shingle_sets, dict(sketches_by_partition))
    )

    def probe_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item_sets, item_sketches = benchmark_broadcast.value
        indexes = {
            partition: _PartitionIndex(sketches)
            for partition, sketches in item_sketches.items()
        }
        for batch, doc_sets in _shingle_batches(batches, search):
            pairs = set()
            for partition, index in indexes.items():
                pairs.update(
                    index.candidates(
                        [search.document_sketch(s, partition) for s in doc_sets]
                    )
                )
            if pairs:
                candidates = batch.take([row for row, _ in pairs])
                overlaps = [
                    (item_ids[i], *_count_overlap(doc_sets[row], item_sets[i]))
                    for row, i in pairs
                ]
                yield pa.record_batch(
                    [candidates["id"], candidates["key"], *zip(*overlaps)],
                    schema=_OVERLAP_SCHEMA,
                )

    return documents.mapInArrow(probe_indexes, from_arrow_schema(_OVERLAP_SCHEMA))


def _overlaps_by_join(
    documents: DataFrame, items: DataFrame, search: ContainmentSearch
) -> DataFrame:
    def sketch_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, item_sets in _shingle_batches(batches, search):
            yield _build_sketch_batch(batch, *zip(*map(search.item_sketch, item_sets)))

    sketch_schema = "key long, partition long, hash long"
    index = snapshot(
        items.mapInArrow(sketch_items, sketch_schema).withColumnRenamed(
            "key", "item_key"
        )
    )
    partitions = index.agg(collect_set("partition")).first()[0]

    def sketch_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, doc_sets in _shingle_batches(batches, search):
            for partition in partitions:
                sketches = [
                    search.document_sketch(shingles, partition) for shingles in doc_sets
                ]
                yield _build_sketch_batch(batch, [partition] * len(doc_sets), sketches)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, doc_sets in _shingle_batches(batches, search):
            overlaps = map(
                _count_overlap,
                doc_sets,
                compute_shingle_sets(batch["item_text"], search.shingle_words),
            )
            id_columns = [batch["id"], batch["key"], batch["item_id"]]
            yield pa.record_batch(
                [*id_columns, *zip(*overlaps)], schema=_OVERLAP_SCHEMA
            )

    # Neither side is an aggregate, so AQE can split join partitions skewed by a frequent hash.
    matches = documents.mapInArrow(sketch_documents, sketch_schema).join(
        index, ["partition", "hash"]
    )
    pairs = snapshot(matches.select("key", "item_key").distinct())
    pairs_with_items = pairs.join(
        items.toDF("item_id", "item_key", "item_text"), "item_key"
    )
    return pairs_with_items.join(documents, "key").mapInArrow(
        verify_candidates, from_arrow_schema(_OVERLAP_SCHEMA)
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], search: ContainmentSearch
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for row_slice in row_slices(batch["text"], _SLICE_BYTES):
            yield batch[row_slice], list(
                compute_shingle_sets(batch["text"][row_slice], search.shingle_words)
            )


def _build_sketch_batch(
    batch: pa.RecordBatch, partitions: Iterable[int], sketches: Iterable[np.ndarray]
) -> pa.RecordBatch:
    lengths = [len(sketch) for sketch in sketches]
    columns = {
        "key": np.repeat(batch["key"].to_numpy(), lengths),
        "partition": np.repeat(partitions, lengths),
        "hash": np.concatenate(sketches).view(np.int64),
    }
    return pa.record_batch(columns)


def _count_overlap(document: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Return the number of shared shingles and the item's total shingle count."""
    nearest = document.take(np.searchsorted(document, item), mode="clip")
    return int(np.count_nonzero(nearest == item)), len(item)
