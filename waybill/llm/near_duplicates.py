"""Group near-duplicate documents using a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Remaining documents that share a `HammingIndex` key become candidates, and those with signatures
   within the index radius are clustered. This step shuffles only signatures.
3. Within each cluster, links are verified against the full shingle sets, which are shuffled once.

Boilerplate creates large groups of false-positive candidates that would take quadratic time to
compare. These groups are pruned first by dropping documents with too many unique shingles.
"""

import hashlib
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, concat

from waybill.llm.arrays import flatten_to_bytes, concat_ranges, row_slices
from waybill.llm.columns import temp_column_name, text_or_empty, word_count
from waybill.llm.fingerprints import summarise_shared_fingerprints
from waybill.llm.hamming_index import HammingIndex
from waybill.llm.linking import components, spanning_links
from waybill.llm.shingles import compute_shingle_sets
from waybill.operators.joins import lookup_join
from waybill.sources.storage import snapshot

_SLICE_BYTES = 2**19
_KEY_ROWS = 1024
_LARGE_GROUP_BLOCKS = 4
_SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, shingles binary"


def find_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    index: HammingIndex | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept` for each `(doc_id, text)` row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`
    (see `compute_shingle_sets`). `component_id` is the smallest id in the connected component, and
    that document is marked `kept`. There are no false positives, and a link is missed only if the
    signatures fall outside the radius of `index`.

    Null texts and texts without words are never linked. Rows that share an id form one node with
    the links of all their texts, but each row is reported. Rows with a null id are excluded from
    matching: they have no component and are kept. Other columns are ignored.
    """
    index = index or HammingIndex.for_similarity(threshold)
    cutoff = Fraction(f"{threshold:.6f}")
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketch = _sketch(index, shingle_words, with_shingles=False).alias("sketch")
    sketches = snapshot(texts.select("doc_id", sketch).select("doc_id", "sketch.*"))

    distinct, exact_links = _collapse_exact_duplicates(sketches)
    candidates = _build_candidate_groups(distinct, index)
    candidates = _prune_large_groups(
        candidates, texts, shingle_words, cutoff, _LARGE_GROUP_BLOCKS * block_rows
    )
    clusters = _cluster_signatures(candidates, index, block_rows)

    full_sketch = _sketch(index, shingle_words, with_shingles=True)
    clustered = lookup_join(texts.withColumnRenamed("doc_id", "id"), clusters, ["id"])
    payload = concat(full_sketch["signature"], full_sketch["shingles"]).alias("payload")
    members = snapshot(
        clustered.distinct().select("group", "id", "centrality", payload)
    )
    build_matcher = partial(_build_jaccard_matcher, index=index, threshold=cutoff)
    groups = components(
        exact_links.union(spanning_links(members, build_matcher, block_rows))
    )

    labelled = lookup_join(
        sketches, groups.withColumnRenamed("id", "doc_id"), ["doc_id"], "left"
    )
    component = coalesce("component", "doc_id")
    is_kept = component.eqNullSafe(col("doc_id")).alias("kept")
    return labelled.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the documents that `find_groups` marks as `kept`, with all their columns.

    Kept rows with the same non-null id and text are deduplicated.
    """
    key = temp_column_name(documents, "id")
    groups = find_groups(documents, **options).where(col("doc_id").isNotNull())
    id_counts = groups.groupBy(col("doc_id").alias(key), "kept").count()
    affected_ids = snapshot(id_counts.where(~col("kept") | (col("count") > 1)))
    keyed = documents.withColumn(key, col("doc_id").cast("long"))
    deduplicated = lookup_join(keyed, affected_ids.select(key), [key], "left_anti")
    duplicate_ids = affected_ids.where("kept").select(key)
    if not duplicate_ids.isEmpty():
        duplicate_rows = lookup_join(keyed, duplicate_ids, [key], "left_semi")
        deduplicated = deduplicated.union(duplicate_rows.dropDuplicates([key, "text"]))
    return deduplicated.drop(key)


def _sketch(index: HammingIndex, shingle_words: int, with_shingles: bool) -> Column:
    @arrow_udf(_SKETCH_SCHEMA)
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in row_slices(texts, _SLICE_BYTES):
                sets = list(compute_shingle_sets(texts[rows], shingle_words))
                fields = {
                    "n_shingles": [len(hashes) for hashes in sets],
                    "digest": [
                        hashlib.blake2b(hashes, digest_size=16).digest()
                        for hashes in sets
                    ],
                    "signature": [
                        signature.tobytes() for signature in index.signatures(sets)
                    ],
                    "shingles": [
                        hashes.tobytes() if with_shingles else b"" for hashes in sets
                    ],
                }
                yield pa.record_batch(fields).to_struct_array()

    return compute_sketches("text")


def _collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one `(doc_id, signature)` per distinct shingle set, and edges from its duplicates."""
    valid = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    distinct_sets = snapshot(
        valid.groupBy("digest", "signature").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
    )
    duplicates = distinct_sets.where(col("first") < col("last")).select(
        "digest", "first"
    )
    links = lookup_join(valid, duplicates, ["digest"]).selectExpr(
        "doc_id AS src", "first AS dst"
    )
    return distinct_sets.select(col("first").alias("doc_id"), "signature"), links


def _build_candidate_groups(distinct: DataFrame, index: HammingIndex) -> DataFrame:
    """Return `(group, id, centrality, payload)` rows, grouping documents that share an index key.

    Keys with the same minimum document id are merged into one group. Near duplicates share most of
    their keys, so they are compared a few times rather than once per key.
    """

    def emit_keys(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, len(batch), _KEY_ROWS):
            rows = batch.slice(start, _KEY_ROWS)
            signatures = flatten_to_bytes(rows["signature"])[0].reshape(len(rows), -1)
            ids = np.repeat(rows["doc_id"].to_numpy(), index.keys_per_signature)
            yield index.keys(signatures).ravel(), ids, np.zeros_like(ids)

    def assign_groups(shared: np.ndarray) -> pa.Table:
        occurrences = pa.table(
            {name: shared[name] for name in ("home", "doc_id", "sightings")}
        )
        grouped = occurrences.group_by(["home", "doc_id"], use_threads=False)
        renames = {"home": "group", "doc_id": "id", "sightings_sum": "centrality"}
        return grouped.aggregate([("sightings", "sum")]).rename_columns(renames)

    num_keys = distinct.count() * index.keys_per_signature
    schema = "group long, id long, centrality long"
    candidates = summarise_shared_fingerprints(
        distinct, emit_keys, num_keys, assign_groups, schema
    )
    return snapshot(candidates.join(distinct.toDF("id", "payload"), "id"))


def _prune_large_groups(
    candidates: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    max_rows: int,
) -> DataFrame:
    """Remove candidates that provably have no match from groups larger than `max_rows`.

    A matching document shares at least a `threshold` fraction of its shingles with its match, and
    therefore with all large-group members combined. Counting those shingles takes linear time.
    """
    oversized = (
        candidates.groupBy("group")
        .count()
        .where(col("count") > max_rows)
        .select("group")
    )
    if oversized.isEmpty():
        return candidates
    oversized = snapshot(oversized)
    members = lookup_join(candidates, oversized, ["group"], "left_semi")
    member_ids = snapshot(members.select(col("id").alias("doc_id")).distinct())
    member_texts = snapshot(lookup_join(texts, member_ids, ["doc_id"], "left_semi"))

    def emit_shingles(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield shingles with their document ids, storing the shingle set size in `place`."""
        for rows in row_slices(batch["text"], _SLICE_BYTES):
            sets = list(compute_shingle_sets(batch["text"][rows], shingle_words))
            doc_ids = batch["doc_id"][rows].to_numpy()
            sizes = [len(hashes) for hashes in sets]
            yield np.concatenate(sets), np.repeat(doc_ids, sizes), np.repeat(
                sizes, sizes
            )

    def filter_by_overlap(shared: np.ndarray) -> pa.Table:
        sets = pa.table({"id": shared["doc_id"], "size": shared["place"]})
        counts = sets.group_by(["id", "size"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        overlap = counts["count_all"].to_numpy()
        sizes = counts["size"].to_numpy()
        meets_threshold = overlap * threshold.denominator >= sizes * threshold.numerator
        return counts.select(["id"]).filter(meets_threshold)

    num_words = member_texts.agg(F.sum(word_count())).first()[0]
    eligible_ids = snapshot(
        summarise_shared_fingerprints(
            member_texts, emit_shingles, num_words, filter_by_overlap, "id long"
        )
    )
    retained = members.join(eligible_ids, "id", "left_semi")
    return snapshot(
        lookup_join(candidates, oversized, ["group"], "left_anti").unionByName(retained)
    )


def _cluster_signatures(
    candidates: DataFrame, index: HammingIndex, block_rows: int
) -> DataFrame:
    """Return `(id, group, centrality)` for documents with a neighbour within the index radius."""

    def build_hamming_matcher(
        payloads: pa.Array,
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        return partial(
            index.within_radius,
            flatten_to_bytes(payloads)[0].reshape(len(payloads), -1),
        )

    clusters = components(spanning_links(candidates, build_hamming_matcher, block_rows))
    centrality = candidates.groupBy("id").agg(F.sum("centrality").alias("centrality"))
    return snapshot(
        clusters.withColumnRenamed("component", "group").join(centrality, "id")
    )


def _build_jaccard_matcher(
    payloads: pa.Array, index: HammingIndex, threshold: Fraction
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build an exact Jaccard matcher for a block of payloads (signature, then shingle set)."""
    buffers = [payload.as_buffer() for payload in payloads]
    signatures = np.array(
        [np.frombuffer(buffer, np.uint8, index.symbols) for buffer in buffers]
    )
    sets = [
        np.frombuffer(buffer, np.uint64, offset=index.symbols) for buffer in buffers
    ]
    sizes = np.array([len(hashes) for hashes in sets])
    starts = np.cumsum(sizes) - sizes
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    shingles = encoded.indices.to_numpy()
    is_in_row = np.zeros(len(encoded.dictionary), bool)

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = index.within_radius(signatures, row, candidates)
        row_shingles = shingles[starts[row] : starts[row] + sizes[row]]
        counts = sizes[candidates]
        is_in_row[row_shingles] = True
        is_shared = is_in_row.take(
            shingles.take(concat_ranges(starts[candidates], counts))
        )
        is_in_row[row_shingles] = False
        intersection = np.add.reduceat(
            is_shared, np.cumsum(counts) - counts, dtype=np.int64
        )
        union = sizes[row] + counts - intersection
        return candidates[
            intersection * threshold.denominator >= union * threshold.numerator
        ]

    return find_matches
