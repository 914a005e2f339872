"""Find fingerprints that occur in more than one document of a corpus.

There are tens to hundreds of fingerprints per document and most are unique, so they are shuffled
as packed arrays, at a few bytes each, rather than as rows. Hot fingerprints, which are frequent
enough to skew a bucket, are detected by sampling and bypass the fingerprint buckets.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from waybill import settings
from waybill.llm.arrays import mix64, find_runs, sort_with_indices
from waybill.llm.packing import PACKED_SCHEMA, pack, unpack
from waybill.operators.skew import MAX_SAMPLES

# Maps a record batch to equal-length arrays of fingerprints, document ids and in-document positions.
Extractor = Callable[
    [pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
]
# Maps document ids and positions to labels. A fingerprint's minimum label is its origin (`home`).
OriginResolver = Callable[[np.ndarray, np.ndarray], np.ndarray]

_OCCURRENCE_DTYPE = np.dtype([("tag", "<u4"), ("doc_id", "<i8"), ("place", "<i8")])
_SHARED_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("place", "<i8"), ("home", "<i8"), ("sightings", "<i8")]
)
_BUCKET_RECORDS = 2**20
_MIN_TASK_RECORDS = 2**16
_SAMPLES_PER_SLICE = 8
_HOT_KEY_MIN_SAMPLES = 16


def summarise_shared_fingerprints(
    df: DataFrame,
    extract: Extractor,
    expected_count: int,
    summarise: Callable[[np.ndarray], pa.Table],
    schema: str,
    origin: OriginResolver = lambda doc_ids, positions: doc_ids,
) -> DataFrame:
    """Summarise the occurrences of fingerprints shared by multiple documents.

    `df` must have a non-null `doc_id` and yield about `expected_count` fingerprints. `summarise`
    receives all shared occurrences for a bucket of documents, as records of `doc_id`, position
    (`place`), the fingerprint's origin (`home`) and its approximate occurrence count (`sightings`).

    Equal fingerprints always have the same origin. There are no false negatives; about one unique
    fingerprint in 4,000 is reported as a false positive.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(shuffle_partitions, expected_count // _MIN_TASK_RECORDS + 1)
    num_buckets = num_partitions * math.ceil(
        (expected_count + 1) / (num_partitions * _BUCKET_RECORDS)
    )
    hot_keys, hot_origins, hot_counts = _find_frequent_fingerprints(df, extract, origin)

    def pack_by_document(*columns: np.ndarray) -> pa.RecordBatch:
        records = np.rec.fromarrays(columns, _SHARED_DTYPE)
        return pack(
            records, mix64(columns[0].view(np.uint64)) % num_buckets, is_settled=True
        )

    def bucket_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fingerprints, doc_ids, positions in _rebatch(
            chunk for b in batches for chunk in extract(b)
        ):
            if len(hot_keys):
                hot_indices = np.minimum(
                    np.searchsorted(hot_keys, fingerprints), len(hot_keys) - 1
                )
                is_hot = hot_keys[hot_indices] == fingerprints
                hot_stats = (
                    hot_origins[hot_indices[is_hot]],
                    hot_counts[hot_indices[is_hot]],
                )
                yield pack_by_document(doc_ids[is_hot], positions[is_hot], *hot_stats)
                fingerprints = fingerprints[~is_hot]
                doc_ids = doc_ids[~is_hot]
                positions = positions[~is_hot]
            records = np.rec.fromarrays(
                [fingerprints.astype(np.uint32), doc_ids, positions], _OCCURRENCE_DTYPE
            )
            yield pack(records, (fingerprints >> 32) % num_buckets, is_settled=False)

    def find_shared(packed: pa.Table) -> pa.Table:
        if packed["is_settled"][0].as_py():
            return packed
        occurrences = unpack(packed, _OCCURRENCE_DTYPE)
        tags, order = sort_with_indices(occurrences["tag"])
        counts = find_runs(tags)[1]
        order = order[np.repeat(counts > 1, counts)]
        counts = counts[counts > 1]
        doc_ids = occurrences["doc_id"][order]
        positions = occurrences["place"][order]
        starts = np.cumsum(counts) - counts
        origins = np.minimum.reduceat(origin(doc_ids, positions), starts)
        is_shared = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
            doc_ids, starts
        )
        columns = (
            doc_ids,
            positions,
            np.repeat(origins, counts),
            np.repeat(counts, counts),
        )
        shared_mask = np.repeat(is_shared, counts)
        return pa.table(pack_by_document(*(column[shared_mask] for column in columns)))

    def summarise_bucket(packed: pa.Table) -> pa.Table:
        return summarise(unpack(packed, _SHARED_DTYPE))

    bucketed = df.mapInArrow(bucket_fingerprints, PACKED_SCHEMA).repartitionById(
        num_partitions, "bucket"
    )
    shared = bucketed.groupBy("bucket", "is_settled").applyInArrow(
        find_shared, PACKED_SCHEMA
    )
    document_buckets = shared.repartitionById(num_partitions, "bucket").groupBy(
        "bucket"
    )
    return document_buckets.applyInArrow(summarise_bucket, schema)


def _find_frequent_fingerprints(
    df: DataFrame, extract: Extractor, origin: OriginResolver
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return up to `MAX_SAMPLES` hot fingerprints, ascending, with origins and estimated counts.

    Sampling only affects routing: a hot fingerprint that it misses is matched like any other.
    """
    stride = max(1, settings.get_slice_rows(df.sparkSession) // _SAMPLES_PER_SLICE)

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fingerprints, doc_ids, positions in extract(batch):
                yield pa.record_batch(
                    {
                        "print": fingerprints.view(np.int64),
                        "home": origin(doc_ids, positions),
                    }
                )

    sample = df.sample(1 / stride, seed=5).mapInArrow(
        extract_occurrences, "print long, home long"
    )
    counts = sample.groupBy("print").agg(
        F.min("home").alias("home"), count("*").alias("hits")
    )
    hot_keys = (
        counts.where(col("hits") >= _HOT_KEY_MIN_SAMPLES)
        .orderBy(desc("hits"))
        .limit(MAX_SAMPLES)
    )
    fingerprints, origins, sample_counts = (
        np.array(hot_keys.collect(), np.int64).reshape(-1, 3).T
    )
    order = np.argsort(fingerprints.view(np.uint64))
    return (
        fingerprints.view(np.uint64)[order],
        origins[order],
        sample_counts[order] * stride,
    )


def _rebatch(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[Iterable[np.ndarray]]:
    """Concatenate small chunks into batches large enough to pack efficiently."""
    buffer, num_records = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_records += len(chunk[0])
        if num_records >= _BUCKET_RECORDS // 2:
            yield map(np.concatenate, zip(*buffer))
            buffer, num_records = [], 0
    if buffer:
        yield map(np.concatenate, zip(*buffer))
