"""Pack small records into one binary row per task and bucket to reduce shuffle overhead."""

import numpy as np
import pyarrow as pa

from waybill.llm.arrays import find_runs, sort_with_indices

# Records flagged `is_settled` need no further matching and pass through their bucket unchanged.
PACKED_SCHEMA = "bucket int, is_settled boolean, records binary"


def pack(records: np.ndarray, buckets: np.ndarray, is_settled: bool) -> pa.RecordBatch:
    """Serialise records into one row per bucket, split into byte planes for better compression."""
    buckets, order = sort_with_indices(buckets)
    planes = (
        np.frombuffer(records, np.uint8)
        .reshape(-1, records.itemsize)
        .take(order, axis=0)
        .T
    )
    starts, counts = find_runs(buckets)
    blobs = [
        planes[:, start : start + count].tobytes()
        for start, count in zip(starts, counts)
    ]
    columns = {
        "bucket": buckets[starts].astype(np.int32),
        "is_settled": np.full(len(blobs), is_settled),
        "records": pa.array(blobs, pa.binary()),
    }
    return pa.record_batch(columns)


def unpack(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialise packed rows into an array of `dtype` records."""
    blobs = [np.frombuffer(blob.as_buffer(), np.uint8) for blob in packed["records"]]
    planes = np.concatenate(
        [blob.reshape(dtype.itemsize, -1) for blob in blobs], axis=1
    )
    return np.frombuffer(planes.T.tobytes(), dtype)
