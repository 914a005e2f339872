"""Read and write WARC archives compressed with a Zstandard dictionary (`.warc.zst`) using Spark.

Each file starts with a skippable frame containing the dictionary. Every record is compressed as a
separate frame to allow random access by offset, and the dictionary compensates for the poor
compression ratio of small frames. I/O uses Spark's built-in writer and reader, so it works on any
file system Spark supports and task retries do not leave duplicate files.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from waybill.llm.arrays import row_slices
from waybill.llm.columns import text_or_empty
from waybill.llm.sampling import bounded_sample
from waybill.operators.joins import lookup_join
from waybill.sources import storage

SUFFIX = ".warc.zst"

# Magic numbers of two skippable Zstandard frames: the WARC dictionary frame and a padding frame.
_DICTIONARY_MAGIC = 0x184D2A5D
_PADDING_MAGIC = 0x184D2A50
_SKIPPABLE_HEADER = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_HEADER_TERMINATOR = b"\r\n\r\n"
_SAMPLE_PAYLOAD_BYTES = 2**14
_BATCH_BYTES = 2**22
_READ_BYTES = 2**13
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    least_revisit_bytes: int = 0,
    archive_bytes: int = 2**25,
    dictionary_bytes: int = 110 * 2**10,
    sample_records: int = 1000,
    level: int = 3,
) -> None:
    """Write one WARC record per `(page_id, url, html)` row to archives in a new folder.

    Payloads of at least `least_revisit_bytes` are deduplicated: the page with the highest ID (ties
    broken by URL) becomes the response record and the others become revisit records. The dictionary
    is trained on at most `sample_records` records, falling back to their raw content if there are
    too few. Files roll over at `archive_bytes` and are held in memory when written or read.

    A null `html` is written as an empty payload, a null ID sorts lowest, and a null URL round-trips
    as null. Invalid URL characters are percent-encoded. Duplicate rows each get their own record.
    Empty input produces a folder with no archives. Other columns are ignored.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    captures = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    spark = pages.sparkSession
    dictionary = spark.sparkContext.broadcast(
        _build_dictionary(captures, date, dictionary_bytes, sample_records, level)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(row, date)
            for batch in batches
            for row_slice in row_slices(batch["payload"], _BATCH_BYTES)
            for row in batch[row_slice].to_pylist()
        )
        for archive in _build_archives(records, dictionary.value, archive_bytes, level):
            yield pa.record_batch({"value": pa.array([archive], pa.binary())})

    archives = _deduplicate_payloads(captures, least_revisit_bytes).mapInArrow(
        encode_batches, "value binary"
    )
    text_df = archives.select(col("value").cast("string"))
    text_df.write.options(maxRecordsPerFile=1, compression="none", lineSep="\n").text(
        folder
    )
    _rename_archives(spark, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in a folder, returning one row per response or revisit record.

    `archive`, `offset` and `length` locate the record's frame. A revisit has a null `payload` but
    carries the size and digest of the original response, whose page ID is in `refers_to`. A frame
    or payload checksum mismatch raises an error.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, length, record in _iter_frames(
                    memoryview(content.as_buffer())
                ):
                    if row := _parse_record(record):
                        rows.append(
                            {**row, "archive": path, "offset": offset, "length": length}
                        )
                        buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(
        decode_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def _deduplicate_payloads(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return response rows with payloads and revisit rows that reference their `original`.

    Each task shuffles a given payload at most once, and revisits are computed from metadata only.
    """
    is_eligible = F.length("payload") >= min_bytes
    row_id = monotonically_increasing_id().alias("serial")
    hashed = captures.where(is_eligible).withColumn(
        "content", unhex(sha2("payload", 256))
    )
    responses = hashed.groupBy("content").agg(
        F.max(F.struct(*captures.columns)).alias("page")
    )

    digest_cols = [
        F.length("payload").alias("size"),
        unhex(F.sha1("payload")).alias("sha1"),
    ]
    metadata = storage.snapshot(
        hashed.select("content", "page_id", "url", row_id, *digest_cols)
    )
    groups = metadata.groupBy("content").agg(
        F.max(F.struct("page_id", "url", "serial")).alias("original"),
        count("*").alias("rows"),
    )
    originals = storage.snapshot(groups.where(col("rows") > 1).drop("rows"))
    revisits = lookup_join(metadata, originals, ["content"]).where(
        "serial != original.serial"
    )

    records = responses.select("page.*").unionByName(revisits.drop("content"), True)
    if min_bytes > 0:
        records = records.unionByName(
            captures.where(~is_eligible).select("*", row_id), True
        )
    return records


def _build_dictionary(
    captures: DataFrame, date: str, size: int, max_samples: int, level: int
) -> bytes:
    truncated = captures.withColumns(
        {name: substring(name, 1, _SAMPLE_PAYLOAD_BYTES) for name in ("url", "payload")}
    )
    sample_table = bounded_sample(truncated, max_samples, *truncated.columns).toArrow()
    samples = [_serialize_record(row, date) for row in sample_table.to_pylist()]
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _serialize_record(row: Mapping, date: str) -> bytes:
    """Serialize a page as a WARC 1.1 record wrapping an HTTP response."""
    original = row.get("original")
    payload = row["payload"] or b""
    size, sha1 = (
        (row["size"], row["sha1"]) if original else (len(payload), _sha1(payload))
    )
    digest = f"sha1:{base64.b32encode(sha1).decode()}"
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(row, date, digest, row.get("serial")),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(row),
        "WARC-Payload-Digest": digest,
        "Page-ID": row["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, date, digest, None),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = len(http_header) + len(payload)
    return b"".join(
        [
            _serialize_header("WARC/1.1", fields),
            http_header,
            payload,
            _HEADER_TERMINATOR,
        ]
    )


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _HEADER_TERMINATOR


def _target_uri(page: Mapping) -> str:
    return (
        _PLACEHOLDER_URL
        if page["url"] is None
        else quote(page["url"], _URL_SAFE_CHARACTERS)
    )


def _record_id(page: Mapping, date: str, digest: str, row_id: int | None) -> str:
    name = repr((page["page_id"], page["url"], date, digest, row_id))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _sha1(payload: bytes) -> bytes:
    return hashlib.sha1(payload, usedforsecurity=False).digest()


def _build_archives(
    records: Iterable[bytes], dictionary: bytes, target_bytes: int, level: int
) -> Iterator[bytes]:
    """Compress records and yield the contents of each archive file, minus its last byte.

    Spark's text writer appends a line feed, so each archive ends with the header of a one-byte
    skippable frame. The line feed becomes that frame's content.
    """
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary
    )
    dict_frame = (
        struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    padding_header = struct.pack(_SKIPPABLE_HEADER, _PADDING_MAGIC, 1)
    frames = bytearray()
    for record in records:
        frames += compressor.compress(record)
        if len(frames) >= target_bytes:
            yield b"".join([dict_frame, frames, padding_header])
            frames.clear()
    if frames:
        yield b"".join([dict_frame, frames, padding_header])


def _rename_archives(spark: SparkSession, folder: str) -> None:
    """Change the extension of Spark's output files from `.txt` to `.warc.zst`."""

    def rename(name: str) -> None:
        storage.move(
            spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}{SUFFIX}"
        )

    names = [
        name for name in storage.list_names(spark, folder) if name.endswith(".txt")
    ]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(rename, names))


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each record."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from(_SKIPPABLE_HEADER, archive, offset)
        if magic & ~0xF == _PADDING_MAGIC:
            offset += struct.calcsize(_SKIPPABLE_HEADER) + size
            if magic == _DICTIONARY_MAGIC:
                dictionary = bytes(archive[offset - size : offset])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        decoder = decompressor.decompressobj()
        decoded_chunks = []
        end = offset
        while not decoder.eof:
            if end == len(archive):
                raise ValueError(f"The record at offset {offset} is cut off")
            chunk = archive[end : end + _READ_BYTES]
            decoded_chunks.append(decoder.decompress(chunk))
            end += len(chunk) - len(decoder.unused_data)
        yield offset, end - offset, b"".join(decoded_chunks)
        offset = end


def _parse_record(record: bytes) -> dict | None:
    """Parse a response or revisit record into a row. Return None for other record types."""
    fields, block = _split_header(record)
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_fields, payload = _split_header(block[: int(fields["content-length"])])
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(http_fields.get("content-length"))
    else:
        expected = digest
        digest = base64.b32encode(_sha1(payload)).decode()
        size = len(payload)
        if len(expected) == len(digest) and expected != digest:
            raise ValueError(
                f"The payload of {fields['warc-record-id']} fails its digest"
            )
    url = fields["warc-target-uri"]
    return {
        "page_id": _parse_optional_int(fields.get("page-id")),
        "url": None if url == _PLACEHOLDER_URL else url,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_TERMINATOR)
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}, body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
