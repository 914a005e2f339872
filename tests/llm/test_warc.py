"""The pages and archive corruption in these tests are synthetic."""

import base64
import hashlib
import struct

import pytest
import zstandard

from tests.llm.support import prose, read_sample_rows
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    get_sample_data_dir,
)
from waybill.llm import queries, warc

PAGE_SCHEMA = "page_id bigint, url string, html string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip_warc(spark, output_dir, rows, **options):
    warc.write_archives(create_df(spark, rows, PAGE_SCHEMA), str(output_dir), **options)
    return warc.read_archives(spark, str(output_dir))


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_html = prose(1, 200_000)
    special_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0😀"
    rows = [
        (1, "http://a.test/", long_html),
        (2, None, special_html),
        (None, "http://a.test/\r\nX: y", "b"),
    ]
    records_df = round_trip_warc(spark, tmp_path / "new", rows).select(
        "page_id", "url", "payload"
    )
    assert_rows_equal(
        records_df,
        [
            (1, "http://a.test/", long_html.encode()),
            (2, None, special_html.encode()),
            (None, "http://a.test/%0D%0AX:%20y", b"b"),
        ],
    )


def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, either_route
):
    rows = [(n, "u", "same") for n in (None, 1, 2, 9, 9)] + [
        (4, "u", None),
        (3, "u", ""),
    ]
    pages_df = create_df(spark, rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS original"
    )
    warc.write_archives(pages_df, str(tmp_path / "new"))
    records_df = warc.read_archives(spark, str(tmp_path / "new"))
    assert_rows_equal(
        records_df.select(
            "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"
        ),
        [
            (9, "response", None, 4, digest(b"same")),
            *[(n, "revisit", 9, 4, digest(b"same")) for n in (None, 1, 2, 9)],
            (4, "response", None, 0, digest(b"")),
            (3, "revisit", 4, 0, digest(b"")),
        ],
    )
    targets = dict(collect_rows(records_df.select("record_id", "refers_to_record")))
    assert len(targets) == len(rows)
    assert all(
        targets[target_id] is None for target_id in targets.values() if target_id
    )


def test_payloads_below_min_revisit_size_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    records_df = round_trip_warc(spark, tmp_path / "new", rows, least_revisit_bytes=3)
    assert_rows_equal(
        records_df.select("page_id", "refers_to"),
        [(1, None), (2, None), (3, 4), (4, None)],
    )


def test_records_decompress_independently_with_embedded_dictionary(spark, tmp_path):
    rows = [(n, f"http://a.test/{n}", prose(0, 80) + prose(n, 20)) for n in range(400)]
    records_df = round_trip_warc(
        spark, tmp_path / "new", rows, archive_bytes=20_000, dictionary_bytes=8192
    )
    index_rows = collect_rows(
        records_df.select("archive", "offset", "length", "payload")
    )
    assert len(index_rows) == 400 and len({row[0] for row in index_rows}) > 2

    bytes_with_dict = bytes_without_dict = 0
    for archive, offset, length, payload in index_rows[::20]:
        content = (tmp_path / "new" / archive.rpartition("/")[2]).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert archive.endswith(".warc.zst") and magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[offset : offset + length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
            payload + b"\r\n\r\n"
        )
        bytes_with_dict += length
        bytes_without_dict += len(zstandard.compress(record))
    assert bytes_with_dict < 0.6 * bytes_without_dict

    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        content, read_across_frames=True
    )
    assert reader.read().count(b"WARC/1.1\r\n") == sum(
        row[0] == archive for row in index_rows
    )


def test_truncated_archive_raises(spark, tmp_path):
    round_trip_warc(spark, tmp_path / "new", [(1, "u", prose(1, 50))])
    (tmp_path / "cut").mkdir()
    [path] = (tmp_path / "new").glob("*.warc.zst")
    (tmp_path / "cut" / path.name).write_bytes(path.read_bytes()[:-12])
    with pytest.raises(Exception, match="is cut off"):
        warc.read_archives(spark, str(tmp_path / "cut")).count()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert_rows_equal(round_trip_warc(spark, tmp_path / "new", []), [])


def test_lists_every_sample_page_with_its_digest(spark):
    pages = sorted(read_sample_rows("pages", "page_id", "html"))
    max_id_by_html = {html: page_id for page_id, html in pages}
    expected = [
        (page_id, len(html.encode()), digest(html.encode()))
        + (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        for page_id, html in pages
    ]
    assert_rows_equal(
        queries.archived_pages(spark, get_sample_data_dir("sf0.01")), expected
    )
