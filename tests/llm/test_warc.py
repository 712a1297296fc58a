import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from specyard.errors import StageError
from specyard.llm.warc import fetch_pages, read_archives, write_archives
from tests.llm.support import make_corpus, edge_case_rows, generate_text, sorted_tuples
from tests.support import to_sorted_tuples

COLUMNS = "page_id bigint, html string, url string"


def test_pages_round_trip_and_large_duplicates_become_revisits_of_max_id(
    spark, tmp_path
):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    rows = [
        (page_id, html, f"https://site.example/{page_id}")
        for page_id, html in edge_case_rows()
    ]
    rows += [
        (page_id, large_html, None) for page_id in (None, *range(100, 140), 139)
    ] + [(200, small_html, ""), (201, small_html, "a b\r\nc")]
    rows += [
        (
            300,
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
            "https://site.example/a: b",
        )
    ]
    output_dir = str(tmp_path / "a b%20c")
    write_archives(make_corpus(spark, rows, COLUMNS), output_dir)
    records_df = read_archives(spark, output_dir)

    def build_expected_record(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 139
        record_fields = (
            ("revisit", 139, None) if is_revisit else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields

    actual = to_sorted_tuples(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sorted_tuples(actual) == sorted_tuples(
        build_expected_record(page_id, html) for page_id, html, _ in rows
    )
    urls = dict(to_sorted_tuples(records_df, "page_id", "url"))
    assert [urls[page_id] for page_id in (3, 100, 200, 201)] == [
        "https://site.example/3",
        None,
        None,
        "a%20b%0D%0Ac",
    ]


def test_invalid_utf8_is_preserved_in_payload_and_replaced_in_url(spark, tmp_path):
    # Deliberately invalid UTF-8: "a/" followed by the byte 0xFF.
    pages_df = spark.sql(
        "SELECT 1 AS page_id, string(X'612FFF') AS url, string(X'612FFF') AS html"
    )
    write_archives(pages_df, str(tmp_path))
    assert to_sorted_tuples(read_archives(spark, str(tmp_path)), "url", "payload") == [
        ("a/\ufffd", b"a/\xff")
    ]


def test_files_start_with_zstd_dictionary_and_records_decompress_independently(
    spark, tmp_path
):
    rows = [
        (
            i,
            f"<html>{generate_text(0, 200)}<p>{generate_text(i, 30)}</p></html>",
            "https://site.example",
        )
        for i in range(300)
    ]
    write_archives(
        make_corpus(spark, rows, COLUMNS),
        str(tmp_path),
        datetime(2024, 2, 29, tzinfo=UTC),
    )
    bytes_with_dictionary = bytes_without_dictionary = 0
    locations = to_sorted_tuples(
        read_archives(spark, str(tmp_path)), "page_id", "file", "offset", "length"
    )
    for page_id, file_name, offset, length in locations:
        data = (tmp_path / "data" / file_name).read_bytes()
        magic, dictionary_size = struct.unpack_from("<II", data)
        assert (
            file_name.endswith(".warc.zst")
            and magic == 0x184D2A5D
            and data[8:12] == b"\x37\xa4\x30\xec"
        )
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + dictionary_size])
        )
        record = decompressor.decompress(data[offset : offset + length])
        assert (
            record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            and b"Date: 2024-02-29T00:00:00Z\r\n" in record
        )
        assert record.endswith(rows[page_id][1].encode() + b"\r\n\r\n")
        bytes_with_dictionary += length
        bytes_without_dictionary += len(zstandard.compress(record))
    assert bytes_with_dictionary < bytes_without_dictionary / 2
    assert (
        record
        in decompressor.stream_reader(
            io.BytesIO(data), read_across_frames=True
        ).readall()
    )


def test_fetch_pages_returns_full_payloads_without_reading_other_records(
    spark, tmp_path
):
    rows = [(i, generate_text(i % 20, 300), None) for i in range(60)] + [
        (70, None, None),
        (None, "has no id", None),
    ]
    write_archives(make_corpus(spark, [*rows, rows[43]], COLUMNS), str(tmp_path))
    # Deliberately corrupt every record that is neither requested nor the target of a requested revisit.
    unrelated_df = read_archives(spark, str(tmp_path)).filter(
        "page_id NOT IN (3, 23, 43, 55, 70)"
    )
    for file_name, offset, length in to_sorted_tuples(
        unrelated_df, "file", "offset", "length"
    ):
        with (tmp_path / "data" / file_name).open("r+b") as archive:
            archive.seek(offset)
            archive.write(bytes(length))

    requested_df = make_corpus(
        spark, [(page_id,) for page_id in (3, 3, 23, 55, 70, 999, None)], "page_id int"
    )
    assert to_sorted_tuples(
        fetch_pages(requested_df, str(tmp_path)), "page_id", "refers_to", "payload"
    ) == [
        (3, 43, rows[3][1].encode()),
        (23, 43, rows[3][1].encode()),
        (55, None, rows[55][1].encode()),
        (70, None, b""),
    ]
    assert fetch_pages(requested_df.limit(0), str(tmp_path)).count() == 0


def test_empty_input_writes_no_archives_and_output_is_write_once(spark, tmp_path):
    with pytest.raises(StageError):
        read_archives(spark, str(tmp_path))
    write_archives(make_corpus(spark, [], COLUMNS), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).count() == 0 and not list(
        (tmp_path / "data").iterdir()
    )
    with pytest.raises(StageError):
        write_archives(make_corpus(spark, [], COLUMNS), str(tmp_path))
