"""Read and write web pages as WARC 1.1 archives, compressed per record with a Zstandard dictionary (``.warc.zst``).

Per-record compression allows random access but cannot exploit redundancy across records. A shared dictionary trained
on a sample of the records compensates for this. Every file embeds it in a leading skippable frame.

A payload is the page's full HTML in UTF-8, with no size limit; null HTML gives an empty payload. Sufficiently large
payloads are deduplicated: the row with the largest ``page_id`` is stored as a response record and the others as
revisit records that refer to it. Rows that tie for that id are all responses, and a null id ranks lowest.

A null or empty URL reads back as null. In URLs, control characters and spaces are percent-encoded and invalid UTF-8
bytes become U+FFFD; payloads preserve invalid bytes. Empty input produces no archive file. Extra columns are ignored.
"""

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import accumulate, chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from specyard.functions.text import digest
from specyard.llm.batches import sanitize_utf8, null_to_empty, slice_batches
from specyard.llm.block_files import (
    BLOCK_SCHEMA,
    FILE_BYTES,
    BlockStore,
    repartition_blocks,
)
from specyard.llm.bloom import BloomFilter
from specyard.llm.sampling import bounded_sample
from specyard.operators.groups import skew_join, with_group_aggregates
from specyard.storage.scratch import materialize

# Constants defined by the WARC standard and its Zstandard extension.
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER, _FRAME_HEADER_BYTES = "<II", 8
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"

_MISSING_URL_PLACEHOLDER = "urn:specyard:no-url"
# Train the dictionary on this many bytes from each end of a sampled payload, where pages are most similar.
_SAMPLED_END_BYTES = 4096
_MIN_SAMPLES = 64
# Manifest column that stores each record's byte range within its block.
_INDEX_COLUMN = "records array<struct<page_id: bigint, start: bigint, size: bigint>>"


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    revisit_bytes: int = 1000,
    max_samples: int = 2000,
    dictionary_bytes: int = 112_640,
    compression_level: int = 3,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Payloads of at least ``revisit_bytes`` are deduplicated. The dictionary is trained on at most
    ``max_samples`` records. Records are timestamped with ``fetched_at``, which defaults to the current time.
    """
    spark = pages.sparkSession
    store = BlockStore(spark, folder)
    store.create(spark)
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = null_to_empty("html").cast("binary")
    pages = pages.select(
        F.col("page_id").cast("long"),
        sanitize_utf8("url").alias("url"),
        payload.alias("text"),
    )
    dictionary = _train_dictionary(pages, warc_date, max_samples, dictionary_bytes)
    schema = StructType.fromDDL(f"{BLOCK_SCHEMA}, {_INDEX_COLUMN}")
    arrow_schema = to_arrow_schema(schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compress = zstandard.ZstdCompressor(
            compression_level, zstd_dict, write_checksum=True
        ).compress
        file_header = (
            struct.pack(_FRAME_HEADER, _DICTIONARY_FRAME_MAGIC, len(dictionary))
            + dictionary
        )

        def encode_block(batch: pa.RecordBatch) -> tuple[bytes, dict[str, Any]]:
            frames = [
                compress(_serialize_page(page, warc_date)) for page in batch.to_pylist()
            ]
            sizes = list(map(len, frames))
            index = zip(
                batch["page_id"].to_pylist(),
                accumulate(sizes, initial=0),
                sizes,
                strict=False,
            )
            return b"".join(frames), {"records": list(index)}

        for row in store.write(
            map(encode_block, slice_batches(batches)),
            ".warc.zst",
            file_header,
            file_bytes,
        ):
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    store.commit(
        _with_originals(pages, revisit_bytes).mapInArrow(write_partition, schema)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every page's record, including the ``file``, ``offset`` and ``length`` needed for random access.

    A revisit record has a null ``payload`` but reports the original payload's size and SHA-1, and ``refers_to``
    identifies the page that stores it. The read fails if a response's payload does not match its digest.
    """
    store = BlockStore(spark, folder)
    return _read_block_records(store, store.blocks_to_read(spark))


def fetch_pages(page_ids: DataFrame, folder: str) -> DataFrame:
    """Look up records by ``page_id``, as in :func:`read_archives` but with revisit payloads resolved.

    Only the requested records and the originals they refer to are read. Duplicate, null and unknown ids add no rows.
    """
    spark = page_ids.sparkSession
    store = BlockStore(spark, folder)
    index = store.manifest(spark).select("file", "offset", F.inline("records"))

    def lookup_records(ids: DataFrame) -> DataFrame:
        single_record_blocks = index.join(ids.distinct(), "page_id").selectExpr(
            "file",
            "offset + start AS offset",
            "size AS length",
            "array(struct(0L AS start, size)) AS records",
        )
        return _read_block_records(store, repartition_blocks(single_record_blocks))

    matched = materialize(
        lookup_records(page_ids.select(F.col("page_id").cast("long")))
    )
    revisits = matched.where("record_type = 'revisit'").drop("payload")
    join_keys = ["refers_to", "payload_digest"]
    originals = lookup_records(revisits.selectExpr("refers_to AS page_id")).where(
        "record_type = 'response'"
    )
    payloads = originals.selectExpr(
        "page_id AS refers_to", "payload_digest", "payload"
    ).dropDuplicates(join_keys)
    resolved_revisits = skew_join(revisits, materialize(payloads), join_keys, "offset")
    return matched.where("record_type = 'response'").unionByName(resolved_revisits)


def _read_block_records(store: BlockStore, blocks: DataFrame) -> DataFrame:
    """Read the ``records`` of each block, opening each file and loading its dictionary only once per task."""
    schema = StructType.fromDDL(
        "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint,"
        f" payload_digest string, payload binary, {BLOCK_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)

    def read_file(
        file_name: str, file_blocks: Iterable[Mapping[str, Any]]
    ) -> Iterator[pa.RecordBatch]:
        with store.open(file_name) as stream:
            decompress = zstandard.ZstdDecompressor(
                _read_embedded_dictionary(stream)
            ).decompress
            for block in file_blocks:
                data = stream.read_at(block["length"], block["offset"])
                records = [
                    _parse_record(decompress(data[start : start + size]))
                    | {
                        "file": file_name,
                        "offset": block["offset"] + start,
                        "length": size,
                    }
                    for start, size in map(
                        itemgetter("start", "size"), block["records"]
                    )
                ]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_struct_array() for batch in batches)
        for file_name, file_blocks in groupby(
            (row.as_py() for row in rows), itemgetter("file")
        ):
            yield from read_file(file_name, file_blocks)

    return blocks.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, schema
    )


def _with_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add ``original``, the page that each page revisits, if any. Only candidate duplicates are shuffled."""
    is_large = F.length("text") >= revisit_bytes
    bloom_filter = BloomFilter.of_repeats(
        pages.where(is_large), F.col("text"), pages.count()
    )
    candidates, unique = bloom_filter.split(pages, F.col("text"))
    hashed = candidates.withColumn("digest", digest("text"))
    grouped = with_group_aggregates(
        hashed, ["digest"], "page_id", original=(F.max, F.struct("page_id", "url"))
    )
    is_revisit = is_large & ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    annotated = grouped.select(
        *pages.columns, F.when(is_revisit, F.col("original")).alias("original")
    )
    return annotated.unionByName(unique, allowMissingColumns=True)


def _train_dictionary(
    pages: DataFrame, warc_date: str, max_samples: int, dictionary_bytes: int
) -> bytes:
    size = _SAMPLED_END_BYTES
    head_tail_expr = f"if(length(text) > {2 * size}, concat(substr(text, 1, {size}), substr(text, -{size})), text)"
    sample = bounded_sample(
        pages.withColumn("text", F.expr(head_tail_expr)), max_samples, "page_id", "url"
    )
    stub = {"page_id": 0, "url": None, "text": b""}
    records = [
        _serialize_page(page, warc_date)
        for page in (stub | {"original": stub}, *sample.toArrow().to_pylist())
    ]
    # Zstandard fails on too few training samples but accepts duplicates, so repeat them to reach the minimum.
    records *= 1 + _MIN_SAMPLES // len(records)
    return zstandard.train_dictionary(dictionary_bytes, records, k=512, d=8).as_bytes()


def _read_embedded_dictionary(stream: pa.NativeFile) -> zstandard.ZstdCompressionDict:
    magic, length = struct.unpack(_FRAME_HEADER, stream.read_at(_FRAME_HEADER_BYTES, 0))
    if magic != _DICTIONARY_FRAME_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    return zstandard.ZstdCompressionDict(stream.read_at(length, _FRAME_HEADER_BYTES))


def _serialize_record(headers: Mapping[str, Any], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": _compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def _serialize_page(page: Mapping[str, Any], warc_date: str) -> bytes:
    payload = page["text"]
    original = page.get("original")
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], page["url"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return _serialize_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(
            original["page_id"], original["url"], warc_date
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": warc_date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(headers | revisit_headers, http_head)


def _make_record_id(*key_parts: Any) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]",
        lambda match: f"%{ord(match[0]):02X}",
        url or _MISSING_URL_PLACEHOLDER,
    )


def _compute_labelled_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record or HTTP response into headers and body. Both have a start line and a ``Content-Length``."""
    head, _, rest = message.partition(_BLANK_LINE)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def _parse_record(record: bytes) -> dict[str, Any]:
    headers, block = _parse_message(record)
    http_headers, payload = _parse_message(block)
    is_response = headers["WARC-Type"] == "response"
    expected_digest = headers["WARC-Payload-Digest"]
    if is_response and _compute_labelled_digest(payload) != expected_digest:
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id = headers.get("WARC-Page-ID")
    refers_to = headers.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if headers["WARC-Target-URI"] == _MISSING_URL_PLACEHOLDER
            else headers["WARC-Target-URI"]
        ),
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload_digest": base64.b32decode(expected_digest.removeprefix("sha1:")).hex(),
        "payload": payload if is_response else None,
    }
