"""Store a corpus as a single stream of token ids, encoded as directly addressable codes (DACs).

Documents are sorted by ascending ``doc_id``, and each is terminated by ``end_id``. A file is a sequence of segments,
each holding whole documents. A segment consists of a document count (64 bits), one entry per document with a has-id
flag (8 bits), id and token count (64 bits each), and a :mod:`specyard.llm.addressable_codes` block. The manifest
records each segment's starting token offset in the stream.

Texts are encoded without truncation; a null or empty text produces only ``end_id``. Special token strings in a text
are treated as ordinary text. Every row is written: null ids sort first, and rows with the same id are ordered by the
``xxhash64`` of their text. Empty input produces no data files. Extra columns are ignored, regardless of name.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from specyard.llm import addressable_codes
from specyard.llm.batches import (
    ChunkCache,
    WorkerCachedModel,
    RaggedArray,
    select_id_and_text,
    lengths_to_offsets,
    slice_batches,
)
from specyard.llm.block_files import BLOCK_SCHEMA, FILE_BYTES, BlockStore
from specyard.operators.groups import skew_join
from specyard.operators.ordered import OrderedGroups, running
from specyard.storage import files
from specyard.storage.scratch import materialize, materialize_with_count

SEGMENT_TOKENS = 2**21

_DOCUMENT_DTYPE = np.dtype([("has_id", "?"), ("doc_id", "<i8"), ("n_tokens", "<i8")])
_CHUNKS_PER_CALL = 4096


class TextEncoder:
    """Wraps a ``tokenizers`` tokenizer loaded from its JSON definition.

    A plain byte-level tokenizer never merges across certain boundaries, so texts are split at those boundaries and
    each distinct chunk is encoded once. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        self._memo = ChunkCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.of_texts(texts)
        return self._memo.joined(
            text_bytes, _find_byte_level_boundaries(text_bytes.values) & self._may_cut
        )

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.ListArray:
        texts = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batches = (
            texts[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(texts), _CHUNKS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encoding in chain.from_iterable(encodings)],
            pa.list_(pa.uint32()),
        )


def _is_plain_byte_level(tokenizer_config: dict) -> bool:
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not tokenizer_config.get("normalizer")
        and all(token["special"] for token in tokenizer_config.get("added_tokens", ()))
    )


def _find_byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark split points between an ASCII letter and an ASCII non-letter, and before a space not followed by whitespace."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # In UTF-8, non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    is_visible = (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_boundary = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-1] |= (data[1:-1] == 0x20) & is_visible[2:]
    return is_boundary


def write_tokens(
    docs: DataFrame,
    store_path: str,
    tokenizer_path: str,
    end_id: int,
    segment_tokens: int = SEGMENT_TOKENS,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenize ``docs`` into a new directory at ``store_path``. Texts are shuffled once, to range-partition by id."""
    spark = docs.sparkSession
    store = BlockStore(spark, store_path)
    store.create(spark)
    encoder = WorkerCachedModel(
        spark, partial(TextEncoder, files.read_text(spark, tokenizer_path))
    )

    def build_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, dict[str, int]]]:
        entries, token_ids = [], []
        for batch in slice_batches(batches, segment_tokens):
            tokens = encoder.get().encode(batch["text"])
            entries.append(_build_document_entries(batch["doc_id"], tokens.lengths + 1))
            token_ids.append(np.insert(tokens.values, tokens.offsets[1:], end_id))
            if sum(map(len, token_ids)) >= segment_tokens:
                yield _encode_segment(
                    np.concatenate(entries), np.concatenate(token_ids)
                )
                entries, token_ids = [], []
        if token_ids:
            yield _encode_segment(np.concatenate(entries), np.concatenate(token_ids))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in store.write(build_segments(batches), ".dac", file_bytes=file_bytes):
            yield pa.RecordBatch.from_pylist([row])

    schema = f"{BLOCK_SCHEMA}, n_documents bigint, n_tokens bigint"
    segments_df, segment_count = materialize_with_count(
        _range_partition_documents(docs).mapInArrow(write_partition, schema)
    )
    offsets_df = OrderedGroups(
        segments_df, [], ["file", "offset"], segment_count
    ).annotate(segments_df, end=running("n_tokens"))
    store.commit(
        offsets_df.select(
            *segments_df.columns, (F.col("end") - F.col("n_tokens")).alias("start")
        )
    )


def read_documents(spark: SparkSession, store_path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and ``ids`` (32-bit little-endian)."""
    store = BlockStore(spark, store_path)

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
            with store.open(segment["file"]) as stream:
                data = stream.read_at(segment["length"], segment["offset"])
            entries = np.frombuffer(
                data, _DOCUMENT_DTYPE, int.from_bytes(data[:8], "little"), 8
            )
            block = addressable_codes.BlockReader(
                pa.BufferReader(data).read_at, _codes_offset(len(entries))
            )
            token_ids = RaggedArray(
                block.decode(), lengths_to_offsets(entries["n_tokens"])
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=~entries["has_id"]
                    ),
                    "start": segment["start"] + token_ids.offsets[:-1],
                    "n_tokens": token_ids.lengths,
                    "ids": token_ids.to_bytes(),
                }
            )

    return store.blocks_to_read(spark).mapInArrow(
        read_segments, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_tokens_at_positions(positions_df: DataFrame, store_path: str) -> DataFrame:
    """Look up the ``token_id`` at each in-range ``position`` by random access, without decoding whole blocks."""
    spark = positions_df.sparkSession
    store = BlockStore(spark, store_path)

    def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_key = itemgetter("file", "offset", "n_documents", "start")
        for batch in batches:
            token_ids = []
            for (file_name, offset, document_count, start), rows in groupby(
                batch.to_pylist(), segment_key
            ):
                with store.open(file_name) as stream:
                    block = addressable_codes.BlockReader(
                        stream.read_at, offset + _codes_offset(document_count)
                    )
                    token_ids.extend(block[row["position"] - start] for row in rows)
            yield pa.record_batch(
                {
                    "position": batch["position"],
                    "token_id": pa.array(token_ids, pa.int64()),
                }
            )

    bucket_expr = f"explode(sequence(start DIV {SEGMENT_TOKENS}, (start + n_tokens - 1) DIV {SEGMENT_TOKENS}))"
    segments_df = materialize(
        store.manifest(spark).withColumn("stretch", F.expr(bucket_expr))
    )
    requested_df = positions_df.selectExpr(
        "bigint(position) AS position", f"position DIV {SEGMENT_TOKENS} AS stretch"
    )
    candidates_df = skew_join(requested_df, segments_df, ["stretch"], "position")
    matched_df = candidates_df.filter("position - start BETWEEN 0 AND n_tokens - 1")
    return matched_df.sortWithinPartitions("position").mapInArrow(
        look_up_tokens, "position bigint, token_id bigint"
    )


def _range_partition_documents(docs: DataFrame) -> DataFrame:
    """Range-partition and sort documents by id and text hash, allowing a skewed id to span partitions.

    Exact duplicate rows are salted with their source partition id, which is stable across task retries.
    """
    keyed_df = select_id_and_text(docs).withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    partitioned_df = keyed_df.repartitionByRange("doc_id", "text_hash", "origin")
    return partitioned_df.sortWithinPartitions("doc_id", "text_hash").select(
        "doc_id", "text"
    )


def _build_document_entries(doc_ids: pa.Array, token_counts: np.ndarray) -> np.ndarray:
    entries = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
    entries["has_id"], entries["doc_id"], entries["n_tokens"] = (
        doc_ids.is_valid(),
        doc_ids.fill_null(0),
        token_counts,
    )
    return entries


def _encode_segment(
    entries: np.ndarray, token_ids: np.ndarray
) -> tuple[bytes, dict[str, int]]:
    data = b"".join(
        [
            len(entries).to_bytes(8, "little"),
            entries.tobytes(),
            addressable_codes.encode(token_ids),
        ]
    )
    return data, {"n_documents": len(entries), "n_tokens": len(token_ids)}


def _codes_offset(document_count: int) -> int:
    return 8 + document_count * _DOCUMENT_DTYPE.itemsize
