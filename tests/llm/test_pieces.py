import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from specyard.llm import pieces
from specyard.llm.batches import ChunkCache, RaggedArray
from specyard.llm.trie import DoubleArrayTrie
from tests.llm.support import (
    make_corpus,
    edge_case_rows,
    generate_text,
    tokenizer_path,
    sorted_tuples,
)
from tests.support import to_sorted_tuples


@pytest.fixture(scope="module")
def model(spark):
    return pieces.SentencePieceModel.load(spark, tokenizer_path("piece_bpe_32k.model"))


def serialize_unigram_model(model) -> bytes:
    """Serialize the model's pieces and log scores as a SentencePiece unigram model protobuf."""
    processor = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(id_):
        piece_type = (
            2
            if processor.is_unknown(id_)
            else 3 if processor.is_control(id_) else 6 if processor.is_byte(id_) else 1
        )
        return encode_field(1, processor.id_to_piece(id_).encode()) + struct.pack(
            "<BfBB", 0x15, model.scores[id_], 0x18, piece_type
        )

    unigram_with_byte_fallback = b"\x18\x01\x98\x02\x01"
    whitespace_preserving_normalizer = encode_field(1, b"identity") + b"\x20\x00"
    serialized_pieces = b"".join(
        encode_field(1, encode_piece(id_)) for id_ in range(len(processor))
    )
    return (
        serialized_pieces
        + encode_field(2, unigram_with_byte_fallback)
        + encode_field(3, whitespace_preserving_normalizer)
    )


@given(
    st.sets(st.text("ab\x00é", min_size=1, max_size=4)),
    st.text("ab\x00éc", min_size=1, max_size=20),
)
def test_trie_finds_all_occurrences_of_every_key(keys, text):
    id_by_key = {key.encode(): key_id for key_id, key in enumerate(keys)}
    data = text.encode()
    starts = np.arange(len(data))
    actual = DoubleArrayTrie.of(id_by_key).matches(
        np.frombuffer(data, np.uint8), starts, np.full(len(data), len(data))
    )
    positions = starts.tolist()
    expected = [
        (pos, pos + len(key), key_id)
        for key, key_id in id_by_key.items()
        for pos in positions
        if data.startswith(key, pos)
    ]
    assert sorted_tuples(actual.T.tolist()) == sorted_tuples(expected)


def test_segmentation_matches_sentencepiece_unigram(spark, model, tmp_path):
    (tmp_path / "unigram.model").write_bytes(serialize_unigram_model(model))
    reference = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    encoder = pieces.SentencePieceEncoder(
        pieces.SentencePieceModel.load(spark, str(tmp_path / "unigram.model"))
    )
    texts = ["The quick brown motorcycle.\nÜber 125 ccm!", "漢字 🏍 \U00020000\t\x00"]
    texts += [generate_text(seed, 9) for seed in range(200)]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts))
    ] == reference.encode(texts)


def test_arbitrary_text_round_trips(model):
    encoder = pieces.SentencePieceEncoder(model)

    @settings(deadline=None)
    @given(st.lists(st.text() | st.text(" ▁a\n"), min_size=1))
    def check(texts):
        assert (
            model.decode(encoder.encode(pa.array(texts)).to_lists()).to_pylist()
            == texts
        )

    check()


def test_cache_eviction_does_not_change_results(model):
    large_cache = ChunkCache(model.best_splits)
    small_cache = ChunkCache(model.best_splits, max_bytes=500)
    for seed in range(5):
        data = RaggedArray.of_texts(pa.array([generate_text(seed, 200), "", "ka lo"]))
        results = [
            cache.joined(data, data.values[1:] == 32).to_lists()
            for cache in (large_cache, small_cache)
        ]
        assert results[0] == results[1]


def test_edge_case_rows_round_trip(spark, model):
    encoded_df = pieces.encode(make_corpus(spark, edge_case_rows()), model, verify=True)
    assert sorted_tuples(
        to_sorted_tuples(pieces.decode(encoded_df, model))
    ) == sorted_tuples((doc_id, text or "") for doc_id, text in edge_case_rows())
    stats = to_sorted_tuples(
        encoded_df, "doc_id", "n_pieces", "n_byte_pieces", "round_trip"
    )
    assert (
        stats[1:3] == [(0, 0, 0, True), (1, 0, 0, True)]
        and stats[3][2] > 0
        and all(row[3] for row in stats)
    )


def test_replaces_invalid_utf8_bytes(spark, model):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert to_sorted_tuples(pieces.decode(pieces.encode(docs, model), model)) == [
        (1, "a\ufffdb")
    ]


def test_decodes_null_special_and_invalid_ids(spark, model):
    rows = [(1, None), (2, [1, 272, 2]), (3, [0, 10**6, -1, None]), (4, [3 + 0xC3])]
    decoded_df = pieces.decode(
        make_corpus(spark, rows, "doc_id bigint, piece_ids array<int>"), model
    )
    assert to_sorted_tuples(decoded_df) == [(1, ""), (2, "the"), (3, "�" * 4), (4, "�")]


def test_handles_empty_input(spark, model):
    assert (
        pieces.decode(pieces.encode(make_corpus(spark, []), model), model).count() == 0
    )
