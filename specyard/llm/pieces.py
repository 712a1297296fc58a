"""SentencePiece encoding and decoding with the unigram model (Kudo, "Subword regularization", 2018).

Encoding prepends a space and finds the segmentation with the highest total log score by running the Viterbi algorithm
over double-array trie matches. Characters not covered by any piece fall back to byte pieces. Decoding replaces the
``▁`` marker with a space, concatenates the bytes and strips the leading space. Text is not normalized and a
literal ``▁`` is encoded as bytes, so the round trip is lossless.

Model scores are used directly if they are log probabilities. BPE models store merge ranks instead, which are converted
to log probabilities using Zipf's law. The result uses the BPE vocabulary but unigram segmentation.

Texts are never truncated. Null or empty text encodes to no pieces, and a null or empty id list decodes to an empty
string. Control ids decode to nothing; unknown ids, null ids and invalid UTF-8 decode to U+FFFD. Each input row produces
one output row, regardless of ``doc_id``. Empty input produces empty output. Extra columns of any name are ignored.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import inf
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from specyard.llm.batches import (
    ChunkCache,
    WorkerCachedModel,
    RaggedArray,
    select_id_and_text,
    lengths_to_offsets,
    find_run_offsets,
    slice_batches,
)
from specyard.llm.trie import DoubleArrayTrie
from specyard.storage import files

WORD_BOUNDARY_MARKER = "▁"
# As in SentencePiece, an out-of-vocabulary character scores this much lower than the rarest piece.
_FALLBACK_PENALTY = 10.0
_FALLBACK_ID = -1
# Quantize scores to this step so that sums are exact and tie-breaking does not depend on the preceding text.
_SCORE_STEP = 2.0**-16
_WINDOW_BYTES = 2**15
_IDS_PER_SLICE = 2**20


@dataclass(frozen=True)
class SentencePieceModel:
    trie: DoubleArrayTrie
    scores: np.ndarray
    """Log score per id. The last entry is the byte fallback score."""
    spellings: RaggedArray
    """Decoded bytes per id. The last entry is used for out-of-vocabulary ids."""
    byte_ids: np.ndarray
    joins: np.ndarray
    """Whether each byte pair can be adjacent within a piece or character. Other pairs always mark a piece boundary."""

    @classmethod
    def load(cls, spark: SparkSession, model_file: str) -> Self:
        """Load a SentencePiece model, which must support byte fallback."""
        model = SentencePieceProcessor(model_proto=files.read_bytes(spark, model_file))
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_file} has no pieces for single bytes")
        vocab = [
            model.id_to_piece(id_).replace(WORD_BOUNDARY_MARKER, " ").encode()
            for id_ in range(len(model))
        ]
        special = {
            id_: b""
            for id_ in range(len(model))
            if model.is_control(id_) or model.is_unused(id_)
        }
        special |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)} | {
            model.unk_id(): "\ufffd".encode()
        }
        pieces = {piece: id_ for id_, piece in enumerate(vocab) if id_ not in special}
        vocab = [
            *(special.get(id_, piece) for id_, piece in enumerate(vocab)),
            special[model.unk_id()],
        ]

        piece_scores = _to_log_scores(
            np.array([model.get_score(id_) for id_ in pieces.values()])
        )
        scores = np.full(len(model) + 1, piece_scores.min() - _FALLBACK_PENALTY)
        scores[list(pieces.values())] = piece_scores
        adjacency = np.zeros((256, 256), bool)
        adjacency[:, 0x80:0xC0] = True
        left_bytes = b"".join(piece[:-1] for piece in pieces)
        right_bytes = b"".join(piece[1:] for piece in pieces)
        adjacency[
            np.frombuffer(left_bytes, np.uint8), np.frombuffer(right_bytes, np.uint8)
        ] = True
        packed_vocab = RaggedArray(
            np.frombuffer(b"".join(vocab), np.uint8),
            lengths_to_offsets(list(map(len, vocab))),
        )
        return cls(
            DoubleArrayTrie.of(pieces),
            scores,
            packed_vocab,
            np.array(byte_ids, np.int32),
            adjacency.ravel(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        unknown_id = len(self.spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        pieces = self.spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        texts = RaggedArray(
            pieces.values,
            pieces.offsets[lengths_to_offsets(pc.list_value_length(ids).fill_null(0))],
        )
        return pa.array(
            [
                text.tobytes().removeprefix(b" ").decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )

    def best_splits(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Return the piece ids for each chunk. Pieces never span chunks, so one Viterbi pass covers them all."""
        texts = RaggedArray.of_texts(chunks)
        n_bytes = len(texts.values)
        best_scores = array("d", [0.0]) + array("d", [-inf]) * n_bytes
        backpointers = array("i", [0]) * (n_bytes + 1)
        best_ids = array("i", [0]) * (n_bytes + 1)
        for window_start in range(0, n_bytes, _WINDOW_BYTES):
            edges = self._lattice(texts, window_start)
            for start, end, id_, score in zip(
                *edges.tolist(), self.scores[edges[2]].tolist(), strict=True
            ):
                path_score = best_scores[start] + score
                if path_score > best_scores[end]:
                    best_scores[end], backpointers[end], best_ids[end] = (
                        path_score,
                        start,
                        id_,
                    )

        path = array("i", [n_bytes])
        while path[-1]:
            path.append(backpointers[path[-1]])
        segments = RaggedArray(texts.values, np.array(path[::-1]))
        ids = np.repeat(np.array(best_ids)[segments.offsets[1:]], segments.lengths)
        emit_mask = ids == _FALLBACK_ID
        ids[emit_mask] = self.byte_ids[texts.values[emit_mask]]
        emit_mask[segments.offsets[:-1]] = True
        return RaggedArray(
            ids[emit_mask], lengths_to_offsets(emit_mask)[texts.offsets]
        ).to_lists()

    def _lattice(self, texts: RaggedArray, window_start: int) -> np.ndarray:
        """Return the piece and fallback edges starting in a byte window as start, end and id rows, sorted by start."""
        starts = window_start + np.flatnonzero(
            texts.values[window_start : window_start + _WINDOW_BYTES] & 0xC0 != 0x80
        )
        chunk_ends = texts.offsets[np.searchsorted(texts.offsets, starts, side="right")]
        character_bytes = 1 + np.searchsorted(
            [0xC0, 0xE0, 0xF0], texts.values[starts], side="right"
        )
        fallbacks = np.stack(
            [starts, starts + character_bytes, np.full(len(starts), _FALLBACK_ID)]
        )
        edges = np.hstack(
            [self.trie.matches(texts.values, starts, chunk_ends), fallbacks]
        )
        return edges[:, np.argsort(edges[0], kind="stable")]


def _to_log_scores(scores: np.ndarray) -> np.ndarray:
    """Return quantized log probabilities, treating all-integer scores as BPE merge ranks."""
    if (scores == np.round(scores)).all():
        frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(frequencies / frequencies.sum())
    return np.round(scores / _SCORE_STEP) * _SCORE_STEP


class SentencePieceEncoder:
    """Encodes texts by splitting at mandatory piece boundaries and caching each distinct chunk's segmentation."""

    def __init__(self, model: SentencePieceModel):
        self.model = model
        self._memo = ChunkCache(model.best_splits)

    def encode(self, texts: pa.Array) -> RaggedArray:
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        text_bytes = RaggedArray.of_texts(prefixed)
        byte_pairs = (
            text_bytes.values[:-1].astype(np.uint16) << 8 | text_bytes.values[1:]
        )
        return self._memo.joined(text_bytes, ~self.model.joins[byte_pairs])


def encode(
    docs: DataFrame, model: SentencePieceModel, verify: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``piece_ids``, ``n_pieces`` and ``n_byte_pieces`` (byte fallbacks).

    If ``verify`` is set, also decode the ids and add a ``round_trip`` flag for whether they reproduce the text.
    """
    encoder = WorkerCachedModel(docs.sparkSession, partial(SentencePieceEncoder, model))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_model = encoder.get().model
        for batch in slice_batches(batches):
            ids = encoder.get().encode(batch["text"])
            byte_piece_indices = np.flatnonzero(
                np.isin(ids.values, shared_model.byte_ids)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "piece_ids": ids.to_lists(),
                "n_pieces": ids.lengths,
                "n_byte_pieces": np.diff(
                    np.searchsorted(byte_piece_indices, ids.offsets)
                ),
            }
            if verify:
                columns["round_trip"] = pc.equal(
                    shared_model.decode(columns["piece_ids"]), batch["text"]
                )
            yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, piece_ids array<int>, n_pieces bigint, n_byte_pieces bigint"
    )
    return select_id_and_text(docs).mapInArrow(
        encode_batches, f"{schema}, round_trip boolean" if verify else schema
    )


def decode(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode each row of ``encoded`` (``doc_id``, ``piece_ids``), returning ``doc_id`` and ``text``."""
    shared_model = WorkerCachedModel(encoded.sparkSession, lambda: model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = lengths_to_offsets(
                pc.list_value_length(batch["piece_ids"]).fill_null(0)
            )[:-1]
            slice_offsets = find_run_offsets(starts // _IDS_PER_SLICE)
            for part in map(batch.slice, slice_offsets, np.diff(slice_offsets)):
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"],
                        "text": shared_model.get().decode(part["piece_ids"]),
                    }
                )

    ids_df = encoded.select(F.col("doc_id").cast("long"), "piece_ids")
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")
