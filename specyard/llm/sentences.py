"""Sentence segmentation and cue extraction.

A cue is a lexical feature: either a lowercase word, or its first four to eight characters followed by ``-``, which
acts as a stem shared by inflected forms. A sentence ends at a line break, or at whitespace after ``.``, ``!``, ``?``
or their full-width forms.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from specyard.llm.batches import ChunkCache, RaggedArray, lengths_to_offsets

_WORD_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_END_PATTERN = re.compile(r"""[.!?。！？]["'”’)\]]*\s|[\n\r]""")
_STEM_LENGTHS = range(4, 9)
_CHUNK_TYPE = pa.struct(
    {
        "cues": pa.list_(pa.int32()),
        "characters": pa.int32(),
        "ends_sentence": pa.bool_(),
    }
)


def cues_of_word(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}-" for length in _STEM_LENGTHS if length <= len(word)),
    ]


def extract_unique_words(text: str) -> set[str]:
    return set(_WORD_PATTERN.findall(text.lower()))


@dataclass(frozen=True)
class SentenceBatch:
    cues: RaggedArray
    """Ids of the in-vocabulary cues in each sentence, one per occurrence."""
    character_offsets: np.ndarray
    """Character offset of each sentence in the concatenated texts, followed by the end offset of the last one."""
    text_offsets: np.ndarray
    """Index of each text's first sentence, followed by the total sentence count."""


class SentenceParser:
    """Splits texts into sentences and matches their words against a cue vocabulary."""

    def __init__(self, cues: Sequence[str]):
        self._numbers = {cue: cue_id for cue_id, cue in enumerate(cues)}
        self._beginnings = {cue[: _STEM_LENGTHS[0]] for cue in cues}
        self._memo = ChunkCache(self._describe)

    def read(self, texts: pa.Array) -> SentenceBatch:
        text_bytes = RaggedArray.of_texts(texts)
        is_whitespace = text_bytes.values <= ord(" ")
        chunks, text_offsets = text_bytes.cut(is_whitespace[:-1] & ~is_whitespace[1:])
        parsed_chunks, chunk_ids = self._memo.look_up(chunks)
        ends_sentence = parsed_chunks.field("ends_sentence").to_numpy(
            zero_copy_only=False
        )[chunk_ids]
        sentences, text_offsets = RaggedArray(chunk_ids, text_offsets).cut(
            ends_sentence[:-1]
        )
        cues = RaggedArray.of_lists(parsed_chunks.field("cues")).take(chunk_ids)
        char_offsets = lengths_to_offsets(
            parsed_chunks.field("characters").to_numpy()[chunk_ids]
        )
        boundaries = sentences.offsets
        return SentenceBatch(
            RaggedArray(cues.values, cues.offsets[boundaries]),
            char_offsets[boundaries],
            text_offsets,
        )

    def _describe(self, chunks: pa.BinaryArray) -> pa.StructArray:
        """Return the cue ids, character count and end-of-sentence flag for each chunk.

        A chunk is a run of visible characters plus its trailing whitespace.
        """
        rows = []
        for chunk in chunks.to_numpy(zero_copy_only=False):
            text = chunk.decode(errors="replace")
            words = [
                word
                for word in _WORD_PATTERN.findall(text.lower())
                if word[: _STEM_LENGTHS[0]] in self._beginnings
            ]
            cue_ids = [
                self._numbers[cue]
                for word in words
                for cue in cues_of_word(word)
                if cue in self._numbers
            ]
            rows.append(
                (cue_ids, len(text), _SENTENCE_END_PATTERN.search(text) is not None)
            )
        return pa.array(rows, _CHUNK_TYPE)
