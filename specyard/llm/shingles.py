"""Convert texts to sets of word shingles, represented as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from specyard.llm.batches import RaggedArray, lengths_to_offsets

# The odd multiplier used in Fibonacci hashing: 2^64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's ``shingle_size``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words produces
    a single shingle of all its words, and a text with no words produces none.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(trimmed)
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]

    hashes = word_hashes.copy()
    for offset in range(1, shingle_size):
        hashes *= _GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(29)
        hashes[:-offset] += word_hashes[offset:]

    word_counts = pc.list_value_length(words).to_numpy()
    starts = lengths_to_offsets(word_counts)[:-1]
    for start, count in zip(
        starts[word_counts < shingle_size],
        word_counts[word_counts < shingle_size],
        strict=True,
    ):
        hashes[start] = xxhash.xxh3_64_intdigest(word_hashes[start : start + count])
    has_words = pc.binary_length(trimmed).to_numpy() > 0
    shingles = RaggedArray(hashes.view(np.int64), starts).spans(
        starts, np.maximum(word_counts - shingle_size + 1, 1) * has_words
    )
    return _deduplicate_within_rows(shingles)


def _deduplicate_within_rows(rows: RaggedArray) -> RaggedArray:
    for row in rows:
        row.sort()
    runs, row_offsets = rows.cut(rows.values[1:] != rows.values[:-1])
    return RaggedArray(rows.values[runs.offsets[:-1]], row_offsets)


def compute_set_digests(sets: RaggedArray) -> pa.BinaryArray:
    """Return a 128-bit digest of each set, used to detect identical sets."""
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
