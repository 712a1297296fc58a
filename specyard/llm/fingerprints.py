"""Quartile digests: short locality-sensitive fingerprints whose distance decreases as text similarity increases.

Based on Oliver, Cheng and Chen, "TLSH - a locality sensitive hash" (2013), but with 256 buckets and a multiplicative
hash, so the digests are not compatible with TLSH. Six triplets from each five-byte sliding window are hashed into
buckets, and each bucket's count is encoded as its quartile.

A fingerprint is 134 hexadecimal digits: a checksum byte, a byte for the logarithm of the length, a nibble each for the
quartile ratios Q1/Q3 and Q2/Q3, and two bits per bucket.

Texts are never truncated and have no minimum length; null is fingerprinted as an empty string. Identical texts have
identical fingerprints. The public functions return column expressions, so duplicate rows, empty input and other
columns need no special handling. Similarity is null if either fingerprint is null.
"""

import zlib
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from specyard.functions.evaluation import bind
from specyard.functions.text import ColumnOrName
from specyard.llm.batches import RaggedArray, null_to_empty, slice_batches

NUM_BUCKETS = 256
# The distance at which similarity reaches 0. Unrelated texts of the same length have a distance of about 420.
MAX_DISTANCE = 800

_WINDOW_BYTES = 5
_HEADER_DIGITS = 6
_LENGTH_STEP = 1.3
# Penalty for each unit of difference in a header field beyond the first.
_HEADER_WEIGHT = 12
# Odd multipliers: the primes of the 32-bit xxHash.
_SPREAD = np.uint32(0x9E3779B1)
_MIX = np.uint32(0x85EBCA77)
_SLICE_BYTES = 2**17


def compute_fingerprint(text: ColumnOrName) -> Column:
    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, _SLICE_BYTES):
            yield pa.array(
                [digest.tobytes().hex() for digest in _compute_digests(texts)],
                pa.string(),
            )

    return F.arrow_udf(fingerprint_batches, "string")(null_to_empty(text))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return a similarity score from 0 to 1, where 1 means the fingerprints are identical."""
    return 1 - fingerprint_distance(left, right) / MAX_DISTANCE


def fingerprint_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return a distance from 0 to ``MAX_DISTANCE``. Each bucket adds its quartile difference, with 3 counted as 6."""

    def field_diff(start: int, digits: int) -> Column:
        one, other = (
            F.conv(F.substring(digest, start, digits), 16, 10).cast("int")
            for digest in (left, right)
        )
        return F.abs(one - other)

    def penalize(diff: Column) -> Column:
        return F.greatest(diff, _HEADER_WEIGHT * (diff - 1))

    header_cost = (
        F.least(field_diff(1, 2), F.lit(1))
        + penalize(field_diff(3, 2))
        + penalize(field_diff(5, 1))
        + penalize(field_diff(6, 1))
    )
    word_costs = F.zip_with(
        _parse_code_words(left), _parse_code_words(right), _word_distance
    )
    total = F.aggregate(word_costs, header_cost, lambda acc, cost: acc + cost)
    return bind(
        total, lambda value: F.when(value > MAX_DISTANCE, MAX_DISTANCE).otherwise(value)
    )


def _parse_code_words(digest: ColumnOrName) -> Column:
    """Parse the bucket codes into longs of up to 15 hex digits (30 buckets) each."""
    hex_words = F.regexp_extract_all(
        F.substring(digest, _HEADER_DIGITS + 1, NUM_BUCKETS // 2), F.lit(".{1,15}"), 0
    )
    return F.transform(hex_words, lambda word: F.conv(word, 16, 10).cast("long"))


def _word_distance(one: Column, other: Column) -> Column:
    def to_quartile_masks(word: Column) -> list[Column]:
        low, high = (
            bits.bitwiseAND(0x555555555555555) for bits in (word, F.shiftright(word, 1))
        )
        return [high.bitwiseOR(low), high, high.bitwiseAND(low)]

    q1, q2, q3 = (
        a.bitwiseXOR(b)
        for a, b in zip(to_quartile_masks(one), to_quartile_masks(other), strict=True)
    )
    return (
        F.bit_count(q1)
        + F.bit_count(q2)
        + F.bit_count(q3)
        + 3 * F.bit_count(q1.bitwiseAND(q3))
    )


def _compute_digests(texts: pa.Array) -> np.ndarray:
    """Return the digests as a byte matrix with one row per text."""
    padded = RaggedArray.of_texts(
        pc.binary_replace_slice(texts, 0, 0, "\0" * (_WINDOW_BYTES - 1))
    )
    buckets = _hash_triplets(padded.values)
    windows = (
        buckets[:, start : end - _WINDOW_BYTES + 1]
        for start, end in pairwise(padded.offsets)
    )
    counts = np.stack(
        [np.bincount(window.ravel(), minlength=NUM_BUCKETS) for window in windows]
    )

    quartiles = np.sort(counts)[:, NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    codes = sum(counts > quartile[:, None] for quartile in quartiles.T)
    quartile_ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    header = [
        [zlib.crc32(text) % 256 for text in padded],
        np.log1p(padded.lengths - _WINDOW_BYTES + 1) // np.log(_LENGTH_STEP),
        quartile_ratios @ [16, 1],
    ]
    return np.column_stack(
        [*header, codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1]]
    ).astype(np.uint8)


def _hash_triplets(data: np.ndarray) -> np.ndarray:
    """Return one column of bucket indices per window, hashing its last byte with each pair of its other bytes."""
    count = len(data) - _WINDOW_BYTES + 1
    data_u32 = data.astype(np.uint32)
    buckets = np.empty((6, count), np.uint8)
    for triplet, (i, j) in enumerate(combinations(range(_WINDOW_BYTES - 1), 2)):
        hashes = (
            (data_u32[i : i + count] + (triplet << 8)) << 16
            | data_u32[j : j + count] << 8
            | data_u32[_WINDOW_BYTES - 1 :]
        )
        hashes *= _SPREAD
        hashes ^= hashes >> 15
        hashes *= _MIX
        buckets[triplet] = hashes >> 24
    return buckets
