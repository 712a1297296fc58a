"""Bloom filters that let most rows of a table bypass a shuffle.

A key sets one bit in each of five lanes of one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007).

To find duplicate keys, each task builds partial bitmasks of the bits set at least once and at least twice. These merge
without the keys: a bit is set twice if it is set twice on either side, or once on both. The full filter over all keys
exists only as shards on the executors. Only the few words with a bit set twice in every lane are folded into the
broadcast filter, so its size scales with the number of duplicate keys rather than the row count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specyard.functions.text import quoted
from specyard.llm.batches import RaggedArray, find_run_offsets, unpack_values
from specyard.storage.scratch import materialize, materialize_with_count

MAX_FILTER_BYTES = 2**28

_KEYS_PER_WORD = 4
# Above this many keys per word, the false positive rate is too high for the filter to be useful.
_MAX_KEYS_PER_WORD = 24
_LANES, _LANE_BITS = 5, 12
_PAGE_WORDS = 32
_SHARD_WORDS = 2**16
_WORD_MASKS_DTYPE = np.dtype([("word", "<i8"), ("once", "<i8"), ("twice", "<i8")])


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose broadcast size is capped at ``max_bytes``.

    Below the cap, the false positive rate is at most about 1%; at the cap, it grows with the number of keys. If there
    are too many keys for a filter to help, none is built and every key matches. There are never false negatives.
    """

    word_count: int
    pages: DataFrame | None

    @classmethod
    def of_keys(
        cls,
        df: DataFrame,
        key: Column,
        row_count: int,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> Self:
        """Build a filter containing every ``key`` in ``df``, which has ``row_count`` rows."""
        return cls._folded(
            _hash_keys_to_bits(df, key, 2**62), 2**62, row_count, max_bytes
        )

    @classmethod
    def of_repeats(
        cls,
        df: DataFrame,
        key: Column,
        row_count: int,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> Self:
        """Build a filter containing every duplicate ``key`` in ``df``, which has at most ``row_count`` rows."""
        word_count = 1 << row_count.bit_length()
        masks = _hash_keys_to_bits(df, key, word_count).mapInArrow(
            _build_partial_masks, "shard bigint, notes binary"
        )
        duplicate_bits = masks.groupBy("shard").applyInArrow(
            _find_duplicate_bits, "word bigint, bits bigint"
        )
        words, key_count = materialize_with_count(duplicate_bits)
        return cls._folded(words, word_count, key_count, max_bytes)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df``, without a shuffle, into rows whose ``key`` may be in the filter and definite non-matches."""
        if self.pages is None:
            return df, df.limit(0)
        hashed = _hash_keys_to_bits(
            df, key, self.word_count, row=F.struct(*map(quoted, df.columns))
        )
        probed = hashed.join(
            F.broadcast(self.pages), F.expr(f"word DIV {_PAGE_WORDS} = page"), "left"
        )
        might_contain = F.expr(f"(words[int(word % {_PAGE_WORDS})] & bits) <=> bits")
        return probed.filter(might_contain).select("row.*"), probed.filter(
            ~might_contain
        ).select("row.*")

    @classmethod
    def _folded(
        cls, words: DataFrame, word_count: int, key_count: int, max_bytes: int
    ) -> Self:
        """Fold the filter by ORing its halves until it is sized for ``key_count`` and fits in ``max_bytes``."""
        while word_count > 1 and (
            word_count >= 2 * ceil(key_count / _KEYS_PER_WORD)
            or 8 * word_count > max_bytes
        ):
            word_count //= 2
        if key_count > _MAX_KEYS_PER_WORD * word_count:
            return cls(word_count, None)
        word_aggs = ", ".join(
            f"bit_or(if(word % {_PAGE_WORDS} = {index}, bits, 0))"
            for index in range(_PAGE_WORDS)
        )
        folded = words.withColumn("word", F.col("word") % word_count)
        pages = folded.groupBy(F.expr(f"word DIV {_PAGE_WORDS} AS page")).agg(
            F.expr(f"array({word_aggs}) AS words")
        )
        return cls(word_count, materialize(pages))


def _hash_keys_to_bits(
    df: DataFrame, key: Column, word_count: int, **extra_cols: Column
) -> DataFrame:
    """Hash each key to a ``word`` index and the ``bits`` it sets there. ``word_count`` must be a power of two."""
    hashed = df.select(
        F.xxhash64(key).alias("hashed"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )
    bits = (
        f"shiftleft(1L, {lane * _LANE_BITS} + pmod(hash(hashed, {lane}), {_LANE_BITS}))"
        for lane in range(_LANES)
    )
    return hashed.selectExpr(
        *extra_cols, f"hashed & {word_count - 1} AS word", f"{' | '.join(bits)} AS bits"
    )


def _build_partial_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = np.zeros(batch.num_rows, _WORD_MASKS_DTYPE)
        masks["word"], masks["once"] = (
            batch["word"].to_numpy(),
            batch["bits"].to_numpy(),
        )
        masks = _merge_word_masks(masks)
        shards = masks["word"] // _SHARD_WORDS
        offsets = find_run_offsets(shards)
        yield pa.record_batch(
            {
                "shard": shards[offsets[:-1]],
                "notes": RaggedArray(masks, offsets).to_bytes(),
            }
        )


def _find_duplicate_bits(shard: pa.Table) -> pa.Table:
    masks = _merge_word_masks(unpack_values(shard["notes"], _WORD_MASKS_DTYPE))
    lanes = (masks["twice"][:, None] >> _LANE_BITS * np.arange(_LANES)) % 2**_LANE_BITS
    return pa.table({"word": masks["word"], "bits": masks["twice"]}).filter(
        lanes.all(axis=1)
    )


def _merge_word_masks(masks: np.ndarray) -> np.ndarray:
    """Merge partial masks by pairwise reduction into one record per word, in ascending word order."""
    masks = masks[np.argsort(masks["word"])]
    while True:
        offsets = find_run_offsets(masks["word"])
        index_in_run = np.arange(len(masks)) - np.repeat(offsets[:-1], np.diff(offsets))
        right = np.flatnonzero(index_in_run % 2)
        if not len(right):
            return masks
        once, twice = masks["once"], masks["twice"]
        twice[right - 1] |= twice[right] | (once[right - 1] & once[right])
        once[right - 1] |= once[right]
        masks = masks[index_in_run % 2 == 0]
