"""Directly addressable codes (Brisaboa, Ladra and Navarro, "DACs: bringing direct access to variable-length codes",
2013): a variable-length encoding with short codes for frequent tokens and random access to any token.

Each token's code is its frequency rank, split into chunks starting at the least significant bits. Level 1 holds the
first chunk of every code, level 2 the second chunk of codes that have one, and so on. A continuation bitmap flags the
chunks that continue on the next level. The next chunk's index is the number of preceding set bits, which a rank
directory makes cheap to compute.

A block is little-endian, with the following layout:

- ``DAC1``, the number of distinct ids, and the chunk count for each of the five levels, as 32 bits each;
- the ids in descending frequency order, as 32 bits each;
- for each level: its chunks, packed from the low bits of each byte; and unless the next level is empty, its bitmap
  in 68-byte rank blocks: a 32-bit count of set bits in all preceding rank blocks, then 512 continuation bits.
"""

import struct
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from specyard.llm.batches import lengths_to_offsets

CHUNK_BITS = (8, 4, 4, 8, 8)

_MAGIC = b"DAC1"
_HEADER_FORMAT = f"<4s{1 + len(CHUNK_BITS)}I"
_BITS_PER_RANK_BLOCK = 512
_RANK_BLOCK_DTYPE = np.dtype(
    [("rank", "<u4"), ("marks", "u1", _BITS_PER_RANK_BLOCK // 8)]
)


def encode(token_ids: np.ndarray) -> bytes:
    """Encode token ids as a DAC block. The input must contain fewer than 2^32 tokens."""
    counts = np.bincount(token_ids)
    ids_by_frequency = np.argsort(-counts, kind="stable")
    codes = np.argsort(ids_by_frequency).astype(np.uint32)[token_ids]
    symbols = ids_by_frequency[: np.count_nonzero(counts)].astype("<u4")
    chunk_counts, parts = [], [symbols.tobytes()]
    for bits in CHUNK_BITS:
        chunk_counts.append(len(codes))
        parts.append(_pack_chunks(codes.astype(np.uint8), bits))
        continuation_mask = codes >= 1 << bits
        codes = codes[np.flatnonzero(continuation_mask)] >> bits
        if len(codes):
            parts.append(_build_rank_bitmap(continuation_mask))
    return b"".join(
        [struct.pack(_HEADER_FORMAT, _MAGIC, len(symbols), *chunk_counts), *parts]
    )


def _pack_chunks(chunks: np.ndarray, bits: int) -> bytes:
    if bits == 8:
        return chunks.tobytes()
    nibbles = np.pad(chunks, (0, len(chunks) % 2))
    return ((nibbles[::2] & 15) | (nibbles[1::2] << 4)).tobytes()


def _build_rank_bitmap(continuation_mask: np.ndarray) -> bytes:
    bitmap = np.packbits(
        np.pad(continuation_mask, (0, -len(continuation_mask) % _BITS_PER_RANK_BLOCK)),
        bitorder="little",
    )
    rank_blocks = np.zeros(8 * len(bitmap) // _BITS_PER_RANK_BLOCK, _RANK_BLOCK_DTYPE)
    rank_blocks["marks"] = bitmap.reshape(len(rank_blocks), -1)
    rank_blocks["rank"] = lengths_to_offsets(
        np.bitwise_count(rank_blocks["marks"]).sum(axis=1, dtype=np.int64)
    )[:-1]
    return rank_blocks.tobytes()


@dataclass(frozen=True)
class _Level:
    bits: int
    count: int
    chunks_at: int
    lines_at: int
    line_count: int


class BlockReader:
    """Random-access reader for the block at ``offset``. Reads only the required bytes via ``read_at(length, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0):
        self._read_at = read_at
        self._symbols_at = offset + struct.calcsize(_HEADER_FORMAT)
        magic, self._symbol_count, *counts = struct.unpack(
            _HEADER_FORMAT, read_at(self._symbols_at - offset, offset)
        )
        if magic != _MAGIC:
            raise ValueError("there is no block of token codes at this offset")
        self._levels, chunks_offset = [], self._symbols_at + 4 * self._symbol_count
        for bits, count, next_level_count in zip(
            CHUNK_BITS, counts, [*counts[1:], 0], strict=True
        ):
            bitmap_offset = chunks_offset + (count * bits + 7) // 8
            rank_block_count = (
                (count + _BITS_PER_RANK_BLOCK - 1) // _BITS_PER_RANK_BLOCK
                if next_level_count
                else 0
            )
            self._levels.append(
                _Level(bits, count, chunks_offset, bitmap_offset, rank_block_count)
            )
            chunks_offset = (
                bitmap_offset + rank_block_count * _RANK_BLOCK_DTYPE.itemsize
            )

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, place: int) -> int:
        """Return the token id at index ``place``, reading one byte and one rank block per level of its code."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        code = shift = 0
        for level in self._levels:
            byte_offset, bit_offset = divmod(place * level.bits, 8)
            code |= (
                self._read_at(1, level.chunks_at + byte_offset)[0] >> bit_offset
            ) % (1 << level.bits) << shift
            if not level.line_count:
                break
            block_index, bit_index = divmod(place, _BITS_PER_RANK_BLOCK)
            rank_block = self._array(
                _RANK_BLOCK_DTYPE,
                1,
                level.lines_at + block_index * _RANK_BLOCK_DTYPE.itemsize,
            )[0]
            bitmap = int.from_bytes(rank_block["marks"].tobytes(), "little")
            if not bitmap >> bit_index & 1:
                break
            place = int(rank_block["rank"]) + (bitmap % (1 << bit_index)).bit_count()
            shift = shift + level.bits
        return int.from_bytes(self._read_at(4, self._symbols_at + 4 * code), "little")

    def decode(self) -> np.ndarray:
        """Decode all token ids as little-endian 32-bit integers."""
        codes = np.zeros(0, np.uint32)
        for level in reversed(self._levels):
            chunks = self._array(
                np.dtype("u1"), level.lines_at - level.chunks_at, level.chunks_at
            )
            if level.bits == 4:
                chunks = np.column_stack([chunks & 15, chunks >> 4]).ravel()[
                    : level.count
                ]
            high_bits, codes = codes, chunks.astype(np.uint32)
            bitmap = np.unpackbits(
                self._array(_RANK_BLOCK_DTYPE, level.line_count, level.lines_at)[
                    "marks"
                ],
                bitorder="little",
            )
            codes[np.flatnonzero(bitmap.view(bool))] |= high_bits << level.bits
        return self._array(np.dtype("<u4"), self._symbol_count, self._symbols_at)[codes]

    def _array(self, dtype: np.dtype, count: int, offset: int) -> np.ndarray:
        return np.frombuffer(self._read_at(count * dtype.itemsize, offset), dtype)
