"""Arrow and NumPy utilities for text batches, processed in slices to keep task memory independent of input size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specyard.functions.text import ColumnOrName

SLICE_BYTES = 2**21
# Estimated per-row overhead on top of the text. This caps the number of rows in a slice.
_ROW_OVERHEAD_BYTES = 512


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(null_to_empty(text))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cleaning the text with :func:`sanitize_utf8`."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator:
    """Split text arrays, or batches with a ``text`` column, into slices of at most ``slice_bytes`` plus one text."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        byte_offsets = lengths_to_offsets(
            pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES
        )[:-1]
        for start, end in pairwise(find_run_offsets(byte_offsets // slice_bytes)):
            yield batch.slice(start, end - start)
    # The worker outlives the task, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """Return a zero-copy view of the UTF-8 bytes of ``texts``, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        return self.spans(self.offsets[indices], self.lengths[indices])

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Return a new array whose row ``i`` is ``values[starts[i]:starts[i] + lengths[i]]``."""
        offsets = lengths_to_offsets(lengths)
        return RaggedArray(
            self.values[
                np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
            ],
            offsets,
        )

    def cut(self, split_mask: np.ndarray) -> tuple[Self, np.ndarray]:
        """Split rows into chunks. ``split_mask`` marks, for each value after the first, whether it starts a chunk.

        Returns the chunks and each original row's offset into them.
        """
        is_boundary = np.zeros(len(self.values) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return RaggedArray(self.values, offsets), np.searchsorted(offsets, self.offsets)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self) -> pa.BinaryArray:
        """Pack each row into a binary value, which Spark transfers much faster than an array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def unpack_values(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack a column produced by :meth:`RaggedArray.to_bytes` into a single flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def search_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array, values)
    return np.where(sorted_array.take(indices, mode="clip") == values, indices, -1)


class ChunkCache:
    """Memoizes an expensive function over text chunks. Words repeat, so most are computed only once."""

    def __init__(
        self, compute: Callable[[pa.BinaryArray], pa.Array], max_bytes: int = 2**25
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.binary())
        self._results = compute(self._chunks)

    def look_up(self, chunks: RaggedArray) -> tuple[pa.Array, np.ndarray]:
        """Return the results for the distinct chunks and each input chunk's index into those results."""
        while (
            len(self._chunks)
            and self._chunks.nbytes + self._results.nbytes > self._max_bytes
        ):
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self._chunks) // 2
            self._chunks, self._results = self._chunks[:half], self._results[:half]
        encoded = chunks.to_bytes().dictionary_encode()
        hits = pc.index_in(self._chunks, value_set=encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = encoded.dictionary.take(misses)
        self._chunks, self._results = (
            pa.concat_arrays([self._chunks, new_chunks]),
            pa.concat_arrays([self._results, self._compute(new_chunks)]),
        )
        return self._results.take(cache_indices), encoded.indices.to_numpy()

    def joined(self, texts: RaggedArray, split_mask: np.ndarray) -> RaggedArray:
        """Split each text into chunks and concatenate their results. The cached function must return lists."""
        chunks, text_offsets = texts.cut(split_mask)
        results, result_indices = self.look_up(chunks)
        chunk_results = RaggedArray.of_lists(results).take(result_indices)
        return RaggedArray(chunk_results.values, chunk_results.offsets[text_offsets])


class WorkerCachedModel:
    """Broadcasts a model factory. Each Python worker builds the model once and caches it across tasks."""

    def __init__(self, spark: SparkSession, model_factory: Callable[[], Any]):
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(model_factory)}
        )

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]
