"""JSON file writers."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# A JSON array file is not splittable, so one task reads it whole. These limits balance task size against file count.
RECORDS_PER_FILE = 20_000
BYTES_PER_FILE = 32 * 2**20

_RECORDS_PER_COPY = 500


def write_file_per_row(df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` to a separate file under ``output_dir``, which must not exist yet."""
    # Without a partition column, Spark's first task would write a file even if it has no rows.
    output_df = df.selectExpr("content", "'json' AS format")
    output_df.write.option("maxRecordsPerFile", 1).partitionBy("format").text(
        output_dir
    )


def write_array_files(
    records_df: DataFrame, output_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> int:
    """Write the JSON objects in the ``record`` column as one JSON array per file, and return the record count.

    Each task streams its own records into arrays, avoiding a shuffle. Only a task's last file may be partially filled.
    """
    arrays_df = records_df.select(F.col("record").cast("binary")).mapInArrow(
        partial(_pack_json_arrays, records_per_file, BYTES_PER_FILE),
        "content string, records bigint",
    )
    observation = Observation()
    write_file_per_row(
        arrays_df.observe(observation, F.expr("coalesce(sum(records), 0) AS records")),
        output_dir,
    )
    return observation.get["records"]


def _pack_json_arrays(
    max_records: int, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per output file, holding only the current input batch and a single file buffer in memory."""
    buffer, record_count = bytearray(), 0
    for batch in batches:
        records = batch["record"].cast(pa.binary())
        while len(records):
            chunk = records[: min(max_records - record_count, _RECORDS_PER_COPY)]
            cumulative_sizes = len(buffer) + np.cumsum(
                pc.binary_length(chunk).to_numpy() + 1
            )
            append_count = max(
                0 if record_count else 1,
                int(np.searchsorted(cumulative_sizes, max_bytes)),
            )
            if append_count:
                buffer += b"," if record_count else b"["
                buffer += pc.binary_join(
                    pa.ListArray.from_arrays([0, append_count], chunk), b","
                )[0].as_buffer()
                records = records[append_count:]
                record_count = record_count + append_count
            else:
                yield from _finalize_json_array(buffer, record_count)
                buffer, record_count = bytearray(), 0
    if record_count:
        yield from _finalize_json_array(buffer, record_count)


def _finalize_json_array(
    buffer: bytearray, record_count: int
) -> Iterator[pa.RecordBatch]:
    """Close the JSON array in ``buffer`` and yield it as a zero-copy record batch."""
    buffer += b"]"
    offsets = pa.py_buffer(np.array([0, len(buffer)], np.int32))
    content = pa.StringArray.from_buffers(1, offsets, pa.py_buffer(buffer))
    batch = pa.record_batch({"content": content, "records": [record_count]})
    yield batch
    # Spark retains a batch until the next arrives, so yield an empty one to free this buffer before filling another.
    yield pa.RecordBatch.from_pylist([], batch.schema)
