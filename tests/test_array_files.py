"""Tests for packing records into JSON array files: file splitting and memory usage."""

import tracemalloc

import pyarrow as pa
import pytest

from specyard.sinks.json_files import _pack_json_arrays


def make_record_batch(*records: bytes) -> pa.RecordBatch:
    return pa.record_batch({"record": pa.array(records, pa.binary())})


@pytest.mark.parametrize("batch_size", [1, 2, 100])
def test_files_split_on_record_and_byte_limits_regardless_of_batch_size(batch_size):
    records = [b"{}"] * 4 + [
        b'{"long":"beyond the limit"}',
        b'{"a":1}',
        b'{"b":2}',
        b'{"c":3}',
    ]
    batches = [
        make_record_batch(*records[start : start + batch_size])
        for start in range(0, len(records), batch_size)
    ]
    packed = pa.Table.from_batches(
        _pack_json_arrays(
            3, 20, iter([make_record_batch(), *batches, make_record_batch()])
        )
    )
    assert packed.to_pydict() == {
        "content": [
            "[{},{},{}]",
            "[{}]",
            '[{"long":"beyond the limit"}]',
            '[{"a":1},{"b":2}]',
            '[{"c":3}]',
        ],
        "records": [3, 1, 1, 2, 1],
    }


def test_packing_peak_memory_stays_near_single_file_size():
    max_file_bytes = 8 * 2**20
    batch = make_record_batch(*[b'{"note":"%s"}' % (b"x" * 1000)] * 2000)
    list(_pack_json_arrays(1000, max_file_bytes, iter([batch])))
    arrow_baseline = pa.total_allocated_bytes()
    arrow_peak = 0
    record_count = 0
    tracemalloc.start()
    try:
        for packed in _pack_json_arrays(20_000, max_file_bytes, iter([batch] * 30)):
            arrow_peak = max(arrow_peak, pa.total_allocated_bytes() - arrow_baseline)
            record_count += sum(packed["records"].to_pylist())
        _, python_peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert record_count == 60_000
    assert arrow_peak + python_peak < 1.5 * max_file_bytes
