from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from specyard.llm import addressable_codes
from specyard.llm.block_files import BLOCK_SCHEMA, BlockStore
from specyard.llm.token_store import (
    TextEncoder,
    read_documents,
    read_tokens_at_positions,
    write_tokens,
)
from tests.llm.support import make_corpus, edge_case_rows, generate_text, tokenizer_path
from tests.support import to_sorted_tuples, values


def library_tokenizer(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def stream_order(row):
    """Return the token stream sort key: ID (nulls first), then Spark's xxhash64 of the text (seed 42, signed)."""
    doc_id, text = row
    return (
        doc_id is not None,
        doc_id,
        int.from_bytes(xxhash.xxh64_digest((text or "").encode(), 42), signed=True),
    )


@pytest.mark.parametrize("different", [0, 1, 256, 257, 5000, 70_001])
def test_random_access_reads_few_bytes_per_code(different):
    rng = np.random.default_rng(different)
    ids = rng.permutation(
        np.concatenate(
            [np.arange(different), rng.zipf(1.3, 3 * different) % (different or 1)]
        )
    )
    reader = pa.BufferReader(addressable_codes.encode(3 * ids))
    read_sizes = []
    block = addressable_codes.BlockReader(
        lambda length, offset: read_sizes.append(length)
        or reader.read_at(length, offset)
    )
    assert block.decode().tolist() == (3 * ids).tolist()
    for index in [*range(len(ids))[:1100], *range(len(ids))[-600:]]:
        read_sizes.clear()
        assert block[index] == 3 * ids[index] and sum(read_sizes) < 220
    with pytest.raises(IndexError):
        block[len(ids)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_reference_tokenizer(name):
    encoder = TextEncoder(Path(tokenizer_path(name)).read_text())
    reference_encode = library_tokenizer(name)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.text("   aetslZ'.,19\n\t\x1c\x7f\x85\xa0  　é×漢🏍<|>", max_size=30),
            min_size=1,
        )
    )
    def check(texts):
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
            map(reference_encode, texts)
        )

    check()


def test_reads_documents_and_token_positions_in_stream_order(spark, tmp_path):
    rows = [
        *edge_case_rows(),
        (50, "another"),
        *((10**12 - 7 * i, generate_text(i, i)) for i in range(120)),
        (-5, "first"),
    ]
    output_dir = str(tmp_path)
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    write_tokens(
        make_corpus(spark, rows),
        output_dir,
        tokenizer_file,
        2,
        segment_tokens=900,
        file_bytes=4000,
    )

    encode = library_tokenizer()
    stream = []
    expected = []
    for doc_id, text in sorted(rows, key=stream_order):
        ids = [*encode(text), 2]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert to_sorted_tuples(read_documents(spark, output_dir)) == expected
    assert len(list((tmp_path / "data").glob("*.dac"))) > 3

    positions_df = spark.range(-97, len(stream) + 200, 97).toDF("position")
    assert (
        to_sorted_tuples(read_tokens_at_positions(positions_df, output_dir))
        == list(enumerate(stream))[::97]
    )


@pytest.mark.parametrize("text", ["'the same'", "'number ' || id"])
def test_skewed_id_is_distributed_across_write_tasks(spark, tmp_path, text):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.range(0, 800, numPartitions=8).selectExpr(
        "bigint(NULL) AS doc_id", f"{text} AS text"
    )
    write_tokens(docs, str(tmp_path), tokenizer_path("byte_bpe_50k.json"), 2)
    doc_counts = values(BlockStore(spark, str(tmp_path)).manifest(spark), "n_documents")
    assert sum(doc_counts) == 800 and max(doc_counts) <= 200


def test_task_retry_after_write_leaves_no_duplicate_files(spark, tmp_path):
    store = BlockStore(spark, str(tmp_path))
    store.create(spark)

    def write_and_fail_once(batches):
        blocks = (
            (b"%d" % block_id, {})
            for batch in batches
            for block_id in batch["id"].to_pylist()
        )
        rows = list(store.write(blocks, ".bin", file_bytes=2))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test: the executor is gone")
        yield pa.RecordBatch.from_pylist(rows)

    store.commit(
        spark.range(0, 8, numPartitions=2).mapInArrow(write_and_fail_once, BLOCK_SCHEMA)
    )
    assert [path.read_bytes() for path in sorted((tmp_path / "data").iterdir())] == [
        b"01",
        b"23",
        b"45",
        b"67",
    ]
    assert store.manifest(spark).count() == 8


def test_handles_empty_input(spark, tmp_path):
    write_tokens(
        make_corpus(spark, []), str(tmp_path), tokenizer_path("byte_bpe_50k.json"), 2
    )
    assert read_documents(spark, str(tmp_path)).count() == 0
