import hashlib

import pytest
from pyspark.sql import functions as F

from specyard.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from specyard.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import make_corpus, edge_case_rows, sorted_tuples
from tests.support import get_physical_plan, to_sorted_tuples, values

ROWS = [
    *edge_case_rows(),
    *((100 + i, "a third of all rows") for i in range(150)),
    *((300 + i, f"text {i % 260}") for i in range(300)),
    (None, "x"),
    (900, "X"),
    (901, "x "),
]


def expected_id_and_count(text):
    ids = [doc_id for doc_id, row_text in ROWS if (row_text or "") == (text or "")]
    return max((doc_id for doc_id in ids if doc_id is not None), default=None), len(ids)


@pytest.mark.parametrize(
    "filter_bytes", [MAX_FILTER_BYTES, 32, 8], ids=["roomy", "crowded", "useless"]
)
def test_deduplication_is_exact_for_any_bloom_filter_size(spark, filter_bytes):
    docs = make_corpus(spark, ROWS)
    actual = to_sorted_tuples(find_exact_duplicates(docs, filter_bytes))
    expected = [
        (
            doc_id,
            *expected_id_and_count(text),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for doc_id, text in ROWS
    ]
    assert sorted_tuples((*row[:3], row[4]) for row in actual) == sorted_tuples(
        expected
    )

    expected_deduped = {
        (doc_id, text)
        for doc_id, text in ROWS
        if doc_id == expected_id_and_count(text)[0]
    }
    assert sorted_tuples(row[:1] for row in actual if row[3]) == sorted_tuples(
        row[:1] for row in expected_deduped
    )
    deduped_df = drop_exact_duplicates(docs, filter_bytes)
    assert deduped_df.columns == docs.columns
    assert sorted_tuples(
        to_sorted_tuples(deduped_df, "doc_id", "text")
    ) == sorted_tuples(expected_deduped)


def test_bloom_filter_flags_all_duplicates_with_few_false_positives_and_no_shuffle(
    spark,
):
    df = spark.range(0, 61_000, numPartitions=7).selectExpr("id % 60000 AS key")
    candidates_df, unique_df = BloomFilter.of_repeats(df, F.col("key"), 61_000).split(
        df, F.col("key")
    )
    candidate_keys = values(candidates_df, "key")
    assert (
        candidate_keys[:2000] == sorted([*range(1000)] * 2)
        and len(candidate_keys) < 2000 + 600
    )
    assert unique_df.count() == 61_000 - len(candidate_keys)
    assert "hashpartitioning" not in get_physical_plan(unique_df)


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(make_corpus(spark, [])).count()
        == drop_exact_duplicates(make_corpus(spark, [])).count()
        == 0
    )
