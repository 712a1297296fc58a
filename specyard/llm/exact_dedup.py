"""Two-pass exact deduplication that never shuffles texts known to be unique.

The first pass builds a Bloom filter of potentially duplicated hashes. In the second, rows that do not match the filter
go straight to the output, and only the remaining candidates are grouped by the SHA-256 of their text. The filter only
determines which rows are shuffled, so false positives affect performance but not correctness.

Texts are compared without truncation or normalization, and null is treated as empty. Among duplicates, the row with the
largest ``doc_id`` is kept; null ids rank last, and ties keep exactly one row. Empty input produces empty output. Other
columns do not affect deduplication, regardless of their names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specyard.functions.text import digest, quoted
from specyard.llm.batches import null_to_empty
from specyard.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from specyard.operators.groups import top_n_per_group, with_group_aggregates
from specyard.storage.scratch import materialize_with_count


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, a ``kept`` flag and ``text_sha256``."""
    hashed, row_count = materialize_with_count(
        docs.select(
            F.col("doc_id").cast("long"),
            digest(null_to_empty("text")).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    duplicate_filter = BloomFilter.of_repeats(
        hashed, F.col("digest"), row_count, max_filter_bytes
    )
    candidates, unique = duplicate_filter.split(hashed, F.col("digest"))
    row_key = F.struct("doc_id", "row")
    one = F.lit(1).cast("long")
    grouped = with_group_aggregates(
        candidates, ["digest"], "row", keeper=(F.max, row_key), group_size=(F.sum, one)
    )
    return grouped.unionByName(
        unique.withColumns({"keeper": row_key, "group_size": one})
    ).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "keeper.row = row AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate rows by text, preserving all columns. Each task shuffles at most one copy of each text."""
    text = null_to_empty("text")
    candidates, unique = BloomFilter.of_repeats(
        docs, text, docs.count(), max_filter_bytes
    ).split(docs, text)
    wrapped = candidates.select(
        F.struct(*map(quoted, docs.columns)).alias("row"), digest(text).alias("digest")
    )
    return unique.union(
        top_n_per_group(wrapped, ["digest"], [F.desc("row.doc_id")], 1).select("row.*")
    )
