"""Prefix filtering to build the candidate neighbourhoods that the Jaccard join then partitions around pivots.

Unrelated texts are all at distance 1 from each other and from every pivot, so the triangle inequality cannot separate
them. Prefix filtering can: under any global shingle order, two similar sets share a shingle in their prefixes
(Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006). A set of n shingles
needs a prefix of length n - ceil(threshold * n) + 1. The filter has no false negatives and compares no sets.

Rare shingles sort first, so shared boilerplate does not group unrelated texts. Corpus frequencies are computed only
for *probes*, the shingles with low hashes; all other shingles sort after them, by hash. The *anchor* of a shared probe
is the smallest node id containing it, and the sets that share an anchor form its neighbourhood.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from specyard.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    search_sorted_indices,
    find_run_offsets,
    unpack_values,
)
from specyard.session import shuffle_partitions

# Target bucket size. Probe frequencies are counted one bucket at a time.
_PROBES_PER_BUCKET = 250_000
# A probe found in this many sets of one batch is hot. The most frequent are broadcast (6 MB max) and not recounted.
_HOT_PROBE_BATCH_THRESHOLD = 4
_MAX_HOT_PROBES = 2**18
_COUNT_UPPER_BOUND = 2**48


def choose_probes(
    sets: RaggedArray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many of each set's lowest hashes are probes, and by how many that exceeds its prefix length.

    The hash cutoff selects about twice the prefix length. Sets with too few are topped up with their next hashes.
    """
    sizes = sets.lengths
    prefix_sizes = np.minimum(
        sizes,
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1,
    )
    hash_cutoff = int(min(2 * (1 - threshold), 1) * (2**64 - 1)) - 2**63
    probe_counts = np.maximum(
        prefix_sizes,
        np.diff(lengths_to_offsets(sets.values < hash_cutoff)[sets.offsets]),
    )
    return probe_counts, probe_counts - prefix_sizes


def with_anchors(sets: DataFrame, probes: DataFrame, probe_count: int) -> DataFrame:
    """Filter ``sets`` (``node``, ``spare``, ...) to match candidates and add their ``anchors`` in ascending order.

    ``probes`` contains the packed ``probes`` of each ``node``. Two similar sets always share an anchor.
    """
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("anchor")
    )
    anchors = (
        _find_shared_probes(probes, probe_count)
        .join(sets.select("node", "spare"), "node")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter("place > spare")
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("anchor")).alias("anchors"))
    )
    return sets.join(anchors, "node")


def _find_shared_probes(probes: DataFrame, probe_count: int) -> DataFrame:
    """Return a row (``node``, ``holders``, ``anchor``) for each occurrence of a probe shared by multiple sets.

    Probes are shuffled as 31-bit keys. Keys that collide within a bucket count as one probe, which can only widen a
    neighbourhood. Hot probes are encoded as negative keys and their bucket is salted by node id.
    """
    spark = probes.sparkSession
    bucket_count = max(
        shuffle_partitions(spark), ceil(probe_count / _PROBES_PER_BUCKET)
    )
    hot_probes = spark.sparkContext.broadcast(_find_hot_probes(probes))

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, nodes in map(_extract_postings, batches):
            hot_indices = search_sorted_indices(hot_probes.value["probe"], hashes)
            keys = np.where(
                hot_indices < 0, hashes & (2**31 - 1), ~hot_indices
            ).astype(np.int32)
            buckets = (hashes + nodes * (hot_indices >= 0)) % bucket_count
            order = np.argsort(
                buckets.astype(np.min_scalar_type(bucket_count)), kind="stable"
            )
            offsets = find_run_offsets(buckets[order])
            yield pa.record_batch(
                {
                    "bucket": buckets[order[offsets[:-1]]],
                    "keys": RaggedArray(keys[order], offsets).to_bytes(),
                    "nodes": RaggedArray(nodes[order], offsets).to_bytes(),
                }
            )

    def count_bucket_probes(bucket: pa.Table) -> pa.Table:
        keys, postings = _build_inverted_index(
            unpack_values(bucket["keys"], np.int32),
            unpack_values(bucket["nodes"], np.int64),
        )
        counts = postings.lengths
        anchors = np.minimum.reduceat(postings.values, postings.offsets[:-1])
        is_hot = keys < 0
        counts[is_hot] = _COUNT_UPPER_BOUND + hot_probes.value["holders"][~keys[is_hot]]
        anchors[is_hot] = hot_probes.value["anchor"][~keys[is_hot]]
        probe_indices = postings.row_numbers
        stats = pa.table(
            {
                "node": postings.values,
                "holders": counts[probe_indices],
                "anchor": anchors[probe_indices],
            }
        )
        return stats.filter(counts[probe_indices] > 1).sort_by("node")

    buckets = probes.mapInArrow(
        bucket_postings, "bucket bigint, keys binary, nodes binary"
    ).groupBy("bucket")
    return buckets.applyInArrow(
        count_bucket_probes, "node bigint, holders bigint, anchor bigint"
    )


def _find_hot_probes(probes: DataFrame) -> dict[str, np.ndarray]:
    """Collect the frequency (``holders``) and ``anchor`` of each hot ``probe``, sorted by ascending probe hash."""

    def count_batch_probes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, postings = _build_inverted_index(*_extract_postings(batch))
            anchors = np.minimum.reduceat(postings.values, postings.offsets[:-1])
            counts = pa.record_batch(
                {"probe": hashes, "holders": postings.lengths, "anchor": anchors}
            )
            yield counts.filter(postings.lengths >= _HOT_PROBE_BATCH_THRESHOLD)

    partial_counts = probes.mapInArrow(
        count_batch_probes, "probe bigint, holders bigint, anchor bigint"
    )
    totals = partial_counts.groupBy("probe").agg(
        F.sum("holders").alias("holders"), F.min("anchor").alias("anchor")
    )
    top_probes = (
        totals.orderBy(F.desc("holders"))
        .limit(_MAX_HOT_PROBES)
        .toArrow()
        .sort_by("probe")
    )
    return {name: top_probes[name].to_numpy() for name in top_probes.column_names}


def _extract_postings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a batch into parallel arrays of probe hashes and node ids."""
    packed = RaggedArray.of_texts(batch["probes"])
    return packed.values.view(np.int64), np.repeat(
        batch["node"].to_numpy(), packed.lengths // 8
    )


def _build_inverted_index(
    keys: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct keys and the posting list of nodes for each."""
    order = np.argsort(keys)
    offsets = find_run_offsets(keys[order])
    return keys[order[offsets[:-1]]], RaggedArray(nodes[order], offsets)
