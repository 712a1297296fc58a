"""Exact self-join of documents on the Jaccard similarity of their word shingles, implemented as a metric-space join.

1. Documents with identical shingle sets are collapsed into one node, so duplicates add no further work.
2. Rare shingles define candidate neighbourhoods that contain all matches (:mod:`specyard.llm.neighbourhoods`).
3. Pivots partition each neighbourhood into Voronoi regions, sets near a boundary are replicated into windows, and the
   regions are joined recursively (:mod:`specyard.llm.metric_join`). This step finds every matching pair.
4. Matching pairs are grouped into connected components.

Texts are never truncated. A text that is null or has no words has an empty set and matches nothing. Every row is
treated as a document: duplicate rows match each other, and a row with a null ``doc_id`` is included but never supplies
the component id. Empty input produces empty output. Other columns do not affect matching, regardless of their names.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from specyard.functions.text import quoted
from specyard.llm.batches import sanitize_utf8, select_id_and_text, slice_batches
from specyard.llm.bloom import BloomFilter
from specyard.llm.metric_join import MAX_TASK_LOAD, join_regions, load
from specyard.llm.neighbourhoods import choose_probes, with_anchors
from specyard.llm.shingles import compute_set_digests, build_shingle_sets
from specyard.operators.graph import with_connected_components
from specyard.operators.groups import top_n_per_group, skew_join, with_group_aggregates
from specyard.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_sum,
    materialized,
)


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``similarity``.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component) and
    ``n_links`` (the number of other documents it matches). ``task_load`` caps task memory without affecting the result.
    """
    return _cluster_documents(docs, width, similarity, task_load).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns. Unmatched rows are not shuffled."""
    matched = _cluster_documents(docs, width, similarity, task_load).filter(
        "n_links > 0"
    )
    matched_keys, key_count = materialize_with_count(
        matched.select(
            F.struct("doc_id", "text_hash").alias("key"), "component", "component_id"
        ).distinct()
    )
    wrapped = docs.select(
        F.struct(*map(quoted, docs.columns)).alias("row"),
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), _text_hash()).alias(
            "key"
        ),
    )
    candidates, unmatched = BloomFilter.of_keys(
        matched_keys, F.col("key"), key_count
    ).split(wrapped, F.col("key"))
    # Materialize only the candidates that may be kept: false positives and rows with their component's smallest id.
    eligible = materialize(
        candidates.join(matched_keys, "key", "left").filter(
            "component IS NULL OR key.doc_id <=> component_id"
        )
    )
    representatives = top_n_per_group(
        eligible.filter("component IS NOT NULL"), ["component"], ["key"], 1
    )
    false_positives = eligible.filter("component IS NULL")
    return (
        unmatched.select("row.*")
        .union(false_positives.select("row.*"))
        .union(representatives.select("row.*"))
    )


def _text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.xxhash64(sanitize_utf8("text")).alias("text_hash")


def _cluster_documents(
    docs: DataFrame, width: int, similarity: float, task_load: int
) -> DataFrame:
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs at least one word, and the similarity must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = select_id_and_text(docs)
    with materialized(_compute_signatures(texts, width, threshold)) as signatures:
        doc_metadata, probe_count = materialize_with_sum(
            signatures.drop("probes"), "probe_count"
        )
        sets = materialize(
            doc_metadata.filter("size > 0")
            .groupBy("digest", "size", "spare")
            .agg(
                F.min("node").alias("node"),
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
            )
        )
        anchored = materialize(
            with_anchors(sets, signatures.select("node", "probes"), probe_count)
        )
    with materialized(
        _with_shingles(_assign_initial_regions(anchored, threshold), texts, width)
    ) as members:
        edges = join_regions(members, threshold, task_load)

    match_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    degrees = sets.join(match_counts, "node", "left").withColumn(
        "n_links", F.expr("coalesce(links, 0) + copies - 1")
    )
    nodes = degrees.filter("n_links > 0").select("node", "digest", "doc_id", "n_links")
    nodes = materialize(with_connected_components(nodes, edges))
    labelled_nodes = with_group_aggregates(
        nodes, ["component"], "node", first_id=(F.min, "doc_id")
    )
    component_lookup = materialize(
        labelled_nodes.select("digest", "component", "first_id", "n_links")
    )
    return skew_join(
        doc_metadata, component_lookup, ["digest"], "node", "left"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "size AS n_shingles",
        "component",
        "coalesce(first_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _compute_signatures(
    texts: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Compute the ``size``, ``digest`` and ``probes`` of each row's shingle set, and assign a unique ``node`` id."""

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            digests = compute_set_digests(sets)
            probe_counts, spare = choose_probes(sets, similarity)
            # The first occurrence of a set is its representative, so duplicates need no probes.
            is_first = np.zeros(len(sets), bool)
            is_first[
                np.unique(digests.dictionary_encode().indices, return_index=True)[1]
            ] = True
            probes = sets.spans(sets.offsets[:-1], probe_counts * is_first)
            signature_cols = [
                sets.lengths,
                digests,
                spare,
                probes.lengths,
                probes.to_bytes(),
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["text_hash"], *signature_cols], schema.names
            )

    schema = StructType.fromDDL(
        "doc_id bigint, text_hash bigint, size bigint, digest binary, spare bigint, probe_count bigint, probes binary"
    )
    signatures = texts.select("*", _text_hash()).mapInArrow(
        compute_batch_signatures, schema
    )
    return signatures.withColumn("node", F.monotonically_increasing_id())


def _assign_initial_regions(anchored: DataFrame, similarity: Fraction) -> DataFrame:
    """Assign regions by anchor and log2 size band, replicating each set to larger bands that could hold a match."""
    max_match_size = f"size * {similarity.denominator} DIV {similarity.numerator}"
    members = (
        anchored.select("*", F.posexplode("anchors").alias("place", "anchor"))
        .withColumn(
            "band",
            F.expr(
                f"explode(sequence(floor(log2(size)), floor(log2({max_match_size}))))"
            ),
        )
        .selectExpr(
            "concat_ws('/', anchor, band) AS region",
            "bigint(band != floor(log2(size))) AS visits",
            "slice(anchors, 1, place) AS earlier",
            "node",
            "doc_id",
            "digest",
            "size",
            "copies",
        )
    )
    members_with_stats = with_group_aggregates(
        members,
        ["region"],
        "node",
        region_sets=(F.count, "node"),
        region_load=(F.sum, load("size")),
        fewest_visits=(F.min, "visits"),
    )
    return members_with_stats.filter("region_sets > 1 AND fewest_visits = 0").drop(
        "fewest_visits"
    )


def _with_shingles(members: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add the full shingle sets. Recomputing them for the few candidate texts is cheaper than storing every set."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            yield pa.record_batch(
                {"digest": compute_set_digests(sets), "shingles": sets.to_bytes()}
            )

    members, member_count = materialize_with_count(members)
    candidates, _ = BloomFilter.of_keys(members, F.col("doc_id"), member_count).split(
        texts, F.col("doc_id")
    )
    sets = candidates.mapInArrow(
        shingle_batches, "digest binary, shingles binary"
    ).dropDuplicates(["digest"])
    return members.join(sets, "digest").drop("digest", "doc_id")
