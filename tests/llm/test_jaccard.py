import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from specyard.llm import metric_join, voronoi
from specyard.llm.batches import RaggedArray
from specyard.llm.jaccard import drop_near_duplicates, jaccard_join
from specyard.llm.shingles import build_shingle_sets
from specyard.storage.scratch import materialize
from tests.llm.support import make_corpus, edge_case_rows, generate_text, sorted_tuples
from tests.support import find_connected_components, to_sorted_tuples


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def find_similar_pairs(texts, width, similarity):
    sets = [shingles(text, width) for text in texts]
    threshold = Fraction(str(similarity))
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def components(pairs):
    return find_connected_components((node, pair) for pair in pairs for node in pair)


def brute_force_jaccard(rows, width, similarity):
    """Yield each row's four expected join columns and its connected component as a set of row indices."""
    pairs = find_similar_pairs([text for _, text in rows], width, similarity)
    component_by_index = {
        index: component for component in components(pairs) for index in component
    }
    for index, (doc_id, text) in enumerate(rows):
        component = component_by_index.get(index, frozenset([index]))
        component_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, len(shingles(text, width)), component_id, sum(
            index in pair for pair in pairs
        ), component


def generate_near_duplicates(seed):
    """Generate edited-copy clusters, a chain with disjoint ends, growing prefixes, and texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for cluster, size in enumerate([45, 12, 12, 3, 2, 2]):
        for _ in range(size):
            words = generate_text(1000 * seed + cluster, 70).split()
            for _ in range(rng.randrange(3)):
                words[rng.randrange(70)] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words))
    base_words = generate_text(seed, 400).split()
    texts += [" ".join(base_words[start : start + 60]) for start in range(0, 200, 3)]
    texts += [" ".join(base_words[300 : 300 + length]) for length in range(1, 45)]
    return texts + [
        f"{generate_text(-1, 60)} {generate_text(500 + i, i)}" for i in range(25)
    ]


@pytest.mark.parametrize(
    ("width", "similarity", "task_load"),
    [(4, 0.85, metric_join.MAX_TASK_LOAD), (5, 0.8, 20_000)],
)
def test_jaccard_join_matches_brute_force(spark, width, similarity, task_load):
    rows = [
        *edge_case_rows(),
        (60, "SAID\ttwice"),
        (61, "É"),
        (62, "é"),
        (63, "has no id"),
        (63, "x"),
    ]
    rows += [
        *enumerate(generate_near_duplicates(width), 100),
        *((-i, generate_text(7, 30)) for i in range(1, 110)),
    ]
    actual_df = jaccard_join(make_corpus(spark, rows), width, similarity, task_load)
    assert sorted_tuples(to_sorted_tuples(actual_df)) == sorted_tuples(
        row[:4] for row in brute_force_jaccard(rows, width, similarity)
    )


def test_keeps_one_row_per_component(spark):
    rows = [*edge_case_rows(), *enumerate(generate_near_duplicates(1)[:80], 100)]
    docs = make_corpus(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    expected = {
        (component_id, component)
        for _, _, component_id, _, component in brute_force_jaccard(rows, 5, 0.8)
    }
    assert deduped_df.columns == docs.columns
    assert sorted_tuples(to_sorted_tuples(deduped_df, "doc_id")) == sorted_tuples(
        (component_id,) for component_id, _ in expected
    )


def assert_finds_each_pair_once(actual, expected_pairs):
    assert components((node, neighbor) for node, neighbor, _ in actual) == components(
        expected_pairs
    )
    assert sorted(node for node, _, count in actual for _ in range(count)) == sorted(
        sum(expected_pairs, ())
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_voronoi_partitioning_finds_each_pair_once_within_a_task(similarity):
    texts = generate_near_duplicates(2)
    node_ids = np.arange(len(texts))
    zeros = np.zeros(len(texts) + 1, int)
    sets = build_shingle_sets(pa.array(texts), 4)
    region = voronoi.Region(
        node_ids, 1 + zeros[1:], zeros[1:], sets, RaggedArray(zeros[:0], zeros)
    )
    cells = list(voronoi.join(region, Fraction(str(similarity)), 0))
    assert len(cells) > 1 or similarity == 0.5
    assert_finds_each_pair_once(
        np.hstack(cells).T.tolist(), find_similar_pairs(texts, 4, similarity)
    )


def test_voronoi_partitioning_finds_each_pair_once_across_tasks(spark):
    texts = generate_near_duplicates(3)
    sets = build_shingle_sets(pa.array(texts), 4)
    table = pa.table(
        {"node": range(len(texts)), "size": sets.lengths, "shingles": sets.to_bytes()}
    )
    single_region_df = spark.createDataFrame(table).selectExpr(
        "*",
        "'all' region",
        f"{len(texts)}L region_sets",
        "400000L region_load",
        "1L copies",
        "0L visits",
        "cast(array() AS array<bigint>) earlier",
    )
    actual_df = metric_join.join_regions(
        materialize(single_region_df), Fraction(17, 20), task_load=90_000
    )
    assert_finds_each_pair_once(
        to_sorted_tuples(actual_df), find_similar_pairs(texts, 4, 0.85)
    )


def test_dense_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    original_compare = voronoi._compare

    def compare_with_size_check(cell, similarity):
        assert len(cell.nodes) < 10
        return original_compare(cell, similarity)

    monkeypatch.setattr(voronoi, "_compare", compare_with_size_check)
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", f"concat('{generate_text(1, 80)} page', id DIV 2) AS text"
    )
    assert to_sorted_tuples(
        jaccard_join(docs).groupBy("component_id", "n_links").count()
    ) == [(0, 2999, 3000)]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(23)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:20])), (3, " ".join(words[4:]))]
    assert to_sorted_tuples(jaccard_join(make_corpus(spark, rows), 4, 0.85)) == [
        (1, 20, 1, 1),
        (2, 17, 1, 1),
        (3, 16, 3, 0),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).count() == 0
