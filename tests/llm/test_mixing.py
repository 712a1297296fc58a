import random
from collections import Counter

import pytest

from specyard.llm.mixing import CorpusMixture, weights_by_name, round_robin_weights
from tests.llm.support import make_corpus, edge_case_rows, sorted_tuples
from tests.support import get_physical_plan, to_sorted_tuples

COLUMNS = "doc_id bigint, text string, source string"


def test_caps_targets_at_three_copies_and_redistributes_excess(spark):
    # In code point order the weights are B 5, a 2, b 1, é 5 and null 2. B is capped first, é only after redistribution.
    sizes = {"a": 500, "B": 10, "b": 200, "é": 140, None: 150}
    rows = [
        (1000 * i + j, "one two", source)
        for i, source in enumerate(sizes)
        for j in range(sizes[source] // 2)
    ]
    plan = CorpusMixture(
        make_corpus(spark, rows, COLUMNS), round_robin_weights(5, 2, 1)
    ).plan()
    assert to_sorted_tuples(
        plan.groupBy("source", "source_size", "target").sum("taken")
    ) == [
        (None, 150, 220.0, 220),
        ("B", 10, 30.0, 30),
        ("a", 500, 220.0, 220),
        ("b", 200, 110.0, 110),
        ("é", 140, 420.0, 420),
    ]
    assert not any(
        keyword in get_physical_plan(plan)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_deep_tree_sampling_is_within_half_a_document_of_target_and_deterministic(
    spark,
):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * rng.randrange(40), rng.choice(["hot", "hot", "cold", "off"]))
        for doc_id in range(900)
    ]
    docs = make_corpus(spark, rows, COLUMNS)
    weighting = weights_by_name({"hot": 1, "cold": 2})
    plan = to_sorted_tuples(CorpusMixture(docs, weighting, fan_in=5).plan())
    for source in ("hot", "cold", "off"):
        source_rows = [row for row in plan if row[6] == source]
        rate = source_rows[0][3] / source_rows[0][2]
        assert abs(sum(row[4] for row in source_rows) - source_rows[0][3]) <= 39 / 2
        assert {row[5] for row in source_rows if row[1]} <= {int(rate), int(rate) + 1}
    assert (
        to_sorted_tuples(CorpusMixture(docs.repartition(7), weighting, fan_in=5).plan())
        == plan
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = spark.range(20_000).selectExpr(
        "id doc_id", "repeat('w ', if(id % 2 = 0, 1, 50)) text", "'s' source"
    )
    plan = CorpusMixture(docs, round_robin_weights(1), share=0.3).plan()
    assert [
        rate for _, rate in to_sorted_tuples(plan.groupBy("size").avg("copies"))
    ] == pytest.approx([0.3, 0.3], abs=0.02)


@pytest.mark.parametrize("shared_id", [None, 7])
def test_meets_target_with_duplicate_ids(spark, shared_id):
    rows = [(i if i % 3 else shared_id, f"text {i}", "web") for i in range(600)]
    plan = to_sorted_tuples(
        CorpusMixture(
            make_corpus(spark, rows, COLUMNS), round_robin_weights(1), share=0.5
        ).plan(),
        "doc_id",
        "taken",
    )
    assert sum(sampled_size for _, sampled_size in plan) == 600
    assert sum(
        sampled_size for doc_id, sampled_size in plan if doc_id == shared_id
    ) == pytest.approx(200, abs=50)


def test_upsamples_edge_case_rows_according_to_plan(spark):
    rows = [
        (doc_id, text, None if i % 2 else "web")
        for i, (doc_id, text) in enumerate(edge_case_rows())
    ]
    docs = make_corpus(spark, rows, COLUMNS)
    mixture = CorpusMixture(docs, round_robin_weights(1), share=1.7)
    plan = to_sorted_tuples(mixture.plan(), "doc_id", "size", "copies")
    assert sorted_tuples(row[:2] for row in plan) == sorted_tuples(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    assert all((1 <= copies <= 3) if size else copies == 0 for _, size, copies in plan)
    assert mixture.documents().columns == docs.columns
    assert Counter(to_sorted_tuples(mixture.documents(), "doc_id")) == Counter(
        (doc_id,) for doc_id, _, n in plan for _ in range(n)
    )


def test_handles_empty_input(spark):
    mixture = CorpusMixture(
        make_corpus(spark, [], COLUMNS), round_robin_weights(5, 2, 1)
    )
    assert mixture.plan().count() == mixture.documents().count() == 0
