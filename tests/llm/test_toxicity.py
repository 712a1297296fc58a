import random

import pytest

from specyard.llm.toxicity import THRESHOLD, ToxicityModel
from tests.llm.support import make_corpus, edge_case_rows, generate_text
from tests.support import to_sorted_tuples

LABELS = "doc_id bigint, toxic int"
# Synthetic insults: one standalone word and one stem with several suffixes.
INSULTS = ["zork", "grumble", "grumbler", "grumbling", "grumbled"]


def document(number):
    """Build a document row. Every fourth document has one sentence containing an insult."""
    rng = random.Random(number)
    sentences = [generate_text(100 * number + i, 8) for i in range(rng.randint(1, 12))]
    if number % 4 == 0:
        sentences[rng.randrange(len(sentences))] += f" {rng.choice(INSULTS)}"
    return number, ". ".join(sentences)


def scores(spark, model, rows):
    return to_sorted_tuples(
        make_corpus(spark, rows).select("doc_id", model.score("text"))
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 500)] + [
        (0, 0),
        (3, None),
        (None, 1),
        (10**9, 1),
        (100, 0),
    ]
    docs = make_corpus(spark, [*edge_case_rows(), *map(document, range(100, 500))])
    return ToxicityModel.fit(docs, make_corpus(spark, labels, LABELS))


def test_classifies_held_out_documents(spark, model):
    actual = scores(spark, model, map(document, range(1000, 1300)))
    assert (
        sum((score >= THRESHOLD) != (doc_id % 4 == 0) for doc_id, score in actual) <= 3
    )


def test_detects_single_toxic_sentence_at_end_of_long_text(spark, model):
    clean_text = ". ".join(generate_text(seed, 8) for seed in range(5000))
    (_, clean_score), (_, toxic_score) = scores(
        spark, model, [(1, clean_text), (2, f"{clean_text}. You GRUMBLES!")]
    )
    assert clean_score < THRESHOLD < toxic_score


def test_offending_sentences_have_correct_spans_and_explain_document_score(
    spark, model
):
    rows = [
        (1, "Kalo mine."),
        (2, "Süta 🏍 rivo.  Pedu zork! Kalo\ngrumbler"),
        (3, None),
    ]
    actual = to_sorted_tuples(model.offending_sentences(make_corpus(spark, rows)))
    assert [(*row[:3], row[4]) for row in actual] == [
        (2, 14, 25, "Pedu zork! "),
        (2, 30, 38, "grumbler"),
    ]
    assert 1 - scores(spark, model, rows)[1][1] == pytest.approx(
        (1 - actual[0][3]) * (1 - actual[1][3]), rel=0.02
    )


def test_handles_edge_case_rows(spark, model):
    actual = scores(spark, model, edge_case_rows())
    assert len(actual) == len(edge_case_rows()) and all(
        0 <= score < THRESHOLD for _, score in actual
    )
    assert dict(actual)[0] == dict(actual)[1]
    assert (
        scores(spark, model, []) == []
        and model.offending_sentences(make_corpus(spark, [])).count() == 0
    )


def test_model_fit_without_labels_predicts_non_toxic(spark):
    model = ToxicityModel.fit(make_corpus(spark, []), make_corpus(spark, [], LABELS))
    assert all(
        score < 0.1
        for _, score in scores(spark, model, [(1, "zork"), (2, "Kalo. " * 5000)])
    )
