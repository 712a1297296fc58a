import numpy as np
import pytest

from specyard.llm.language import LanguageModel, train_linear_svm
from tests.llm.support import make_corpus, edge_case_rows, generate_text
from tests.support import to_sorted_tuples

COLUMNS = "doc_id bigint, text string, lang string"
# Synthetic languages labeled with real language codes. Related languages share most of their syllables.
SYLLABLES = {
    "de": "en er ge be st ung sch",
    "nl": "en er ge be st ijk oo",
    "es": "de la os as co ción ñe",
    "pt": "de la os as co ção nh",
    "it": "de la co zio tt gli",
    "xx": "ка ло ми не",
}


def make_labeled_examples(start_id, num_words):
    return [
        (doc_id, generate_text(doc_id, num_words, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 40, start_id)
    ]


def predict_languages(spark, model, rows):
    predictions_df = make_corpus(spark, rows).select(
        "doc_id", model.predict("text").alias("guess")
    )
    return to_sorted_tuples(predictions_df, "doc_id", "guess.lang", "guess.score")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labeled_examples(0, 60),
        (None, "en er ung", "de"),
        (1, None, "de"),
        (2, "123", "zz"),
        (3, "no label", None),
    ]
    return LanguageModel.fit(make_corpus(spark, rows, COLUMNS))


def test_trains_pairwise_svms_between_families_and_within_each_family(model):
    assert set(model.machines) == {
        (None, "germanic", "other"),
        (None, "germanic", "romance"),
        (None, "other", "romance"),
        ("germanic", "de", "nl"),
        ("romance", "es", "it"),
        ("romance", "es", "pt"),
        ("romance", "it", "pt"),
    }


def test_distinguishes_related_languages_in_held_out_texts(spark, model):
    rows = make_labeled_examples(1000, 12)
    predictions = predict_languages(spark, model, [row[:2] for row in rows])
    assert (
        np.mean(
            [
                prediction[1] == row[2]
                for prediction, row in zip(predictions, rows, strict=True)
            ]
        )
        > 0.97
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 500, SYLLABLES['de'])} {generate_text(2, 20_000, SYLLABLES['pt'])}"
    assert predict_languages(spark, model, [(1, text)])[0][1] == "pt"


def test_handles_edge_case_rows(spark, model):
    predictions = predict_languages(
        spark, model, [*edge_case_rows(), (60, "12 + 34 = … 🏍"), (61, "漢")]
    )
    assert [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ] == [(0, 0), (1, 0), (2, 0), (60, 0)]
    assert len(predictions) == len(edge_case_rows()) + 2 and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert predict_languages(spark, model, []) == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "only one", "en")], ("en", 1))]
)
def test_fit_with_zero_or_one_language(spark, rows, expected):
    assert predict_languages(
        spark, LanguageModel.fit(make_corpus(spark, rows, COLUMNS)), [(1, "text")]
    ) == [(1, *expected)]


def test_svm_solver_minimizes_loss():
    rng = np.random.default_rng(0)
    labels = np.array([1, -1] * 100)
    features = (rng.normal(size=(200, 5)) + 0.5 * labels[:, None]).astype(
        np.float32
    ) / 3

    def loss(weights):
        return (
            weights @ weights / 2
            + (np.maximum(0, 1 - labels * (features @ weights)) ** 2).sum()
        )

    fitted_weights = train_linear_svm(features, labels)
    assert all(
        loss(fitted_weights) < loss(fitted_weights + rng.normal(size=5) / 5)
        for _ in range(100)
    )
