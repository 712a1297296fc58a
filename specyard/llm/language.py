"""Two-stage language identification: predict the language family, then the language within it.

Both stages use one-vs-one voting among linear SVMs trained on hashed byte n-grams. A classifier trained on just two
closely related languages can focus on the features that separate them (Goutte, Léger and Carpuat, "The NRC system for
discriminating similar languages", 2014). Each classifier is trained in its own task.

Texts are never truncated. A text that is null or has no letters is labelled ``und`` with score 0, as is every text if
there was no usable training data. Training skips rows with no ``lang`` or no letters. Tied votes are broken by the
larger sum of margins, then alphabetically. Every row, including duplicates, gets one prediction based only on its text;
other columns are ignored. Empty input produces empty output.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specyard.functions.text import ColumnOrName
from specyard.llm.batches import (
    WorkerCachedModel,
    RaggedArray,
    sanitize_utf8,
    slice_batches,
    unpack_values,
)
from specyard.llm.sampling import uniform_hash
from specyard.session import shuffle_partitions, create_small_dataframe

UNDETERMINED = "und"

# ISO 639-1 codes by family. Unlisted languages are grouped into a single "other" family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("cy", "ga", "gd"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ur"),
    "malayo-polynesian": ("id", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 12
_MAX_NGRAM_LENGTH = 4
# Odd multipliers, one per n-gram length: the primes of the 32-bit xxHash.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32
)
_SLICE_BYTES = 2**18
# Each sampled text is augmented with a passage of about this length so that the classifiers also handle short texts.
_PASSAGE_CHARACTERS = 40
_ERROR_COST = 1.0
_TOLERANCE = 0.05
_MAX_EPOCHS = 50

# Classifier key: (family, positive class, negative class). The family is None when the classes are families.
ClassPair = tuple[str | None, str, str]


@dataclass(frozen=True)
class LanguageModel:
    languages: Mapping[str, list[str]]
    """The languages seen in training for each family, in ascending order."""
    machines: Mapping[ClassPair, np.ndarray]
    """The SVM weights for each class pair; a positive margin predicts the first class."""

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        families: Mapping[str, tuple[str, ...]] = FAMILIES,
        texts_per_class: int = 1000,
        max_languages: int = 256,
    ) -> Self:
        """Train on ``text`` and ``lang``. Each classifier samples at most ``texts_per_class`` texts from each class.

        ``doc_id`` is used only for sampling. Raises ``ValueError`` if there are more than ``max_languages`` labels,
        since the number of classifiers grows quadratically.
        """
        is_usable = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        labelled = examples.select("doc_id", "text", "lang").filter(is_usable)
        counts = dict(
            labelled.groupBy("lang").count().limit(max_languages + 1).collect()
        )
        if len(counts) > max_languages:
            raise ValueError(f"there are more than {max_languages} languages")
        family_by_language = {
            language: family
            for family, members in families.items()
            for language in members
        }
        languages = defaultdict(list)
        for language in sorted(counts):
            languages[family_by_language.get(language, "other")].append(language)

        pairs = {
            (None, a, b): (languages[a], languages[b])
            for a, b in combinations(sorted(languages), 2)
        }
        for family, members in languages.items():
            pairs |= {(family, a, b): ([a], [b]) for a, b in combinations(members, 2)}
        weights = (
            _train_classifiers(labelled, list(pairs.values()), counts, texts_per_class)
            if pairs
            else {}
        )
        zero_weights = np.zeros(2**_FEATURE_BITS, np.float32)
        return cls(
            dict(languages),
            {
                pair: weights.get(pair_id, zero_weights)
                for pair_id, pair in enumerate(pairs)
            },
        )

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of the predicted ``lang`` and a 0-1 ``score``, the product of both stages' confidences."""
        cached_model = WorkerCachedModel(SparkSession.active(), lambda: self)

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(
                cached_model.get().classify, slice_batches(batches, _SLICE_BYTES)
            )

        return F.arrow_udf(predict_batches, "struct<lang: string, score: double>")(
            sanitize_utf8(text)
        )

    def classify(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            features = _extract_features(texts)
            families = sorted(self.languages)
            family_indices, family_scores = self._vote(features, None, families)
            for family_index, family in enumerate(families):
                rows = np.flatnonzero(has_letter & (family_indices == family_index))
                language_indices, language_scores = self._vote(
                    features[rows], family, self.languages[family]
                )
                labels[rows] = np.array(self.languages[family], object)[
                    language_indices
                ]
                scores[rows] = family_scores[rows] * language_scores
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
        )

    def _vote(
        self, features: np.ndarray, family: str | None, classes: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class index and the squared-hinge probability estimate for its minimum margin."""
        margins = np.zeros((len(features), len(classes), len(classes)))
        for (i, positive), (j, negative) in combinations(enumerate(classes), 2):
            margins[:, i, j] = np.einsum(
                "rf,f->r", features, self.machines[family, positive, negative]
            )
        margins = margins - margins.transpose(0, 2, 1)
        predictions = (
            (margins > 0).sum(axis=2) + np.tanh(margins.sum(axis=2)) / 3
        ).argmax(axis=1)
        min_margins = (margins + np.eye(len(classes)))[
            np.arange(len(features)), predictions
        ].min(axis=1)
        return predictions, (1 + np.clip(min_margins, -1, 1)) / 2


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's hashed n-gram frequencies, which gives rows unit L2 norm."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    data = RaggedArray.of_texts(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), padding, "")
    )
    is_letter = (data.values >= 0x80) | (data.values - np.uint8(ord("a")) < 26)
    letters = np.concatenate(
        [np.zeros(len(padding), np.uint32), data.values * is_letter]
    )
    row_offsets = data.row_numbers << _FEATURE_BITS
    counts = np.zeros(len(texts) << _FEATURE_BITS, np.float32)
    ngrams = np.zeros(len(data.values), np.uint32)
    for lag, multiplier in enumerate(_HASH_MULTIPLIERS):
        ngrams |= letters[len(padding) - lag : len(letters) - lag] << 8 * lag
        counts += np.bincount(
            row_offsets + (ngrams * multiplier >> 32 - _FEATURE_BITS),
            minlength=len(counts),
        )
    counts = counts.reshape(len(texts), -1)
    # N-grams without a letter all hash to 0.
    counts[:, 0] = 0
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _train_classifiers(
    labelled: DataFrame,
    pairs: list[tuple[list[str], list[str]]],
    counts: Mapping[str, int],
    texts_per_class: int,
) -> dict[int, np.ndarray]:
    """Train an SVM per class pair and return weights by pair index. Each class samples its languages equally."""
    spark = labelled.sparkSession
    sampling_plan = [
        (
            language,
            pair_id,
            sign,
            texts_per_class / len(class_languages) / counts[language],
        )
        for pair_id, pair in enumerate(pairs)
        for sign, class_languages in zip((1, -1), pair, strict=True)
        for language in class_languages
    ]
    sampled = (
        labelled.withColumn("draw", uniform_hash("doc_id", "text"))
        .join(
            F.broadcast(
                create_small_dataframe(
                    spark,
                    sampling_plan,
                    "lang string, contest int, sign int, share double",
                )
            ),
            "lang",
        )
        .filter("draw < share")
        .withColumn("text", sanitize_utf8("text"))
    )
    start = 1 + F.pmod(
        F.hash("text"), F.greatest(F.length("text") - _PASSAGE_CHARACTERS, F.lit(1))
    )
    augmented_text = F.explode(
        F.array("text", F.substr("text", start, F.lit(_PASSAGE_CHARACTERS)))
    )

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            vectors = [
                row.tobytes()
                for row in _extract_features(batch["text"]).astype(np.float16)
            ]
            yield batch.drop_columns(["text"]).append_column(
                "features", pa.array(vectors, pa.binary())
            )

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), ("features", "ascending")])
        rows = pa.concat_tables(
            rows.filter(pc.field("sign") == sign)[: 2 * texts_per_class]
            for sign in (1, -1)
        )
        features = (
            unpack_values(rows["features"], np.float16)
            .reshape(rows.num_rows, -1)
            .astype(np.float32)
        )
        weights = train_linear_svm(features, rows["sign"].to_numpy())
        return pa.table(
            {"contest": rows["contest"][:1], "weights": [weights.tobytes()]}
        )

    texts = sampled.select("contest", "sign", "draw", augmented_text.alias("text"))
    featurized = texts.mapInArrow(
        featurize_batches, "contest int, sign int, draw double, features binary"
    )
    by_pair = featurized.repartition(shuffle_partitions(spark), "contest").groupBy(
        "contest"
    )
    trained = by_pair.applyInArrow(train, "contest int, weights binary").collect()
    return {pair_id: np.frombuffer(weights, np.float32) for pair_id, weights in trained}


def train_linear_svm(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the weights of a linear SVM trained on +1/-1 labels with squared hinge loss and balanced class weights.

    Uses the solver from Hsieh et al., "A dual coordinate descent method for large-scale linear SVM" (2008).
    """
    labels = labels.tolist()
    class_counts = Counter(labels)
    regularization = [
        class_counts[label] / len(labels) / _ERROR_COST for label in labels
    ]
    hessian_diag = (np.einsum("rf,rf->r", features, features) + regularization).tolist()
    weights = np.zeros(features.shape[1], np.float32)
    alphas = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_update = 0.0
        for row in rng.permutation(len(labels)).tolist():
            gradient = (
                labels[row] * float(features[row] @ weights)
                - 1
                + regularization[row] * alphas[row]
            )
            step = max(-gradient / hessian_diag[row], -alphas[row])
            if step:
                alphas[row] += step
                weights += step * labels[row] * features[row]
                max_update = max(max_update, abs(step) * hessian_diag[row])
        if max_update < _TOLERANCE:
            break
    return weights
