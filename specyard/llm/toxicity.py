"""Toxicity scoring with multiple-instance learning: a document is toxic if any of its sentences is toxic.

A logistic model scores each sentence from its cues (:mod:`specyard.llm.sentences`), and a noisy-or combines the scores:
P(document) = 1 - (1 - leak) * product of (1 - P(sentence)). Only documents are labelled, and training maximizes the
likelihood of those labels (Viola, Platt and Zhang, "Multiple instance boosting for object detection", 2005).
Sentence scores locate the toxic content in a document. A sentence without cues scores 0 and weights are non-negative,
so benign text neither raises nor dilutes the score, regardless of length. A log penalty encourages sparse weights,
keeping only informative cues.

Texts are processed without truncation. A null or empty text has no sentences, so its score is the leak probability.
Labels that are null, have a null ``doc_id`` or match no document are ignored, and conflicting labels resolve to toxic.
With no labels, every score is near 0. Every row is scored, including duplicates. Scores depend only on the text, so
extra columns are ignored. Empty input produces an empty result.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specyard.functions.text import ColumnOrName
from specyard.llm.batches import (
    SLICE_BYTES,
    WorkerCachedModel,
    RaggedArray,
    sanitize_utf8,
    select_id_and_text,
    slice_batches,
)
from specyard.llm.sampling import bounded_sample
from specyard.llm.sentences import (
    SentenceParser,
    SentenceBatch,
    cues_of_word,
    extract_unique_words,
)
from specyard.operators.groups import top_n_per_group, skew_join
from specyard.session import count_task_slots
from specyard.storage.scratch import materialize

THRESHOLD = 0.3

_MAX_CUES_PER_DOCUMENT = 24
# Pseudocount of non-toxic documents used to smooth each cue's precision.
_SMOOTHING_COUNT = 3
# The regularization term for a weight w is _PENALTY * log(1 + w / _PENALTY_SCALE).
_PENALTY, _PENALTY_SCALE = 2.0, 0.5
_BIAS = -2.0
_FIRST_LEAK = -4.0
_LOWEST_LEAK = -12.0
_STEPS, _STEP_SIZE = 400, 0.2


@dataclass(frozen=True)
class ToxicityModel:
    cues: list[str]
    weights: np.ndarray
    leak: float
    """Log-odds that a document is toxic when none of its sentences is."""

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
    ) -> Self:
        """Train on a sample of at most ``max_documents`` documents with a label (``doc_id``, ``toxic`` 0 or 1).

        Spark selects the top cues of each toxic document and matches them against the sample. The matches are
        collected to the driver, but the texts are not.
        """
        sample_df = _sample_labelled_documents(docs, labels, max_documents)
        cues = _select_cues(sample_df)
        weights, leak = _maximize_likelihood(_build_bags(sample_df, cues), len(cues))
        return cls(
            [cue for cue, weight in zip(cues, weights, strict=True) if weight],
            weights[weights > 0],
            leak,
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return a column with the probability that ``text`` is toxic."""
        parser = WorkerCachedModel(
            SparkSession.active(), partial(SentenceParser, self.cues)
        )

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for sentences in map(parser.get().read, slice_batches(batches)):
                hazards = RaggedArray(self._hazards(sentences), sentences.text_offsets)
                doc_hazards = np.bincount(
                    hazards.row_numbers, hazards.values, len(hazards)
                )
                yield pa.array(-np.expm1(-doc_hazards - _softplus(self.leak)))

        return F.arrow_udf(score_batches, "double")(sanitize_utf8(text))

    def offending_sentences(
        self, docs: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return sentences scoring at least ``threshold``: ``doc_id``, ``start``, ``end``, ``score``, ``sentence``.

        Offsets are zero-based and measured in code points. Each sentence includes its trailing whitespace.
        """
        parser = WorkerCachedModel(
            docs.sparkSession, partial(SentenceParser, self.cues)
        )

        def extract_toxic_sentences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                sentences, texts = (
                    parser.get().read(batch["text"]),
                    batch["text"].to_pylist(),
                )
                scores = RaggedArray(
                    -np.expm1(-self._hazards(sentences)), sentences.text_offsets
                )
                toxic_indices = np.flatnonzero(scores.values >= threshold)
                rows, offsets = (
                    scores.row_numbers[toxic_indices],
                    sentences.character_offsets,
                )
                starts, ends = (
                    offsets[idx] - offsets[sentences.text_offsets[rows]]
                    for idx in (toxic_indices, toxic_indices + 1)
                )
                snippets = [
                    texts[row][start:end]
                    for row, start, end in zip(rows, starts, ends, strict=True)
                ]
                spans = {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "end": ends,
                }
                findings = {
                    "score": scores.values[toxic_indices],
                    "sentence": pa.array(snippets, pa.string()),
                }
                yield pa.record_batch(spans | findings)

        schema = (
            "doc_id bigint, start bigint, end bigint, score double, sentence string"
        )
        return select_id_and_text(docs).mapInArrow(extract_toxic_sentences, schema)

    def _hazards(self, sentences: SentenceBatch) -> np.ndarray:
        cues = sentences.cues
        return _sentence_hazard(
            np.bincount(cues.row_numbers, self.weights[cues.values], len(cues))
        )


def _sentence_hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Compute each sentence's logistic hazard from its summed cue weights, shifted so that a sum of 0 maps to 0."""
    return _softplus(_BIAS + weight_sums) - _softplus(_BIAS)


def _softplus(logit: np.ndarray) -> np.ndarray:
    """Compute the hazard -log(1 - p), where p = sigmoid(logit). Hazards are additive under a noisy-or."""
    return np.logaddexp(0, logit)


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return np.exp(-_softplus(-logit))


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample labelled documents and deduplicate by text, returning each with a ``bag`` id and a ``toxic`` label."""
    texts_df = select_id_and_text(docs)
    doc_labels_df = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS toxic"))
    )
    sampled_labels_df = bounded_sample(
        materialize(doc_labels_df.join(texts_df, "doc_id", "left_semi")),
        max_documents,
        "doc_id",
    )
    labelled_df = (
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    return materialize(
        labelled_df.withColumn("bag", F.xxhash64("text")).repartition(
            count_task_slots(docs.sparkSession)
        )
    )


def _select_cues(sample_df: DataFrame) -> list[str]:
    """Select the highest-precision cues of each toxic document, with the same cap regardless of document length."""

    def extract_cues(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            cues = (
                {
                    cue
                    for word in extract_unique_words(text)
                    for cue in cues_of_word(word)
                }
                for text in texts.to_pylist()
            )
            yield pa.array(map(list, cues), pa.list_(pa.string()))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 4 * SLICE_BYTES):
            doc_freqs = Counter(
                word
                for text in batch["text"].to_pylist()
                for word in extract_unique_words(text)
            )
            cues = pa.array(map(cues_of_word, doc_freqs), pa.list_(pa.string()))
            yield pa.record_batch(
                {"cues": cues, "misses": pa.array(doc_freqs.values(), pa.int64())}
            )

    cue_col = F.explode(F.arrow_udf(extract_cues, "array<string>")("text")).alias("cue")
    toxic_cues_df = materialize(sample_df.filter("toxic").select("bag", cue_col))
    non_toxic_counts_df = sample_df.filter("NOT toxic").mapInArrow(
        count_words, "cues array<string>, misses bigint"
    )
    base_rate = sample_df.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    predictive_cues_df = materialize(
        toxic_cues_df.unionByName(
            non_toxic_counts_df.selectExpr("explode(cues) AS cue", "misses"),
            allowMissingColumns=True,
        )
        .groupBy("cue")
        .agg(
            F.count("bag").alias("hits"),
            F.expr("count(bag) + coalesce(sum(misses), 0) AS seen"),
        )
        .filter(
            f"hits >= 2 AND hits / seen >= {min(2 * base_rate, (1 + base_rate) / 2)}"
        )
        .selectExpr("cue", f"hits / (seen + {_SMOOTHING_COUNT}) AS precision")
    )
    scored_cues_df = skew_join(toxic_cues_df, predictive_cues_df, ["cue"], "bag")
    top_cues_df = top_n_per_group(
        scored_cues_df, ["bag"], [F.desc("precision"), "cue"], _MAX_CUES_PER_DOCUMENT
    )
    return sorted(top_cues_df.select("cue").distinct().toArrow()["cue"].to_pylist())


def _build_bags(sample_df: DataFrame, cues: list[str]) -> pa.Table:
    """Collect one bag per sampled text: its ``toxic`` label and the ``sentence`` index and ``cue`` id of each match."""
    parser = WorkerCachedModel(sample_df.sparkSession, partial(SentenceParser, cues))

    def match_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sentences = parser.get().read(batch["text"])
            doc_cues = RaggedArray(
                sentences.cues.values, sentences.cues.offsets[sentences.text_offsets]
            )
            sentence_indices = (
                sentences.cues.row_numbers
                - sentences.text_offsets[doc_cues.row_numbers]
            )
            yield pa.record_batch(
                {
                    "bag": batch["bag"],
                    "toxic": batch["toxic"],
                    "sentence": RaggedArray(
                        sentence_indices, doc_cues.offsets
                    ).to_lists(),
                    "cue": doc_cues.to_lists(),
                }
            )

    schema = "bag bigint, toxic boolean, sentence array<bigint>, cue array<int>"
    return sample_df.mapInArrow(match_cues, schema).toArrow().sort_by("bag")


def _maximize_likelihood(bags: pa.Table, cue_count: int) -> tuple[np.ndarray, float]:
    """Fit the cue weights and the leak with Adam, clipping parameters to their lower bounds after each step."""
    is_toxic = bags["toxic"].to_numpy()
    cues, sentence_indices = (
        RaggedArray.of_lists(bags[name].combine_chunks())
        for name in ("cue", "sentence")
    )
    sentences, bag_offsets = sentence_indices.cut(
        sentence_indices.values[1:] != sentence_indices.values[:-1]
    )
    cue_to_sentence = sentences.row_numbers
    sentence_to_bag = np.repeat(np.arange(len(bags)), np.diff(bag_offsets))

    def compute_gradient(weights: np.ndarray, leak: float) -> np.ndarray:
        weight_sums = np.bincount(cue_to_sentence, weights[cues.values], len(sentences))
        hazards = np.bincount(
            sentence_to_bag, _sentence_hazard(weight_sums), len(bags)
        ) + _softplus(leak)
        hazard_grad = 1 + is_toxic / np.expm1(-hazards)
        logit_grad = hazard_grad[sentence_to_bag] * _sigmoid(_BIAS + weight_sums)
        weight_grad = np.bincount(cues.values, logit_grad[cue_to_sentence], cue_count)
        return np.append(
            weight_grad + _PENALTY / (_PENALTY_SCALE + weights),
            hazard_grad.sum() * _sigmoid(leak),
        )

    lower_bounds, parameters = (
        np.append(np.zeros(cue_count), leak) for leak in (_LOWEST_LEAK, _FIRST_LEAK)
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        gradient = compute_gradient(parameters[:-1], parameters[-1])
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters = np.maximum(
            parameters - _STEP_SIZE * (1 - step / _STEPS) * direction, lower_bounds
        )
    return parameters[:-1], float(parameters[-1])
