"""Credential detection in text: high-recall regexes generate candidates, and a random forest filters false positives.

The forest is trained on labelled findings. Its features are a candidate's length, character transitions and dictionary
word coverage, the document path, and the surrounding words (based on Saha et al., "Secrets in source code: reducing
false positives using machine learning", 2020).

Texts are scanned without truncation. A null or empty text has no candidates, and a null path is treated as empty.
Duplicate rows produce duplicate findings, regardless of ``doc_id``. Overlapping matches are resolved by earliest start,
then by pattern order. Empty input produces an empty result. Extra columns are ignored, regardless of name. Unlabelled
findings are excluded from training. Unless both classes are present, nothing is filtered and every score is 1.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import log, log2
from statistics import fmean
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from specyard.llm.batches import (
    SLICE_BYTES,
    WorkerCachedModel,
    sanitize_utf8,
    select_id_and_text,
    null_to_empty,
    slice_batches,
)
from specyard.llm.sampling import bounded_sample
from specyard.storage.scratch import materialize

# Regex for each kind of candidate. Each has one capture group, which holds the potential secret.
PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([A-Za-z0-9+/][A-Za-z0-9+/=\r\n]{15,})",
    "url_password": r"://[^\s/:@]{1,64}:([^\s/@]{4,256})@",
    "assignment": (
        r"(?i:passw(?:or)?d|pwd|secret|token|key|credentials?|auth)[\w-]{0,24}[\"']?[ \t]{0,4}[=:][ \t]{0,4}"
        r"[\"']?([^\s\"',;]{7,})"
    ),
    "access_key_id": r"\b(A[KS]IA[A-Z0-9]{16})\b",
    "web_token": r"(?<![\w-])(eyJ[\w-]{8,}\.[\w-]+\.[\w-]{8,})",
    "long_token": r"([A-Za-z0-9+/_-]{16,}={0,2})",
}
# Words used as placeholders for secrets in examples and templates.
PLACEHOLDER_WORDS = (
    "access admin api change changeme default dummy enter example fake here insert key none null pass password"
    " placeholder redacted replace sample secret test todo token user value your"
).split()

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 2
_WORD_LENGTHS = range(3, 17)
# Bootstrap sampling runs per partition, so a fixed partition count makes the forest reproducible across clusters.
_TRAINING_PARTITIONS = 8
_CANDIDATE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "end": pa.int64()}
    | dict.fromkeys(("kind", "value", "before", "after", "path"), pa.string())
)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Extract candidate secrets from ``docs`` (``doc_id``, ``path``, ``text``).

    Each row has the ``value``, its zero-based ``start`` and ``end`` code point offsets, its ``kind``, and the context
    ``before`` and ``after`` it. A long token must contain a digit or a lowercase-to-uppercase transition.
    """
    # Prefilter to skip plain prose, which has none of these markers. RE2 is many times faster than Python's re.
    prefilter_pattern = "[0-9=:]|[a-z][A-Z]|-----|A[KS]IA"

    def extract_candidates(doc_id: int | None, path: str, text: str) -> Iterator[dict]:
        for start, end, kind in _find_candidate_spans(text):
            before = text[max(0, start - _CONTEXT_CHARACTERS) : start]
            after = text[end : end + _CONTEXT_CHARACTERS]
            row = (doc_id, start, end, kind, text[start:end], before, after, path)
            yield dict(zip(_CANDIDATE_SCHEMA.names, row, strict=True))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            matched_docs = batch.filter(
                pc.match_substring_regex(batch["text"], prefilter_pattern)
            ).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [row for doc in matched_docs for row in extract_candidates(**doc)],
                _CANDIDATE_SCHEMA,
            )

    sanitized_df = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_utf8("path").alias("path"),
        sanitize_utf8("text").alias("text"),
    )
    return sanitized_df.mapInArrow(scan_batches, from_arrow_schema(_CANDIDATE_SCHEMA))


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield non-overlapping (start, end, kind) spans. Patterns run separately so a long key cannot mask its value."""
    spans = (
        (*match.span(1), kind)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if kind != "long_token" or re.search("[0-9]|[a-z][A-Z]", match[1])
    )
    last_end = 0
    for start, end, kind in sorted(spans, key=lambda span: span[0]):
        if start >= last_end:
            last_end = end
            yield start, end, kind


def build_corpus_dictionary(docs: DataFrame, max_words: int = 50_000) -> list[str]:
    """Return the ``max_words`` most frequent ASCII alphabetic words that occur more than once across ``docs``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 4 * SLICE_BYTES):
            tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"])).flatten()
            words, counts = pc.value_counts(tokens).flatten()
            is_word = pc.match_substring_regex(
                words, f"^[a-z]{{{_WORD_LENGTHS[0]},{_WORD_LENGTHS[-1]}}}$"
            )
            yield pa.record_batch({"word": words, "uses": counts}).filter(is_word)

    partial_counts_df = select_id_and_text(docs).mapInArrow(
        count_words, "word string, uses bigint"
    )
    word_counts_df = (
        partial_counts_df.groupBy("word")
        .agg(F.sum("uses").alias("uses"))
        .where("uses > 1")
    )
    return (
        word_counts_df.orderBy(F.desc("uses"), "word")
        .limit(max_words)
        .toArrow()["word"]
        .to_pylist()
    )


class ValueFeatureExtractor:
    """Computes numeric features that distinguish random strings from human-written ones."""

    def __init__(self, dictionary: Iterable[str]):
        self._words = {*dictionary, *PLACEHOLDER_WORDS}
        self._pairs = Counter(
            bigram for word in self._words for bigram in pairwise(word)
        )
        self._firsts = Counter(letter for word in self._words for letter in word[:-1])

    def of(self, value: str) -> list[float]:
        """Return length, entropy, four character class ratios, three transition features and dictionary coverage."""
        value = value.ljust(2)
        lower = value.lower()
        char_classes = [
            0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3
            for c in value
        ]
        return [
            len(value),
            -sum(
                count / len(value) * log2(count / len(value))
                for count in Counter(value).values()
            ),
            *(char_classes.count(class_id) / len(value) for class_id in range(4)),
            fmean(a != b for a, b in pairwise(char_classes)),
            fmean(abs(ord(a) - ord(b)) <= 1 for a, b in pairwise(value)),
            fmean(
                log((self._pairs[bigram] + 1) / (self._firsts[bigram[0]] + 64))
                for bigram in pairwise(lower)
            ),
            self._covered(lower) / len(lower),
        ]

    def _covered(self, text: str) -> int:
        """Return the maximum number of characters covered by non-overlapping dictionary words."""
        coverage = [0]
        for end in range(1, len(text) + 1):
            match_lengths = (
                n
                for n in _WORD_LENGTHS
                if n <= end and text[end - n : end] in self._words
            )
            coverage.append(
                max(
                    [
                        coverage[-1],
                        *(coverage[end - length] + length for length in match_lengths),
                    ]
                )
            )
        return coverage[-1]


@dataclass(frozen=True)
class SecretModel:
    measures: WorkerCachedModel
    forest: PipelineModel | None

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: list[str],
        max_findings: int = 50_000,
        num_trees: int = 60,
    ) -> Self:
        """Train on at most ``max_findings`` rows from :func:`find_candidates` labelled with a boolean ``is_secret``."""
        extractor = WorkerCachedModel(
            findings.sparkSession, partial(ValueFeatureExtractor, dictionary)
        )
        labelled_df = findings.where("is_secret IS NOT NULL").select(
            *_CANDIDATE_SCHEMA.names, F.expr("int(is_secret) AS label")
        )
        sample_df = bounded_sample(
            materialize(labelled_df), max_findings, *labelled_df.columns
        )
        train_df = _with_features(
            sample_df.repartition(_TRAINING_PARTITIONS), extractor
        ).cache()
        try:
            has_both_labels = train_df.agg(F.min("label") < F.max("label")).first()[0]
            return cls(
                extractor,
                (
                    _build_forest_pipeline(num_trees).fit(train_df)
                    if has_both_labels
                    else None
                ),
            )
        finally:
            train_df.unpersist()

    def scan(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``start``, ``end``, ``kind``, ``score`` and ``is_secret`` for each candidate in ``docs``.

        The matched values are omitted so that the report does not leak secrets.
        """
        candidates_df = find_candidates(docs)
        if self.forest is None:
            scored_df = candidates_df.withColumn("score", F.lit(1.0))
        else:
            scored_df = self.forest.transform(
                _with_features(candidates_df, self.measures)
            )
        return scored_df.selectExpr(
            "doc_id",
            "start",
            "end",
            "kind",
            "score",
            f"score >= {threshold} AS is_secret",
        )


def _build_forest_pipeline(num_trees: int) -> Pipeline:
    """Build a pipeline whose ``score`` is the fraction of secrets in a candidate's leaf, averaged over all trees.

    With binary labels, regression trees choose the same splits as Gini impurity. Spark's classifier is avoided because
    it retains a reference to its session, which cannot be serialized into tasks.
    """
    forest = RandomForestRegressor(
        numTrees=num_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=0
    )
    return Pipeline(
        stages=[
            VectorSizeHint(
                inputCol="measures", size=len(ValueFeatureExtractor([]).of(""))
            ),
            HashingTF(
                inputCol="neighbours",
                outputCol="neighbour_flags",
                numFeatures=256,
                binary=True,
            ),
            HashingTF(
                inputCol="path_words",
                outputCol="path_flags",
                numFeatures=64,
                binary=True,
            ),
            VectorAssembler(
                inputCols=["measures", "neighbour_flags", "path_flags"],
                outputCol="features",
            ),
            forest.setPredictionCol("score"),
        ]
    )


def _with_features(candidates_df: DataFrame, extractor: WorkerCachedModel) -> DataFrame:
    """Add ``measures`` (value features), ``neighbours`` (context words and kind) and ``path_words`` columns."""

    def extract_value_features(values: pa.Array) -> pa.Array:
        return pa.array(
            map(extractor.get().of, values.to_pylist()), pa.list_(pa.float64())
        )

    def tokenize(column: str) -> Column:
        return F.regexp_extract_all(F.lower(null_to_empty(column)), F.lit(r"\p{L}+"), 0)

    before = F.transform(
        F.slice(F.reverse(tokenize("before")), 1, _CONTEXT_WORDS),
        lambda word: F.concat(word, F.lit(" _")),
    )
    after = F.transform(
        F.slice(tokenize("after"), 1, _CONTEXT_WORDS),
        lambda word: F.concat(F.lit("_ "), word),
    )
    return candidates_df.withColumns(
        {
            "measures": array_to_vector(
                F.arrow_udf(extract_value_features, "array<double>")(
                    null_to_empty("value")
                )
            ),
            "neighbours": F.concat(before, after, F.array(null_to_empty("kind"))),
            "path_words": tokenize("path"),
        }
    )
