"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
directory containing the ``documents`` and ``labels`` tables. All stages except the last preserve the columns of
``docs``, including any extra columns, regardless of their names.

Every stage reads texts without truncation and returns empty output for empty input. Null text is treated as empty: it
is not toxic, one such row survives deduplication, it is never a near duplicate, and it is excluded from the mix because
it has no words. Fully identical rows are deduplicated to one. A null source is treated as a separate source, and a row
with a null id is kept only if none of its duplicates has an id.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from specyard.llm import exact_dedup, jaccard, mixing, pieces, toxicity
from specyard.llm.queries import SOURCE_WEIGHTS, load_sentencepiece_model, read_table
from specyard.storage.scratch import materialize, materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents classified as toxic."""
    model = toxicity.ToxicityModel.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.score("text") < toxicity.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of near duplicates (0.8 Jaccard threshold, five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, width=5, similarity=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match source weights that cycle through 5, 2 and 1."""
    return mixing.CorpusMixture(
        docs, SOURCE_WEIGHTS, share=1.0, max_copies=3
    ).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and verify them with a round-trip decode."""
    return pieces.encode(docs, load_sentencepiece_model(spark), verify=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage.

    Each intermediate result is deleted as soon as the next one is written, to limit storage usage.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in intermediate_stages:
            with stack.pop_all():
                docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))
