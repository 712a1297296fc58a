"""Queries that apply the corpus operators to full tables. Each query takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic) and
``pages`` (page_id, url, html). Tokenizer files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specyard.errors import ConfigurationError
from specyard.llm import (
    exact_dedup,
    jaccard,
    mixing,
    pieces,
    token_store,
    toxicity,
    warc,
)
from specyard.llm.language import LanguageModel
from specyard.storage.scratch import make_scratch_folder

SOURCE_WEIGHTS = mixing.round_robin_weights(5, 2, 1)

# Spark keeps several off-heap copies of each Arrow batch it sends to Python, so use less than the 64 MB default.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, setting a small Arrow batch size unless the session already configures one."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_in_holdout_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document belongs to the fold held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the URI of a tokenizer file. A directory without a URI scheme is treated as local to the driver."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return (
        f"{folder}/{name}"
        if ":/" in folder
        else f"file:{os.path.abspath(folder)}/{name}"
    )


def load_sentencepiece_model(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> pieces.SentencePieceModel:
    return pieces.SentencePieceModel.load(
        spark, resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard.jaccard_join(
        read_table(spark, data_dir, "documents"), width=4, similarity=0.85
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, deduplicating large payloads, and read back each page's record."""
    folder = make_scratch_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), folder, revisit_bytes=1000
    )
    records = warc.read_archives(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document to keep."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return pieces.encode(
        read_table(spark, data_dir, "documents"),
        load_sentencepiece_model(spark, tokenizer_dir),
        verify=True,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_holdout_fold(0, 5)
    prediction = LanguageModel.fit(docs.filter(~held_out)).predict("text")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to a mixture with round-robin source weights of 5, 2 and 1."""
    return mixing.CorpusMixture(
        read_table(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        share=1.0,
        max_copies=3,
    ).plan()


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the token files, then read back each document's offset in the token stream and checksum its ids."""
    folder = make_scratch_folder(spark, "tokens")
    tokenizer = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"), folder, tokenizer, end_id=2
    )
    stored_docs = token_store.read_documents(spark, folder)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_holdout_fold(2, 4)
    model = toxicity.ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )
