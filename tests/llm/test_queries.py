"""Tests for the corpus queries against the sample tables."""

import duckdb
import pyarrow as pa
import pytest

from specyard.llm import queries, queries_sql
from tests.support import assert_tables_equal


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS_SQL),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL),
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
            )
        assert_tables_equal(
            query(spark, sample_dir), pa.table(connection.sql(statement))
        )


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        queries.document_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_toxicity_f1_on_held_out_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("held_out")
    )
    assert (
        held_out_df.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted) AS f1"
        ).first()[0]
        > 0.7
    )
