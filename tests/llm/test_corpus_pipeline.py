from collections import Counter

import pytest

import corpus_pipeline
from specyard.storage import files
from specyard.storage.scratch import materialize
from tests.llm.support import make_corpus, edge_case_rows, generate_text
from tests.support import to_sorted_tuples, values

COLUMNS = "doc_id bigint, text string, source string"


def document(number):
    """Build a document row, alternating between two sources. Every fifth contains the synthetic insult "zork"."""
    return (
        number,
        generate_text(number, 60) + (" zork." if number % 5 == 0 else "."),
        "ab"[number % 2],
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = make_corpus(spark, map(document, range(100, 300)), COLUMNS)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_every_stage_transforms_edge_case_rows(spark, tables):
    rows = [
        *((doc_id, text, None) for doc_id, text in edge_case_rows()),
        *map(document, range(1000, 1010)),
    ]
    rows += [
        (2001, document(1001)[1], "a"),
        (2002, f"{document(1002)[1].upper()} more", "a"),
    ]
    docs = make_corpus(spark, rows, COLUMNS)
    id_counts = [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == make_corpus(spark, [], COLUMNS).columns
        docs = materialize(stage(spark, docs, tables))
        id_counts.append(Counter(values(docs, "doc_id")))

    dropped_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts[:3], id_counts[1:4], strict=True)
    ]
    assert dropped_ids == [[1000, 1005], [0, 50, 1001], [2002]]
    # The long document makes its source so large that the other two sources are upsampled 3x.
    assert {
        doc_id: count for doc_id, count in id_counts[4].items() if (doc_id or 0) >= 1000
    } == dict.fromkeys([1003, 1002, 1004, 1006, 1007, 1008, 1009, 2001], 3)
    assert id_counts[5] == id_counts[4] and set(values(docs, "round_trip")) == {True}


def test_pipeline_end_to_end(spark, tables):
    encoded = to_sorted_tuples(
        corpus_pipeline.run(spark, tables), "doc_id", "round_trip"
    )
    assert all(doc_id % 5 and round_trip for doc_id, round_trip in encoded)
    assert Counter(doc_id % 2 for doc_id, _ in encoded) == {
        0: round(160 * 5 / 7),
        1: round(160 * 2 / 7),
    }


def test_deletes_intermediate_output_after_next_stage_and_preserves_input(
    spark, tables, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def track_input_files(spark, docs, _):
        input_paths.append(docs.inputFiles()[0])
        exists_by_stage.append([files.exists(spark, path) for path in input_paths])
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("note_files", track_input_files)] * 4
    )
    assert corpus_pipeline.run(spark, tables).count() == 200
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [files.exists(spark, path) for path in input_paths] == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_handles_empty_input(spark, tables, stage):
    assert stage(spark, make_corpus(spark, [], COLUMNS), tables).count() == 0
