from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import collect_by_id, generate_text
from tillhouse.llm.queries import read_table
from tillhouse.storage.workspace import materialize

PASSAGE = generate_text("benchmark", 20)
# The toxic term and the credential are synthetic test data.
TEXTS = {
    doc_id: generate_text(doc_id, 80, 300) + " snarf" * 3 * (doc_id % 5 == 0)
    for doc_id in range(200)
} | {
    200: generate_text(1, 80, 300),
    201: f"{generate_text(2, 80, 300)} more",
    202: f"{generate_text(202, 80, 300)} {PASSAGE}",
    203: "use password=made_up_for_this_test today",
    204: None,
    205: "",
    206: generate_text(206, 200_000, 300),
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    extra_columns = {"lang": None, "score": "mine", "row": 1, "secrets": 2}
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")} | extra_columns
        for doc_id, text in TEXTS.items()
    ]
    tables = {
        "documents": [*rows, rows[3], rows[4] | {"doc_id": None, "lang": "en"}],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)} for doc_id in range(150)
        ],
        "benchmark": [{"item_id": 1, "text": PASSAGE}],
    }
    for name, table in tables.items():
        pq.write_table(pa.Table.from_pylist(table), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_transforms_documents_and_preserves_schema(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    schema = docs.schema
    expected_id_counts = Counter([*TEXTS, 3, None])
    dropped_ids_by_stage = [range(0, 200, 5), [200, 201, 205, 3, None], [202], []]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs, expected_id_counts = materialize(
            stage(spark, docs, corpus_dir), name
        ), expected_id_counts - Counter(dropped_ids)
        assert (
            docs.schema == schema
            and Counter(row.doc_id for row in docs.collect()) == expected_id_counts
        )
    cleaned_by_id = collect_by_id(docs)
    assert tuple(cleaned_by_id.pop(203)) == (
        203,
        "use <redacted> today",
        20,
        None,
        "mine",
        1,
        2,
    )
    assert all(row.text == TEXTS[doc_id] for doc_id, row in cleaned_by_id.items())
    encoded_by_id = collect_by_id(corpus_pipeline.encode(spark, docs, corpus_dir))
    assert Counter(list(encoded_by_id)) == expected_id_counts and all(
        row.round_trips for row in encoded_by_id.values()
    )


def test_each_stage_handles_empty_input(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").limit(0)
    assert all(
        stage(spark, docs, corpus_dir).collect() == []
        for _, stage in corpus_pipeline.STAGES
    )


def test_pipeline_encodes_most_sample_documents(spark, sample_dir):
    encoded_rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert 120 < len(encoded_rows) < 200 and all(
        row.round_trips for row in encoded_rows
    )
