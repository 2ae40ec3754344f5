import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    words_of,
)
from tillhouse.llm import queries
from tillhouse.llm.decontamination import (
    _WindowIndex,
    find_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from tillhouse.llm.texts import Words

BENCHMARK_SCHEMA = "item_id bigint, text string"


def build_window_index(items):
    window_index = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, bool(words))):
            window_index.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    return window_index


def expected_hits(text, window_index):
    words, hit_positions, item_ids = words_of(text), set(), set()
    for length in set(map(len, window_index)):
        for start in range(len(words) - length + 1):
            if matched_ids := window_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                item_ids |= matched_ids
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 250])
def test_hits_match_brute_force_regardless_of_broadcast_size(spark, broadcast_bytes):
    passage = generate_text(1, 30)
    rng = random.Random(0)
    items = [
        (9, passage),
        (10, passage),
        (10, "Ab, cd"),
        (None, "cd ef"),
        (3, "É"),
        (4, None),
        (5, "?!"),
        (6, "ef"),
    ]
    texts = [
        " ".join(rng.choices(["AB", "cd", "ef;", "é", "É", "x", "\n"], k=12))
        for _ in range(100)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ab",
        "cd",
        passage[:55],
        passage.upper(),
        f"{generate_text(2, 300_000)} {passage[:90]}",
    ]
    docs = documents(spark, texts).withColumns(
        {"spans": F.lit(1), "item_id": F.lit("mine")}
    )
    actual = collect_by_id(
        find_contamination(
            docs,
            spark.createDataFrame(items, BENCHMARK_SCHEMA),
            broadcast_bytes=broadcast_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == expected_hits(
            text, build_window_index(items)
        )
        assert (row.contaminated, row.item_id) == (row.n_hit > 0, "mine")


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
    )
    window_index = _WindowIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 10
    )
    assert window_index.scan(pa.array(["x y z", "c d"])).field(
        "item_ids"
    ).to_pylist() == [[], ["2"]]


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = spark.createDataFrame([(1, "red fox")], BENCHMARK_SCHEMA)
    clean_rows = [(None, None), (2, "red hen"), (2, "red hen")]
    docs = spark.createDataFrame(
        [(1, "Où: RED, fox red fox! End red fox"), *clean_rows], DOCUMENT_SCHEMA
    )
    assert (
        list(map(tuple, remove_contaminated_documents(docs, benchmark_df).collect()))
        == clean_rows
    )
    assert list(
        map(tuple, remove_contaminated_spans(docs, benchmark_df).collect())
    ) == [(1, "Où: ! End "), *clean_rows]
    assert (
        remove_contaminated_documents(
            docs.withColumn("row", F.lit(1)), benchmark_df.limit(0)
        ).count()
        == 4
    )
    assert remove_contaminated_documents(docs.limit(0), benchmark_df).count() == 0


def test_contamination_job_matches_brute_force(spark, larger_dir):
    items = pq.read_table(f"{larger_dir}/benchmark.parquet").to_pylist()
    window_index = build_window_index((item["item_id"], item["text"]) for item in items)
    actual = collect_by_id(queries.benchmark_contamination(spark, larger_dir))
    assert any(row.contaminated for row in actual.values())
    for row in pq.read_table(f"{larger_dir}/documents.parquet").to_pylist():
        n_words, n_hit, item_ids = expected_hits(row["text"], window_index)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[row["doc_id"]][1:] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )
