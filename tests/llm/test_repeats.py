import hashlib
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from tillhouse.llm import queries
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.suffix_sorting import suffix_ranks
from tillhouse.llm.texts import Texts


def expected_removals(texts, length):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"x" * length
        yield [run.span() for run in re.finditer(b"x+", repeat_mask)], bytes(
            b for b, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\xff", b"\0", b"ab" * 15, b"a" * 45]), min_size=1
    ),
    st.integers(8, 50),
)
def test_suffix_ranks_match_naive_sort(parts, depth):
    data = b"".join(parts) + b"z" * depth
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % 2, data[start : start + depth]) for start in starts]
    ranks = suffix_ranks(Texts.of(pa.array([data])), starts, starts % 2, depth)
    sorted_keys = sorted(keys)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


@pytest.mark.parametrize(("length", "bucket_runs"), [(200, 2**15), (200, 3), (9, 5)])
def test_removals_match_brute_force_with_and_without_skewed_anchors(
    spark, length, bucket_runs
):
    rng = random.Random(length)
    passage = generate_text(0, 150) + " é😀"
    excerpts = (
        passage[rng.randrange(400) :][: rng.randrange(150, 700)] for _ in range(59)
    )
    texts = [
        f"{generate_text(seed, 9)}{excerpt}#{seed}"
        for seed, excerpt in enumerate(excerpts, 1)
    ]
    texts += [
        f"{delimiter}{generate_text(size, 60)[:size]}{delimiter}"
        for size in (199, 200, 201)
        for delimiter in "<>"
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "b" * 200,
        "c" * 201,
        "de" * 3000,
        generate_text(70, 50) * 2,
    ]
    texts += [generate_text(71, 50)[:150], generate_text(71, 50)[150:]]
    texts += [
        generate_text(71, 50),
        *[generate_text(72, 80)] * 30,
        *[generate_text(73, 80)] * 2,
        generate_text(74, 80),
        generate_text(75, 80),
    ]
    ids = [*range(len(texts) - 4), 7, 7, None, None]
    docs = spark.createDataFrame(
        list(zip(ids, texts, range(len(texts)))), f"{DOCUMENT_SCHEMA}, digest int"
    )
    rows_by_index = collect_by_id(
        remove_repeats(docs.withColumn("kept", F.lit(0)), length, bucket_runs), "digest"
    )
    actual = [
        (list(map(tuple, rows_by_index[i].removed)), rows_by_index[i].kept)
        for i in range(len(rows_by_index))
    ]
    assert actual == list(expected_removals(texts, length))


def test_finds_repeats_at_end_of_very_long_texts(spark):
    long_text = generate_text(1, 500_000)
    actual = collect_by_id(
        remove_repeats(
            documents(spark, [long_text, f"#{long_text[-250:]}", "a" * 1_000_000])
        )
    )
    spans = [list(map(tuple, actual[doc_id].removed)) for doc_id in range(3)]
    assert spans == [
        [(len(long_text) - 250, len(long_text))],
        [(1, 251)],
        [(0, 1_000_000)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_repeated_passages_job_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    actual = collect_by_id(queries.repeated_passages(spark, sample_dir))
    for doc_id, text, (spans, remaining_bytes) in zip(
        table["doc_id"], table["text"], expected_removals(table["text"], 200)
    ):
        n_bytes = len(text.encode())
        assert actual[doc_id][1:] == (
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
