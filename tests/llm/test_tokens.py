import base64
import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from tillhouse.llm import queries, range_coder
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.length_histogram import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tillhouse.llm.pretokens import SPLIT_PATTERN, CachingEncoder, vocabulary_path
from tillhouse.llm.token_files import read_token_files, write_token_files

TEXTS = [*EDGE_CASE_TEXTS, generate_text(1, 400_000), "z" * 5000, EDGE_CASE_TEXTS[4]]


@pytest.fixture(scope="module")
def by_rank():
    lines = (
        Path(vocabulary_path(queries.MULTILINGUAL_RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def file_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        queries.EOS_TOKEN_ID,
    ]


def write(rows, folder, **options):
    write_token_files(
        rows,
        str(folder),
        vocabulary_path(queries.TOKENIZER_FILE),
        queries.EOS_TOKEN_ID,
        **options,
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, by_rank):
    bpe = queries.load_multilingual_bpe()
    docs = documents(spark, TEXTS).withColumns(
        {"token_ids": F.lit("old"), "decoded": F.lit(1), "other": F.lit(2)}
    )
    actual = collect_by_id(bpe.decode(bpe.encode(docs)))
    for doc_id, text in enumerate(TEXTS):
        assert actual[doc_id].token_ids == by_rank(text or "")
        assert (actual[doc_id].decoded, actual[doc_id].other) == (
            (text or "").encode(),
            2,
        )
    assert (
        collect_by_id(bpe.round_trip(docs)) == actual
        and bpe.round_trip(docs.limit(0)).count() == 0
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t\r'sStlé.,!-1ßà日\x1c\x85\xa0\u0485\u1680\u2003\u205f\u3000"),
        min_size=1,
    )
)
def test_chunking_preserves_token_ids(by_rank, texts):
    def encode_chunks(chunks):
        return [
            np.array(by_rank(chunk.decode()), np.int32).tobytes() for chunk in chunks
        ]

    encoder = CachingEncoder(encode_chunks, cache_bytes=500)
    encoder.encode(pa.array(texts[:1], pa.string()))
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(by_rank, texts))


def test_token_unreachable_by_merges_only_matches_whole_pretoken(spark):
    bpe = ByteBpe.from_ranks(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"aa": 257}
    )
    actual = collect_by_id(bpe.encode(documents(spark, ["abc", "abcd", "aaa"])))
    assert [actual[doc_id].token_ids for doc_id in range(3)] == [
        [256],
        list(b"abcd"),
        [257, 97],
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError):
        ByteBpe.from_ranks({b"a": 0})


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(spark, sample_dir, by_rank):
    actual = collect_by_id(queries.byte_bpe_round_trip(spark, sample_dir))
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = by_rank(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        assert tuple(actual[row["doc_id"]]) == (row["doc_id"], len(ids), *digests)


@pytest.mark.parametrize("count", [0, 1, 2, 511, 513, 40_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 300, range_coder.MAX_VOCABULARY_SIZE])
def test_range_coder_round_trips_token_ids(count, vocabulary):
    ids = np.random.default_rng(count).integers(vocabulary, size=count)
    assert (
        range_coder.decode(
            range_coder.encode(ids, vocabulary), count, vocabulary
        ).tolist()
        == ids.tolist()
    )


def test_each_context_order_improves_compression():
    rng, count = np.random.default_rng(0), 200_000
    # Use a prime period so the coder's lanes start at different offsets and benefit from shared context statistics.
    cyclic_ids = np.resize(rng.permutation(251), count)
    recurrence_ids = [1, 2]
    while len(recurrence_ids) < count:
        recurrence_ids.append((recurrence_ids[-1] + 3 * recurrence_ids[-2]) % 61)
    skewed_ids = rng.choice([7, 4000, 50_000, 9], count)
    bits_per_token = [
        8 * len(range_coder.encode(np.array(ids), 50_257)) / count
        for ids in (skewed_ids, cyclic_ids, recurrence_ids)
    ]
    assert bits_per_token[0] < 2.7 and bits_per_token[1] < 0.5 and bits_per_token[2] < 1


def test_token_files_store_edge_case_and_duplicate_rows_in_id_order(
    spark, tmp_path, file_ids
):
    rows = [(100 - i, text) for i, text in enumerate(TEXTS)] + [
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
    ]
    write(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumn("tie", F.lit("x")),
        tmp_path,
        block_ids=20,
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    offset = 0
    for row, (doc_id, text) in zip(
        actual, sorted(rows, key=lambda row: row[0] or 0), strict=True
    ):
        ids = file_ids(text)
        assert tuple(row) == (
            doc_id,
            offset,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
            ids,
        )
        offset += len(ids)


def test_token_file_job_reads_back_every_document(spark, sample_dir, file_ids):
    actual = collect_by_id(queries.range_coded_tokens(spark, sample_dir))
    offset = 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(file_ids(row["text"]), "<u4")
        assert tuple(actual[row["doc_id"]]) == (
            row["doc_id"],
            offset,
            len(ids),
            zlib.crc32(ids),
        )
        offset += len(ids)


def test_empty_input_produces_no_tokens(spark, tmp_path):
    write(documents(spark, []), tmp_path)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_corrupt_block_raises_on_read(spark, tmp_path):
    write(documents(spark, [generate_text(2, 100)]), tmp_path)
    (shard,) = tmp_path.glob("shards/*.tok")
    # Flip one bit to simulate data corruption.
    content = bytearray(shard.read_bytes())
    content[-9] ^= 1
    shard.write_bytes(content)
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_length_histogram_computes_totals_quantiles_and_truncation(spark):
    input_lengths = [None, 0, 5, 5, 5, 1023, 1024, 1025, 70_000, 2_000_000_000]
    lengths = np.array([length or 0 for length in input_lengths])
    token_counts_df = spark.createDataFrame(
        [(length, "x") for length in input_lengths], "n_tokens int, band string"
    )
    histogram_df = length_histogram(token_counts_df)
    for limit, row in collect_by_id(histogram_df, "n_tokens").items():
        assert (row.n_documents, row.documents_at_least) == (
            (lengths == limit).sum(),
            (lengths >= limit).sum(),
        )
        assert (row.truncated_tokens, row.total_tokens) == (
            np.minimum(lengths, limit).sum(),
            lengths.sum(),
        )
        assert row.quantile == (lengths <= limit).mean()
    limits = [0, 3, 5, 1024, 2048, 2**40]
    expected = [
        (limit, np.minimum(lengths, limit).sum(), (lengths > limit).sum())
        for limit in limits
    ]
    assert (
        sorted(map(tuple, truncated_totals(histogram_df, limits).collect())) == expected
    )
    assert dict(length_quantiles(histogram_df, [0, 0.3, 0.7, 1]).collect()) == {
        0: 0,
        0.3: 5,
        0.7: 1024,
        1: lengths[-1],
    }
    assert length_histogram(token_counts_df.limit(0)).count() == 0


def test_token_counts_match_encoded_lengths(spark, by_rank):
    histogram_rows = length_histogram(
        queries.load_multilingual_bpe().count(documents(spark, TEXTS))
    ).collect()
    token_counts = sorted(
        row.n_tokens for row in histogram_rows for _ in range(row.n_documents)
    )
    assert token_counts == sorted(len(by_rank(text or "")) for text in TEXTS)
