"""Predefined corpus jobs. Each takes a SparkSession and the corpus data directory, and returns a DataFrame.

For operators with large outputs, the job returns counts and digests that can be used to compare runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.length_histogram import length_histogram
from tillhouse.llm.neighbour_descent import NeighbourDescent
from tillhouse.llm.page_differencing import extract_main_text
from tillhouse.llm.pretokens import vocabulary_path
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.secret_scans import BASE_RULES, scan_secrets
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    calibrate_thresholds,
    apply_thresholds,
)
from tillhouse.storage.workspace import materialize, new_workspace

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_multilingual_bpe(tokenizer_dir: str | None = None) -> ByteBpe:
    return ByteBpe.from_file(vocabulary_path(MULTILINGUAL_RANKS_FILE, tokenizer_dir))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return (
        load_multilingual_bpe(tokenizer_dir)
        .round_trip(read_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            "n_tokens",
            _digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def range_coded_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to compressed token files, then read back each document's location, length and checksum."""
    tokens_dir = output_dir or new_workspace(spark, "tokens")
    tokenizer_file = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        tokens_dir,
        tokenizer_file,
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, tokens_dir, with_ids=False)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 200-byte substring that is duplicated in the corpus."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_ledger_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan each document for credentials. Reuse the same ``ledger_dir`` across runs to scan incrementally."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        read_table(spark, data_dir, "documents"),
        ledger_dir or new_workspace(spark, "ledger"),
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _digest(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.98 and flag one representative per connected component."""
    linked_df = NeighbourDescent().link(read_table(spark, data_dir, "embeddings"))
    return linked_df.select(
        "vec_id", "n_links", "component_id", "kept", "audited_recall"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and summarize the matching items."""
    documents_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents_df, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of about 20% of document ids for evaluation.

    ``predicted`` uses a fixed threshold of 0.5, while ``rejected`` uses the per-language ``threshold``.
    """
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    documents_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels").where(~is_held_out)
    scored_docs_df = ToxicityModel.fit(documents_df, labels_df).score(documents_df)
    scores_df = materialize(scored_docs_df.select("doc_id", "lang", "score"), "scores")
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    return apply_thresholds(
        scores_df, calibrate_thresholds(scores_df, labels_df)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def shingle_similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and link count, using Jaccard similarity >= 0.8 on 5-word shingles."""
    return (
        JaccardJoin()
        .classify(read_table(spark, data_dir, "documents"))
        .select("doc_id", "class_id", "n_links")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", "n_chars", "neighbour", "n_shared_lines"
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each distinct document token count, with its quantile and the tokens retained at that context length."""
    return length_histogram(
        load_multilingual_bpe(tokenizer_dir).count(
            read_table(spark, data_dir, "documents")
        )
    )


def _digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
