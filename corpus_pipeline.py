"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, secret redaction, tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the corpus tables.
Every stage except the last preserves its input columns. Null and empty texts are treated as duplicates of each other
and produce no tokens. Rows with the same ID and text are deduplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import remove_contaminated_documents
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.queries import load_multilingual_bpe, read_table
from tillhouse.llm.secret_scans import redact, scan_secrets
from tillhouse.llm.tasks import text_or_empty
from tillhouse.llm.toxicity import remove_toxic
from tillhouse.storage.workspace import materialize, new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``labels`` and drop documents scoring at or above their language's threshold."""
    return remove_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near-duplicates."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table."""
    return remove_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and update ``n_chars``. No documents are dropped."""
    scanned_df = scan_secrets(
        docs.select("text", F.struct("*").alias("row")), new_workspace(spark, "ledger")
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return redact(scanned_df).select(updated_row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token IDs decode back to the original text."""
    encoded_df = load_multilingual_bpe().round_trip(docs)
    round_trips = F.col("decoded") == text_or_empty().cast("binary")
    return encoded_df.select(
        "doc_id", "token_ids", "n_tokens", round_trips.alias("round_trips")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
