"""Toxicity scoring with a convolutional classifier, and document filtering with per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.convnet import ConvNet, hash_words
from tillhouse.llm.tasks import (
    bounded_batches,
    map_column,
    share,
    text_or_empty,
    temp_column_name,
)
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.storage.workspace import materialize

DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100
_WEIGHT_CHUNKS = 64


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier, stored as serialized ``weights`` whose size is independent of the corpus."""

    weights: bytes

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        examples_per_label: int = 6000,
        sample_bytes: int = 48 * 2**20,
    ) -> ToxicityModel:
        """Train on a sample capped at ``examples_per_label`` distinct texts per label and ``sample_bytes`` in total.

        Texts larger than 1/64 of ``sample_bytes`` are excluded so that no single text dominates the sample.
        ``labels`` has ``doc_id`` and ``toxic``. Rows with nulls are ignored; an id is toxic if any of its labels is.
        Unless both classes are present, every text gets the same score.
        """
        doc_labels = _verdicts(labels)
        counts = dict(doc_labels.groupBy("toxic").count().collect())
        prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 3)
        by_label = (doc_labels.where(F.col("toxic") == label) for label in (0, 1))
        sampled_ids = union_by_name(
            *(
                ids.orderBy(F.xxhash64("doc_id")).limit(examples_per_label)
                for ids in by_label
            )
        )
        examples = documents.select("doc_id", text_or_empty().alias("text")).join(
            F.broadcast(sampled_ids), "doc_id"
        )
        examples = examples.where(F.octet_length("text") <= sample_bytes // 64)
        examples = materialize(
            examples.select(
                F.xxhash64("text").alias("draw"), "text", "toxic"
            ).distinct(),
            "sample",
        )

        sizes = (
            examples.select("draw", F.octet_length("text"))
            .orderBy("draw")
            .limit(2 * examples_per_label)
            .toArrow()
        )
        text_hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes[1].to_numpy(), dtype=np.int64) <= sample_bytes
        ]
        if len(text_hashes) == 0:
            return cls(ConvNet().fit([], np.zeros(0), prior).to_bytes())
        sample = examples.where(F.col("draw") <= int(text_hashes[-1]))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashed_texts, targets = [], []
            for batch in bounded_batches(batches, "text"):
                hashed_texts += hash_words(batch["text"])
                targets += batch["toxic"].to_pylist()
            yield _split_weights(
                ConvNet().fit(hashed_texts, np.array(targets), prior).to_bytes()
            )

        chunks = (
            sample.coalesce(1)
            .sortWithinPartitions("draw", "toxic")
            .mapInArrow(train, "start bigint, data binary")
        )
        return cls(_collect_weights(chunks))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, based only on the full text. Null and empty texts are scored too."""
        get_model = share(
            documents.sparkSession, partial(ConvNet.from_bytes, self.weights)
        )
        score = map_column(
            lambda texts: pa.array(get_model().scores(hash_words(texts))),
            text_or_empty(),
            "double",
        )
        return documents.withColumn("score", score)


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return the ``threshold`` for each ``lang`` that maximizes F1 over all its labelled documents.

    Ties go to the threshold closest to the default. Languages with under ``min_examples`` of either label are omitted.
    """
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    labelled = skew_join(
        scored.select("doc_id", "lang", score_bin), _verdicts(labels), ["doc_id"]
    )
    counts = labelled.groupBy("lang", "step").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("all")
    )
    candidates = counts.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )

    def count_flagged(count_col: str) -> Column:
        return F.sum(
            F.when(F.col("step") >= F.col("cut"), F.col(count_col)).otherwise(0)
        )

    f1 = F.try_divide(2 * count_flagged("toxic"), count_flagged("all") + F.sum("toxic"))
    minority_count = F.least(F.sum("toxic"), F.sum(F.col("all") - F.col("toxic")))
    metrics = candidates.groupBy(
        "lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold")
    )
    metrics = metrics.agg(f1.alias("f1"), minority_count.alias("examples")).where(
        F.col("examples") >= min_examples
    )
    best = F.max(
        F.struct("f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold")
    )
    return materialize(
        metrics.groupBy("lang").agg(best["threshold"].alias("threshold")), "thresholds"
    )


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the per-language ``threshold`` (default 0.5) and a ``rejected`` flag. The join on ``lang`` is null-safe."""
    temp_col = temp_column_name()
    joined = skew_join(
        scored,
        thresholds.withColumnRenamed("threshold", temp_col),
        ["lang"],
        "left",
        null_safe=True,
    )
    threshold = F.coalesce(temp_col, F.lit(DEFAULT_THRESHOLD))
    return joined.withColumns(
        {"threshold": threshold, "rejected": F.col("score") >= threshold}
    ).drop(temp_col)


def remove_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a model, calibrate its thresholds and filter out toxic documents, preserving the input columns.

    Documents are scored twice, which is cheaper than shuffling or materializing their texts.
    """
    packed = documents.select("doc_id", "lang", "text", F.struct("*").alias("row"))
    scored = ToxicityModel.fit(documents, labels).score(packed)
    return (
        apply_thresholds(scored, calibrate_thresholds(scored, labels))
        .where(~F.col("rejected"))
        .select("row.*")
    )


def _verdicts(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _split_weights(weights: bytes) -> pa.RecordBatch:
    chunk_size = -(-len(weights) // _WEIGHT_CHUNKS)
    offsets = range(0, len(weights), chunk_size)
    return pa.record_batch(
        {
            "start": offsets,
            "data": [weights[offset : offset + chunk_size] for offset in offsets],
        }
    )


def _collect_weights(chunks: DataFrame) -> bytes:
    """Collect the weights to the driver using one task per chunk.

    Spark copies a task result several times on its way to Python. Collected as a single result, the weights would need
    ten times their size in driver heap at once, whereas Arrow batches are streamed as each task finishes.
    """
    return b"".join(
        chunks.repartition(_WEIGHT_CHUNKS)
        .toArrow()
        .sort_by("start")["data"]
        .to_pylist()
    )
