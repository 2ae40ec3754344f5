import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tillhouse.llm import queries
from tillhouse.llm.convnet import ConvNet, hash_words
from tillhouse.llm.toxicity import (
    ToxicityModel,
    calibrate_thresholds,
    apply_thresholds,
    remove_toxic,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_text_with_words(seed, *extra_words):
    rng = random.Random(seed)
    words = generate_text(seed, 40, vocabulary=200).split()
    for word in extra_words:
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def test_convnet_learns_word_order():
    labels = np.arange(1500) % 2
    texts = hash_words(
        pa.array(
            [
                generate_text_with_words(
                    seed, "grok snarf" if seed % 2 else "snarf grok"
                )
                for seed in range(1500)
            ]
        )
    )
    network = ConvNet().fit(texts[:1200], labels[:1200], prior=0.5)
    assert ((network.scores(texts[1200:]) >= 0.5) == labels[1200:]).mean() > 0.95


def test_scores_full_length_and_edge_case_texts(spark):
    # "Snarf" is a placeholder for a toxic word.
    train_df = documents(
        spark,
        [
            generate_text_with_words(seed, *["snarf"] * 2 * (seed % 5 == 0))
            for seed in range(400)
        ],
    )
    label_rows = [(seed, int(seed % 5 == 0)) for seed in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = ToxicityModel.fit(
        train_df.union(train_df), spark.createDataFrame(label_rows, LABEL_SCHEMA)
    )
    long_text = generate_text(1, 400_000, vocabulary=200)
    texts = [
        generate_text_with_words(1000, "Snarf!", "snarf"),
        long_text,
        f"{long_text} snarf",
        *EDGE_CASE_TEXTS,
    ]
    results = collect_by_id(
        model.score(documents(spark, texts).withColumn("score", F.lit("old")))
    )
    assert (
        results[0].score > 0.5 > results[1].score
        and results[2].score > results[1].score
    )
    assert all(0 <= results[doc_id].score < 0.5 for doc_id in range(3, len(texts)))


def test_weights_are_collected_unchanged_in_small_task_results(spark):
    # The texts and the toxic word are synthetic.
    train_df = documents(
        spark,
        [generate_text_with_words(seed, *["snarf"] * (seed % 2)) for seed in range(20)],
    )
    train_df = train_df.withColumn("toxic", F.col("doc_id") % 2)
    df_class = type(train_df)
    with (
        mock.patch.object(
            df_class, "collect", autospec=True, side_effect=df_class.collect
        ) as mock_collect,
        mock.patch.object(
            df_class, "toArrow", autospec=True, side_effect=df_class.toArrow
        ) as mock_to_arrow,
    ):
        model = ToxicityModel.fit(train_df, train_df)

    result_bytes = []
    for (collected_df,), _ in (
        mock_collect.call_args_list + mock_to_arrow.call_args_list
    ):
        for name in (name for name, dtype in collected_df.dtypes if dtype == "binary"):
            task_sizes_df = collected_df.groupBy(F.spark_partition_id()).agg(
                F.sum(F.length(name)).alias("n_bytes")
            )
            result_bytes += [row.n_bytes for row in task_sizes_df.collect()]
    assert sum(result_bytes) == len(model.weights) and max(result_bytes) <= 2**18

    sample = train_df.orderBy(F.xxhash64("text")).toArrow()
    network = ConvNet().fit(
        hash_words(sample["text"].combine_chunks()),
        sample["toxic"].to_numpy(),
        prior=11 / 23,
    )
    assert np.array_equal(
        np.frombuffer(model.weights, "<f4"), np.frombuffer(network.to_bytes(), "<f4")
    )


@pytest.mark.parametrize("given", [[], [(0, 0), (1, 0)]])
def test_nothing_is_rejected_without_toxic_examples(spark, given):
    docs_df = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"lang": F.lit(None).cast("string"), "rejected": F.lit(True)}
    )
    labels_df = spark.createDataFrame(given, LABEL_SCHEMA)
    assert sorted(remove_toxic(docs_df, labels_df).collect()) == docs_df.collect()
    assert remove_toxic(docs_df.limit(0), labels_df).collect() == []


def test_calibrates_threshold_per_language(spark):
    scores = {"low": (0.1, 0.305), None: (0.695, 0.9), "plain": (0.1, 0.9)}
    rows = [
        (lang, pair[toxic], toxic)
        for lang, pair in scores.items()
        for toxic in (0, 1)
        for _ in range(20)
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*rows, ("rare", 0.2, 0), ("rare", 0.6, 1)])
    ]
    scored_df = spark.createDataFrame(
        rows, "doc_id bigint, lang string, score double, toxic int"
    )
    results = apply_thresholds(
        scored_df, calibrate_thresholds(scored_df, scored_df)
    ).collect()
    assert {row.lang: row.threshold for row in results} == {
        "low": 0.3,
        None: 0.7,
        "plain": 0.5,
        "rare": 0.5,
    }
    assert all(row.rejected == row.toxic for row in results)


def test_held_out_f1_score_exceeds_minimum(spark, largest_dir):
    labels_df = queries.read_table(spark, largest_dir, "labels")
    labelled_df = queries.toxicity_scores(spark, largest_dir).join(labels_df, "doc_id")
    predicted, toxic = np.array(
        labelled_df.where("held_out").select("predicted", "toxic").collect()
    ).T
    assert 2 * (predicted * toxic).sum() / (predicted.sum() + toxic.sum()) > 0.9
