import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    min_component_ids,
    generate_text,
    words_of,
)
from tests.support import recorded_actions
from tillhouse.llm import queries
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.linking import find_components
from tillhouse.llm.neighbour_descent import NeighbourDescent

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int, node int"


def expected_text_components(ids, texts):
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        or {text or ""}
        for text, words in zip(texts, map(words_of, texts))
    ]
    adjacency = np.array(
        [
            [9 * len(a & b) >= 4 * (len(a) + len(b)) for b in shingle_sets]
            for a in shingle_sets
        ]
    )
    return list(zip(min_component_ids(ids, adjacency), adjacency.sum(axis=1) - 1))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{seed}"
    return " ".join(words)


def expected_vector_components(ids, vectors, labels):
    unit_vectors = np.array(vectors, np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    return list(zip(min_component_ids(ids, adjacency), adjacency.sum(axis=1) - 1))


def link(spark, ids, vectors, labels, descent):
    vectors_df = spark.createDataFrame(
        list(zip(ids, vectors, labels, range(len(ids)))), VECTOR_SCHEMA
    )
    rows_by_node = collect_by_id(
        descent.link(vectors_df.withColumn("kept", F.lit("old"))), "node"
    )
    return [rows_by_node[node] for node in range(len(rows_by_node))]


def test_connected_components_handle_long_paths(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (400, 500), (600, 600)], "node bigint, root bigint"
    )
    assert dict(find_components(edges_df).collect()) == dict.fromkeys(
        range(1, 300), 0
    ) | {500: 400}


@pytest.mark.parametrize("block_members", [768, 7])
def test_clusters_and_link_counts_match_brute_force_regardless_of_block_size(
    spark, block_members
):
    source_words = generate_text(2, 400).split()
    texts = [
        apply_random_edits(generate_text(1, 200), seed, seed % 5) for seed in range(40)
    ]
    texts += [
        " ".join(source_words[start : start + 94]) for start in (0, 10, 20, 30, 41, 51)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, 40)}" for seed in range(100, 140)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "Two words",
        "two, WORDS!",
        "words two",
        *[generate_text(4, 30)] * 50,
        *[generate_text(5, 30)] * 2,
    ]
    texts += [generate_text(6, 30), generate_text(6, 30).upper(), generate_text(7, 30)]
    ids = [*range(len(texts) - 5, 0, -1), 7, 7, None, 900, None]
    docs = spark.createDataFrame(
        list(zip(ids, texts, range(len(texts)))), f"{DOCUMENT_SCHEMA}, blob int"
    )
    actual = collect_by_id(
        JaccardJoin(block_members=block_members).classify(
            docs.withColumn("n_links", F.lit("x"))
        ),
        "blob",
    )
    assert [
        (row.class_id, row.n_links) for _, row in sorted(actual.items())
    ] == expected_text_components(ids, texts)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit(generate_text(1, 80)), "id").alias("text"),
    )
    with recorded_actions(spark) as actions:
        cluster_counts = (
            JaccardJoin()
            .classify(docs)
            .groupBy("class_id", "n_links")
            .count()
            .collect()
        )
    assert list(map(tuple, cluster_counts)) == [(0, 5999, 6000)]
    assert [df.where("NOT core").count() for df in actions if "core" in df.columns] == [
        0,
        0,
    ]


def test_deduplicate_keeps_one_row_per_cluster(spark):
    long_text = generate_text(1, 400_000)
    text = generate_text(2, 100)
    expected_rows = [
        (1, long_text),
        (3, generate_text(3, 100)),
        (5, text),
        (8, None),
        (None, "alone"),
    ]
    duplicate_rows = [
        (2, apply_random_edits(long_text, 0, 500)),
        (5, text),
        (6, apply_random_edits(text, 1, 1)),
        (None, text),
        (9, ""),
    ]
    deduplicated_df = JaccardJoin().deduplicate(
        spark.createDataFrame(
            duplicate_rows + expected_rows, DOCUMENT_SCHEMA
        ).withColumn("key", F.lit(0))
    )
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == [
        (*row, 0) for row in expected_rows
    ]


def test_higher_recall_or_lower_threshold_shortens_prefixes():
    assert (
        JaccardJoin(threshold=0.95).shortest_prefix() > JaccardJoin().shortest_prefix()
    )
    assert JaccardJoin(recall=0.9).shortest_prefix() > JaccardJoin().shortest_prefix()
    with pytest.raises(ValueError):
        JaccardJoin(trees=4).shortest_prefix()


def test_finds_pairs_exactly_at_similarity_threshold(spark):
    word_lists = [generate_text(seed, 104).split() for seed in range(500)]
    texts = [
        " ".join(words[start : start + 94]) for words in word_lists for start in (0, 10)
    ]
    assert JaccardJoin().classify(documents(spark, texts)).where(
        "n_links = 1"
    ).count() == len(texts)


def test_shingle_similarity_job_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    actual = collect_by_id(queries.shingle_similarity_classes(spark, sample_dir))
    assert [
        actual[doc_id][1:] for doc_id in table["doc_id"]
    ] == expected_text_components(table["doc_id"], table["text"])


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(600, 24))
    cluster_specs = [
        (base_vectors[0], 300, 0.12),
        (base_vectors[1], 40, 0.05),
        (base_vectors[2], 100, 0),
    ]
    arc = [
        np.cos(angle) * base_vectors[3] + np.sin(angle) * base_vectors[4]
        for angle in np.arange(0, 3, 0.12)
    ]
    noisy_copies = base_vectors[5:300] + 0.2 * rng.normal(size=(295, 24))
    vectors = np.vstack(
        [
            base_vectors,
            noisy_copies,
            arc,
            *(
                centre + std * rng.normal(size=(n, 24))
                for centre, n, std in cluster_specs
            ),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.1).astype(int).tolist()
    actual = link(
        spark, ids, vectors.tolist(), labels, NeighbourDescent(block_members=100)
    )
    assert [
        (row.component_id, row.n_links) for row in actual
    ] == expected_vector_components(ids, vectors, labels)
    assert all(
        row.kept == (row.vec_id == row.component_id) and row.audited_recall == 1
        for row in actual
    )


def test_dense_cluster_and_outliers_match_brute_force_without_core_neighbour_lists(
    spark,
):
    rng = np.random.default_rng(2)
    noise_std = np.repeat([0.03, 0.2, 9], [1500, 100, 200])[:, None]
    vectors = 1 + noise_std * rng.normal(size=(1800, 32))
    ids = range(1800)
    labels = [0] * 1800
    with recorded_actions(spark) as actions:
        actual = link(
            spark, ids, vectors.tolist(), labels, NeighbourDescent(block_members=100)
        )
    assert [
        (row.component_id, row.n_links) for row in actual
    ] == expected_vector_components(ids, vectors, labels)
    assert next(df for df in actions if "nearest" in df.columns).count() < 400


def make_close_cluster_pairs(n_pairs, cluster_size):
    """Generate cluster pairs that cycle through fully linked, partly linked and just below the similarity threshold."""
    rng, clusters = np.random.default_rng(3), []
    for cosine in np.resize([0.9805, 0.98, 0.9795], n_pairs):
        first_centre, orthogonal = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        second_centre = cosine * first_centre + np.sqrt(1 - cosine**2) * orthogonal
        clusters += [
            centre + 1e-4 * rng.normal(size=(cluster_size, 32))
            for centre in (first_centre, second_centre)
        ]
    return np.vstack([*clusters, clusters[0][:5]])


@pytest.mark.parametrize(
    ("pairs", "size", "options"),
    [
        (1, 70, {}),
        (1, 250, {"block_members": 100}),
        (9, 70, {"trees_per_pass": 1, "block_members": 50}),
    ],
    ids=["full lists", "floods", "many groups"],
)
def test_links_between_dense_clusters_match_brute_force(spark, pairs, size, options):
    vectors = make_close_cluster_pairs(pairs, size)
    ids = range(len(vectors))
    labels = [0] * len(vectors)
    actual = link(spark, ids, vectors.tolist(), labels, NeighbourDescent(**options))
    assert [
        (row.component_id, row.n_links) for row in actual
    ] == expected_vector_components(ids, vectors, labels)
    assert actual[0].audited_recall == 1


def test_audited_recall_equals_fraction_of_true_links_found(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack(
        [
            rng.normal(size=(500, 4)),
            1 + 1e-3 * rng.normal(size=(300, 4)),
            np.ones((9, 4)),
        ]
    )
    ids = range(len(vectors))
    labels = [0] * len(vectors)
    low_recall_descent = NeighbourDescent(
        trees_per_pass=1, leaf_size=2, most_passes=1, block_members=100
    )
    actual = link(spark, ids, vectors.tolist(), labels, low_recall_descent)
    distinct_indices = np.unique(vectors, axis=0, return_index=True)[1]
    expected = expected_vector_components(ids, vectors, labels)
    recall = sum(actual[i].n_links for i in distinct_indices) / sum(
        expected[i][1] for i in distinct_indices
    )
    assert recall < 1 and actual[0].audited_recall == pytest.approx(recall)


def test_neighbour_join_improves_recall_with_small_leaves(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 4)).tolist()
    low_recall_options = {"trees_per_pass": 1, "leaf_size": 2, "most_passes": 3}

    def compute_miss_rate(joined_neighbours):
        descent = NeighbourDescent(
            joined_neighbours=joined_neighbours, **low_recall_options
        )
        return (
            1 - link(spark, range(1500), vectors, [0] * 1500, descent)[0].audited_recall
        )

    assert compute_miss_rate(8) < 0.7 * compute_miss_rate(0)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    vectors = [
        *invalid_vectors,
        [1.0, 1.0],
        [1.0, 1.0],
        [1.0, 1.0, 0.0],
        [1.0, 1.0],
        [1.0, 1.0],
        [3e38, 3e38],
    ]
    ids = [*range(15), 20, 20, None]
    labels = [1] * 12 + [None, None] + [1] * 4
    actual = link(spark, ids, vectors, labels, NeighbourDescent())
    assert [(row.component_id, row.n_links) for row in actual] == [
        (vec_id, 0) for vec_id in range(15)
    ] + [(20, 2)] * 3


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().classify(documents(spark, [])).collect() == []
    assert link(spark, [], [], [], NeighbourDescent()) == []
