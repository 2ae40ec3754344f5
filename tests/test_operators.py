"""Compare the generic operators with brute-force results on random rows with nulls, ties and one hot key."""

import random
from collections import Counter
from itertools import accumulate, combinations
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, make_df
from tillhouse.operators import overlap
from tillhouse.operators.graphs import connected_components, resolve_roots
from tillhouse.operators.joins import join_contains, join_on_key_spine
from tillhouse.operators.overlap import find_frequent_pairs
from tillhouse.operators.ranking import join_as_of, rank_globally
from tillhouse.operators.sharding import gather


@pytest.fixture
def chance():
    return random.Random(7)


def test_join_contains_matches_literal_substrings_of_any_length(spark, chance):
    def generate_strings(count, max_length):
        lengths = (chance.randint(1, max_length) for _ in range(count))
        return [
            None,
            "",
            *(
                "".join(chance.choices("1%_é", [9, 1, 1, 1], k=length))
                for length in lengths
            ),
        ]

    substrings = generate_strings(80, 9)
    texts = generate_strings(30, 14)
    facts = make_df(spark, "part string", zip(substrings))
    lookup = make_df(spark, "whole string", zip(texts))
    expected = [
        (substring, text)
        for substring in substrings
        for text in texts
        if None not in (substring, text) and substring in text
    ]
    assert any(len(substring) > 6 for substring, _ in expected)
    assert to_multiset(join_contains(facts, lookup, "part", "whole")) == to_multiset(
        expected
    )


def test_key_spine_join_matches_full_outer_join(spark, chance):
    left, right = (
        make_df(
            spark,
            f"key int, {name} int",
            [(chance.choice([None, *range(25)]), index) for index in range(30)],
        )
        for name in ("a", "b")
    )
    assert to_multiset(join_on_key_spine(left, right, ["key"])) == to_multiset(
        left.join(right, "key", "full")
    )


def test_as_of_join_selects_top_ranked_effective_version(spark, chance):
    versions = [
        (chance.choice("aaabc"), chance.randrange(20), chance.randrange(99))
        for _ in range(40)
    ]
    requests = [(chance.choice("abcd"), chance.randrange(-2, 22)) for _ in range(60)]

    def find_best_version(key, as_of):
        return min(
            (
                (rank, valid_from)
                for k, valid_from, rank in versions
                if k == key and valid_from <= as_of
            ),
            default=(None, None),
        )

    expected = {(*request, *find_best_version(*request)) for request in requests}
    requests_df = make_df(spark, "key string, at int", requests)
    versions_df = make_df(spark, "key string, since int, rank int", versions)
    joined = join_as_of(
        requests_df, versions_df, ["key"], "at", "since", ["rank", "since"]
    )
    assert to_multiset(joined, "key", "at", "rank", "since") == to_multiset(expected)


def test_as_of_join_handles_ties_nulls_and_duplicates(spark):
    versions = [
        ("a", 1, 5, "y"),
        ("a", 1, 5, "x"),
        ("a", 1, 5, "x"),
        ("a", 3, None, None),
        (None, None, 7, "z"),
    ]
    requests = [
        ("a", None),
        ("a", 0),
        ("a", 2),
        ("a", 2),
        ("a", 3),
        (None, None),
        (None, 1),
        ("b", 9),
    ]
    requests_df = make_df(spark, "key string, at int", requests)
    versions_df = make_df(
        spark, "key string, since int, rank int, note string", versions
    )
    unmatched = [
        (*request, None, None, None) for request in [("a", None), ("a", 0), ("b", 9)]
    ]
    matched = [
        ("a", 2, 1, 5, "x"),
        ("a", 3, 3, None, None),
        (None, None, None, 7, "z"),
        (None, 1, None, 7, "z"),
    ]
    assert to_multiset(
        join_as_of(requests_df, versions_df, ["key"], "at", "since", ["rank"])
    ) == to_multiset(unmatched + matched)
    assert (
        join_as_of(requests_df, versions_df.limit(0), ["key"], "at", "since", ["rank"])
        .where("rank IS NULL")
        .count()
        == 7
    )


def test_ranks_globally_across_range_partitions(spark, configure, chance):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (name, chance.choice([5, 5, 5, chance.randrange(100)])) for name in range(500)
    ]
    ordered = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(amount for _, amount in ordered))
    expected = [
        (*row, rank, running_totals[rank - 1], running_totals[-1])
        for rank, row in enumerate(ordered, 1)
    ]
    ranked = rank_globally(
        make_df(spark, "name int, amount int", rows),
        [F.desc("amount"), "name"],
        "amount",
    )
    assert len(ranked.inputFiles()) == 8
    assert to_multiset(ranked) == to_multiset(expected)


def test_resolve_roots_handles_long_chains_and_cycles(spark, chance):
    parents = {node: node - 1 for node in range(1, 300)} | {
        300: 300,
        301: 302,
        302: 303,
        303: 301,
    }
    parents |= {
        node: chance.choice([7, chance.randrange(node)]) for node in range(304, 600)
    }

    def walk_to_root(start):
        node, path = start, []
        while node in parents:
            if node in path:
                return start, None, None, None
            path.append(node)
            node = parents[node]
        return start, node, len(path), sum(path)

    edges = make_df(
        spark,
        "node int, parent int, weight bigint",
        [(n, p, n) for n, p in parents.items()],
    )
    assert to_multiset(resolve_roots(edges)) == to_multiset(map(walk_to_root, parents))


def test_connected_components_of_path_star_and_cycle_graphs(spark, chance):
    path = chance.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 299) for leaf in range(200, 299)),
        (301, 302),
        (302, 300),
        (300, 301),
        (9, 9),
    ]
    expected = [
        (node, root)
        for root, end in ((0, 200), (200, 300), (300, 303))
        for node in range(root + 1, end)
    ]
    assert to_multiset(
        connected_components(make_df(spark, "a int, b int", edges))
    ) == to_multiset(expected)


def test_frequent_pairs_are_exact_with_several_large_sets(spark, chance):
    sets = [
        set(chance.sample(range(60), size))
        for size in [50, 40, 40, *(chance.randint(1, 5) for _ in range(80))]
    ]
    pair_counts = Counter(
        pair for members in sets for pair in combinations(sorted(members), 2)
    )
    member_counts = Counter(member for members in sets for member in members)
    expected = [
        (a, b, count, member_counts[a], member_counts[b], len(sets))
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    rows = [
        (member, str(set_id))
        for set_id, members in enumerate(sets)
        for member in members
    ]
    assert to_multiset(
        find_frequent_pairs(make_df(spark, "member int, set string", rows + rows[:30]))
    ) == to_multiset(expected)


def test_set_containing_all_members_is_not_exploded_into_pairs(spark):
    members = spark.range(200_000).select(F.col("id").alias("member"))
    two_member_sets = members.withColumn("set", F.expr("string(member div 2)"))
    pairs = find_frequent_pairs(
        two_member_sets.unionByName(members.withColumn("set", F.lit("everything")))
    )
    assert to_multiset(
        pairs.groupBy(F.col("b") - F.col("a"), "together").count()
    ) == to_multiset([(1, 2, 100_000)])


def test_two_large_sets_are_paired_in_blocks_across_partitions(spark):
    memberships = spark.range(1200).selectExpr("id div 2 AS member", "id % 2 AS set")
    with mock.patch.object(overlap, "gather", wraps=gather) as gather_spy:
        assert to_multiset(
            find_frequent_pairs(memberships, block_members=50)
            .groupBy("together")
            .count()
        ) == to_multiset([(2, 179_700)])
    partition_sizes = (
        gather(*gather_spy.call_args.args)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        max(row["count"] for row in partition_sizes)
        < sum(row["count"] for row in partition_sizes) / 4
    )
