import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import to_multiset, make_df
from tillhouse.operators import merge
from tillhouse.operators.projections import conform_by_name, conform_by_position


def versions(spark, label, keys):
    return make_df(spark, "key string, label string", [(key, label) for key in keys])


def test_replace_by_key_keeps_null_keys_unless_null_safe(spark):
    target = versions(spark, "old", ["a", "a", "b", None])
    batch = versions(spark, "new", ["a", "a", None])
    expected = [("b", "old"), ("a", "new"), ("a", "new"), (None, "new")]
    assert to_multiset(merge.replace_by_key(target, batch, ["key"])) == to_multiset(
        [*expected, (None, "old")]
    )
    assert to_multiset(
        merge.replace_by_key(target, batch, ["key"], null_safe=True)
    ) == to_multiset(expected)
    assert to_multiset(
        merge.replace_by_key_distinct(target, batch, ["key"], null_safe=True)
    ) == to_multiset(set(expected))


def test_replace_by_date_range_deletes_in_range_dates_missing_from_batch(spark):
    target = versions(
        spark,
        "old",
        ["1.1.2021", "2.1.2021", "03.01.2021", "4.1.2021", "5.1.2021", "00.00.0000"],
    )
    merged = merge.replace_by_date_range(
        target, versions(spark, "new", ["2.1.2021", "4.1.2021", None]), "key"
    )
    assert to_multiset(merged.where("label = 'old'"), "key") == to_multiset(
        [("1.1.2021",), ("5.1.2021",), ("00.00.0000",)]
    )
    assert merged.where("label = 'new'").count() == 3


@pytest.mark.parametrize("keys", [[], [None, "soon"]])
def test_batch_without_valid_dates_deletes_nothing(spark, keys):
    target = versions(spark, "old", ["1.1.2021", None])
    batch = versions(spark, "new", keys)
    assert to_multiset(
        merge.replace_by_date_range(target, batch, "key")
    ) == to_multiset(target) + to_multiset(batch)


def test_null_safe_replace_by_date_range_is_idempotent(spark):
    target = versions(spark, "old", ["1.1.2021", None])
    batch = versions(spark, "new", ["1.1.2021", None, None])
    merged_once = merge.replace_by_date_range(target, batch, "key", null_safe=True)
    assert to_multiset(
        merge.replace_by_date_range(merged_once, batch, "key", null_safe=True)
    ) == to_multiset(merged_once)
    assert to_multiset(merged_once) == to_multiset(batch) + to_multiset([(None, "old")])


def replaces(rule, target_day, batch_days):
    if isinstance(rule, merge.ReplaceByKey):
        return target_day in batch_days and (rule.null_safe or target_day is not None)
    days = [day for day in batch_days if day is not None]
    return (
        bool(days) and target_day is not None and min(days) <= target_day <= max(days)
    )


@pytest.mark.parametrize(
    "rule",
    [
        merge.ReplaceByKey(("day",)),
        merge.ReplaceByKey(("day",), distinct=True, null_safe=True),
        merge.ReplaceByDateRange("day"),
    ],
)
@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.data())
def test_merging_all_deliveries_at_once_matches_sequential_merges(spark, rule, data):
    rows_strategy = st.lists(
        st.tuples(
            st.sampled_from([None, *(f"{day}.1.2021" for day in range(1, 7))]),
            st.integers(-1, 3),
        )
    )
    target = data.draw(rows_strategy)
    batches = data.draw(rows_strategy)
    expected = target
    for delivery in sorted({delivery for _, delivery in batches}):
        batch = [row for row in batches if row[1] == delivery]
        retained_rows = [
            row
            for row in expected
            if not replaces(rule, row[0], [day for day, _ in batch])
        ]
        expected = retained_rows + (
            list(set(batch))
            if isinstance(rule, merge.ReplaceByKey) and rule.distinct
            else batch
        )
    input_dfs = (
        make_df(spark, "day string, delivery int", rows) for rows in (target, batches)
    )
    assert to_multiset(rule.merge_in_sequence(*input_dfs, "delivery")) == to_multiset(
        expected
    )


def test_update_writes_nulls_and_preserves_row_count(spark):
    source = make_df(
        spark,
        "key string, fresh string",
        [("a", None), ("b", "new"), ("z", "new"), (None, "new")],
    )
    updated = merge.update_from(
        versions(spark, "old", ["a", "b", "b", "c", None]),
        source,
        ["key"],
        {"label": "fresh"},
    )
    assert to_multiset(updated) == to_multiset(
        [("a", None), ("b", "new"), ("b", "new"), ("c", "old"), (None, "old")]
    )


def test_delete_keeps_rows_where_condition_is_null(spark):
    remaining = merge.delete_where(
        versions(spark, "old", ["X", "x", None]), F.col("key") == "X"
    )
    assert to_multiset(remaining, "key") == to_multiset([("x",), (None,)])


def test_upsert_applies_separate_update_and_insert_assignments(spark):
    target = make_df(
        spark,
        "key string, total int, note string",
        [("a", 1, "kept"), ("b", 2, "kept"), (None, 3, "kept")],
    )
    source = make_df(
        spark, "key string, change int", [("a", 10), ("c", 20), (None, 30)]
    )
    merged = merge.upsert(
        target,
        source,
        ["key"],
        {"total": F.col("total") + F.col("change")},
        {"total": "change"},
    )
    assert to_multiset(merged) == to_multiset(
        [
            ("a", 11, "kept"),
            ("b", 2, "kept"),
            (None, 3, "kept"),
            ("c", 20, None),
            (None, 30, None),
        ]
    )


def test_conforms_to_schema_by_name_and_by_position(spark):
    df = make_df(spark, "b string, a string", [("b", "a")])
    schema = StructType.fromDDL("a string, b string, c int")
    assert to_multiset(conform_by_name(df, schema)) == to_multiset([("a", "b", None)])
    assert conform_by_position(df, ["a"]).first().asDict() == {"a": "b"}
    with pytest.raises(ValueError, match="no column z"):
        conform_by_name(df.toDF("a", "z"), schema)
    with pytest.raises(ValueError, match="3 columns are needed"):
        conform_by_position(df, schema.names)
