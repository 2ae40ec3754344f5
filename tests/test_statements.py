from datetime import date

import pytest

from tests.support import to_multiset, make_source_df, plan_of, make_df
from tillhouse.operators.statements import (
    ParameterizedStatement,
    UnboundPlaceholderError,
)

SETTINGS = {
    "@To": ["b", "a"],
    "@ToDate": ["GetDate()"],
    # Synthetic SQL injection payload.
    "@Note": ["x' OR '1'='1 {0} @To"],
    "$Site": ["2", "1", "o'clock"],
    "$Least": ["20", "5"],
}


@pytest.fixture
def statement(spark):
    rows = [
        {"param_field": field, "param_value": value}
        for field, values in SETTINGS.items()
        for value in values
    ]
    return lambda sql: ParameterizedStatement(
        sql, make_source_df(spark, "job_parameters", rows), date(2021, 3, 17)
    )


@pytest.fixture
def tables(spark):
    return {
        "sales": make_df(
            spark,
            "site string, amount int",
            [("1", 10), ("1", 30), ("o'clock", 7), (None, 9)],
        )
    }


def test_placeholders_match_whole_tokens_and_bind_min_value_as_literal(
    statement, tables
):
    sql = "SELECT @To, @ToDate, @Note, '@Unknown {x}' AS `$y` /* @Unknown */ FROM sales WHERE amount = 7 -- $Unknown"
    expected = [("a", "2021-03-17", SETTINGS["@Note"][0], "@Unknown {x}")]
    assert to_multiset(statement(sql).bind_parameters(tables)) == to_multiset(expected)


def test_unbound_placeholder_raises_before_execution(statement):
    with pytest.raises(UnboundPlaceholderError, match="@Tod$"):
        statement("SELECT @To, @Tod FROM nowhere")


def test_statement_drops_its_temp_views(spark, statement, tables):
    statement("SELECT * FROM sales;").bind_parameters(tables)
    assert not spark.catalog.tableExists("sales")


def test_statement_can_insert_into_catalog_table(spark, statement, tables, tmp_path):
    statement(
        f"CREATE TABLE noted (amount INT, note STRING) USING parquet LOCATION '{tmp_path}'"
    ).bind_parameters({})
    statement(
        "insert into noted select amount, @To from sales where amount < 8"
    ).bind_parameters(tables)
    assert to_multiset(spark.table("noted")) == to_multiset([(7, "a")])


def test_sweep_matches_per_binding_results(statement, tables):
    count_statement = statement(
        "SELECT count(*), @To FROM sales WHERE site = $Site AND amount >= int($Least)"
    )
    combinations = [
        ("1", "20", 1),
        ("1", "5", 2),
        ("2", "20", 0),
        ("2", "5", 0),
        ("o'clock", "20", 0),
        ("o'clock", "5", 1),
    ]
    assert to_multiset(count_statement.sweep_parameters(tables)) == to_multiset(
        (n, *row, "a") for n, row in enumerate(combinations, 1)
    )
    with pytest.raises(ValueError, match="must be swept"):
        count_statement.bind_parameters(tables)


def test_equi_join_sweep_uses_single_scan_and_broadcast_hash_join(statement, tables):
    plan = plan_of(
        statement("SELECT amount FROM sales WHERE site = $Site").sweep_parameters(
            tables
        )
    )
    assert plan.count("Scan") == 1 and "BroadcastHashJoin" in plan


def test_list_placeholder_without_values_yields_no_bindings(statement, tables):
    count_statement = statement(
        "SELECT count(*) FROM sales WHERE site = $Site AND site <> $Nothing"
    )
    assert (
        count_statement.bindings().isEmpty()
        and count_statement.sweep_parameters(tables).isEmpty()
    )


def test_statement_restores_shadowed_temp_view(spark, statement, tables):
    spark.range(1).createTempView("sales")
    assert statement("SELECT * FROM sales").bind_parameters(tables).count() == 4
    assert spark.table("sales").count() == 1 and spark.catalog.dropTempView("sales")


def test_write_statements_run_once_per_binding(spark, statement, tables):
    for sql in (
        "CREATE TABLE kept USING parquet AS SELECT amount, @To AS note FROM sales WHERE amount = 7",
        "WITH large AS (SELECT * FROM sales WHERE amount > 20) INSERT INTO kept SELECT amount, 'with' FROM large",
        "-- without a site\nINSERT INTO kept SELECT amount, 'comment' FROM sales WHERE site IS NULL",
    ):
        statement(sql).bind_parameters(tables)
    for placeholder in ("$Least", "$Nothing"):
        sql = f"INSERT INTO kept SELECT count(*), {placeholder} FROM sales WHERE amount > int({placeholder})"
        assert statement(sql).sweep_parameters(tables).isEmpty()
    assert to_multiset(spark.table("kept")) == to_multiset(
        [(7, "a"), (30, "with"), (9, "comment"), (1, "20"), (4, "5")]
    )


@pytest.mark.parametrize(
    "text",
    [
        "SELECT sum(CASE WHEN amount > int($Least) THEN amount END) FROM sales",
        "SELECT site, amount FROM sales WHERE amount <= int($Least)",
        "SELECT amount, rank() OVER (ORDER BY abs(amount - int($Least))) FROM sales ORDER BY amount LIMIT 3",
    ],
)
def test_non_equi_join_sweep_matches_per_binding_results(statement, tables, text):
    per_binding_dfs = [
        statement(text.replace("$Least", f"'{value}'")).bind_parameters(tables)
        for value in ("20", "5")
    ]
    sweep_df = statement(text).sweep_parameters(tables)
    assert to_multiset(sweep_df) == to_multiset(
        (*key, *row)
        for key, df in zip([(1, "20"), (2, "5")], per_binding_dfs)
        for row in df.collect()
    )
    assert "NestedLoop" not in plan_of(sweep_df)
    assert (
        statement(text.replace("$Least", "$Nothing")).sweep_parameters(tables).isEmpty()
    )
