"""Test that the cost of a load, month-end close or micro-batch scales with its input, not with history size."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    to_multiset,
    make_source_df,
    plan_of,
    recorded_actions,
    make_df,
    write_tables,
)
from tillhouse import schemas
from tillhouse.jobs import balances, loads, nightly
from tillhouse.operators.merge import ReplaceByDateRange
from tillhouse.plans.balances import RestatementRules
from tillhouse.queries import streams
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.lake import Lake

DAYS = ["5.1.2024", "5.2.2024", "5.3.2024"]


def get_scanned_months(actions):
    paths = (path for df in actions for path in df.inputFiles())
    return {
        month
        for path in paths
        for month in re.findall("/history/.*/part=([^/]+)/", path)
    }


@pytest.mark.parametrize(
    ("entity", "columns", "rows"),
    [
        (schemas.BILLING_LINES, "prsdt", [(day,) for day in DAYS]),
        (
            schemas.MOVEMENT_HEADERS,
            "mblnr mjahr budat bldat",
            [("1", "2024", day, day) for day in DAYS],
        ),
        (
            schemas.VALUATIONS,
            "matnr bwkey lfgja lfmon",
            [("1", "1", "2024", month) for month in "123"],
        ),
    ],
)
def test_batch_scans_only_affected_month_partitions(spark, lake, entity, columns, rows):
    schema = ", ".join(f"{column} string" for column in columns.split())
    lake.history(entity).append(make_df(spark, schema, rows))
    lake.staging(entity).append(make_df(spark, schema, rows[1:2]))
    with recorded_actions(spark) as actions:
        loads.drain_staging(lake, entity)
    assert get_scanned_months(actions) == {"2024-02"}
    assert to_multiset(lake.history(entity).read(), *columns.split()) == to_multiset(
        rows
    )


def test_document_number_filter_is_pushed_down_to_movement_line_and_header_scans(
    spark, lake, configure
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    lines = [
        {"mblnr": doc_number, "matnr": "7", "werks": "1"}
        for doc_number in ("4901", "4907", "4908", "5003")
    ]
    lake.history(schemas.MOVEMENT_HEADERS).append(
        make_source_df(spark, "movement_headers", [{"mblnr": "4901"}])
    )
    lake.history(schemas.MOVEMENT_LINES).append(
        make_source_df(spark, "movement_lines", lines)
    )
    lake.staging(schemas.MOVEMENT_LINES).append(
        make_source_df(spark, "movement_lines", lines[1:])
    )
    with recorded_actions(spark) as actions:
        loads.drain_staging(lake, schemas.MOVEMENT_LINES)
    scans = [
        scan
        for df in actions
        for scan in re.findall("FileScan.*/history/.*", plan_of(df))
    ]
    assert any(
        "/mkpf/" in scan and "GreaterThanOrEqual(mblnr,4907)" in scan for scan in scans
    )
    assert (
        "/mseg/" in scans[0]
        and "And(GreaterThanOrEqual(mblnr,4907),LessThanOrEqual(mblnr,4908))"
        in scans[0]
    )
    assert lake.history(schemas.MOVEMENT_LINES).read().count() == 4


def get_history_write(actions):
    """Return the single DataFrame of full rows written to the monthly history partitions."""
    (written_df,) = (df for df in actions if "part" in df.columns)
    return written_df


@pytest.mark.parametrize("stored", [False, True])
def test_load_with_few_partitions_skips_rebalance_and_preserves_edge_case_rows(
    spark, lake, tmp_path, stored
):
    def make_line(doc_number, day, delivery):
        return {
            "mblnr": doc_number,
            "matnr": "7",
            "werks": "1",
            "hsdat": day,
            "delivery": delivery,
        }

    retained = [
        make_line("1", DAYS[0], 0),
        make_line("1", DAYS[0], 0),
        make_line(None, DAYS[1], 0),
        make_line("3", None, 0),
    ]
    staged = [
        make_line("2", DAYS[2], 1),
        make_line("2", DAYS[2], 1),
        make_line(None, "no date", 1),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        movement_lines=[*retained, make_line("2", DAYS[1], 0), *staged],
    )
    seeded_lake = Lake(spark, lake.root, SourceTables(spark, data_dir))
    if stored:
        seeded_lake.history(schemas.MOVEMENT_LINES).ensure()
    with recorded_actions(spark) as actions:
        loads.drain_staging(seeded_lake, schemas.MOVEMENT_LINES)
    assert "REBALANCE" not in plan_of(get_history_write(actions))
    history = seeded_lake.history(schemas.MOVEMENT_LINES)
    assert {
        month: to_multiset(history.read([month]), "mblnr", "hsdat")
        for month in history.partitions()
    } == {
        "2024-01": to_multiset([("1", DAYS[0])] * 2),
        "2024-02": to_multiset([(None, DAYS[1])]),
        "2024-03": to_multiset([("2", DAYS[2])]),
        "none": to_multiset([("3", None), (None, "no date")]),
    }


@pytest.mark.parametrize("months", [12, 13])
def test_limits_concurrent_file_writers_without_changing_session_config(
    spark, lake, months
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    days = [
        (f"1.{month % 12 + 1}.{2020 + month // 12}",) for month in range(months)
    ] * 2
    lake.staging(schemas.BILLING_LINES).append(
        make_df(spark, "prsdt string", days).coalesce(1)
    )
    with recorded_actions(spark) as actions:
        loads.drain_staging(lake, schemas.BILLING_LINES)
    written_df = get_history_write(actions)
    max_writers = int(written_df._jdf.sparkSession().conf().get(config_key))
    assert ("Exchange" in plan_of(written_df), max_writers > months) == (
        (False, True) if months == 12 else (True, False)
    )
    assert spark.conf.get(config_key) == "0"
    history_df = lake.history(schemas.BILLING_LINES).read()
    assert (
        to_multiset(history_df, "prsdt") == to_multiset(days)
        and len(history_df.inputFiles()) == months
    )


def test_nightly_sales_writes_billing_without_shuffle_or_sort_and_preserves_edge_case_rows(
    spark, lake, tmp_path
):
    retained = [
        ("1", DAYS[0], 0),
        ("1", DAYS[0], 0),
        (None, DAYS[1], 0),
        ("3", None, 0),
    ]
    staged = [("2", DAYS[2], 1), ("2", DAYS[2], 1), (None, "no date", 1)]
    input_rows = [*retained, ("4", DAYS[2], 0), *staged]
    rows_by_table = {
        table: [
            {"vbeln": doc_number, date_column: day, "delivery": delivery}
            for doc_number, day, delivery in input_rows
        ]
        for table, date_column in (
            ("billing_headers", "fkdat"),
            ("billing_lines", "prsdt"),
        )
    }
    tables = SourceTables(spark, write_tables(tmp_path / "data", **rows_by_table))
    seeded_lake = Lake(spark, lake.root, tables)
    with recorded_actions(spark) as actions:
        assert nightly.nightly_sales(seeded_lake, tables, date(2024, 3, 20)).isEmpty()
    for entity in (schemas.BILLING_HEADERS, schemas.BILLING_LINES):
        written_df = get_history_write(
            df for df in actions if entity.dated_by in df.columns
        )
        assert not re.search("Exchange|Sort", plan_of(written_df))
        history_df = seeded_lake.history(entity).read()
        assert to_multiset(history_df, "vbeln", entity.dated_by) == to_multiset(
            row[:2] for row in retained + staged
        )


@pytest.mark.parametrize(("dedupe", "pieces"), [(False, "6"), (True, "4")])
def test_restatement_prunes_columns_unless_deduplicating(
    spark, lake, configure, dedupe, pieces
):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "100",
        }
    )
    line = {"mblnr": "1", "matnr": "7", "werks": "1", "menge": "2", "hsdat": DAYS[1]}
    lake.staging(schemas.MOVEMENT_LINES).append(
        make_source_df(spark, "movement_lines", [line, line, {**line, "charg": "b"}])
    )
    with recorded_actions(spark) as actions:
        balances.restate_balances(
            lake, date(2024, 3, 20), RestatementRules(dedupe=dedupe)
        )
    assert any("charg:string" in plan_of(df) for df in actions) == dedupe
    assert to_multiset(lake.balances().read(), "lbkum") == to_multiset([(pieces,)])


def test_replacing_range_up_to_max_date_avoids_explode_join_and_shuffle(spark):
    target_df = make_df(spark, "day string, delivery int", [(day, 0) for day in DAYS])
    batch_df = make_df(
        spark, "day string, delivery int", [("1.2.2024", 1), ("31.12.9999", 1)]
    )
    strategy = ReplaceByDateRange("day")
    for merged_df in (
        strategy.merge(target_df, batch_df),
        strategy.merge_in_sequence(target_df, batch_df, "delivery"),
    ):
        assert not re.search("Generate|Join|Exchange", plan_of(merged_df))
        assert to_multiset(merged_df) == to_multiset([(DAYS[0], 0)]) + to_multiset(
            batch_df
        )


def test_roll_forward_scans_only_open_months_in_single_pass(spark, lake):
    lines = [{"matnr": "7", "werks": "1", "menge": "2", "hsdat": day} for day in DAYS]
    lake.history(schemas.MOVEMENT_LINES).append(
        make_source_df(spark, "movement_lines", lines)
    )
    january_balance = {"matnr": "7", "bwkey": "1", "lfgja": "2024", "lfmon": "1"}
    lake.balances().append(make_source_df(spark, "stock_balances", [january_balance]))
    with recorded_actions(spark) as actions:
        balances.roll_balances_forward(lake, date(2024, 3, 20))
    assert [months for df in actions if (months := get_scanned_months([df]))] == [
        {"2024-02"}
    ]
    assert to_multiset(lake.balances().read(), "lfmon", "lbkum") == to_multiset(
        [("2", "2")]
    )


@pytest.mark.parametrize(
    ("query", "table", "row"),
    [
        (
            streams.stream_effective_prices,
            "price_list",
            lambda key, n: {"item_number": key, "valid_from": n},
        ),
        (
            streams.stream_net_movements,
            "movement_lines",
            lambda key, n: {
                "matnr": key,
                "werks": "1",
                "mblnr": key,
                "menge": str(n),
                "delivery": n,
            },
        ),
    ],
)
def test_small_micro_batch_does_not_rewrite_full_state(
    spark, lake, tmp_path, query, table, row
):
    source_dir = tmp_path / f"{table}.parquet"
    source_dir.mkdir()
    for batch_id, keys in enumerate([range(1, 20_001), range(1, 20_001, 400)]):
        existing_files = set(Path(lake.root).rglob("*.parquet"))
        pq.write_table(
            make_arrow_table(table, [row(str(key), batch_id) for key in keys]),
            source_dir / f"{batch_id}.parquet",
        )
        assert query(spark, str(tmp_path), lake_dir=lake.root).count() == 20_000
    new_files = set(Path(lake.root).rglob("*.parquet")) - existing_files
    assert 50 <= sum(pq.read_metadata(path).num_rows for path in new_files) <= 150
