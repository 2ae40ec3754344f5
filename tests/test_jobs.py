"""Jobs produce the same tables whether they run once, are rerun, or restart after repeated crashes."""

import json
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    to_multiset,
    extract_lines,
    make_source_df,
    run_with_crash_injection,
    write_tables,
)
from tillhouse import cli, schemas
from tillhouse.jobs import balances, intake, loads, nightly
from tillhouse.jobs.configured import Configuration, run_job
from tillhouse.jobs.run_log import build_alert_digests, pending_alerts, step_outcomes
from tillhouse.plans.balances import ACCUMULATING_RULES
from tillhouse.plans.loads import IDEMPOTENT_MOVEMENT_RULE
from tillhouse.queries import DEFAULT_AS_OF, intake_sql, loads_sql, reports_sql
from tillhouse.sinks import delimited, workbooks
from tillhouse.sources.extracts import tag_entity_lines
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.lake import Lake

LINES = schemas.MOVEMENT_LINES
HEADERS = schemas.MOVEMENT_HEADERS


@pytest.fixture
def tables(spark, sample_dir):
    return SourceTables(spark, sample_dir)


@pytest.fixture
def started(spark, lake, tables):
    return Lake(spark, lake.root, starting_from=tables)


def changes(lake):
    return {
        str(path.relative_to(lake.root))
        for path in Path(lake.root).rglob("versions/*.json")
    }


def test_nightly_stock_recovers_from_crash_at_every_commit(
    spark, started, tables, sample_dir
):
    crash_count = run_with_crash_injection(
        lambda: nightly.nightly_stock(started, tables, DEFAULT_AS_OF)
    )
    assert crash_count == pending_alerts(started).count() == 9
    commits_before_rerun = changes(started)
    report = nightly.nightly_stock(started, tables, DEFAULT_AS_OF)
    assert all(
        commit.startswith("reports/")
        for commit in changes(started) - commits_before_rerun
    )

    row_count = assert_matches_sql(report, reports_sql.NIGHTLY_STOCK_SQL, sample_dir)
    exported = delimited.read_delimited(
        spark, started.path("exports/stock_on_hand"), "\t".join(report.columns)
    )
    assert exported.count() == row_count
    assert_matches_sql(
        started.history(LINES).read().drop("delivery"),
        loads_sql.MOVEMENTS_SQL,
        sample_dir,
    )
    assert_matches_sql(
        started.history(HEADERS).read().drop("delivery"),
        loads_sql.MOVEMENT_HEADERS_SQL,
        sample_dir,
    )
    assert (
        started.staging(LINES).read().isEmpty()
        and started.staging(HEADERS).read().isEmpty()
    )


def test_nightly_sales_recovers_from_crash_at_every_commit(started, tables, sample_dir):
    assert (
        run_with_crash_injection(
            lambda: nightly.nightly_sales(started, tables, DEFAULT_AS_OF)
        )
        == 5
    )
    assert_matches_sql(
        started.table("reports/weekly_sales").read(),
        reports_sql.NIGHTLY_SALES_SQL,
        sample_dir,
    )
    history = started.history(schemas.BILLING_LINES).read().drop("delivery")
    assert_matches_sql(history, loads_sql.BILLING_LINES_SQL, sample_dir)


def test_intake_recovers_from_crash_at_every_commit(lake, tables, sample_dir):
    run_with_crash_injection(
        lambda: intake.landing_to_history(lake, tag_entity_lines(tables.extract_lines))
    )
    assert_intake_complete(lake, sample_dir)


def test_incremental_intake_matches_loading_all_deliveries_at_once(
    lake, tables, sample_dir
):
    lines = tag_entity_lines(tables.extract_lines)
    intake.landing_to_history(lake, lines.where("delivery <= 1"))
    intake.landing_to_history(lake, lines)
    assert_intake_complete(lake, sample_dir)
    commits_before_rerun = changes(lake)
    intake.landing_to_history(lake, lines)
    assert changes(lake) == commits_before_rerun


def assert_intake_complete(lake, data_dir):
    summary = intake.summarize_history(lake)
    assert_matches_sql(summary, intake_sql.HISTORY_AUDIT_SQL, data_dir)
    assert_matches_sql(
        intake.quarantine(lake).read(), intake_sql.QUARANTINE_SQL, data_dir
    )
    assert_matches_sql(
        lake.history(schemas.MATERIALS).read(), intake_sql.MATERIALS_SQL, data_dir
    )
    assert_matches_sql(
        lake.history(schemas.POSTINGS).read(), intake_sql.POSTINGS_SQL, data_dir
    )
    reported_counts = {
        row.entity: row.history_rows for row in summary.orderBy("delivery").collect()
    }
    assert reported_counts == {
        entity.name: lake.history(entity).read().count() for entity in schemas.ENTITIES
    }
    assert all(lake.staging(entity).read().isEmpty() for entity in schemas.ENTITIES)


def test_line_date_ignores_headers_from_later_deliveries(spark, lake):
    def make_header_extract(posting_date):
        return ["MBLNR\tMJAHR\tBUDAT", f"1\t2024\t{posting_date}"]

    files = [
        *extract_lines(
            {
                "mkpf": make_header_extract("1.1.2024"),
                "mseg": ["MBLNR\tMJAHR\tZEILE", "1\t2024\tearly"],
            },
            delivery=1,
        ),
        *extract_lines(
            {
                "mkpf": make_header_extract("1.1.2024"),
                "mkpf_new": make_header_extract("2.2.2024"),
            },
            delivery=2,
        ),
        *extract_lines({"mseg": ["MBLNR\tMJAHR\tZEILE", "1\t2024\tlate"]}, delivery=3),
    ]
    intake.landing_to_history(
        lake, tag_entity_lines(make_source_df(spark, "extract_lines", files))
    )
    assert to_multiset(lake.history(LINES).read(), "zeile", "hsdat") == to_multiset(
        [("early", "1.1.2024"), ("late", "2.2.2024")]
    )


def test_rows_staged_between_crash_and_restart_are_merged_once(spark, lake):
    lake.staging(HEADERS).append(
        make_source_df(spark, "movement_headers", [{"bktxt": "first", "delivery": 1}])
    )
    loads.merge_staging(lake, HEADERS)
    lake.staging(HEADERS).append(
        make_source_df(spark, "movement_headers", [{"bktxt": "second", "delivery": 2}])
    )
    loads.drain_staging(lake, HEADERS)
    assert to_multiset(lake.history(HEADERS).read(), "bktxt") == to_multiset(
        [("first",), ("second",)]
    )


def test_rows_staged_during_load_are_not_purged(spark, lake):
    lake.staging(HEADERS).append(
        make_source_df(spark, "movement_headers", [{"bktxt": "merged", "delivery": 1}])
    )
    loads.merge_staging(lake, HEADERS)
    lake.staging(HEADERS).append(
        make_source_df(spark, "movement_headers", [{"bktxt": "waiting", "delivery": 2}])
    )
    loads.purge_consumed_staging(lake, HEADERS)
    assert to_multiset(lake.staging(HEADERS).read(), "bktxt") == to_multiset(
        [("waiting",)]
    )


def test_creating_staging_after_merging_seed_rows_leaves_nothing_pending(started):
    loads.merge_staging(started, HEADERS)
    started.staging(HEADERS).ensure()
    assert (
        loads.get_pending_rows(started.staging(HEADERS), started.history(HEADERS))
        is None
    )


def test_replaying_batch_with_idempotent_rule_leaves_history_unchanged(
    started, sample_dir
):
    batch = started.staging(LINES).read()
    loads.merge_movements(started, IDEMPOTENT_MOVEMENT_RULE)
    started.staging(LINES).overwrite(batch)
    loads.merge_movements(started, IDEMPOTENT_MOVEMENT_RULE)
    assert started.history(LINES).version == 2
    assert_matches_sql(
        started.history(LINES).read().drop("delivery"),
        loads_sql.IDEMPOTENT_MOVEMENTS_SQL,
        sample_dir,
    )


def test_accumulating_restatement_applies_batch_exactly_once(started, sample_dir):
    run_with_crash_injection(
        lambda: balances.restate_balances(started, DEFAULT_AS_OF, ACCUMULATING_RULES)
    )
    assert_matches_sql(
        started.balances().read(), loads_sql.ACCUMULATED_BALANCES_SQL, sample_dir
    )


def test_rerunning_cleanup_does_not_create_new_batch(started, sample_dir):
    def clean_and_restate():
        loads.clean_staged_movements(started)
        balances.restate_balances(started, DEFAULT_AS_OF, ACCUMULATING_RULES)

    run_with_crash_injection(clean_and_restate)
    assert started.balances().version == 1
    cleaned = started.staging(LINES).read().drop("delivery", "file_path")
    assert_matches_sql(cleaned, loads_sql.CLEANED_MOVEMENTS_SQL, sample_dir)


def test_unparseable_numbers_are_reported_only_when_they_affect_balances(
    spark, lake, tmp_path
):
    def make_line(name, quantity, posting_date, delivery=0):
        return {
            "zeile": name,
            "matnr": "7",
            "werks": "1",
            "menge": quantity,
            "hsdat": posting_date,
            "delivery": delivery,
        }

    lines = [
        make_line("fine", "1", "5.2.2024"),
        make_line("paired", "?", "5.2.2024"),
        make_line("too early", "?", "5.1.2024"),
    ]
    lines += [
        make_line("late minus", "5-", "5.2.2024", 1),
        make_line("this month", "?", "5.3.2024", 1),
    ]
    stock = [
        {"matnr": item, "bwkey": "1", "lfgja": "2024", "lfmon": "1", "salk3": "*****"}
        for item in ("7", "8")
    ]
    data_dir = write_tables(
        tmp_path / "data", movement_lines=lines, stock_balances=stock
    )
    lake = Lake(spark, lake.root, SourceTables(spark, data_dir))
    balances.roll_balances_forward(lake, DEFAULT_AS_OF)
    balances.restate_balances(lake, DEFAULT_AS_OF)
    assert to_multiset(
        lake.table("exceptions/roll_forward").read(), "matnr", "zeile"
    ) == to_multiset([("7", None), ("7", "paired")])
    assert to_multiset(
        lake.table("exceptions/restatement").read(), "zeile"
    ) == to_multiset([("late minus",)])


def make_configuration(steps, **kwargs):
    return Configuration(
        [{"job": 1, "step": number, **step} for number, step in enumerate(steps)][::-1],
        **kwargs,
    )


def test_failed_steps_leave_data_unchanged_and_job_continues(spark, started, tables):
    steps = [
        {
            "type": "statement",
            "sql": "SELECT DISTINCT bwkey FROM balances WHERE bwkey < '3103'",
            "into": "sites",
        },
        {
            "type": "statement",
            "sql": "SELECT string(raise_error(bwkey)) AS bwkey FROM sites",
            "into": "sites",
        },
        {"type": "statement", "sql": "SELECT @Unset AS bwkey", "into": "sites"},
        {"type": "perform"},
        {
            "type": "export",
            "sql": "SELECT bwkey, bwkey || '.csv' AS `@FileName` FROM sites",
            "name": "S",
            "format": "csv",
        },
        {
            "type": "export",
            "sql": "SELECT bwkey, $Company AS company FROM sites",
            "name": "swept",
        },
        {
            "type": "export",
            "sql": "SELECT * FROM sites",
            "name": "book",
            "format": "xlsx",
        },
    ]
    outcomes = (
        run_job(started, tables, make_configuration(steps), 1, DEFAULT_AS_OF)
        .orderBy("step")
        .collect()
    )
    assert [row.status for row in outcomes] == list("SFFFSSS")
    assert [row.result_rows for row in outcomes] == [2, None, None, None, 2, 4, 2]
    assert all(bool(row.message) == (row.status == "F") for row in outcomes)
    assert to_multiset(pending_alerts(started), "step") == to_multiset(
        [(1,), (2,), (3,)]
    )
    assert to_multiset(build_alert_digests(started), "job", "alerts") == to_multiset(
        [("1", 3)]
    )
    named_outputs = delimited.read_outputs(spark, started.path("exports/S"))
    assert to_multiset(named_outputs) == to_multiset(
        [("S3101.csv", "3101"), ("S3102.csv", "3102")]
    )
    assert ("swept_2", "3101\t200") in to_multiset(
        delimited.read_outputs(spark, started.path("exports/swept"))
    )
    assert (
        workbooks.read_workbooks(
            spark, started.path("exports/book"), "group", ["bwkey"]
        ).count()
        == 2
    )


def test_merge_steps_maintain_user_defined_table(lake, tables):
    def make_merge_step(method, values_sql, key="k"):
        return {
            "type": "merge",
            "into": "own",
            "method": method,
            "keys": [key],
            "sql": f"SELECT * FROM VALUES {values_sql}",
        }

    steps = [
        make_merge_step(
            "replace_by_key",
            "(1, 'a', '1.1.2024'), (2, 'b', '2.1.2024'), (3, 'c', '9.1.2024') t(k, v, day)",
        ),
        make_merge_step("update", "(1, 'y'), (1, 'x'), (7, 'absent') t(k, v)"),
        make_merge_step("upsert", "(3, 'z'), (4, 'new'), (6, 'gone') t(k, v)"),
        make_merge_step("replace_by_date_range", "(5, '2.1.2024') t(k, day)", "day"),
        make_merge_step("delete", "(6) t(k)"),
        make_merge_step("truncate", "(1) t(k)"),
    ]
    outcomes = (
        run_job(lake, tables, make_configuration(steps), 1, DEFAULT_AS_OF)
        .orderBy("step")
        .collect()
    )
    assert [row.result_rows for row in outcomes] == [3, 3, 5, 5, 4, None]
    expected = [
        (1, "x", "1.1.2024"),
        (3, "z", "9.1.2024"),
        (4, "new", None),
        (5, None, "2.1.2024"),
    ]
    assert to_multiset(lake.table("results/own").read()) == to_multiset(expected)


def test_job_requires_steps_with_unique_numbers():
    with pytest.raises(LookupError):
        make_configuration([{"type": "roll"}]).steps_of(2)
    with pytest.raises(ValueError, match="twice"):
        Configuration([{"job": 1, "step": 1, "type": "roll"}] * 2).steps_of(1)


def test_cli_passes_as_of_date_and_exits_nonzero_on_failure(
    spark, sample_dir, lake, tmp_path
):
    common_args = ["--data", sample_dir, "--lake", lake.root, "--as-of", "2024-01-10"]
    assert (
        cli.main(
            [
                "query",
                "weekly_footfall_report",
                *common_args,
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    days = {row.date for row in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert (min(days), max(days)) == ("2024-01-01", "2024-01-07")

    assert step_outcomes(lake).isEmpty()
    config = tmp_path / "steps.json"
    config.write_text(
        json.dumps(
            {
                "steps": [
                    {
                        "job": 3,
                        "step": 1,
                        "type": "statement",
                        "sql": "SELECT * FROM nowhere",
                    }
                ]
            }
        )
    )
    assert cli.main(["job", "3", "--config", str(config), *common_args]) == 1


def test_cli_stages_each_landed_file_once(spark, lake, tmp_path):
    for delivery in (1, 2):
        delivery_dir = tmp_path / "landing" / f"delivery={delivery}"
        delivery_dir.mkdir(parents=True)
        (delivery_dir / "VBRK.txt").write_bytes(b"VBELN\r\n7\r\n")
        assert (
            cli.main(
                ["ingest", "--landing", str(delivery_dir.parent), "--lake", lake.root]
            )
            == 0
        )
    assert to_multiset(
        lake.staging(schemas.BILLING_HEADERS).read(), "vbeln", "delivery"
    ) == to_multiset([("7", 1), ("7", 2)])


def test_cli_lists_queries_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert "weekly_sales_report: Publish last week's sales" in capsys.readouterr().out
