"""Test that streaming queries converge to the batch result regardless of batching, arrival order or crashes."""

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, run_with_crash_injection
from tillhouse.queries import master_data_sql, streams, streams_sql


def at_random(table):
    """Split a table into thirds. The input is shuffled, so invoices, documents and deliveries span batches."""
    batch_size = len(table) // 3
    return [
        table.slice(0, batch_size),
        table.slice(batch_size, batch_size),
        table.slice(2 * batch_size),
    ]


def by_delivery(table):
    delivery = pc.field("delivery")
    return [
        table.filter(delivery <= 1),
        table.filter(delivery == 2),
        table.filter(delivery > 2),
    ]


CASES = [
    (
        streams.stream_footfall_hourly,
        streams_sql.HOURLY_FOOTFALL_SQL,
        ["footfall"],
        at_random,
    ),
    (
        streams.stream_invoice_totals,
        streams_sql.ASSEMBLED_INVOICES_SQL,
        ["pos_lines"],
        at_random,
    ),
    (
        streams.stream_effective_prices,
        master_data_sql.EFFECTIVE_PRICES_SQL,
        ["price_list"],
        at_random,
    ),
    (
        streams.stream_billing_costs,
        streams_sql.WEEKLY_COSTS_SQL,
        ["billing_headers", "billing_lines"],
        at_random,
    ),
    (
        streams.stream_net_movements,
        streams_sql.CURRENT_NET_MOVEMENTS_SQL,
        ["movement_lines"],
        at_random,
    ),
    (
        streams.stream_load_movements,
        streams_sql.DELIVERED_MOVEMENTS_SQL,
        ["movement_lines"],
        at_random,
    ),
    (
        streams.apply_batches,
        streams_sql.DELIVERED_BILLS_SQL,
        ["billing_headers"],
        by_delivery,
    ),
    (
        streams.stream_ingest_extracts,
        streams_sql.STAGING_AUDIT_SQL,
        ["extract_lines"],
        by_delivery,
    ),
]


@pytest.mark.parametrize(
    ("query", "sql", "streamed", "cut"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_incremental_runs_with_injected_crashes_match_batch_result(
    spark, scrambled_dir, lake, tmp_path, query, sql, streamed, cut
):
    data_dir = tmp_path / "data"
    shutil.copytree(
        scrambled_dir,
        data_dir,
        ignore=lambda _, names: [n for n in names if Path(n).stem in streamed],
    )
    batches = {}
    for name in streamed:
        (data_dir / f"{name}.parquet").mkdir()
        table = pq.read_table(f"{scrambled_dir}/{name}.parquet")
        if query is streams.stream_load_movements:
            pq.write_table(
                table.filter(pc.field("delivery") == 0),
                data_dir / f"{name}.parquet" / "history.parquet",
            )
            table = table.filter(pc.field("delivery") != 0)
        batches[name] = cut(table)

    def run_query():
        return query(spark, str(data_dir), lake_dir=lake.root)

    for batch_index in range(3):
        for name in streamed:
            pq.write_table(
                batches[name][batch_index],
                data_dir / f"{name}.parquet" / f"{batch_index}.parquet",
            )
        if batch_index == 1:
            assert run_with_crash_injection(run_query) > 0
        else:
            run_query()
    committed_versions = set(Path(lake.root).rglob("versions/*.json"))
    assert assert_matches_sql(run_query(), sql, scrambled_dir) > 0
    assert set(Path(lake.root).rglob("versions/*.json")) == committed_versions
