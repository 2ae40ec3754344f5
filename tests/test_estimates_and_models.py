"""Test that approximate aggregates and models stay within error bounds of the exact results."""

from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import as_tuples, assert_matches_sql, make_source_df, run_sql
from tillhouse.models.forecasts import forecast_footfall, forecast_item_demand
from tillhouse.models.segments import segment_stores
from tillhouse.periods import Period
from tillhouse.plans.estimates import approx_frequent_items, approx_distinct_items
from tillhouse.queries import (
    DEFAULT_AS_OF,
    inventory,
    inventory_sql,
    trading,
    trading_sql,
)
from tillhouse.sources.tables import SourceTables

WEEK = Period.last_week(DEFAULT_AS_OF)


@pytest.fixture(params=["sample_dir", "larger_dir", "scrambled_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in as_tuples(run_sql(trading_sql.DISTINCT_COUNTS_SQL, data_dir))
    }
    estimated = {
        row[:3]: row[3:]
        for row in trading.approx_distinct_items(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[key] == pytest.approx(exact[key], rel=0.05, abs=2) for key in exact
    )


def test_approx_invoice_quantiles_are_within_error_bounds(spark, data_dir):
    values = defaultdict(list)
    for warehouse, value in as_tuples(
        run_sql(trading_sql.INVOICE_VALUES_SQL, data_dir)
    ):
        values[warehouse].append(value)
        values[None].append(value)
    rows = trading.approx_invoice_quantiles(spark, data_dir).collect()
    assert {row.warehouse: row.invoices for row in rows} == {
        key: len(amounts) for key, amounts in values.items()
    }
    for row in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            assert estimate in values[row.warehouse]
            assert (
                sum(value <= estimate for value in values[row.warehouse])
                >= (quantile - 0.005) * row.invoices - 1
            )
            assert (
                sum(value < estimate for value in values[row.warehouse])
                <= (quantile + 0.005) * row.invoices + 1
            )


def test_approx_frequent_items_are_within_error_bounds(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in as_tuples(run_sql(inventory_sql.ITEM_LINE_COUNTS_SQL, data_dir))
    }
    estimated = {
        row[:2]: row[2:]
        for row in inventory.approx_busiest_items(spark, data_dir).collect()
    }
    assert {
        key for key, (line_count, total) in exact.items() if line_count >= 0.02 * total
    } <= estimated.keys()
    for key, (estimate, total) in estimated.items():
        line_count, exact_total = exact[key]
        assert (
            total == exact_total
            and line_count >= 0.01 * total
            and abs(estimate - line_count) <= 0.005 * total
        )


def test_sketches_are_within_error_bounds_at_high_cardinality(spark):
    item = (
        F.when(F.col("id") % 50 == 0, "busy")
        .when(F.col("id") % 125 == 1, "quiet")
        .otherwise(F.hex("id"))
    )
    lines_df = spark.range(500_000).select(
        "id", item.alias("matnr"), F.lit("1").alias("werks")
    )
    (frequent_item,) = approx_frequent_items(lines_df).collect()
    assert (
        frequent_item.item_number == "busy"
        and abs(frequent_item.estimated_lines - 10_000) <= 2_500
    )
    pos_lines_df = lines_df.selectExpr(
        "id AS invoice_number",
        "false AS is_return",
        "werks AS company",
        "werks AS warehouse",
        "matnr AS item_number",
        "20240311 AS create_date",
        "31 AS invoice_type",
        "1 AS local_amount",
        "'' AS lot_number",
    )
    assert approx_distinct_items(pos_lines_df).first()[3:] == pytest.approx(
        (486_002, 500_000), rel=0.05
    )


def test_footfall_forecast_outperforms_last_week_baseline(spark, data_dir):
    forecast_df = trading.forecast_footfall(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("predicted"), trading_sql.OBSERVED_FOOTFALL_SQL, data_dir
    )
    actual, baseline, predicted = np.array(
        [row[2:] for row in forecast_df.collect()], dtype=float
    ).T
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert root_mean_square(predicted - actual) <= 0.95 * root_mean_square(
        baseline - actual
    )


def test_demand_forecast_outperforms_last_week_baseline(spark, data_dir):
    forecast_df = trading.forecast_item_demand(spark, data_dir)
    row_count = assert_matches_sql(
        forecast_df.drop("predicted"), trading_sql.OBSERVED_DEMAND_SQL, data_dir
    )
    actual, baseline, predicted = np.log1p(
        np.array([row[1:] for row in forecast_df.collect()], dtype=float).T
    )
    assert np.isfinite(predicted).all() and predicted.min() >= 0
    assert root_mean_square(predicted - actual) <= (
        0.95 if row_count >= 200 else 1.25
    ) * root_mean_square(baseline - actual)


def test_forecasts_have_no_data_leakage_from_target_week(spark, sample_dir):
    def collect_predictions(forecast_df):
        return {row[:-3]: row.predicted for row in forecast_df.collect()}

    tables = SourceTables(spark, sample_dir)
    backtest_df = forecast_footfall(
        tables.footfall.where(F.to_date("traffic_date") < WEEK.first),
        tables.stores,
        WEEK,
    )
    assert collect_predictions(backtest_df) == pytest.approx(
        collect_predictions(trading.forecast_footfall(spark, sample_dir))
    )
    backtest_df = forecast_item_demand(
        tables.pos_lines.where("create_date < 20240311"), WEEK
    )
    assert collect_predictions(backtest_df) == pytest.approx(
        collect_predictions(trading.forecast_item_demand(spark, sample_dir))
    )


def test_demand_forecast_uses_oldest_week(spark, sample_dir):
    lines_df = SourceTables(spark, sample_dir).pos_lines
    inflated_df = lines_df.withColumn(
        "invoice_quantity",
        F.expr("invoice_quantity * if(create_date < 20231106, 1000, 1)"),
    )
    original_total, inflated_total = (
        forecast_item_demand(df, WEEK).agg(F.sum("predicted")).first()[0]
        for df in (lines_df, inflated_df)
    )
    assert inflated_total != pytest.approx(original_total, rel=1e-3)


@pytest.mark.parametrize("days", [[20240305], [20240227, 20240305]])
def test_demand_forecast_matches_last_week_with_minimal_history(spark, days):
    line = {
        "is_return": False,
        "company": "1",
        "warehouse": "1",
        "invoice_number": 1,
        "invoice_type": 31,
    }
    lines = [
        line
        | {
            "item_number": "7",
            "create_date": day,
            "invoice_quantity": 3,
            "local_amount": 9,
        }
        for day in days
    ]
    assert forecast_item_demand(
        make_source_df(spark, "pos_lines", lines), WEEK
    ).first().predicted == pytest.approx(3)


def test_store_segments_converge_to_compact_clusters(spark, data_dir):
    rows = (
        trading.segment_stores(spark, data_dir)
        .orderBy("weekend_share", "warehouse")
        .collect()
    )
    counts = defaultdict(lambda: np.zeros(31))
    for warehouse, hour, weekday, visitors in as_tuples(
        run_sql(trading_sql.VISITOR_SLOTS_SQL, data_dir)
    ):
        counts[warehouse][[hour, 24 + weekday]] += visitors
    assert {row.warehouse: row.visitors for row in rows} == {
        code: slots[:24].sum() for code, slots in counts.items()
    }
    profiles = np.array([counts[row.warehouse] / row.visitors for row in rows])
    assert [row.weekend_share for row in rows] == pytest.approx(
        profiles[:, -2:].sum(axis=1)
    )

    def compute_squared_distances(labels):
        centroids = np.array(
            [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
        squared_distances = np.square(profiles[:, None] - centroids).sum(axis=2)
        return squared_distances[np.arange(len(rows)), labels], squared_distances.min(
            axis=1
        )

    segments = np.array([row.segment for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    assigned_distances, nearest_distances = compute_squared_distances(segments)
    baseline_distances, _ = compute_squared_distances(
        4 * np.arange(len(rows)) // len(rows)
    )
    assert assigned_distances.sum() <= 1.25 * baseline_distances.sum()
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.95


def test_fewer_stores_than_segments(spark):
    readings = [
        {
            "shop_no": code,
            "traffic_date": datetime(2024, 3, 9, int(code)),
            "in_count": 5,
        }
        for code in "89"
    ]
    stores_df = make_source_df(
        spark, "stores", [{"store_code": code, "active": 1} for code in "89"]
    )
    assert {
        row.segment
        for row in segment_stores(
            make_source_df(spark, "footfall", readings), stores_df
        ).collect()
    } == {0, 1}


@pytest.mark.parametrize(
    "query",
    [
        inventory.approx_busiest_items,
        trading.approx_distinct_items,
        trading.approx_invoice_quantiles,
        trading.forecast_footfall,
        trading.forecast_item_demand,
        trading.segment_stores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
