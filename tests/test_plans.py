"""Check the physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, plan_of, recorded_actions
from tillhouse import schemas
from tillhouse.jobs.reports import REPORTS
from tillhouse.operators.joins import skew_join
from tillhouse.queries import (
    DEFAULT_AS_OF,
    audits,
    exports,
    inventory,
    master_data,
    reports,
    trading,
)
from tillhouse.sources.tables import SourceTables
from tillhouse.storage.lake import Lake

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
}
# Also inflate file size estimates by 1e9, so any remaining broadcast must have been forced without a size check.
HUGE_TABLES = {**NO_BROADCAST, "spark.sql.sources.fileCompressionFactor": "1e9"}
UNSCALABLE_OPERATORS = re.compile(
    "Cartesian|NestedLoop|BroadcastExchange|SinglePartition|Python|InArrow|InPandas"
)


@pytest.fixture
def report(spark, sample_dir, lake, configure):
    configure(HUGE_TABLES)
    tables = SourceTables(spark, sample_dir)
    return lambda name: REPORTS[name](
        Lake(spark, lake.root, tables), tables, DEFAULT_AS_OF
    )


@pytest.fixture
def plans(spark, report):
    """Return a function that lists the plans executed while building a report, followed by the report's own plan."""

    def collect_plans(name):
        with recorded_actions(spark) as actions:
            actions.append(report(name))
        return list(map(plan_of, actions))

    return collect_plans


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_contain_no_unscalable_operators(plans, name):
    assert not UNSCALABLE_OPERATORS.search("".join(plans(name)))


def test_sales_report_scans_pos_lines_once(plans):
    assert "".join(plans("weekly_sales")).count("pos_lines.parquet") == 1


def get_shuffles(df):
    """Return the description and schema of each shuffle exchange in the initial physical plan."""
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    shuffles = []
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            shuffles.append((node.simpleString(100), node.schema().catalogString()))
    return shuffles


def test_backfill_shuffles_ranked_costs_once_and_no_structs_or_constant_keys(
    spark, sample_dir, lake, configure
):
    configure(HUGE_TABLES)
    with recorded_actions(spark) as actions:
        reports.sales_report_backfill(spark, sample_dir, lake_dir=lake.root)
    shuffles = get_shuffles(next(df for df in actions if "staff_code" in df.columns))
    assert (
        len(
            [
                keys
                for keys, columns in shuffles
                if "invoice_ref" in keys and "unit_cost" in columns
            ]
        )
        == 1
    )
    assert not any(
        ":struct<" in columns or "Vietnam" in keys for keys, columns in shuffles
    )


def test_stock_report_runs_no_eager_joins_and_scans_movements_once(plans, report):
    assert "Join" not in "".join(plans("stock_on_hand")[:-1])
    stock = report("stock_on_hand")
    stock.collect()
    assert (
        plan_of(stock)
        .partition("== Initial Plan ==")[0]
        .count("movement_lines.parquet")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.dropped_sales_audit,
        audits.bill_integrity_check,
        audits.footfall_outages,
        audits.reporting_calendar,
        exports.sweep_parameters,
        inventory.moving_average_cost,
        master_data.price_at_sale_date,
        trading.basket_pairs,
        trading.match_returns_to_sales,
        trading.top_styles_per_store,
    ],
)
def test_range_and_containment_conditions_become_equi_joins(
    spark, sample_dir, configure, query
):
    configure(HUGE_TABLES)
    assert not re.search(
        "Cartesian|NestedLoop|BroadcastExchange|Python",
        plan_of(query(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        (
            "weekly_sales",
            [
                "GreaterThanOrEqual(create_date,20240311)",
                "In(prsdt, [11.03.2024",
                "In(fkdat, [11.03.2024",
            ],
        ),
        (
            "stock_on_hand",
            [
                "In(hsdat, [01.03.2024",
                "LessThanOrEqual(valid_from,20240320)",
                "EqualTo(delivery,0)",
            ],
        ),
        ("weekly_footfall", ["GreaterThanOrEqual(traffic_date,2024-03-11"]),
    ],
)
def test_date_filters_are_pushed_down_even_on_string_columns(plans, name, pushed):
    plan = "".join(plans(name))
    assert [condition for condition in pushed if condition not in plan] == []


def test_sales_report_prunes_billing_lines_to_six_columns(report):
    assert (
        "struct<vbeln:string,prsdt:string,matnr:string,werks:string,wavwr:string,delivery:int>"
        in plan_of(report("weekly_sales"))
    )


def test_stock_report_prunes_history_to_one_monthly_partition(
    spark, sample_dir, lake, report
):
    Lake(spark, lake.root, SourceTables(spark, sample_dir)).history(
        schemas.MOVEMENT_LINES
    ).ensure()
    months = {
        month
        for path in report("stock_on_hand").inputFiles()
        for month in re.findall("/part=([^/]+)/", path)
    }
    assert months == {"2024-03"}


def test_partial_window_group_limit_runs_before_shuffle(spark, sample_dir):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        plan_of(master_data.effective_prices(spark, sample_dir)),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_partition_between_two_aggregations(spark, configure, how):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    configure(
        {**NO_BROADCAST, **low_skew_thresholds, "spark.sql.shuffle.partitions": "32"}
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    facts = spark.range(300_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    lookup = spark.range(300_000).groupBy((F.col("id") % 150_000).alias("key")).count()
    joined = skew_join(facts, lookup, ["key"], how)
    result = (
        joined.groupBy("key")
        .agg(F.max(F.hash(*joined.columns)).alias("top"))
        .agg(F.min("top"))
    )
    result.collect()
    assert "skew=true" in plan_of(result)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_reduces_skew_without_changing_result(spark, configure, how, null_safe):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    key = F.expr(
        "CASE id % 5 WHEN 0 THEN 1 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END"
    ).alias("key")
    facts = spark.range(200_000, numPartitions=16).select(key)
    lookup = spark.range(100_000).select(
        F.nullif("id", F.lit(0)).alias("key"), (F.col("id") % 7).alias("payload")
    )
    unsalted, salted = (
        skew_join(facts, lookup, ["key"], how, null_safe=null_safe, salted=use_salt)
        for use_salt in (False, True)
    )

    def compute_digest(df):
        return to_multiset(df.groupBy(F.hash(*df.columns) % 50).count())

    def get_max_partition_size(df):
        return max(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )

    assert salted.columns == unsalted.columns and compute_digest(
        salted
    ) == compute_digest(unsalted)
    assert get_max_partition_size(unsalted) > 40_000 and get_max_partition_size(
        salted
    ) < 0.6 * get_max_partition_size(unsalted)


def test_salting_spreads_each_of_fifty_hot_keys_across_partitions(spark, configure):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    facts = spark.range(1_000_000, numPartitions=16).select(
        (F.col("id") % 50).cast("int").alias("key")
    )
    joined = skew_join(facts, spark.range(500_000).toDF("key"), ["key"], salted=True)
    with_partition_id = joined.withColumn("task", F.spark_partition_id())
    key_distribution = with_partition_id.groupBy("key").agg(
        F.count_distinct("task"), F.count("*")
    )
    assert [
        partition_count >= 4 and row_count == 20_000
        for _, partition_count, row_count in key_distribution.collect()
    ] == [True] * 50
