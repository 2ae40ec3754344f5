"""Tables maintained incrementally from streams. Each job processes all available data and returns its table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import strip_leading_zeros
from tillhouse.functions.columns import safe_divide
from tillhouse.functions.dates import parse_date_key, week_start
from tillhouse.operators.filters import filter_not_null, filter_by_batch_bounds
from tillhouse.operators.joins import join_semi, skew_join, union_by_name
from tillhouse.operators.merge import replace_by_key
from tillhouse.plans.billing import (
    get_billed_costs,
    get_billed_invoices,
    get_latest_costs,
)
from tillhouse.plans.footfall import aggregate_hourly_visitors
from tillhouse.plans.movements import REPLACEMENT_KEY, signed_quantity, signed_value
from tillhouse.plans.prices import winning_prices
from tillhouse.plans.stock import POSITION_KEY
from tillhouse.plans.till import INVOICE_KEY, filter_complete_lines, invoice_totals
from tillhouse.schemas import MOVEMENT_LINES
from tillhouse.storage.lake import Lake, month_label
from tillhouse.storage.workspace import materialize
from tillhouse.streaming.batches import (
    process_available,
    merge_batch,
    merge_rows,
    append_batch,
)


def stream_footfall_hourly(
    lake: Lake, readings: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate visitor counts by store and trading hour.

    The number of stores and hours is limited, so the counts are kept in Spark's state store and each batch upserts
    the hours that it updated.
    """
    counts = aggregate_hourly_visitors(readings, stores)
    table = lake.table(
        "hourly_footfall", counts.schema, month_label(F.col("traffic_day"))
    )
    upsert = partial(
        replace_by_key,
        keys=["location_code", "traffic_day", "hour_of_day"],
        null_safe=True,
    )
    # Do not skip replayed batches: the state only advances when a batch is computed. The upsert is idempotent.
    process_available(
        lake,
        "hourly_footfall",
        counts,
        lambda batch, _: merge_rows(table, batch, upsert),
        mode="update",
    )
    return table.read()


def stream_invoice_totals(lake: Lake, pos_lines: DataFrame) -> DataFrame:
    """Aggregate POS lines into invoice totals, regardless of how late the lines arrive."""
    lines = filter_complete_lines(pos_lines)
    schema = invoice_totals(lines).schema
    table = lake.table(
        "invoice_totals", schema, week_start(parse_date_key("create_date"))
    )

    def merge_totals(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in schema.names if name not in INVOICE_KEY
        )
        return existing.unionByName(incoming).groupBy(*INVOICE_KEY).agg(*sums)

    process_available(
        lake,
        "invoice_totals",
        lines,
        lambda batch, batch_id: merge_batch(
            table, invoice_totals(batch), batch_id, merge_totals
        ),
    )
    return table.read().withColumns(
        {
            "net": F.col("total") - F.col("discount"),
            "discount_rate": safe_divide("discount", "total"),
        }
    )


def stream_effective_prices(lake: Lake, versions: DataFrame) -> DataFrame:
    """Select the top-ranked price versions. A late version replaces the stored one only if it ranks higher.

    Each batch appends its own top-ranked versions. These are ranked against earlier ones on read or compaction.
    """
    table = lake.table("effective_prices", versions.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(table, winning_prices(batch), batch_id, winning_prices)

    process_available(lake, "effective_prices", versions, process_batch)
    return winning_prices(table.read())


def stream_billing_costs(lake: Lake, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Maintain the latest cost per week, till invoice, item and warehouse. Headers and lines may arrive in any order.

    Lines only join to headers from the same week. Both are partitioned by week, and each batch recomputes the
    affected partitions.
    """
    incoming = union_by_name(
        get_billed_invoices(headers).withColumn("is_line", F.lit(False)),
        get_billed_costs(lines, "delivery").withColumn("is_line", F.lit(True)),
    )
    incoming = filter_not_null(incoming, "bill_number", "week_start")
    parts_table = lake.table("bill_parts", incoming.schema, F.col("week_start"))

    def compute_costs(df: DataFrame) -> DataFrame:
        invoices = df.where("NOT is_line").select(
            "week_start", "bill_number", "invoice_ref"
        )
        billed_costs = df.where("is_line").drop("invoice_ref")
        return get_latest_costs(invoices, billed_costs, [F.desc("delivery")]).drop(
            "pricing_date"
        )

    costs_table = lake.table(
        "billing_costs", compute_costs(parts_table.read()).schema, F.col("week_start")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if parts_table.mark("batch") < batch_id:
            parts_table.append(batch.distinct(), {"batch": batch_id})
        processed_version = costs_table.mark("parts")
        updated_costs = compute_costs(
            parts_table.read(parts_table.partitions_written_after(processed_version))
        )
        costs_table.rewrite(
            lambda _: updated_costs,
            lambda: parts_table.read(after=processed_version),
            {"parts": parts_table.version},
        )

    process_available(lake, "billing_costs", incoming, process_batch)
    return costs_table.read()


def stream_net_movements(lake: Lake, lines: DataFrame) -> DataFrame:
    """Maintain net movement per item and warehouse, counting only the latest delivery of each document's lines.

    Each batch appends line deltas (+1 for an insertion, -1 for a retraction) to one table and the resulting deltas
    to the totals to another. Both tables sum their deltas on read and during compaction.
    """
    incoming = filter_not_null(lines, *REPLACEMENT_KEY).select(
        *REPLACEMENT_KEY,
        "delivery",
        F.unhex(F.sha2(F.to_json(F.array(*MOVEMENT_LINES.columns)), 256)).alias(
            "digest"
        ),
        signed_quantity().alias("net_quantity"),
        signed_value().alias("net_value"),
        F.lit(1).alias("change"),
    )
    lines_table = lake.table("counted_movements", incoming.schema)
    totals_table = lake.table(
        "net_movements", _compute_total_deltas(lines_table.read()).schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        existing = join_semi(
            filter_by_batch_bounds(lines_table.read(), batch, "mblnr"),
            batch,
            REPLACEMENT_KEY,
        )
        line_deltas = materialize(_compute_line_deltas(existing, batch), "changes")
        # Write the totals first: until the lines are also stored, a replayed batch computes the same deltas.
        append_batch(
            totals_table, _compute_total_deltas(line_deltas), batch_id, _sum_totals
        )
        append_batch(lines_table, line_deltas, batch_id, _sum_line_deltas)

    process_available(lake, "net_movements", incoming, process_batch)
    return _sum_totals(totals_table.read())


def _compute_line_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    line_columns = incoming.drop("change").columns
    lines = union_by_name(existing, incoming.withColumn("change", F.lit(0)))
    latest_deliveries = lines.groupBy(*REPLACEMENT_KEY).agg(
        F.max("delivery").alias("latest")
    )
    joined = skew_join(
        lines.groupBy(*line_columns).agg(F.sum("change").alias("before")),
        latest_deliveries,
        REPLACEMENT_KEY,
    )
    new_count = (F.col("delivery") == F.col("latest")).cast("int")
    return joined.select(
        *line_columns, (new_count - F.col("before")).alias("change")
    ).where("change <> 0")


def _sum_line_deltas(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(*lines.drop("change").columns)
        .agg(F.sum("change").alias("change"))
        .where("change <> 0")
    )


def _compute_total_deltas(lines: DataFrame) -> DataFrame:
    deltas = lines.select(
        strip_leading_zeros("matnr").alias("item_number"),
        F.col("werks").alias("warehouse"),
        F.col("change").alias("line_count"),
        *(
            (F.col(name) * F.col("change")).alias(name)
            for name in ("net_quantity", "net_value")
        ),
    )
    return _sum_totals(deltas)


def _sum_totals(totals: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("line_count", "net_quantity", "net_value")
    )
    return totals.groupBy(*POSITION_KEY).agg(*sums)
