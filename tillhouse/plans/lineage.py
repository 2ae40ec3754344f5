"""Graph relationships between records: reversal chains, material succession and shared barcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import strip_leading_zeros
from tillhouse.functions.columns import MONEY_TYPE, default_if_null, total
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.graphs import connected_components, resolve_roots
from tillhouse.operators.joins import join_semi, skew_join, union_by_name
from tillhouse.plans.catalogue import filter_barcode_records
from tillhouse.plans.till import negate_if_return, filter_valid_item_lines
from tillhouse.storage.workspace import materialize

_LINE_KEY = ["mblnr", "mjahr", "zeile"]
_REVERSED_LINE_KEY = ["smbln", "sjahr", "smblp"]


def trace_reversal_chains(lines: DataFrame) -> DataFrame:
    """Trace each reversal line to its original movement. An odd number of reversals undoes that movement."""
    reversed_line = F.struct(
        *(
            F.col(source).alias(name)
            for source, name in zip(_REVERSED_LINE_KEY, _LINE_KEY)
        )
    )
    reversals = filter_not_null(lines, *_LINE_KEY, *_REVERSED_LINE_KEY)
    reversals = reversals.select(
        F.struct(*_LINE_KEY).alias("node"), reversed_line.alias("parent")
    )
    existing_keys = filter_not_null(lines, *_LINE_KEY).select(
        F.struct(*_LINE_KEY).alias("parent")
    )
    edges = (
        join_semi(reversals, existing_keys, ["parent"])
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    return resolve_roots(edges).select(
        "node.*",
        *(F.col(f"root.{name}").alias(f"root_{name}") for name in _LINE_KEY),
        F.col("depth").cast("int"),
        (F.col("depth") % 2 == 1).alias("undoes_root"),
    )


def bill_replacement_chains(headers: DataFrame) -> DataFrame:
    """Trace each replacement bill to its original bill number, which is null if the chain reaches a cycle."""
    replacements = filter_not_null(headers, "vbeln", "sfakn")
    edges = replacements.groupBy(F.col("vbeln").alias("node")).agg(
        F.min("sfakn").alias("parent")
    )
    return resolve_roots(edges).selectExpr(
        "node AS vbeln", "root AS original_bill", "int(depth) AS replacements"
    )


def trace_material_succession(materials: DataFrame, pos_lines: DataFrame) -> DataFrame:
    """Trace each material to its origin and sum the quantity sold across it and all its predecessors."""
    material_parents = filter_not_null(materials, "matnr").select(
        strip_leading_zeros("matnr").alias("node"),
        strip_leading_zeros("bismt").alias("parent"),
    )
    sales = filter_valid_item_lines(pos_lines).groupBy(
        F.col("item_number").alias("node")
    )
    sales = sales.agg(total(negate_if_return("invoice_quantity")).alias("weight"))
    material_parents = skew_join(
        material_parents.distinct(), sales, ["node"], "left"
    ).withColumn("weight", default_if_null("weight"))
    material_parents = materialize(material_parents, "materials")

    nodes = material_parents.select("node", "weight").distinct()
    valid_parents = join_semi(
        material_parents,
        material_parents.select(F.col("node").alias("parent")),
        ["parent"],
    )
    edges = valid_parents.groupBy("node", "weight").agg(F.min("parent").alias("parent"))
    chains = resolve_roots(edges).select(
        "node", F.struct("root", "depth", "weight").alias("chain")
    )

    is_origin = F.isnull("chain")
    lineage = nodes.join(chains, "node", "left").select(
        F.col("node").alias("item_number"),
        F.when(is_origin, F.col("node"))
        .otherwise(F.col("chain.root"))
        .alias("origin_item"),
        F.when(is_origin, 0)
        .otherwise(F.col("chain.depth"))
        .cast("int")
        .alias("generations"),
        F.col("weight").alias("own_quantity"),
        default_if_null("chain.weight").alias("chain_quantity"),
    )
    with_origin = skew_join(
        lineage, nodes.toDF("origin_item", "origin_quantity"), ["origin_item"], "left"
    )
    chain_quantity = (F.col("chain_quantity") + F.col("origin_quantity")).cast(
        MONEY_TYPE
    )
    return with_origin.withColumn("chain_quantity", chain_quantity).drop(
        "origin_quantity"
    )


def group_items_by_shared_barcode(item_master: DataFrame) -> DataFrame:
    """Group items that share barcodes, directly or transitively, using the minimum item number as the group ID.

    Each item is linked only to the minimum item of each of its barcodes, so a widely shared barcode adds one edge
    per item rather than one per pair.
    """
    records = filter_not_null(filter_barcode_records(item_master), "item_number").where(
        F.col("alias_number") != ""
    )
    min_items = records.groupBy("alias_number").agg(
        F.min("item_number").alias("first_item")
    )
    edges = skew_join(records, min_items, ["alias_number"], salted=True).selectExpr(
        "item_number AS a", "first_item AS b"
    )
    components = connected_components(edges).toDF("item_number", "root")

    # Attribute each barcode to its minimum item so it is counted exactly once in its group.
    item_rows = union_by_name(
        records.select("item_number"),
        min_items.selectExpr("first_item AS item_number", "1 AS barcodes"),
    )
    barcode_counts = item_rows.groupBy("item_number").agg(
        F.count("barcodes").alias("barcodes")
    )
    item_groups = barcode_counts.join(components, "item_number", "left").withColumn(
        "group_item", F.coalesce("root", "item_number")
    )
    group_sizes = item_groups.groupBy("group_item").agg(
        F.count("*").alias("group_items"), F.sum("barcodes").alias("group_barcodes")
    )
    return skew_join(
        item_groups.select("item_number", "group_item"), group_sizes, ["group_item"]
    )
