"""Stock level and storage occupancy reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    grouping_id,
    isnull,
    lit,
    try_divide,
)

from specimenflow.plans import filters, joins
from specimenflow.sources.inventory import Inventory


def rollup(export_rows: DataFrame) -> DataFrame:
    """Aggregate export rows by study, type and centre, with subtotals.

    ``level`` is the number of grouping columns a row uses. Rows are pre-aggregated by group and
    patient, so far fewer rows are expanded across the four rollup levels.
    """
    group_cols = ["study", "specimen_type", "center"]
    count_cols = ["specimen_count", "located_count"]
    return (
        export_rows.groupBy(*group_cols, "pnumber")
        .agg(
            count("*").alias("specimen_count"),
            count("pos_label").alias("located_count"),
            F.sum("quantity").alias("quantity"),
        )
        .rollup(*group_cols)
        .agg(
            (len(group_cols) - bit_count(grouping_id())).alias("level"),
            *(F.sum(name).alias(name) for name in count_cols),
            count_distinct("pnumber").alias("patient_count"),
            F.sum("quantity").cast("decimal(30,10)").alias("total_quantity"),
        )
        .select("level", *group_cols, *count_cols, "patient_count", "total_quantity")
    )


def compute_occupancy(inventory: Inventory) -> DataFrame:
    """Compute total capacity, used slots and reclaimable slots for each top-level container.

    A slot is reclaimable if its specimen is missing or not active.
    """
    inventory.load(["containers", "specimen_positions", "specimens", "code_lists"])
    containers = inventory["containers"]
    active = filters.keep_active(inventory["specimens"])
    slot_usage = (
        inventory["specimen_positions"]
        .join(
            active.selectExpr("id AS specimen_id", "true AS live"),
            "specimen_id",
            "left",
        )
        .groupBy(col("container_id").alias("id"))
        .agg(count("*").alias("used"), count_if(isnull("live")).alias("reclaimable"))
    )
    totals = (
        containers.join(slot_usage, "id", "left")
        .fillna(0, ["used", "reclaimable"])
        .groupBy("top_container_id")
        .agg(
            count("*").alias("container_count"),
            F.sum(greatest("capacity", lit(0))).alias("capacity"),
            F.sum("used").alias("used_slots"),
            F.sum("reclaimable").alias("reclaimable_slots"),
            count_if(expr("capacity > 0 AND used > capacity")).alias(
                "overfull_containers"
            ),
        )
    )
    return (
        containers.join(
            joins.select_container_types(inventory), "container_type_id", "left"
        )
        .selectExpr("id AS top_container_id", "label", "container_type")
        .join(totals, "top_container_id")
        .withColumn("fill_ratio", try_divide("used_slots", "capacity"))
    )
