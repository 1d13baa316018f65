"""Storage position audits: conflict detection and sampling for physical freezer checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, substring

from specimenflow.functions.text import trimmed_upper
from specimenflow.operators.joins import join_group_summary
from specimenflow.operators.ordering import rank_within
from specimenflow.plans import filters, joins
from specimenflow.sources.inventory import Inventory


def find_position_conflicts(inventory: Inventory) -> DataFrame:
    """Return slots assigned to multiple active specimens, where a pull could fetch the wrong tube."""
    return (
        _get_active_positions(inventory)
        .withColumn("slot", trimmed_upper("position_string"))
        .filter("slot != ''")
        .groupBy("container_id", "slot")
        .agg(
            count("*").alias("specimen_count"),
            F.min("specimen_id").alias("first_specimen_id"),
            F.max("specimen_id").alias("last_specimen_id"),
        )
        .filter("specimen_count > 1")
        .join(joins.select_containers(inventory), "container_id")
        .select(
            "container_id",
            "slot",
            "container_label",
            "specimen_count",
            "first_specimen_id",
            "last_specimen_id",
        )
    )


def select_audit_sample(inventory: Inventory, sampling_interval: int = 50) -> DataFrame:
    """Sample one in ``sampling_interval`` active specimens per freezer (at least one) to check physically.

    Takes the first specimens ordered by the SHA-256 digest of their barcode, so an auditor can
    reproduce the sample. Counts per leading digest byte give a cutoff for each freezer, so only
    the specimens up to that cutoff need to be sorted.
    """
    freezer_col = "top_container_id"
    population = (
        _get_active_positions(inventory)
        .join(_get_freezer_containers(inventory), "container_id")
        .withColumn("digest", sha2("inventory_id", 256))
        .withColumn("leading_byte", substring("digest", 1, 2))
    )
    freezer_window = Window.partitionBy(freezer_col)
    preceding_window = freezer_window.orderBy("leading_byte").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoffs = (
        population.groupBy(freezer_col, "leading_byte")
        .count()
        .withColumn("population_count", F.sum("count").over(freezer_window))
        .withColumn("before", coalesce(F.sum("count").over(preceding_window), lit(0)))
        .filter(col("before") * sampling_interval < col("population_count"))
        .groupBy(freezer_col, "population_count")
        .agg(F.max("leading_byte").alias("last_byte"))
    )
    candidates = join_group_summary(population, cutoffs, [freezer_col], "inner").filter(
        "leading_byte <= last_byte"
    )
    return (
        rank_within(candidates, "sample_no", [freezer_col], ["digest", "specimen_id"])
        .filter((col("sample_no") - 1) * sampling_interval < col("population_count"))
        .select(
            "inventory_id",
            freezer_col,
            "population_count",
            col("sample_no").cast("int"),
            "container_label",
            "position_string",
        )
    )


def _get_active_positions(inventory: Inventory) -> DataFrame:
    inventory.load(["specimens", "specimen_positions", "containers"])
    active_specimens = filters.keep_active(
        joins.select_specimens(inventory["specimens"])
    )
    barcodes = active_specimens.select("specimen_id", "inventory_id")
    return joins.select_positions(inventory).join(barcodes, "specimen_id")


def _get_freezer_containers(inventory: Inventory) -> DataFrame:
    freezers = inventory["containers"].selectExpr("id AS top_container_id")
    return joins.select_containers(inventory).join(
        freezers, "top_container_id", "left_semi"
    )
