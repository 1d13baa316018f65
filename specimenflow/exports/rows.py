"""Filter and enrich specimens to build the export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from specimenflow.functions.text import position_label
from specimenflow.operators.joins import semi_join
from specimenflow.plans import filters, joins
from specimenflow.rules import StockRules
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.scratch import materialize


def build_export_rows(
    inventory: Inventory, rules: StockRules = StockRules()
) -> DataFrame:
    """Build one row per active, unpulled specimen, with or without a storage position.

    The top specimen, type and centre must exist, as must the top specimen's visit, patient and
    study. The result has no ``id`` column.
    """
    inventory.load(joins.STOCK_TABLES)
    active = filters.keep_active(
        joins.select_specimens(inventory["specimens"]), rules.active_status
    )
    unpulled = locate_unpulled_specimens(active, inventory, rules)
    top_specimens = joins.join_top_visit(
        joins.select_top_specimens(
            get_referenced_top_specimens(inventory["specimens"])
        ),
        inventory,
    )
    return enrich_for_export(unpulled.join(top_specimens, "top_specimen_id"), inventory)


def get_referenced_top_specimens(specimens: DataFrame) -> DataFrame:
    """Return the specimens referenced by any ``top_specimen_id``.

    Self-referencing specimens need no join. The other referenced IDs are materialized so that
    Spark has size statistics and shuffles full rows for the lookup only when there are many IDs.
    """
    is_self_referencing = expr("(id = top_specimen_id) IS TRUE")
    roots = specimens.filter(is_self_referencing)
    non_roots = specimens.filter(~is_self_referencing)
    referenced_ids = semi_join(
        non_roots.select("id"), "id", specimens.select("top_specimen_id")
    )
    return roots.union(semi_join(non_roots, "id", materialize(referenced_ids)))


def locate_unpulled_specimens(
    specimens: DataFrame, inventory: Inventory, rules: StockRules
) -> DataFrame:
    """Add storage positions where available and drop specimens in containers from earlier pulls."""
    with_positions = joins.join_storage_position(specimens, inventory)
    return filters.exclude_label_prefix(
        with_positions, rules.excluded_prefix, keep_unlabelled=True
    )


def enrich_for_export(specimens: DataFrame, inventory: Inventory) -> DataFrame:
    """Build export rows from specimens joined to their position, top specimen and its visit."""
    return (
        specimens.transform(filters.keep_with_top)
        .transform(joins.join_type_and_center, inventory)
        .select(
            "inventory_id",
            col("type_name").alias("specimen_type"),
            col("top_inventory_id").alias("sinventory_id"),
            "study",
            "pnumber",
            col("visit_number").alias("vnumber"),
            "date_drawn",
            "created_at",
            col("centre").alias("center"),
            position_label("container_label", "position_string").alias("pos_label"),
            "quantity",
            col("top_container_type").alias("top_container"),
            lit(None).cast("string").alias("comment"),
        )
    )
