"""Read-only previews of a delete: key matches, dangling references and pull list conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from specimenflow.deletes.cascade import (
    emptied_visits,
    deduplicate_keys,
    get_dispatch_links,
    listed_specimens,
)
from specimenflow.operators.joins import join_group_summary, semi_join
from specimenflow.operators.tables import union_all
from specimenflow.pulls.picking import get_pulled_specimens
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.scratch import materialize


def resolve_keys(specimens: DataFrame, keys: DataFrame) -> DataFrame:
    """Label each key with an ``outcome``: ``found``, ``repeat`` or ``unknown``.

    ``specimen_id`` and ``collection_event_id`` are populated only for ``found`` keys.
    """
    matched_specimens = specimens.join(
        deduplicate_keys(keys), "inventory_id"
    ).selectExpr("inventory_id", "seq AS first_seq", "id", "collection_event_id")
    is_first_match = col("seq") == col("first_seq")
    return join_group_summary(keys, matched_specimens, ["inventory_id"]).select(
        "seq",
        "inventory_id",
        when(is_first_match, "found")
        .when(~is_first_match, "repeat")
        .otherwise("unknown")
        .alias("outcome"),
        when(is_first_match, col("id")).alias("specimen_id"),
        when(is_first_match, col("collection_event_id")).alias("collection_event_id"),
    )


def look_up_keys(inventory: Inventory, keys: DataFrame) -> DataFrame:
    """Resolve each key to its specimen, that specimen's visit (if it exists) and its dispatches."""
    inventory.load(["specimens", "collection_events", "dispatch_specimens"])
    specimens = inventory["specimens"]
    visits = inventory["collection_events"].selectExpr(
        "id AS collection_event_id", "id AS visit"
    )
    dispatch_summary = (
        get_dispatch_links(inventory, listed_specimens(specimens, keys))
        .groupBy("seq")
        .agg(
            count_distinct("dispatch_id").alias("dispatches"),
            F.min("dispatch_id").alias("first_dispatch_id"),
        )
    )
    return (
        resolve_keys(specimens, keys)
        .join(visits, "collection_event_id", "left")
        .join(dispatch_summary, "seq", "left")
        .selectExpr(
            "seq",
            "inventory_id",
            "outcome",
            "specimen_id",
            "visit AS collection_event_id",
            "IF(outcome = 'found', coalesce(dispatches, 0), NULL) AS dispatch_count",
            "first_dispatch_id",
        )
    )


def find_dangling_references(inventory: Inventory, keys: DataFrame) -> DataFrame:
    """Return references from remaining rows to specimens or visits the delete would remove."""
    inventory.load(["specimens", "collection_events", "specimen_positions"])
    target_specimens = materialize(listed_specimens(inventory["specimens"], keys))
    removed_specimen_ids = target_specimens.selectExpr("specimen_id AS removed_id")
    removed_visit_ids = emptied_visits(inventory, target_specimens).selectExpr(
        "collection_event_id AS removed_id"
    )
    references = [
        ("specimens", "id", "top_specimen_id", removed_specimen_ids),
        ("specimens", "id", "parent_specimen_id", removed_specimen_ids),
        ("specimens", "id", "original_collection_event_id", removed_visit_ids),
        ("specimen_positions", "specimen_id", "specimen_id", removed_specimen_ids),
    ]

    def find_orphaned_rows(
        table: str, key: str, foreign_key: str, removed_ids: DataFrame
    ) -> DataFrame:
        referencing_rows = inventory[table].selectExpr(
            f"'{table}.{foreign_key}' AS reference",
            f"{key} AS row_id",
            f"{foreign_key} AS removed_id",
        )
        orphans = semi_join(referencing_rows.dropna(), "removed_id", removed_ids)
        if table == "specimens":
            orphans = orphans.join(
                removed_specimen_ids.toDF("row_id"), "row_id", "left_anti"
            )
        return orphans.select("reference", "row_id", "removed_id")

    return union_all(find_orphaned_rows(*reference) for reference in references)


def find_pull_conflicts(inventory: Inventory, keys: DataFrame) -> DataFrame:
    """Return pull list specimens that would be deleted or whose top specimen would be deleted."""
    target_specimens = listed_specimens(inventory["specimens"], keys).select(
        "specimen_id", "seq"
    )
    target_specimens = materialize(target_specimens)
    pulled = get_pulled_specimens(inventory).join(
        target_specimens.toDF("specimen_id", "own_seq"), "specimen_id", "left"
    )
    return (
        join_group_summary(
            pulled,
            target_specimens.toDF("top_specimen_id", "top_seq"),
            ["top_specimen_id"],
        )
        .selectExpr(
            "inventory_id",
            "pull",
            "IF(own_seq IS NULL, 'top_deleted', 'deleted') AS cause",
            "coalesce(own_seq, top_seq) AS seq",
            "times_listed",
        )
        .filter("seq IS NOT NULL")
    )
