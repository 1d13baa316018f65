"""Dry-run the individual delete steps and preview the resulting tables. Nothing is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimenflow.deletes import audit_trail, cascade, preview
from specimenflow.plans import joins
from specimenflow.reports.visits import summarize_visits
from specimenflow.sources import keys
from specimenflow.sources.inventory import Inventory


def delete_key_table(spark: SparkSession, source: str) -> DataFrame:
    """Return the input keys of the delete job."""
    return keys.delete_key_table(spark, Inventory.open(spark, source)["delete_keys"])


def resolve_inventory_ids(spark: SparkSession, source: str) -> DataFrame:
    """Classify each delete key as found, duplicate or unknown."""
    inventory = Inventory.open(spark, source)
    resolved = preview.resolve_keys(inventory["specimens"], inventory["delete_keys"])
    return resolved.drop("collection_event_id")


def specimen_dispatches(spark: SparkSession, source: str) -> DataFrame:
    """Return the dispatch links of the specimens listed for deletion."""
    inventory = Inventory.open(spark, source)
    return cascade.get_dispatch_links(inventory, _listed(inventory))


def first_dispatch_per_specimen(spark: SparkSession, source: str) -> DataFrame:
    """Return each key's first dispatch, which is a candidate for cascading deletion."""
    return cascade.get_first_dispatches(specimen_dispatches(spark, source))


def specimen_collection_event(spark: SparkSession, source: str) -> DataFrame:
    """Return each key's visit, which is a candidate for cascading deletion."""
    inventory = Inventory.open(spark, source)
    return _listed(inventory).join(
        joins.select_visits(inventory), "collection_event_id"
    )


def event_specimen_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the specimens that would have to be deleted to empty each visit."""
    visit_summary = summarize_visits(Inventory.open(spark, source))
    return visit_summary.select("collection_event_id", "specimen_count")


def clear_top_specimen(spark: SparkSession, source: str) -> DataFrame:
    """Return ``specimens`` with ``top_specimen_id`` set to null on rows listed for deletion."""
    inventory = Inventory.open(spark, source)
    return cascade.nullify_top_references(
        inventory["specimens"], inventory["delete_keys"]
    )


def delete_dispatch_links(spark: SparkSession, source: str) -> DataFrame:
    """Return ``dispatch_specimens`` after the delete."""
    return _get_table_after_delete(spark, source, "dispatch_specimens")


def delete_specimens(spark: SparkSession, source: str) -> DataFrame:
    """Return ``specimens`` after the delete."""
    return _get_table_after_delete(spark, source, "specimens")


def delete_emptied_dispatches(spark: SparkSession, source: str) -> DataFrame:
    """Return ``dispatches`` after the delete."""
    return _get_table_after_delete(spark, source, "dispatches")


def delete_event_attrs(spark: SparkSession, source: str) -> DataFrame:
    """Return ``event_attrs`` after the delete."""
    return _get_table_after_delete(spark, source, "event_attrs")


def delete_emptied_events(spark: SparkSession, source: str) -> DataFrame:
    """Return ``collection_events`` after the delete."""
    return _get_table_after_delete(spark, source, "collection_events")


def delete_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows that each delete step would affect."""
    inventory = Inventory.open(spark, source)
    delete_keys = inventory["delete_keys"]
    audit_log = audit_trail.delete_log(
        delete_keys, cascade.plan_removals(inventory, delete_keys)
    )
    return audit_trail.delete_totals(audit_log)


def _listed(inventory: Inventory) -> DataFrame:
    return cascade.listed_specimens(inventory["specimens"], inventory["delete_keys"])


def _get_table_after_delete(spark: SparkSession, source: str, table: str) -> DataFrame:
    inventory = Inventory.open(spark, source)
    removals = cascade.plan_removals(inventory, inventory["delete_keys"])
    return cascade.get_remaining_rows(inventory, removals, [table])[table]
