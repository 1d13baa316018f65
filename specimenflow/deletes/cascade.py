"""Compute the rows removed by a cascade delete.

The result is equivalent to processing the delete keys one at a time in ascending ``seq`` order,
but takes a fixed number of joins regardless of the number of keys. The output is a single
*removals* table: ``table_name``, ``id``, and the ``seq`` of the key that removed the row. The
updated tables, the delete log and the archive are all derived from it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from specimenflow.operators.joins import join_group_summary, semi_join
from specimenflow.operators.tables import union_all
from specimenflow.sources.inventory import Inventory
from specimenflow.sources.schemas import key_column
from specimenflow.storage.scratch import materialize

CHANGED_TABLES = (
    "specimens",
    "dispatch_specimens",
    "dispatches",
    "event_attrs",
    "collection_events",
)


def deduplicate_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate keys by barcode, keeping the lowest ``seq`` since later deletes are no-ops."""
    return keys.groupBy("inventory_id").agg(F.min("seq").alias("seq"))


def listed_specimens(specimens: DataFrame, keys: DataFrame) -> DataFrame:
    """Return ``seq``, ``specimen_id`` and ``collection_event_id`` for specimens matching a key."""
    return specimens.join(deduplicate_keys(keys), "inventory_id").selectExpr(
        "seq", "id AS specimen_id", "collection_event_id"
    )


def nullify_top_references(specimens: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all specimens, with ``top_specimen_id`` set to null on those matching a key."""
    flagged_keys = keys.selectExpr("inventory_id", "true AS _listed").distinct()
    return (
        specimens.join(flagged_keys, "inventory_id", "left")
        .withColumn("top_specimen_id", when(isnull("_listed"), col("top_specimen_id")))
        .select(*specimens.columns)
    )


def get_dispatch_links(inventory: Inventory, target_specimens: DataFrame) -> DataFrame:
    """Return all dispatch links of the target specimens, each with its specimen's ``seq``."""
    links = inventory["dispatch_specimens"].select("id", "dispatch_id", "specimen_id")
    return links.join(target_specimens.select("specimen_id", "seq"), "specimen_id")


def get_first_dispatches(links: DataFrame) -> DataFrame:
    """Return the lowest linked ``dispatch_id`` for each ``seq``."""
    return links.groupBy("seq").agg(F.min("dispatch_id").alias("dispatch_id"))


def emptied_dispatches(inventory: Inventory, links: DataFrame) -> DataFrame:
    """Return existing dispatches left empty by removing ``links``, with a ``tested`` flag.

    Each key checks only its specimen's first dispatch. An empty dispatch is therefore detected
    (``tested``) if and only if it is the first dispatch of the last specimen removed from it.
    """
    emptied = find_emptied_parents(
        inventory["dispatches"], inventory["dispatch_specimens"], links, "dispatch_id"
    )
    first_dispatches = get_first_dispatches(links).withColumn("tested", lit(True))
    return emptied.join(first_dispatches, ["dispatch_id", "seq"], "left").fillna(
        {"tested": False}
    )


def emptied_visits(inventory: Inventory, target_specimens: DataFrame) -> DataFrame:
    """Return existing visits that only target specimens reference via ``collection_event_id``."""
    return find_emptied_parents(
        inventory["collection_events"],
        inventory["specimens"],
        target_specimens,
        "collection_event_id",
    )


def find_emptied_parents(
    parents: DataFrame,
    children: DataFrame,
    removed_children: DataFrame,
    foreign_key: str,
) -> DataFrame:
    """Return parents that lose all their children, with the ``removed`` count and highest ``seq``.

    Parents that had no children are excluded. Children are aggregated before the join, so a parent
    with many children does not cause skew. Each step gets its own shuffle: plain joins on the same
    key would all run in one task, which would then hold all their sort and aggregation buffers.
    """
    child_removals = removed_children.selectExpr(foreign_key, "seq", "true AS lost")
    child_counts = children.groupBy(foreign_key).agg(count("*").alias("children"))
    # With few removals, Catalyst pushes this below the aggregation, leaving little to shuffle.
    child_counts = semi_join(
        child_counts, foreign_key, child_removals.select(foreign_key)
    )
    emptied = (
        union_all([child_removals, child_counts])
        .groupBy(foreign_key)
        .agg(
            count("lost").alias("removed"),
            F.max("seq").alias("seq"),
            F.max("children").alias("children"),
        )
        .filter("removed >= children")
    )
    parent_ids = parents.select(col("id").alias(foreign_key))
    return join_group_summary(parent_ids, emptied, [foreign_key], "inner").select(
        foreign_key, "removed", "seq"
    )


def cascade(
    inventory: Inventory, target_specimens: DataFrame, all_dispatches: bool = False
) -> DataFrame:
    """Return the removals for ``target_specimens``, which has the ``listed_specimens`` schema.

    Removals cover the specimens, their dispatch links, the dispatches and visits left empty, and
    those visits' attributes. Unless ``all_dispatches`` is set, an emptied dispatch is removed only
    if it is flagged as ``tested``.
    """
    links = get_dispatch_links(inventory, target_specimens)
    dispatches = emptied_dispatches(inventory, links)
    if not all_dispatches:
        dispatches = dispatches.filter("tested")
    visits = emptied_visits(inventory, target_specimens)
    attrs = inventory["event_attrs"].select("id", "collection_event_id")
    removed_ids = {
        "specimens": target_specimens.select("specimen_id", "seq"),
        "dispatch_specimens": links.select("id", "seq"),
        "dispatches": dispatches.select("dispatch_id", "seq"),
        "event_attrs": join_group_summary(
            attrs, visits, ["collection_event_id"], "inner"
        ).select("id", "seq"),
        "collection_events": visits.select("collection_event_id", "seq"),
    }
    return union_all(as_removals(table, df) for table, df in removed_ids.items())


def as_removals(table: str, ids_with_seq: DataFrame) -> DataFrame:
    return ids_with_seq.toDF("id", "seq").select(
        lit(table).alias("table_name"), "id", "seq"
    )


def plan_removals(
    inventory: Inventory, keys: DataFrame, all_dispatches: bool = False
) -> DataFrame:
    """Compute the removals for a delete by barcode, ignoring null, unknown and duplicate keys."""
    inventory.load(CHANGED_TABLES)
    target_specimens = materialize(listed_specimens(inventory["specimens"], keys))
    return cascade(inventory, target_specimens, all_dispatches)


def get_remaining_rows(
    inventory: Inventory, removals: DataFrame, tables: Sequence[str] = CHANGED_TABLES
) -> dict[str, DataFrame]:
    """Return the rows remaining in each table after the delete, with all columns."""
    return {
        table: _join_removals(inventory, removals, table, "left_anti")
        for table in tables
    }


def get_removed_rows(
    inventory: Inventory, removals: DataFrame, tables: Sequence[str] = CHANGED_TABLES
) -> dict[str, DataFrame]:
    """Return the rows removed from each table, with all columns."""
    return {
        table: _join_removals(inventory, removals, table, "left_semi")
        for table in tables
    }


def _join_removals(
    inventory: Inventory, removals: DataFrame, table: str, how: str
) -> DataFrame:
    df, key = inventory[table], key_column(table)
    removed_ids = removals.filter(col("table_name") == table).select(
        col("id").alias(key)
    )
    return df.join(removed_ids, key, how).select(*df.columns)
