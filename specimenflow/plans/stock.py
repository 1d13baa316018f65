"""The enriched specimen records shared by all pulls, and their pull list output format."""

from __future__ import annotations

from pyspark.sql import DataFrame

from specimenflow.functions.text import pull_label
from specimenflow.functions.times import iso_date
from specimenflow.plans import filters, joins
from specimenflow.rules import ACTIVE
from specimenflow.sources.inventory import Inventory

DETAIL_COLUMNS = (
    "specimen_id",
    "inventory_id",
    "specimen_type",
    "top_inventory_id",
    "pnumber",
    "visit_number",
    "date_drawn",
    "quantity",
    "centre",
    "container_label",
    "position_string",
    "top_container_type",
)


def get_drawn_specimens(inventory: Inventory, active_status: int = ACTIVE) -> DataFrame:
    """Return active specimens whose top specimen, type, centre, own visit, patient and study exist.

    Pulls filter by type and by patient or study, so those joins come first.
    """
    inventory.load(joins.STOCK_TABLES)
    return (
        joins.select_specimens(inventory["specimens"])
        .transform(filters.keep_active, active_status)
        .transform(joins.join_type_and_center, inventory)
        .transform(joins.join_own_visit, inventory)
        .transform(joins.join_top_specimen, inventory)
        .transform(filters.keep_with_top)
    )


def get_stored_specimens(
    inventory: Inventory, active_status: int = ACTIVE
) -> DataFrame:
    """Return ``get_drawn_specimens`` rows in an existing container, with their storage location."""
    return joins.join_stored_only(
        get_drawn_specimens(inventory, active_status), inventory
    )


def select_pull_list_columns(stock: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols`` followed by the eight pull list columns."""
    return stock.select(
        *leading_cols,
        "pnumber",
        "visit_number",
        iso_date("date_drawn").alias("date_drawn"),
        "inventory_id",
        "specimen_type",
        "centre",
        pull_label("container_label", "position_string").alias("label"),
        "top_container_type",
    )
