"""Joins, filters and projections that transform specimens into export rows and pull stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimenflow import rules
from specimenflow.exports.rows import build_export_rows
from specimenflow.functions import text, times
from specimenflow.operators.ordering import number_rows
from specimenflow.plans import filters, joins
from specimenflow.plans.stock import select_pull_list_columns, get_stored_specimens
from specimenflow.sources.inventory import Inventory

_VISIT_COLUMNS = ("specimen_id", "visit_number", "pnumber", "study")
_POSITION_COLUMNS = (
    "specimen_id",
    "container_id",
    "container_label",
    "position_string",
)


def join_top_specimen(spark: SparkSession, source: str) -> DataFrame:
    """Left join each specimen to its top specimen's barcode and draw date."""
    df = joins.join_top_specimen(*_specimens(spark, source))
    return df.select("specimen_id", "has_top", "top_inventory_id", "date_drawn")


def join_type_and_center(spark: SparkSession, source: str) -> DataFrame:
    """Inner join specimens to their type and center names."""
    df = joins.join_type_and_center(*_specimens(spark, source))
    return df.select("specimen_id", "type_name", "specimen_type", "centre")


def join_own_visit(spark: SparkSession, source: str) -> DataFrame:
    """Join each specimen to its own visit, patient and study, as the pulls do."""
    return joins.join_own_visit(*_specimens(spark, source)).select(*_VISIT_COLUMNS)


def join_top_visit(spark: SparkSession, source: str) -> DataFrame:
    """Join each specimen to its top specimen's visit, patient and study, as the export does."""
    specimens, inventory = _specimens(spark, source)
    with_top_specimen = joins.join_top_specimen(specimens, inventory)
    return joins.join_top_visit(with_top_specimen, inventory).select(*_VISIT_COLUMNS)


def join_storage_position(spark: SparkSession, source: str) -> DataFrame:
    """Left join each specimen to its container and storage position."""
    return joins.join_storage_position(*_specimens(spark, source)).select(
        *_POSITION_COLUMNS
    )


def join_top_container(spark: SparkSession, source: str) -> DataFrame:
    """Left join each container to its top container's type."""
    inventory = Inventory.open(spark, source)
    return joins.join_top_container(joins.select_containers(inventory), inventory)


def filter_active(spark: SparkSession, source: str) -> DataFrame:
    """Return the active specimens."""
    return filters.keep_active(_specimens(spark, source)[0]).select(
        "specimen_id", "inventory_id"
    )


def filter_study(spark: SparkSession, source: str) -> DataFrame:
    """Return the specimens in the study used for request pulls."""
    return filters.keep_study(join_own_visit(spark, source), rules.REQUEST_STUDY)


def filter_specimen_types(spark: SparkSession, source: str) -> DataFrame:
    """Return the specimens with a serum type."""
    return filters.keep_types(join_type_and_center(spark, source), rules.SERUM_TYPES)


def filter_has_top_specimen(spark: SparkSession, source: str) -> DataFrame:
    """Return the specimens whose top specimen exists."""
    return filters.keep_with_top(join_top_specimen(spark, source))


def filter_stored(spark: SparkSession, source: str) -> DataFrame:
    """Return the specimens stored in an existing container."""
    return joins.join_stored_only(*_specimens(spark, source)).select(*_POSITION_COLUMNS)


def exclude_prefix(spark: SparkSession, source: str) -> DataFrame:
    """Return the specimens that pass the cohort pull's container label filter."""
    return filters.exclude_label_prefix(
        join_storage_position(spark, source), rules.PULLED_PREFIX
    )


def exclude_prefix_allow_list(spark: SparkSession, source: str) -> DataFrame:
    """Return the specimens that pass the request pulls' container label filter."""
    with_position = join_storage_position(spark, source)
    return filters.exclude_label_prefix(
        with_position, rules.PULLED_PREFIX, rules.REUSABLE_LABELS
    )


def exclude_prefix_keep_null(spark: SparkSession, source: str) -> DataFrame:
    """Return the specimens that pass the export's container label filter."""
    with_position = join_storage_position(spark, source)
    return filters.exclude_label_prefix(
        with_position, rules.PULLED_PREFIX, keep_unlabelled=True
    )


def format_position_label(spark: SparkSession, source: str) -> DataFrame:
    """Format each stored specimen's position label for the export."""
    label = text.position_label("container_label", "position_string")
    return filter_stored(spark, source).select("specimen_id", label.alias("pos_label"))


def format_pull_label(spark: SparkSession, source: str) -> DataFrame:
    """Format each stored specimen's position label for a pull list."""
    label = text.pull_label("container_label", "position_string")
    return filter_stored(spark, source).select("specimen_id", label.alias("label"))


def format_date_drawn(spark: SparkSession, source: str) -> DataFrame:
    """Format each specimen's draw date for a pull list."""
    formatted_date = times.iso_date("date_drawn").alias("date_drawn")
    return join_top_specimen(spark, source).select("specimen_id", formatted_date)


def project_pull_list(spark: SparkSession, source: str) -> DataFrame:
    """Select the pull list columns for every active stored specimen."""
    return select_pull_list_columns(get_stored_specimens(Inventory.open(spark, source)))


def export_projection(spark: SparkSession, source: str) -> DataFrame:
    """Return the export rows before they are assigned IDs and written."""
    return build_export_rows(Inventory.open(spark, source))


def assign_surrogate_id(spark: SparkSession, source: str) -> DataFrame:
    """Assign sequential IDs, starting at 1, to the exported barcodes in sorted order."""
    barcodes = export_projection(spark, source).select("inventory_id")
    return number_rows(barcodes, "id", ["inventory_id"])


def _specimens(spark: SparkSession, source: str) -> tuple[DataFrame, Inventory]:
    inventory = Inventory.open(spark, source)
    return joins.select_specimens(inventory["specimens"]), inventory
