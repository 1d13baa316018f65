"""Joins that enrich a specimen with its top specimen, type, centre, visit and storage location.

Each table's columns are aliased relative to the specimen, so joins use column names and the two
self-joins are unambiguous. Chains of smaller tables are joined to each other first, so specimens
are shuffled once per chain. There are no broadcast hints: Spark broadcasts a side only if it is
below the session's broadcast threshold, and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from specimenflow.sources.inventory import Inventory

STOCK_TABLES = (
    "specimens",
    "code_lists",
    "collection_events",
    "patients",
    "specimen_positions",
    "containers",
)


def select_specimens(specimens: DataFrame) -> DataFrame:
    """Select the base specimen columns for the joins in this module."""
    return specimens.selectExpr(
        "id AS specimen_id",
        "inventory_id",
        "top_specimen_id",
        "specimen_type_id",
        "collection_event_id",
        "current_center_id AS center_id",
        "activity_status_id",
        "created_at",
        "quantity",
    )


def select_top_specimens(specimens: DataFrame) -> DataFrame:
    """Select the top-specimen side of the self-join, regardless of activity status."""
    return specimens.selectExpr(
        "id AS top_specimen_id",
        "true AS has_top",
        "inventory_id AS top_inventory_id",
        "created_at AS date_drawn",
        "collection_event_id AS top_event_id",
    )


def select_specimen_types(inventory: Inventory) -> DataFrame:
    """Select each type's ``specimen_type_id``, ``type_name`` and short name (``specimen_type``)."""
    return inventory.codes("specimen_type").selectExpr(
        "id AS specimen_type_id", "name AS type_name", "name_short AS specimen_type"
    )


def select_centres(inventory: Inventory) -> DataFrame:
    """Select each centre's ``center_id`` and short name (``centre``)."""
    return inventory.codes("center").selectExpr(
        "id AS center_id", "name_short AS centre"
    )


def select_studies(inventory: Inventory) -> DataFrame:
    """Select each study's ``study_id`` and short name (``study``)."""
    return inventory.codes("study").selectExpr("id AS study_id", "name_short AS study")


def select_container_types(inventory: Inventory) -> DataFrame:
    """Select each container type's ``container_type_id`` and short name (``container_type``)."""
    return inventory.codes("container_type").selectExpr(
        "id AS container_type_id", "name_short AS container_type"
    )


def select_patients(inventory: Inventory) -> DataFrame:
    """Select each patient's ``patient_id``, ``pnumber`` and ``study_id``."""
    return inventory["patients"].selectExpr("id AS patient_id", "pnumber", "study_id")


def get_enrolled_patients(inventory: Inventory) -> DataFrame:
    """Inner-join patients to their study, adding its short name as ``study``."""
    return select_patients(inventory).join(select_studies(inventory), "study_id")


def select_visits(inventory: Inventory) -> DataFrame:
    """Select each visit's ``collection_event_id``, ``patient_id`` and ``visit_number``."""
    return inventory["collection_events"].selectExpr(
        "id AS collection_event_id", "patient_id", "visit_number"
    )


def get_visits_with_patient(inventory: Inventory) -> DataFrame:
    """Inner-join visits to their patient."""
    return select_visits(inventory).join(select_patients(inventory), "patient_id")


def get_enrolled_visits(inventory: Inventory) -> DataFrame:
    """Inner-join visits to their patient and study."""
    return select_visits(inventory).join(get_enrolled_patients(inventory), "patient_id")


def select_containers(inventory: Inventory) -> DataFrame:
    """Select each container's ``container_id``, ``container_label`` and ``top_container_id``."""
    return inventory["containers"].selectExpr(
        "id AS container_id", "label AS container_label", "top_container_id"
    )


def join_top_specimen(rows: DataFrame, inventory: Inventory) -> DataFrame:
    """Add the ``select_top_specimens`` columns; null where the top specimen is missing."""
    return rows.join(
        select_top_specimens(inventory["specimens"]), "top_specimen_id", "left"
    )


def join_type_and_center(rows: DataFrame, inventory: Inventory) -> DataFrame:
    """Add specimen type and centre names, dropping specimens that lack either."""
    with_type_df = rows.join(select_specimen_types(inventory), "specimen_type_id")
    return with_type_df.join(select_centres(inventory), "center_id")


def join_own_visit(rows: DataFrame, inventory: Inventory) -> DataFrame:
    """Join visit, patient and study on the specimen's own visit. Used by pulls."""
    return rows.join(get_enrolled_visits(inventory), "collection_event_id")


def join_top_visit(rows: DataFrame, inventory: Inventory) -> DataFrame:
    """Join visit, patient and study on the top specimen's visit. Used by the export."""
    visits = get_enrolled_visits(inventory).withColumnRenamed(
        "collection_event_id", "top_event_id"
    )
    return rows.join(visits, "top_event_id")


def join_top_container(rows: DataFrame, inventory: Inventory) -> DataFrame:
    """Add ``top_container_type``; null where the top container or its type is missing."""
    top_containers = (
        inventory["containers"]
        .join(select_container_types(inventory), "container_type_id")
        .selectExpr("id AS top_container_id", "container_type AS top_container_type")
    )
    return rows.join(top_containers, "top_container_id", "left")


def select_positions(inventory: Inventory) -> DataFrame:
    """Select each position's ``specimen_id``, ``container_id`` and ``position_string``."""
    return inventory["specimen_positions"].select(
        "specimen_id", "container_id", "position_string"
    )


def join_storage_position(rows: DataFrame, inventory: Inventory) -> DataFrame:
    """Add position, container and top container type; null where a specimen is not stored.

    Joining containers to positions first avoids skew from the many unstored specimens, which would
    all have a null container key.
    """
    return rows.join(_get_storage_locations(inventory), "specimen_id", "left")


def join_stored_only(rows: DataFrame, inventory: Inventory) -> DataFrame:
    """Like ``join_storage_position``, but keep only specimens in an existing container."""
    return rows.join(_get_storage_locations(inventory), "specimen_id")


def _get_storage_locations(inventory: Inventory) -> DataFrame:
    containers = join_top_container(select_containers(inventory), inventory)
    return select_positions(inventory).join(containers, "container_id")
