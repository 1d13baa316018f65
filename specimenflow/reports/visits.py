"""Visit reports: specimen counts and patient timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from specimenflow.functions.times import days_between
from specimenflow.operators.ordering import first_per_group, previous_row
from specimenflow.plans import joins
from specimenflow.rules import ACTIVE, RequestRules
from specimenflow.sources.inventory import Inventory


def summarize_visits(inventory: Inventory) -> DataFrame:
    """Count specimens, active specimens and form answers for each visit."""
    inventory.load(["collection_events", "specimens", "event_attrs"])
    join_key = "collection_event_id"
    specimen_counts = (
        inventory["specimens"]
        .groupBy(join_key)
        .agg(
            count("*").alias("specimen_count"),
            count_if(col("activity_status_id") == ACTIVE).alias("active_count"),
        )
    )
    attr_counts = (
        inventory["event_attrs"].groupBy(join_key).agg(count("*").alias("attr_count"))
    )
    return (
        joins.select_visits(inventory)
        .join(specimen_counts, join_key, "left")
        .join(attr_counts, join_key, "left")
        .fillna(0, ["specimen_count", "active_count", "attr_count"])
    )


def get_first_draws(specimens: DataFrame) -> DataFrame:
    """Derive each visit's ``drawn_at`` and ``center_id`` from its earliest top-level specimen.

    Visits have no date column of their own.
    """
    draws = specimens.filter(
        "top_specimen_id = id AND created_at IS NOT NULL"
    ).selectExpr(
        "collection_event_id",
        "created_at AS drawn_at",
        "current_center_id AS center_id",
        "id",
    )
    return first_per_group(draws, ["collection_event_id"], ["drawn_at", "id"]).drop(
        "id"
    )


def build_visit_timeline(
    inventory: Inventory, rules: RequestRules = RequestRules()
) -> DataFrame:
    """Compare each dated visit with the patient's previous visit.

    A visit is ``confusable`` if a single request's tolerance window can cover both visits, and
    ``out_of_order`` if its visit number is not greater than the previous one.
    """
    inventory.load(["collection_events", "patients", "specimens"])
    dated_visits = (
        joins.get_visits_with_patient(inventory)
        .join(get_first_draws(inventory["specimens"]), "collection_event_id")
        .select("collection_event_id", "patient_id", "visit_number", "drawn_at")
    )
    order_by = ["drawn_at", "collection_event_id"]
    gap_days = days_between("before.drawn_at", "drawn_at")
    is_out_of_order = col("visit_number") <= col("before.visit_number")
    return previous_row(
        dated_visits, "before", ["visit_number"], ["patient_id"], order_by
    ).select(
        "collection_event_id",
        "patient_id",
        "visit_number",
        "drawn_at",
        col("before.collection_event_id").alias("previous_event_id"),
        gap_days.alias("days_since_previous"),
        (gap_days <= 2 * rules.tolerance_days).eqNullSafe(True).alias("confusable"),
        is_out_of_order.eqNullSafe(True).alias("out_of_order"),
    )
