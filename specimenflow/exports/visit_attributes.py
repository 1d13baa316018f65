"""Pivot visit form answers into a wide table that accompanies the specimen export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, when

from specimenflow.functions.parsing import parse_weight
from specimenflow.plans import joins
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination, Release

VISIT_ATTRIBUTES = "visit_attributes"
FORM_FIELDS = ("consent", "fasting", "kit_lot", "note", "weight_kg")


def get_latest_answers(event_attrs: DataFrame) -> DataFrame:
    """Return the latest value of each form field per visit, even if that value is null."""
    latest_value_exprs = [
        max_by("attr_value", when(col("attr_name") == name, col("id"))).alias(name)
        for name in FORM_FIELDS
    ]
    return (
        event_attrs.filter(col("attr_name").isin(*FORM_FIELDS))
        .groupBy("collection_event_id")
        .agg(*latest_value_exprs)
        .withColumn("weight_kg", parse_weight("weight_kg"))
    )


def visit_attributes(inventory: Inventory) -> DataFrame:
    """Return one row per visit with its patient number and latest form answers."""
    inventory.load(["collection_events", "patients", "event_attrs"])
    return (
        joins.select_visits(inventory)
        .join(joins.select_patients(inventory), "patient_id", "left")
        .join(
            get_latest_answers(inventory["event_attrs"]), "collection_event_id", "left"
        )
        .select("collection_event_id", "pnumber", "visit_number", *FORM_FIELDS)
    )


def run_visit_attributes(inventory: Inventory, destination: Destination) -> Release:
    """Publish the ``visit_attributes`` table."""
    draft = destination.begin(inputs=inventory.paths.values())
    draft.write(VISIT_ATTRIBUTES, visit_attributes(inventory))
    return draft.publish()
