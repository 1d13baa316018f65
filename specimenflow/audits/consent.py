"""Audit pull lists against patient consent. The pull jobs themselves never read the visit forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specimenflow.exports.visit_attributes import get_latest_answers
from specimenflow.functions.text import trimmed_upper
from specimenflow.operators.joins import join_group_summary
from specimenflow.plans import joins
from specimenflow.pulls.picking import get_pulled_specimens
from specimenflow.sources.inventory import Inventory


def find_pulls_with_withdrawn_consent(inventory: Inventory) -> DataFrame:
    """Return pull list specimens from patients whose latest consent answer for any visit is "withdrawn".

    ``withdrawn_event_id`` is the lowest id among those visits. Each study decides whether a withdrawal
    applies to specimens from other visits, so all of the patient's listed specimens are returned.
    """
    withdrawals = (
        get_latest_answers(inventory["event_attrs"])
        .filter(trimmed_upper("consent") == "WITHDRAWN")
        .join(joins.get_visits_with_patient(inventory), "collection_event_id")
        .groupBy("pnumber")
        .agg(F.min("collection_event_id").alias("withdrawn_event_id"))
    )
    return join_group_summary(
        get_pulled_specimens(inventory), withdrawals, ["pnumber"], "inner"
    ).select(
        "inventory_id", "pull", "pnumber", "collection_event_id", "withdrawn_event_id"
    )
