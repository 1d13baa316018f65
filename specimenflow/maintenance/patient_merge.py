"""Merge duplicate registrations confirmed by clerks, so pulls find all of a patient's specimens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    max_by,
    when,
)

from specimenflow.operators.graphs import connected_components
from specimenflow.operators.joins import join_group_summary, semi_join
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination, Release
from specimenflow.storage.scratch import discarding_intermediates, materialize

GROUPS = "registration_groups"
MERGED_NUMBERS = "merged_numbers"
DISPUTED = "disputed_groups"

_REVIEW_PAIR_COLUMNS = ("patient_a_id", "patient_b_id")


def get_registrations(inventory: Inventory) -> DataFrame:
    """Return all patients, plus the centres' ``site_patients`` whose id is not in ``patients``."""
    patients = inventory["patients"].selectExpr("id", "pnumber", "true AS is_patient")
    site_patients = inventory["site_patients"].selectExpr(
        "id", "pnumber", "false AS is_patient"
    )
    registrations = patients.union(site_patients.join(patients, "id", "left_anti"))
    return registrations.withColumnRenamed("id", "registration_id")


def registration_groups(inventory: Inventory) -> DataFrame:
    """Return one row per registration in a connected component of "same person" verdicts.

    A pair's verdict is its latest review, even if undecided. A group's ``outcome`` is ``disputed``
    if two members were reviewed as different people, ``no_patient`` if it only has site patients,
    and ``merged`` otherwise. The survivor of a merged group is the patient with the lowest id.
    """
    registrations = materialize(get_registrations(inventory))
    verdicts = (
        inventory["patient_reviews"]
        .filter("patient_a_id != patient_b_id")
        .groupBy(least(*_REVIEW_PAIR_COLUMNS), greatest(*_REVIEW_PAIR_COLUMNS))
        .agg(max_by("same_person", "id").alias("same"))
        .toDF("a", "b", "same")
    )
    for side in "ab":
        verdicts = semi_join(verdicts, side, registrations.select("registration_id"))
    verdicts = materialize(verdicts)
    members = materialize(
        connected_components(verdicts.filter("same").select("a", "b"))
    )
    disputed = (
        verdicts.filter("NOT same")
        .join(members.toDF("a", "group_id"), "a")
        .join(members.toDF("b", "group_id"), ["b", "group_id"])
        .selectExpr("group_id", "true AS disputed")
        .distinct()
    )
    members = members.toDF("registration_id", "group_id").join(
        registrations, "registration_id"
    )
    min_patient_id = F.min(when(col("is_patient"), col("registration_id")))
    outcome = when(col("disputed"), "disputed").when(
        isnull("first_patient"), "no_patient"
    )
    groups = (
        members.groupBy("group_id")
        .agg(count("*").alias("group_size"), min_patient_id.alias("first_patient"))
        .join(disputed, "group_id", "left")
        .withColumn("outcome", outcome.otherwise("merged"))
        .withColumn("survivor_id", expr("IF(outcome = 'merged', first_patient, NULL)"))
    )
    visit_counts = inventory["collection_events"].groupBy("patient_id").count()
    return (
        join_group_summary(members, groups, ["group_id"], "inner")
        .join(visit_counts.toDF("registration_id", "visits"), "registration_id", "left")
        .selectExpr(
            "registration_id",
            "group_id",
            "group_size",
            "outcome",
            "survivor_id",
            "IF(is_patient AND registration_id != survivor_id, nvl(visits, 0), 0) AS visits_moved",
        )
    )


def run_patient_merge(inventory: Inventory, destination: Destination) -> Release:
    """Publish the inventory with each merged group's visits reassigned to its surviving patient.

    The group's other patients are removed, and ``merged_numbers`` maps their patient numbers to the
    survivor's. Disputed groups are left unchanged and listed in ``disputed_groups`` for review.
    """
    draft = destination.begin(inputs=inventory.paths.values())
    inventory.load(
        ["patients", "site_patients", "patient_reviews", "collection_events"]
    )
    with discarding_intermediates(draft.spark):
        draft.write(GROUPS, registration_groups(inventory))

    patients = inventory["patients"]
    visits = inventory["collection_events"]
    members = draft.read(GROUPS).join(get_registrations(inventory), "registration_id")
    duplicates = members.filter("is_patient AND registration_id != survivor_id")
    duplicates = duplicates.selectExpr(
        "registration_id AS patient_id", "survivor_id AS _survivor"
    )
    survivors = patients.selectExpr("id AS survivor_id", "pnumber AS survivor_pnumber")
    remaining_patients = patients.join(
        duplicates.selectExpr("patient_id AS id"), "id", "left_anti"
    )
    updated_visits = visits.join(duplicates, "patient_id", "left")
    updated_visits = updated_visits.withColumn(
        "patient_id", coalesce("_survivor", "patient_id")
    )
    number_mapping = members.join(survivors, "survivor_id")
    disputed = members.filter("outcome = 'disputed'")
    draft.write_all(
        {
            "patients": remaining_patients.select(*patients.columns),
            "collection_events": updated_visits.select(*visits.columns),
            MERGED_NUMBERS: number_mapping.select(
                "registration_id", "pnumber", *survivors.columns
            ),
            DISPUTED: disputed.select("group_id", "registration_id", "pnumber"),
        }
    )
    inventory.carry_over(draft)
    return draft.publish()
