"""Run the maintenance jobs on a folder of tables, writing their outputs to the scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimenflow.maintenance import checkout, consolidation, handover, repair
from specimenflow.maintenance.patient_merge import GROUPS, run_patient_merge
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination


def pull_checkout(spark: SparkSession, source: str) -> DataFrame:
    """Return the new box and slot of every specimen selected by the three pulls."""
    release = checkout.run_checkout(
        Inventory.open(spark, source), Destination.temporary(spark)
    )
    return release.read(checkout.MOVES)


def inventory_repair(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ids that a repair corrects and the orphaned and duplicate rows it removes."""
    release = repair.run_repair(
        Inventory.open(spark, source), Destination.temporary(spark)
    )
    return release.read(repair.CHANGES)


def study_handover(spark: SparkSession, source: str) -> DataFrame:
    """Return the owned and borrowed row counts per table for each study's package."""
    release = handover.run_handover(
        Inventory.open(spark, source), Destination.temporary(spark)
    )
    return release.read(handover.CONTENTS)


def patient_merge(spark: SparkSession, source: str) -> DataFrame:
    """Return the merge outcome of each registration that clerks matched to another."""
    release = run_patient_merge(
        Inventory.open(spark, source), Destination.temporary(spark)
    )
    return release.read(GROUPS)


def storage_consolidation(spark: SparkSession, source: str) -> DataFrame:
    """Return the moves that empty the most boxes in each freezer."""
    inventory = Inventory.open(spark, source)
    release = consolidation.run_consolidation(inventory, Destination.temporary(spark))
    return release.read(consolidation.MOVES)
