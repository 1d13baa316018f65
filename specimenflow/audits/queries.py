"""Entry points for running the audits on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimenflow.audits import consent, integrity, linkage, records, shelves
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination


def reference_integrity_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the null and broken values in each foreign key column."""
    inventory = Inventory.open(spark, source)
    release = integrity.run_integrity_audit(inventory, Destination.temporary(spark))
    return release.read(integrity.SUMMARY)


def visit_mismatch_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return specimens that the export and the pulls attribute to different visits or patients."""
    return records.find_visit_mismatches(Inventory.open(spark, source))


def export_exclusion_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Return the exclusion reason for each active specimen missing from the export."""
    return records.find_export_exclusions(Inventory.open(spark, source))


def aliquot_consistency_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return specimens whose volume or creation time is inconsistent with their aliquots."""
    return records.find_inconsistent_aliquots(
        Inventory.open(spark, source)["specimens"]
    )


def withdrawn_consent_pulls(spark: SparkSession, source: str) -> DataFrame:
    """Return specimens on a pull list whose donor has withdrawn consent."""
    return consent.find_pulls_with_withdrawn_consent(Inventory.open(spark, source))


def lookalike_identifiers(spark: SparkSession, source: str) -> DataFrame:
    """Return barcodes and patient numbers that differ only in case, spaces or hyphens."""
    return records.find_lookalike_identifiers(Inventory.open(spark, source))


def quantity_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return active specimens whose quantity is non-positive or an outlier for their type."""
    return records.find_quantity_outliers(Inventory.open(spark, source)["specimens"])


def position_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Return storage slots assigned to more than one active specimen."""
    return shelves.find_position_conflicts(Inventory.open(spark, source))


def stock_audit_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return a deterministic 2% sample of each freezer's active specimens."""
    return shelves.select_audit_sample(Inventory.open(spark, source))


def patient_record_linkage(spark: SparkSession, source: str) -> DataFrame:
    """Return likely duplicate pairs of patient registrations with their match evidence."""
    return linkage.find_patient_matches(Inventory.open(spark, source))


def site_register_linkage(spark: SparkSession, source: str) -> DataFrame:
    """Return likely duplicate pairs across the patients table and the centres' own registers."""
    return linkage.find_patient_matches(
        Inventory.open(spark, source), with_registers=True
    )
