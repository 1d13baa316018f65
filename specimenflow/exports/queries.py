"""Run the export jobs on a directory of tables, writing output to the scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimenflow.exports.by_study import MANIFEST, run_export_by_study
from specimenflow.exports.load_package import CONTROL_TOTALS, run_load_package
from specimenflow.exports.rows import build_export_rows
from specimenflow.exports.visit_attributes import VISIT_ATTRIBUTES, run_visit_attributes
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination


def export_by_study(spark: SparkSession, source: str) -> DataFrame:
    """Return the manifest summarizing each study and year partition of the export."""
    release = run_export_by_study(
        Inventory.open(spark, source), Destination.temporary(spark)
    )
    return release.read(MANIFEST)


def export_load_package(spark: SparkSession, source: str) -> DataFrame:
    """Return the definition and control totals of each column in the export's MySQL load file."""
    release = run_load_package(
        Inventory.open(spark, source), Destination.temporary(spark)
    )
    return release.read(CONTROL_TOTALS)


def visit_attribute_table(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per visit with its latest form answers."""
    release = run_visit_attributes(
        Inventory.open(spark, source), Destination.temporary(spark)
    )
    return release.read(VISIT_ATTRIBUTES)
