"""Entry points for running the reports against a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimenflow.exports.rows import build_export_rows
from specimenflow.reports import estimates, shipping, stock, visits
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination


def stock_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate exported stock by study, specimen type and centre, with subtotals."""
    return stock.rollup(build_export_rows(Inventory.open(spark, source)))


def freezer_occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Compute occupancy and reclaimable slots for each freezer."""
    return stock.compute_occupancy(Inventory.open(spark, source))


def visit_specimen_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count specimens and form answers per visit, including empty visits."""
    return visits.summarize_visits(Inventory.open(spark, source))


def visit_timeline(spark: SparkSession, source: str) -> DataFrame:
    """Return visit dates, flagging visits close to the previous one or numbered out of order."""
    return visits.build_visit_timeline(Inventory.open(spark, source))


def dispatch_specimen_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count specimen links and distinct specimens per dispatch, including empty dispatches."""
    return shipping.summarize_dispatches(Inventory.open(spark, source))


def dispatch_routes(spark: SparkSession, source: str) -> DataFrame:
    """Compute volume and median transit time for each route between centres."""
    return shipping.summarize_routes(Inventory.open(spark, source))


def custody_chain(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each shipped specimen's chain of custody, including gaps."""
    return shipping.build_custody_chains(Inventory.open(spark, source))


def dispatch_contact_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find groups of dispatches connected through shared specimens."""
    return shipping.find_contact_groups(Inventory.open(spark, source))


def approx_patient_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct patients with exported stock, by study and specimen type."""
    inventory = Inventory.open(spark, source)
    release = estimates.run_patient_sketches(inventory, Destination.temporary(spark))
    return estimates.estimate_patient_counts(release.read(estimates.PATIENT_SKETCHES))


def approx_type_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the patient overlap for each pair of specimen types in stock."""
    return estimates.estimate_type_overlap(Inventory.open(spark, source))


def approx_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate draw-to-aliquot delay quantiles by centre and specimen type."""
    return estimates.estimate_delay_quantiles(Inventory.open(spark, source))
