"""Pull queries over a directory of source tables. Any output goes to the scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit

from specimenflow.concurrency import map_concurrently
from specimenflow.operators.ordering import number_rows, sorted_once
from specimenflow.operators.tables import union_all
from specimenflow.plans.stock import DETAIL_COLUMNS, get_stored_specimens
from specimenflow.pulls import (
    allocation,
    cohort,
    date_recovery,
    diagnosis,
    layout,
    picking,
)
from specimenflow.pulls.matching import REQUEST_TABLES, RequestMatches, RequestPull
from specimenflow.pulls.request_pull import run_request_pull, format_type_count_csv
from specimenflow.rules import BOTH_MODES, PLASMA, SERUM, PullMode
from specimenflow.sinks import csv_files
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination


def specimen_details(spark: SparkSession, source: str) -> DataFrame:
    """Return the detail columns shared by all pulls for every active stored specimen."""
    return get_stored_specimens(Inventory.open(spark, source)).select(*DETAIL_COLUMNS)


def serum_request_pull(spark: SparkSession, source: str) -> DataFrame:
    """List every stored serum specimen drawn within five days of each request's date."""
    return _build_request_pull_list(spark, source, SERUM)


def plasma_request_pull(spark: SparkSession, source: str) -> DataFrame:
    """List stored plasma specimens drawn within five days of each request's date, up to its cap."""
    return _build_request_pull_list(spark, source, PLASMA)


def request_type_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the matching specimens per request and type, in both modes."""
    counts = RequestMatches.of(Inventory.open(spark, source), BOTH_MODES).written_counts
    outputs = {
        f"{mode.name}/{csv_files.TYPE_COUNT_FILE}": counts.filter(
            col("mode") == mode.name
        )
        for mode in BOTH_MODES
    }
    draft = Destination.temporary(spark).begin()
    draft.write_all(
        {name: format_type_count_csv(outputs[name]) for name in outputs},
        csv_files.write_csv,
    )
    draft.publish()
    return counts


def unmatched_requests(spark: SparkSession, source: str) -> DataFrame:
    """Return the requests that match no specimen, with their messages, in both modes."""
    return RequestMatches.of(Inventory.open(spark, source), BOTH_MODES).unmatched()


def pull_list_report(spark: SparkSession, source: str) -> DataFrame:
    """Write the staff pull list report for both modes and return its records."""
    pull = RequestPull.of(Inventory.open(spark, source), BOTH_MODES)
    reports = {
        mode.name: layout.build_pull_list_records(pull, mode) for mode in BOTH_MODES
    }
    return _write_reports(spark, csv_files.PULL_LIST_FILE, reports)


def type_count_report(spark: SparkSession, source: str) -> DataFrame:
    """Write the staff type count report for both modes and return its records."""
    matches = RequestMatches.of(Inventory.open(spark, source), BOTH_MODES)
    reports = {
        mode.name: layout.build_type_count_records(matches, mode) for mode in BOTH_MODES
    }
    return _write_reports(spark, csv_files.TYPE_COUNT_FILE, reports)


def unmatched_request_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Return the failure reason for each unmatched serum request."""
    return diagnosis.diagnose_unmatched_requests(Inventory.open(spark, source))


def nearest_draw_for_request(spark: SparkSession, source: str) -> DataFrame:
    """Find the nearest draw date with serum still in stock for each unmatched serum request."""
    return diagnosis.find_nearest_draws(
        RequestMatches.of(Inventory.open(spark, source), [SERUM])
    )


def request_tolerance_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Count serum matches and ambiguous requests at each tolerance from 0 to 30 days."""
    return diagnosis.sweep_tolerances(
        RequestMatches.of(Inventory.open(spark, source), [SERUM])
    )


def request_date_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Parse each request's date with the first matching common format and report serum matches."""
    inventory = Inventory.open(spark, source)
    release = date_recovery.run_date_recovery(inventory, Destination.temporary(spark))
    return release.read(date_recovery.REQUEST_DATES)


def plasma_shortfall(spark: SparkSession, source: str) -> DataFrame:
    """Compare the requested and deliverable specimen counts for each plasma request."""
    return diagnosis.shortfall(
        RequestMatches.of(Inventory.open(spark, source), [PLASMA])
    )


def request_patient_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Suggest candidate study patients for each mistyped patient number."""
    return diagnosis.suggest_patients(Inventory.open(spark, source))


def overlapping_request_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group each patient's overlapping requests, which compete for the same specimens."""
    return diagnosis.group_overlapping_requests(
        Inventory.open(spark, source)["pull_requests"]
    )


def contested_specimens(spark: SparkSession, source: str) -> DataFrame:
    """Return the specimens that a pull lists for more than one request."""
    return picking.find_contested_specimens(
        RequestPull.of(Inventory.open(spark, source), BOTH_MODES)
    )


def stock_after_pull(spark: SparkSession, source: str) -> DataFrame:
    """Return the remaining stock for each visit affected by the plasma pull."""
    return picking.compute_remaining_stock(
        RequestPull.of(Inventory.open(spark, source), [PLASMA])
    )


def pull_pick_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Combine the serum, plasma and cohort pulls, numbered by storage location per centre."""
    return picking.run_pick_sheets(
        Inventory.open(spark, source), Destination.temporary(spark)
    )


def plasma_exclusive_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Allocate plasma first come, first served, reserving each specimen at most once."""
    release = allocation.run_allocation(
        Inventory.open(spark, source), Destination.temporary(spark)
    )
    return release.read(allocation.RESERVATIONS)


def plasma_best_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Return the maximum number of plasma specimens that can be allocated per patient."""
    inventory = Inventory.open(spark, source)
    release = allocation.run_allocation(
        inventory, Destination.temporary(spark), maximise=True
    )
    return release.read(allocation.SUMMARY)


def cohort_pull(spark: SparkSession, source: str) -> DataFrame:
    """Select one stored plasma specimen per visit of each cohort patient, in patient list order."""
    inventory = Inventory.open(spark, source)
    destination = Destination.temporary(spark)
    return cohort.run_cohort_pull(inventory, inventory["pull_patients"], destination)


def cohort_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report the visits that the cohort pull cannot cover for each cohort patient."""
    inventory = Inventory.open(spark, source)
    patients = inventory["pull_patients"]
    return cohort.compute_coverage(
        inventory, patients, cohort.cohort_candidates(inventory, patients)
    )


def cohort_pull_few_containers(spark: SparkSession, source: str) -> DataFrame:
    """Select the cohort's specimens from a minimal set of containers, so none is redundant."""
    inventory = Inventory.open(spark, source)
    candidates = cohort.cohort_candidates(inventory, inventory["pull_patients"])
    return cohort.pick_from_minimal_containers(candidates)


def _build_request_pull_list(
    spark: SparkSession, source: str, mode: PullMode
) -> DataFrame:
    inventory = Inventory.open(spark, source).load(REQUEST_TABLES)
    destination = Destination.temporary(spark)
    pull = run_request_pull(inventory, inventory["pull_requests"], destination, mode)
    return pull.written_list.drop("mode", "pick_no")


def _write_reports(
    spark: SparkSession, file_name: str, reports: dict[str, DataFrame]
) -> DataFrame:
    """Write each mode's report, and return their records with the fields joined by ``|``."""
    draft = Destination.temporary(spark).begin()

    def write_mode_report(mode: str) -> DataFrame:
        with sorted_once(reports[mode]) as records:
            draft.write(f"{mode}/{file_name}", records, csv_files.write_report)
            content = array_join("fields", "|").alias("content")
            numbered = number_rows(
                records.select("kind", "request_id", content), "record_no"
            )
        return numbered.select(lit(mode).alias("mode"), "*")

    report_dfs = map_concurrently(spark, write_mode_report, reports)
    draft.publish()
    return union_all(report_dfs)
