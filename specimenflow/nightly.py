"""Nightly job: apply the deletes, then rebuild the export and pull lists from that snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from specimenflow.deletes.cascade import CHANGED_TABLES, get_remaining_rows
from specimenflow.deletes.jobs import write_removals
from specimenflow.exports.rows import build_export_rows
from specimenflow.exports.table import EXPORT_TABLE, publish_export, write_export
from specimenflow.operators.tables import row_counts
from specimenflow.pulls.cohort import (
    cohort_candidates,
    format_cohort_csv,
    build_cohort_pull_list,
)
from specimenflow.pulls.matching import RequestPull
from specimenflow.pulls.request_pull import format_pull_list_csv
from specimenflow.rules import PLASMA, SERUM
from specimenflow.sinks.csv_files import PULL_LIST_HEADER, read_csv, write_csv
from specimenflow.sources.inventory import Inventory
from specimenflow.sources.schemas import INVENTORY_TABLES, NIGHTLY_INPUTS
from specimenflow.storage.releases import Destination, DraftRelease, Release, run_key
from specimenflow.storage.scratch import discarding_intermediates

REQUEST_PULLS = {"serum_request_pull": SERUM, "plasma_request_pull": PLASMA}
COHORT_PULL = "cohort_pull"


def run_nightly(
    inventory: Inventory, destination: Destination, table: str | None = None
) -> Release:
    """Publish the post-delete tables, the export and three pull lists as one release.

    The inventory provides the delete keys, the requests and the cohort. If given, the catalog
    ``table`` is pointed at the export. An interrupted run restarted on the same input reuses its
    completed outputs; publishing is the last step.
    """
    inputs = (*INVENTORY_TABLES, *NIGHTLY_INPUTS)
    key = run_key("nightly", inventory.load(inputs).fingerprint(inputs), table)
    draft = destination.begin(inputs=inventory.paths.values(), run_key=key)
    if draft.already_published:
        return draft.previous

    removals = write_removals(draft, inventory, inventory["delete_keys"])
    draft.write_all(get_remaining_rows(inventory, removals))
    remaining = inventory.replace(**{name: draft.read(name) for name in CHANGED_TABLES})
    steps = [
        lambda: _write_export(draft, remaining, table),
        lambda: _write_request_pulls(draft, remaining),
        lambda: _write_cohort_pull(draft, remaining),
    ]
    with discarding_intermediates(draft.spark):
        draft.for_each(steps, lambda step: step())
    inventory.carry_over(draft)
    return publish_export(draft, table)


def count_output_rows(release: Release) -> DataFrame:
    """Read back each output of a nightly run and return its row count."""
    outputs = {table: release.read(table) for table in CHANGED_TABLES}
    outputs["specimen_export"] = release.read(EXPORT_TABLE)
    for pull_name in [*REQUEST_PULLS, COHORT_PULL]:
        outputs[pull_name] = read_csv(
            release.spark, release.path(pull_name), PULL_LIST_HEADER
        )
    return row_counts(outputs, "output_name", "row_count")


def nightly_inventory_run(spark: SparkSession, source: str) -> DataFrame:
    """Run the nightly job on a directory of source tables and return each output's row count."""
    return count_output_rows(
        run_nightly(Inventory.open(spark, source), Destination.temporary(spark))
    )


def _write_export(draft: DraftRelease, inventory: Inventory, table: str | None) -> None:
    if not draft.has(EXPORT_TABLE):
        write_export(draft, build_export_rows(inventory), table)


def _write_request_pulls(draft: DraftRelease, inventory: Inventory) -> None:
    pending_pulls = {
        name: mode for name, mode in REQUEST_PULLS.items() if not draft.has(name)
    }
    if pending_pulls:
        pull_list = RequestPull.of(inventory, list(pending_pulls.values())).written_list
        outputs = {
            name: format_pull_list_csv(pull_list.filter(col("mode") == mode.name))
            for name, mode in pending_pulls.items()
        }
        draft.write_all(outputs, write_csv)


def _write_cohort_pull(draft: DraftRelease, inventory: Inventory) -> None:
    if not draft.has(COHORT_PULL):
        candidates = cohort_candidates(inventory, inventory["pull_patients"])
        draft.write(
            COHORT_PULL,
            format_cohort_csv(build_cohort_pull_list(candidates)),
            write_csv,
        )
