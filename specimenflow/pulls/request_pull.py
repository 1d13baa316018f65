"""Request pull job: read requests, match them to stock and publish CSV files for staff."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from specimenflow.pulls.layout import build_pull_list_records, build_type_count_records
from specimenflow.pulls.matching import RequestPull, parse_requests
from specimenflow.rules import SERUM, PullMode, RequestRules, resolve_pull_mode
from specimenflow.sinks import csv_files
from specimenflow.sources.inventory import Inventory
from specimenflow.sources.request_files import read_requests
from specimenflow.storage.releases import Destination

log = logging.getLogger(__name__)

UNMATCHED_FILE = "unmatched.csv"
REJECTED_FILE = "rejected.csv"


class RejectedRequestsError(ValueError):
    """Raised in strict mode when any request has a missing or unparseable count."""


def run_request_pull(
    inventory: Inventory,
    requests: DataFrame | str | Sequence[str],
    destination: Destination,
    mode: PullMode | str = SERUM,
    *,
    strict: bool = False,
    grouped: bool = False,
    one_header: bool = False,
    rules: RequestRules = RequestRules(),
) -> RequestPull:
    """Match requests, given as a DataFrame or CSV paths, and publish four CSV outputs.

    The outputs are the pull list, the counts per type, the unmatched requests and the requests
    rejected for an invalid count. ``strict`` raises on a rejected request before anything is
    written. ``grouped`` formats the first two outputs as reports (see ``pulls.layout``) instead of
    plain tables. ``one_header`` writes a plain table's header only once, so its part files can be
    concatenated; otherwise each part file has a header.
    """
    mode = resolve_pull_mode(mode)
    draft = destination.begin(inputs=inventory.paths.values())
    if not isinstance(requests, DataFrame):
        requests = read_requests(inventory.spark, requests, require_count=mode.capped)
    inventory = inventory.replace(pull_requests=requests)
    if strict:
        _require_readable_counts(requests, mode)

    pull = RequestPull.of(inventory, [mode], rules)
    totals = pull.availability.agg(
        F.count("*").alias("accepted_requests"),
        count_if(col("available") == 0).alias("unmatched_requests"),
        coalesce(F.sum("listed"), lit(0)).alias("listed_specimens"),
    )
    table_writer = csv_files.write_joinable_csv if one_header else csv_files.write_csv
    main_writer = csv_files.write_report if grouped else table_writer
    metrics = {}

    def write_pull_list() -> None:
        df = (
            build_pull_list_records(pull, mode)
            if grouped
            else format_pull_list_csv(pull.written_list)
        )
        draft.write(csv_files.PULL_LIST_FILE, df, main_writer)

    def write_type_counts() -> None:
        df = (
            build_type_count_records(pull, mode)
            if grouped
            else format_type_count_csv(pull.type_counts())
        )
        draft.write(csv_files.TYPE_COUNT_FILE, df, main_writer)

    def write_diagnostics() -> None:
        draft.write(UNMATCHED_FILE, pull.unmatched().drop("mode"), table_writer)
        draft.write(REJECTED_FILE, pull.rejected().drop("mode"), table_writer)
        metrics.update(totals.first().asDict())

    draft.for_each(
        [write_pull_list, write_type_counts, write_diagnostics], lambda write: write()
    )
    release = draft.publish(mode=mode.name, **metrics)
    log.info("request pull: %s", release.facts)
    return pull


def format_pull_list_csv(pull_list: DataFrame) -> DataFrame:
    """Format a single mode's pull list as plain CSV rows, sorted by request and pull order."""
    return csv_files.apply_header(
        pull_list, csv_files.PULL_LIST_HEADER, ["request_id", "pick_no"]
    )


def format_type_count_csv(counts: DataFrame) -> DataFrame:
    """Format a single mode's type counts as plain CSV rows, sorted by request and type."""
    sort_keys = ["request_id", "specimen_type"]
    return csv_files.apply_header(counts, csv_files.TYPE_COUNT_HEADER, sort_keys)


def _require_readable_counts(requests: DataFrame, mode: PullMode) -> None:
    rejected = parse_requests(requests, [mode]).filter("rejected")
    count, first_id = rejected.agg(F.count("*"), F.min("request_id")).first()
    if count:
        raise RejectedRequestsError(
            f"{count} requests lack a readable count; the first is {first_id}"
        )
