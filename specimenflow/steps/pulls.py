"""Individual steps for building a pull list from requests or a cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimenflow.functions import parsing, text, times
from specimenflow.operators.ordering import number_rows
from specimenflow.plans import filters
from specimenflow.pulls import cohort
from specimenflow.pulls.matching import (
    RequestMatches,
    RequestPull,
    match_days,
    aggregate_stock_by_day,
)
from specimenflow.rules import PLASMA, SERUM
from specimenflow.sources.inventory import Inventory
from specimenflow.sources.keys import cohort_table
from specimenflow.steps.stock import join_own_visit


def request_count_cast(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw and parsed count for each request."""
    count = parsing.parse_count("count_text").alias("requested_count")
    return Inventory.open(spark, source)["pull_requests"].select(
        "request_id", "count_text", count
    )


def request_band_join(spark: SparkSession, source: str) -> DataFrame:
    """Join each serum request to the specimens drawn within its date window."""
    serum = _load_serum_matches(spark, source)
    days = match_days(
        serum.accepted, aggregate_stock_by_day(serum.stock), serum.rules.tolerance_days
    )
    return days.join(serum.stock, ["mode", "pnumber", "day"]).select(
        "request_id", "specimen_id"
    )


def days_from_request(spark: SparkSession, source: str) -> DataFrame:
    """Return the offset in days from each serum request's date to its matching draw dates."""
    serum = _load_serum_matches(spark, source)
    days = match_days(
        serum.accepted, aggregate_stock_by_day(serum.stock), serum.rules.tolerance_days
    )
    day_offset = times.days_between("request_date", "day").alias("days_off")
    return days.select("request_id", day_offset, "stocked")


def specimen_type_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each serum request's matches by specimen type."""
    return _load_serum_matches(spark, source).type_counts().drop("mode")


def unmatched_message(spark: SparkSession, source: str) -> DataFrame:
    """Return the message that would be reported for each request if it had no matches."""
    message = text.unmatched_message("study_num", "collection_date").alias("message")
    return Inventory.open(spark, source)["pull_requests"].select("request_id", message)


def take_per_request(spark: SparkSession, source: str) -> DataFrame:
    """Return each plasma request's ranked matches, limited to its requested count."""
    pull = RequestPull.of(Inventory.open(spark, source), [PLASMA])
    return pull.pull_list().select("request_id", "pick_no", "inventory_id")


def cohort_key_table(spark: SparkSession, source: str) -> DataFrame:
    """Return the input patient numbers of the cohort pull, including duplicates."""
    return cohort_table(spark, Inventory.open(spark, source)["pull_patients"])


def cohort_semi_join(spark: SparkSession, source: str) -> DataFrame:
    """Return all specimens of the cohort's patients, without duplicating rows."""
    cohort_keys = cohort_key_table(spark, source)
    return filters.filter_listed_patients(join_own_visit(spark, source), cohort_keys)


def one_specimen_per_visit(spark: SparkSession, source: str) -> DataFrame:
    """Return the specimen that the cohort pull selects for each visit."""
    inventory = Inventory.open(spark, source)
    picks = cohort.select_earliest_per_visit(
        cohort.cohort_candidates(inventory, inventory["pull_patients"])
    )
    return picks.select(*cohort.VISIT_KEYS, "specimen_id")


def sort_pull_list(spark: SparkSession, source: str) -> DataFrame:
    """Assign pull list line numbers to the specimens selected for the cohort."""
    return number_rows(
        one_specimen_per_visit(spark, source), "line_no", cohort.VISIT_KEYS
    )


def _load_serum_matches(spark: SparkSession, source: str) -> RequestMatches:
    return RequestMatches.of(Inventory.open(spark, source), [SERUM])
