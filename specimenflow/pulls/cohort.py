"""The cohort pull: one specimen per visit for each patient in a cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from specimenflow.operators.joins import join_group_summary, semi_join
from specimenflow.operators.ordering import first_per_group, number_rows, sorted_once
from specimenflow.operators.set_cover import minimal_cover
from specimenflow.operators.tables import union_all
from specimenflow.plans import filters, joins
from specimenflow.plans.stock import select_pull_list_columns, get_stored_specimens
from specimenflow.rules import COHORT_TYPES, StockRules
from specimenflow.sinks import csv_files
from specimenflow.sources.inventory import Inventory
from specimenflow.sources.keys import Keys, cohort_table
from specimenflow.storage.releases import Destination
from specimenflow.storage.scratch import materialize

# A patient's visits with the same visit number, including null, are treated as one visit.
VISIT_KEYS = ("pnumber", "visit_number")


def cohort_candidates(
    inventory: Inventory,
    cohort: DataFrame | None,
    types: Sequence[str] = COHORT_TYPES,
    rules: StockRules = StockRules(),
) -> DataFrame:
    """Return stored, unpulled specimens of the given types, restricted to ``cohort`` if provided."""
    if isinstance(types, str) or not types:
        raise ValueError("expected a non-empty list of specimen types")
    inventory.load(joins.STOCK_TABLES)
    if cohort is not None:
        inventory = filters.filter_inventory_by_patients(inventory, cohort)
    stock = filters.keep_types(
        get_stored_specimens(inventory, rules.active_status), types
    )
    return filters.exclude_label_prefix(stock, rules.excluded_prefix)


def select_earliest_per_visit(candidates: DataFrame) -> DataFrame:
    """Select each visit's earliest candidate by draw date (nulls last), then lowest specimen ID."""
    sort_keys = [isnull("date_drawn"), "date_drawn", "specimen_id"]
    return first_per_group(candidates, VISIT_KEYS, sort_keys)


def build_cohort_pull_list(candidates: DataFrame) -> DataFrame:
    """Build a pull list with one candidate per visit, sorted by patient and visit."""
    return select_pull_list_columns(select_earliest_per_visit(candidates)).orderBy(
        *VISIT_KEYS
    )


def format_cohort_csv(pull_list: DataFrame) -> DataFrame:
    """Rename the cohort pull list's columns to their CSV headers."""
    return pull_list.withColumnsRenamed(csv_files.PULL_LIST_HEADER)


def run_cohort_pull(
    inventory: Inventory,
    patients: Keys,
    destination: Destination,
    types: Sequence[str] = COHORT_TYPES,
    rules: StockRules = StockRules(),
) -> DataFrame:
    """Publish the sorted pull list for ``patients`` as CSV and return it with ``line_no``."""
    cohort = cohort_table(inventory.spark, patients)
    draft = destination.begin(inputs=inventory.paths.values())
    candidates = cohort_candidates(inventory, cohort, types, rules)
    with sorted_once(build_cohort_pull_list(candidates)) as pull_list:
        draft.write(
            csv_files.PULL_LIST_FILE, format_cohort_csv(pull_list), csv_files.write_csv
        )
        numbered_df = number_rows(pull_list, "line_no")
    draft.publish()
    return numbered_df


def compute_coverage(
    inventory: Inventory, cohort: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Count visits with a candidate and list those without, per patient number in the cohort."""
    patients = filters.filter_listed_patients(joins.select_patients(inventory), cohort)
    visits = joins.select_visits(inventory).join(patients, "patient_id")
    missing_visit_number = when(~col("served"), col("visit_number"))
    patient_coverage = (
        union_all(
            df.select(*VISIT_KEYS, lit(is_covered).alias("served"))
            for df, is_covered in [(visits, False), (candidates, True)]
        )
        .groupBy(*VISIT_KEYS)
        .agg(F.max("served").alias("served"))
        .groupBy("pnumber")
        .agg(
            count("*").alias("visit_count"),
            count_if("served").alias("covered_count"),
            # Collects only the distinct visit numbers that the output column must list.
            sort_array(collect_list(missing_visit_number)).alias("missing"),
        )
    )
    return (
        cohort.filter("pnumber IS NOT NULL")
        .groupBy("pnumber")
        .agg(count("*").alias("times_listed"))
        .join(
            patients.selectExpr("pnumber", "true AS known").distinct(),
            "pnumber",
            "left",
        )
        .join(patient_coverage, "pnumber", "left")
        .withColumn(
            "missing_visits", concat_ws(",", col("missing").cast("array<string>"))
        )
        .fillna({"known": False, "visit_count": 0, "covered_count": 0})
        .drop("missing")
    )


def pick_from_minimal_containers(candidates: DataFrame) -> DataFrame:
    """Select one candidate per visit, reducing the number of containers that staff must open.

    No selected container is redundant, and the container count never exceeds that of
    ``select_earliest_per_visit``.
    """
    # Aggregate to one row per visit and container, with its best candidate and candidate count.
    sort_key = struct(isnull("date_drawn"), "date_drawn", "specimen_id", "inventory_id")
    visit_containers = materialize(
        candidates.groupBy(struct(*VISIT_KEYS).alias("visit"), "container_id").agg(
            F.min(sort_key).alias("best"), count("*").alias("held")
        )
    )
    selected_containers = minimal_cover(visit_containers, "visit", "container_id")
    baseline_containers = (
        first_per_group(visit_containers, ["visit"], ["best"])
        .select("container_id")
        .distinct()
    )
    if selected_containers.count() > baseline_containers.count():
        baseline_visit_containers = semi_join(
            visit_containers, "container_id", baseline_containers
        )
        selected_containers = minimal_cover(
            baseline_visit_containers, "visit", "container_id"
        )

    eligible_pick = when(col("chosen"), struct("best", "container_id"))
    return (
        join_group_summary(
            visit_containers,
            selected_containers.withColumn("chosen", lit(True)),
            ["container_id"],
        )
        .groupBy("visit")
        .agg(F.sum("held").alias("candidate_count"), F.min(eligible_pick).alias("pick"))
        .select(
            "visit.*", "candidate_count", "pick.best.inventory_id", "pick.container_id"
        )
    )
