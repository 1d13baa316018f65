"""Specimen-level views of the pulls: pick sheets, contested specimens and remaining stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
)

from specimenflow.operators.ordering import rank_within
from specimenflow.plans import filters
from specimenflow.plans.stock import get_stored_specimens
from specimenflow.pulls.cohort import select_earliest_per_visit
from specimenflow.pulls.matching import (
    REQUEST_TABLES,
    RequestPull,
    filter_eligible_stock,
    parse_requests,
    assign_slots,
)
from specimenflow.rules import BOTH_MODES, COHORT_TYPES, RequestRules
from specimenflow.sinks.csv_files import write_csv
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination
from specimenflow.storage.scratch import materialize

PICK_SHEETS = "pick_sheets"

# A specimen's storage location, from the outermost container to its position in the box.
_LOCATION_COLUMNS = (
    "top_container_id",
    "container_label",
    "container_id",
    "position_string",
)
# Stock columns that are not needed to select or locate a specimen.
_UNUSED_PICK_COLUMNS = (
    "created_at",
    "patient_id",
    "specimen_type_id",
    "study_id",
    "top_event_id",
    "top_inventory_id",
    "type_name",
)


def get_pulled_specimens(inventory: Inventory) -> DataFrame:
    """Return the serum, plasma and cohort pulls' specimens, with ``pull`` and ``times_listed``."""
    inventory.load([*REQUEST_TABLES, "pull_patients"])
    origin_columns = ["pnumber", "collection_event_id", "top_specimen_id"]
    columns = [
        "specimen_id",
        "inventory_id",
        *origin_columns,
        "center_id",
        *_LOCATION_COLUMNS,
    ]
    rules = RequestRules()
    cohort = inventory["pull_patients"].select("pnumber")
    requests = parse_requests(inventory["pull_requests"], BOTH_MODES)
    filtered_inventory = filters.filter_inventory_by_patients(
        inventory, requests.select("pnumber").union(cohort)
    )
    types = [*COHORT_TYPES, *(name for mode in BOTH_MODES for name in mode.types)]
    stored = filters.keep_types(get_stored_specimens(filtered_inventory), types)
    stored = materialize(stored.drop(*_UNUSED_PICK_COLUMNS), compact=True)

    eligible_stock = filter_eligible_stock(stored, BOTH_MODES, rules)
    numbered_stock = assign_slots(
        eligible_stock.select("mode", "day", "date_drawn", *columns)
    )
    request_picks = RequestPull(requests, numbered_stock, rules).listed_specimens()
    candidates = filters.filter_listed_patients(
        filters.keep_types(stored, COHORT_TYPES), cohort
    )
    candidates = filters.exclude_label_prefix(candidates, rules.excluded_prefix)
    cohort_picks = select_earliest_per_visit(
        candidates.select("visit_number", "date_drawn", *columns)
    )
    return request_picks.selectExpr(
        *columns, "mode AS pull", "request_count AS times_listed"
    ).union(cohort_picks.selectExpr(*columns, "'cohort' AS pull", "1L AS times_listed"))


def find_contested_specimens(pull: RequestPull) -> DataFrame:
    """Return the specimens that a pull lists for more than one request."""
    return (
        pull.listed_specimens()
        .filter("request_count > 1")
        .select(
            "inventory_id",
            "mode",
            "pnumber",
            "request_count",
            "first_request_id",
            "last_request_id",
            "distinct_dates",
        )
    )


def compute_remaining_stock(pull: RequestPull) -> DataFrame:
    """Compute the stock before and after a pull for each affected visit."""
    pulled_slots = pull.listed_specimens().selectExpr("slot", "true AS taken")
    remaining_quantity = F.sum(when(isnull("taken"), col("quantity")))
    return (
        pull.stock.join(pulled_slots, "slot", "left")
        .groupBy("collection_event_id", "pnumber", "visit_number")
        .agg(
            count("*").alias("stock_before"),
            count("taken").alias("pulled"),
            count_if(isnull("taken")).alias("stock_after"),
            coalesce(remaining_quantity, lit(0)).alias("quantity_after"),
        )
        .filter("pulled > 0")
        .withColumn("exhausted", col("stock_after") == 0)
    )


def build_pick_sheet(specimens: DataFrame) -> DataFrame:
    """Number each centre's specimens by storage location, so that every box is opened once."""
    sort_keys = [
        asc_nulls_last(column) for column in (*_LOCATION_COLUMNS, "specimen_id")
    ]
    projected = specimens.select(
        "center_id", "inventory_id", "pull", *_LOCATION_COLUMNS, "specimen_id"
    )
    return rank_within(projected, "pick_no", ["center_id"], sort_keys).select(
        "center_id",
        "pick_no",
        "inventory_id",
        "pull",
        "top_container_id",
        "container_id",
        "container_label",
        "position_string",
    )


def run_pick_sheets(inventory: Inventory, destination: Destination) -> DataFrame:
    """Publish the pick sheet for all three pulls as CSV partitioned by centre, and return it."""
    draft = destination.begin(inputs=inventory.paths.values())
    sheet = build_pick_sheet(get_pulled_specimens(inventory))
    draft.write(PICK_SHEETS, sheet, _write_by_centre)
    draft.publish()
    return sheet


def _write_by_centre(sheet: DataFrame, path: str) -> None:
    write_csv(sheet.orderBy("center_id", "pick_no"), path, partition_by=["center_id"])
