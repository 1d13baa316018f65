"""Match requests (a patient and an approximate date) to stored specimens.

Requests are not joined to individual specimens until the pull list is built. They are joined to
stock aggregated to one row per patient and day. To build the list, the stock is numbered in pull
order, so a request's matches form a contiguous range of row numbers (*slots*). A cap only shortens
that range, so rows beyond the cap are never generated.

Multiple modes can be matched in one pass; every DataFrame here has a ``mode`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lead,
    least,
    lit,
    struct,
    to_date,
    when,
)

from specimenflow.functions.parsing import parse_count, parse_date
from specimenflow.functions.text import unmatched_message
from specimenflow.functions.times import iso_date
from specimenflow.operators.joins import band_join, expand_range
from specimenflow.operators.ordering import number_rows
from specimenflow.plans import filters, joins
from specimenflow.plans.stock import select_pull_list_columns, get_stored_specimens
from specimenflow.rules import PullMode, RequestRules
from specimenflow.sources.inventory import Inventory
from specimenflow.sources.schemas import SchemaError
from specimenflow.storage.scratch import materialize

REQUEST_TABLES = ("pull_requests", *joins.STOCK_TABLES)

# Sort order used to list a request's matches and apply its cap.
PULL_ORDER = ("date_drawn", "specimen_id")

_PATIENT_KEYS = ("mode", "pnumber")


def parse_requests(
    requests: DataFrame, modes: Sequence[PullMode], rules: RequestRules = RequestRules()
) -> DataFrame:
    """Parse raw requests into one row per request and mode.

    Adds ``pnumber``, ``request_date``, ``cap`` and ``rejected``. In a capped mode, ``cap`` is the
    parsed count clamped to a minimum of 0; otherwise it is null. A request is rejected if its mode
    requires a count and the count is missing or unparseable.
    """
    capped_modes = [mode.name for mode in modes if mode.capped]
    if "count_text" not in requests.columns:
        if capped_modes:
            raise SchemaError(
                f"mode {capped_modes[0]} needs requests with a count_text column"
            )
        requests = requests.withColumn("count_text", lit(None).cast("string"))
    is_capped = col("mode").isin(capped_modes)
    return (
        requests.select(
            explode(lit([mode.name for mode in modes])).alias("mode"),
            "request_id",
            col("study_num").alias("pnumber"),
            "collection_date",
            "count_text",
            parse_date("collection_date", rules.date_styles).alias("request_date"),
        )
        .withColumn("cap", when(is_capped, parse_count("count_text")).cast("bigint"))
        .withColumn("cap", expr("IF(cap < 0, 0, cap)"))
        .withColumn("rejected", is_capped & isnull("cap"))
    )


def assign_pull_modes(
    specimens: DataFrame, modes: Sequence[PullMode], rules: RequestRules
) -> DataFrame:
    """Filter specimens to the study and the modes' types, and add ``mode`` and the draw ``day``."""
    all_types = [name for mode in modes for name in mode.types]
    filtered = filters.keep_study(filters.keep_types(specimens, all_types), rules.study)
    mode_exprs = [
        when(col("specimen_type").isin(*mode.types), mode.name) for mode in modes
    ]
    return (
        filtered.withColumn("mode", explode(array(*mode_exprs)))
        .filter("mode IS NOT NULL")
        .withColumn("day", to_date("date_drawn"))
    )


def get_eligible_stock(
    inventory: Inventory,
    modes: Sequence[PullMode],
    rules: RequestRules = RequestRules(),
) -> DataFrame:
    """Return the specimens eligible to match a request on patient and date."""
    return filter_eligible_stock(
        get_stored_specimens(inventory, rules.active_status), modes, rules
    )


def filter_eligible_stock(
    stored_specimens: DataFrame, modes: Sequence[PullMode], rules: RequestRules
) -> DataFrame:
    """Filter the output of ``get_stored_specimens`` to the specimens eligible for requests."""
    stock = assign_pull_modes(stored_specimens, modes, rules)
    return filters.exclude_label_prefix(
        stock, rules.excluded_prefix, rules.allowed_labels
    ).select(
        "mode",
        "pnumber",
        "day",
        *PULL_ORDER,
        "inventory_id",
        "top_specimen_id",
        "specimen_type",
        "collection_event_id",
        "visit_number",
        "quantity",
        "center_id",
        "centre",
        "container_id",
        "container_label",
        "position_string",
        "top_container_id",
        "top_container_type",
    )


def get_stock_for_requested_patients(
    inventory: Inventory,
    modes: Sequence[PullMode],
    rules: RequestRules = RequestRules(),
) -> DataFrame:
    """Return the eligible stock for the patients in the inventory's ``pull_requests``."""
    inventory.load(REQUEST_TABLES)
    patients = inventory["pull_requests"].selectExpr("study_num AS pnumber")
    return get_eligible_stock(
        filters.filter_inventory_by_patients(inventory, patients), modes, rules
    )


def assign_slots(stock: DataFrame) -> DataFrame:
    """Add ``slot``, a global row number ordered by mode, patient and pull order."""
    return number_rows(stock, "slot", [*_PATIENT_KEYS, *PULL_ORDER])


def aggregate_stock_by_day(
    stock: DataFrame, *aggregates: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate stock by mode, patient and day, with the specimen count as ``stocked``."""
    return stock.groupBy(*_PATIENT_KEYS, "day", *also_by).agg(
        count("*").alias("stocked"), *aggregates
    )


def match_days(
    requests: DataFrame, daily_stock: DataFrame, tolerance_days: int, how: str = "inner"
) -> DataFrame:
    """Join requests to daily stock on mode and patient, where ``day`` is within the tolerance."""
    return band_join(
        requests, daily_stock, _PATIENT_KEYS, "request_date", "day", tolerance_days, how
    )


class RequestMatches:
    """Aggregate results of matching parsed requests to stock, without listing any specimens."""

    def __init__(
        self, requests: DataFrame, stock: DataFrame, rules: RequestRules
    ) -> None:
        self.requests = requests
        self.stock = stock
        self.rules = rules

    @classmethod
    def of(
        cls,
        inventory: Inventory,
        modes: Sequence[PullMode],
        rules: RequestRules = RequestRules(),
    ) -> RequestMatches:
        """Match the inventory's ``pull_requests``."""
        stock = get_stock_for_requested_patients(inventory, modes, rules)
        return cls(
            parse_requests(inventory["pull_requests"], modes, rules), stock, rules
        )

    @cached_property
    def accepted(self) -> DataFrame:
        return self.requests.filter("NOT rejected").drop("rejected", "count_text")

    @cached_property
    def availability(self) -> DataFrame:
        """Accepted requests with their ``available`` and ``listed`` specimen counts."""
        return self._per_request(aggregate_stock_by_day(self.stock))

    def rejected(self) -> DataFrame:
        """Return the raw values of requests whose count is missing or unparseable."""
        return self.requests.filter("rejected").selectExpr(
            "mode",
            "request_id",
            "pnumber AS study_num",
            "collection_date",
            "count_text",
        )

    def unmatched(self) -> DataFrame:
        """Return the raw values of accepted requests with no match, each with a ``message``."""
        return self.availability.filter("available = 0").select(
            "mode",
            "request_id",
            col("pnumber").alias("study_num"),
            "collection_date",
            unmatched_message("pnumber", "collection_date").alias("message"),
        )

    def type_counts(self) -> DataFrame:
        """Count uncapped matches per request and type, with the earliest match's visit and date."""
        first_match = F.min(struct(*PULL_ORDER, "visit_number")).alias("first")
        daily_stock = aggregate_stock_by_day(
            self.stock, first_match, also_by=["specimen_type"]
        )
        return (
            match_days(self.accepted, daily_stock, self.rules.tolerance_days)
            .groupBy("mode", "request_id", "pnumber", "specimen_type")
            .agg(
                F.sum("stocked").alias("specimen_count"), F.min("first").alias("first")
            )
            .select(
                "mode",
                "request_id",
                "pnumber",
                "first.visit_number",
                iso_date("first.date_drawn").alias("date_drawn"),
                "specimen_type",
                "specimen_count",
            )
        )

    @cached_property
    def written_counts(self) -> DataFrame:
        """Materialized ``type_counts``, for callers that read it more than once."""
        return materialize(self.type_counts())

    def _per_request(self, daily_stock: DataFrame, *aggregates: Column) -> DataFrame:
        return (
            match_days(self.accepted, daily_stock, self.rules.tolerance_days, "left")
            .groupBy(*self.accepted.columns)
            .agg(coalesce(F.sum("stocked"), lit(0)).alias("available"), *aggregates)
            .withColumn("listed", least("available", "cap"))
        )


class RequestPull(RequestMatches):
    """Matches against stock numbered by ``assign_slots``, from which specimens can be listed."""

    @classmethod
    def of(
        cls,
        inventory: Inventory,
        modes: Sequence[PullMode],
        rules: RequestRules = RequestRules(),
    ) -> RequestPull:
        """Match the inventory's ``pull_requests``. The stock is joined and materialized once."""
        matches = RequestMatches.of(inventory, modes, rules)
        return cls(matches.requests, assign_slots(matches.stock), rules)

    def lots(self) -> DataFrame:
        """Return each patient's daily stock as a range of ``stocked`` slots from ``first_slot``."""
        return aggregate_stock_by_day(self.stock, F.min("slot").alias("first_slot"))

    @cached_property
    def availability(self) -> DataFrame:
        """``RequestMatches.availability`` plus the ``first_slot`` of each request's range."""
        return materialize(
            self._per_request(self.lots(), F.min("first_slot").alias("first_slot"))
        )

    def pull_list(self) -> DataFrame:
        """Return one row per request and listed specimen, numbered per request by ``pick_no``."""
        ranges = self.availability.select("request_id", "first_slot", "listed")
        slots = expand_range(
            ranges, "slot", col("first_slot"), expr("first_slot + listed - 1")
        )
        numbered = slots.withColumn("pick_no", expr("slot - first_slot + 1"))
        return select_pull_list_columns(
            numbered.join(self.stock, "slot"), "mode", "request_id", "pick_no"
        )

    @cached_property
    def written_list(self) -> DataFrame:
        """Materialized ``pull_list``, for callers that sort it or read it more than once."""
        return materialize(self.pull_list())

    def listed_specimens(self) -> DataFrame:
        """Return one stock row per listed specimen, with a summary of the requests that list it.

        The summary columns are ``request_count``, ``first_request_id``, ``last_request_id`` and
        ``distinct_dates``. This avoids building the pull list: requests for the same patient and
        date start at the same slot, so their ranges are nested, and each segment between two range
        ends is listed by the same requests. Expanding the segments yields one intermediate row per
        specimen and request date, regardless of the number of requests.
        """
        # The window runs over one row per distinct range length, not one per request.
        length_desc_window = Window.partitionBy("first_slot", "request_date").orderBy(
            desc("listed")
        )
        segments = materialize(
            self.availability.filter("listed > 0")
            .groupBy("first_slot", "request_date", "listed")
            .agg(
                count("*").alias("requests"),
                F.min("request_id").alias("least"),
                F.max("request_id").alias("greatest"),
            )
            .select(
                (
                    col("first_slot") + lead("listed", 1, 0).over(length_desc_window)
                ).alias("start"),
                expr("first_slot + listed - 1").alias("end"),
                F.sum("requests").over(length_desc_window).alias("requests"),
                F.min("least").over(length_desc_window).alias("least"),
                F.max("greatest").over(length_desc_window).alias("greatest"),
            )
        )
        slot_demand = (
            expand_range(segments, "slot", col("start"), col("end"))
            .groupBy("slot")
            .agg(
                F.sum("requests").alias("request_count"),
                F.min("least").alias("first_request_id"),
                F.max("greatest").alias("last_request_id"),
                count("*").alias("distinct_dates"),
            )
        )
        return self.stock.join(slot_demand, "slot")
