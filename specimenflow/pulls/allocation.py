"""Allocate specimens to requests so that no specimen is reserved twice.

A plain pull makes no reservations. Both strategies operate on the lots of a pull in a single capped
mode. A lot is one patient's stock for one day, represented as a slot range, so individual specimens
appear only in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_from_unix_date,
    expr,
    struct,
    unix_date,
)

from specimenflow.operators.allocation import allocate_in_order
from specimenflow.operators.joins import join_group_summary, expand_range
from specimenflow.operators.ordering import sum_before
from specimenflow.operators.tables import union_all
from specimenflow.pulls.matching import RequestPull, match_days
from specimenflow.rules import PLASMA, PullMode, RequestRules
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination, Release
from specimenflow.storage.scratch import discarding_intermediates, materialize

RESERVATIONS = "reservations"
SUMMARY = "allocation_summary"

_POOL_KEYS = ("pnumber", "request_date")


def allocate_first_come(pull: RequestPull) -> DataFrame:
    """Allocate in request ID order, giving each request its first unreserved matches up to its cap.

    Returns one row per allocated specimen: ``inventory_id``, ``request_id`` and ``pick_no``.
    """
    requests = pull.accepted.filter("cap > 0")
    claims = _build_claims(
        pull, requests.withColumnsRenamed({"cap": "wanted", "request_id": "turn"})
    )
    return _build_reservations(
        pull, allocate_in_order(claims).withColumnRenamed("turn", "request_id")
    )


def allocate_optimally(pull: RequestPull) -> DataFrame:
    """Maximise the number of allocated specimens. The schema matches ``allocate_first_come``.

    All date windows have equal length, so greedily giving each its earliest unreserved specimens in
    date order is optimal. Requests for the same patient and date are interchangeable and are
    pooled, so a patient has at most one claim per date. Each pool receives consecutive slots, which
    are split among its requests in ascending ID order.
    """
    requests = _get_competing_requests(pull)
    pools = requests.groupBy("mode", *_POOL_KEYS).agg(F.sum("cap").alias("wanted"))
    pool_allocations = (
        allocate_in_order(
            _build_claims(pull, pools.withColumn("turn", unix_date("request_date")))
        )
        .groupBy(
            col("queue").alias("pnumber"),
            date_from_unix_date("turn").alias("request_date"),
        )
        .agg(F.min("first_unit").alias("share_start"), F.sum("taken").alias("share"))
    )
    request_offsets = sum_before(
        requests.select(*_POOL_KEYS, "request_id", "cap"),
        "ahead",
        col("cap"),
        _POOL_KEYS,
        ["request_id"],
    )
    allocations = join_group_summary(
        request_offsets, pool_allocations, _POOL_KEYS, "inner"
    ).selectExpr(
        "request_id",
        "share_start + ahead AS first_unit",
        "least(cap, share - ahead) AS taken",
        "0 AS taken_before",
    )
    return _build_reservations(pull, allocations)


def allocation_summary(pull: RequestPull, reservations: DataFrame) -> DataFrame:
    """Count competing requests and requested, candidate and allocated specimens per patient."""
    requests = _get_competing_requests(pull)
    request_dates = requests.select("mode", *_POOL_KEYS).distinct()
    lots = match_days(request_dates, pull.lots(), pull.rules.tolerance_days)
    allocated_counts = reservations.groupBy("request_id").agg(
        count("*").alias("allocated")
    )
    frames = [
        requests.join(allocated_counts, "request_id", "left").select(
            "pnumber", "cap", "allocated"
        ),
        lots.select("pnumber", "day", "stocked").distinct(),
    ]
    return (
        union_all(frames)
        .groupBy("pnumber")
        .agg(
            count("cap").alias("request_count"),
            F.sum("cap").alias("requested"),
            F.sum("stocked").alias("candidate_count"),
            F.sum("allocated").alias("allocated"),
        )
    )


def run_allocation(
    inventory: Inventory,
    destination: Destination,
    *,
    maximise: bool = False,
    mode: PullMode = PLASMA,
    rules: RequestRules = RequestRules(),
) -> Release:
    """Publish first-come, first-served ``reservations`` for the inventory's requests.

    With ``maximise``, use the optimal allocation instead and also publish ``allocation_summary``.
    """
    if not mode.capped:
        raise ValueError(f"requests in mode {mode.name} have no count to allocate")
    draft = destination.begin(inputs=inventory.paths.values())
    with discarding_intermediates(draft.spark):
        pull = RequestPull.of(inventory, [mode], rules)
        if maximise:
            draft.write(RESERVATIONS, allocate_optimally(pull))
            draft.write(SUMMARY, allocation_summary(pull, draft.read(RESERVATIONS)))
        else:
            draft.write(RESERVATIONS, allocate_first_come(pull))
    return draft.publish()


def _get_competing_requests(pull: RequestPull) -> DataFrame:
    return pull.availability.filter("listed > 0")


def _build_claims(pull: RequestPull, requests: DataFrame) -> DataFrame:
    """Collect the matching lots for each claim, at most one per day of its date window."""
    lot = struct(col("first_slot").alias("start"), col("stocked").alias("size"))
    return (
        match_days(requests, pull.lots(), pull.rules.tolerance_days)
        .groupBy(col("pnumber").alias("queue"), "turn", "wanted")
        .agg(collect_list(lot).alias("lots"))
    )


def _build_reservations(pull: RequestPull, allocations: DataFrame) -> DataFrame:
    slot_ranges = materialize(
        allocations.select("request_id", "first_unit", "taken", "taken_before")
    )
    return (
        expand_range(
            slot_ranges, "slot", col("first_unit"), expr("first_unit + taken - 1")
        )
        .join(pull.stock.select("slot", "inventory_id"), "slot")
        .selectExpr(
            "inventory_id",
            "request_id",
            "int(taken_before + slot - first_unit + 1) AS pick_no",
        )
    )
