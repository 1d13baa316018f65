"""Spark jobs for a laboratory specimen inventory: exports, pulls, deletes, audits and reports."""

from specimenflow.deletes.jobs import (
    run_cascade_delete,
    run_clear_top_pointers,
    run_restore,
)
from specimenflow.nightly import run_nightly
from specimenflow.pulls.cohort import run_cohort_pull
from specimenflow.pulls.request_pull import run_request_pull
from specimenflow.rules import PullMode, RequestRules, StockRules
from specimenflow.session import build_session
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination

__all__ = [
    "Destination",
    "Inventory",
    "PullMode",
    "RequestRules",
    "StockRules",
    "build_session",
    "run_cascade_delete",
    "run_clear_top_pointers",
    "run_cohort_pull",
    "run_nightly",
    "run_request_pull",
    "run_restore",
]
