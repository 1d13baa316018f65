"""Stock filters on the columns added by ``plans.joins``.

Catalyst pushes each predicate down to its source table, and rewrites an outer join as an inner
join when a downstream filter rejects nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from specimenflow.operators.joins import semi_join
from specimenflow.rules import ACTIVE
from specimenflow.sources.inventory import Inventory


def keep_active(rows: DataFrame, status: int = ACTIVE) -> DataFrame:
    return rows.filter(col("activity_status_id") == status)


def keep_study(rows: DataFrame, study: str) -> DataFrame:
    return rows.filter(col("study") == study)


def keep_types(rows: DataFrame, types: Sequence[str]) -> DataFrame:
    return rows.filter(col("specimen_type").isin(list(types)))


def keep_with_top(rows: DataFrame) -> DataFrame:
    return rows.filter("has_top")


def label_allowed(prefix: str, allowlist: Sequence[str] = ()) -> Column:
    """Test whether ``container_label`` lacks the prefix or is allowlisted; null for a null label."""
    label = col("container_label")
    return ~label.startswith(prefix) | label.isin(list(allowlist))


def exclude_label_prefix(
    rows: DataFrame,
    prefix: str,
    allowlist: Sequence[str] = (),
    keep_unlabelled: bool = False,
) -> DataFrame:
    """Drop specimens whose container label starts with ``prefix`` and is not in ``allowlist``.

    Rows with a null label, including unstored specimens, are kept only with ``keep_unlabelled``.
    """
    is_allowed = label_allowed(prefix, allowlist)
    return rows.filter(
        isnull("container_label") | is_allowed if keep_unlabelled else is_allowed
    )


def filter_listed_patients(rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Keep rows whose ``pnumber`` is in ``cohort``. Duplicate cohort entries have no effect."""
    return semi_join(rows, "pnumber", cohort.select("pnumber"))


def filter_inventory_by_patients(inventory: Inventory, cohort: DataFrame) -> Inventory:
    """Return the inventory restricted to the patients in ``cohort``.

    Filtering the small patients table drops other patients' specimens at the first large join.
    """
    return inventory.replace(
        patients=filter_listed_patients(inventory["patients"], cohort)
    )
