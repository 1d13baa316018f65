"""Predict how likely a specimen is to be used up. A high-risk active record is probably stale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    year,
)

from specimenflow.models.crossfit import AdditiveModel, Term, assign_fold
from specimenflow.plans import joins
from specimenflow.rules import ACTIVE, CLOSED
from specimenflow.sources.inventory import Inventory

# Status, version and position change on closure, so they are excluded to avoid target leakage.
_TERMS = (
    Term(("is_root",), damping=2),
    Term(("year",), damping=30),
    Term(("specimen_type_id",), damping=30),
    Term(("study_id",), damping=30),
    Term(("current_center_id",), damping=300),
)


def predict_closure_risk(inventory: Inventory) -> DataFrame:
    """Return the out-of-fold closure ``risk`` for every active or closed specimen.

    The model is logistic: each term adds its effect to the log odds of being closed.
    """
    inventory.load(["specimens", "collection_events", "patients"])
    studies = joins.get_visits_with_patient(inventory).select(
        "collection_event_id", "study_id"
    )
    features_df = (
        inventory["specimens"]
        .filter(col("activity_status_id").isin(ACTIVE, CLOSED))
        .join(studies, "collection_event_id", "left")
        .select(
            col("id").alias("specimen_id"),
            (col("activity_status_id") == CLOSED).alias("closed"),
            assign_fold("id"),
            isnull("parent_specimen_id").alias("is_root"),
            year("created_at").alias("year"),
            "specimen_type_id",
            "study_id",
            "current_center_id",
        )
    )
    counts = features_df.groupBy(
        "fold", *(feature for term in _TERMS for feature in term.features)
    ).agg(count("*").alias("seen"), count_if("closed").alias("closed"))
    model = AdditiveModel.fit(counts, _TERMS, _log_odds_correction)
    return model.score(features_df).select(
        "specimen_id", "closed", _probability().alias("risk")
    )


def _probability() -> Column:
    return 1 / (1 + exp(-col("score")))


def _log_odds_correction(damping: int) -> Column:
    """Return the log-odds difference between a group's smoothed and predicted closure rates."""
    row_count = F.sum("seen")
    # Sum as decimals so the total does not depend on row order.
    expected_closed = F.sum((_probability() * col("seen")).cast("decimal(28,12)")).cast(
        "double"
    )
    expected_rate = least(
        greatest(expected_closed / row_count, lit(1e-9)), lit(1 - 1e-9)
    )
    smoothed_closed = F.sum("closed") + damping * expected_rate
    smoothed_active = row_count - F.sum("closed") + damping * (1 - expected_rate)
    return log(smoothed_closed / smoothed_active) - log(
        expected_rate / (1 - expected_rate)
    )
