"""Suggest a type for every specimen, so that those with a missing type can be exported again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    lit,
    struct,
)

from specimenflow.models.crossfit import assign_fold, replicate_to_other_folds
from specimenflow.models.features import add_lineage_features, log_quantity
from specimenflow.operators.joins import join_group_summary
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.scratch import materialize

_FEATURES = ("is_root", "parent_type_id", "volume", "current_center_id")

# Feature subsets that a rule can match on, from the most specific to the unconditional fallback.
_CONTEXTS = (
    ("is_root", "parent_type_id", "volume", "current_center_id"),
    ("is_root", "parent_type_id", "volume"),
    ("is_root", "volume"),
    ("is_root", "parent_type_id"),
    (),
)

# Volumes are grouped into log-scale buckets about 5% wide.
_VOLUME_STEPS = 20

# Pseudocount of misses added to each rule, which lowers the confidence of rare contexts.
_PRIOR_MISS_COUNT = 3


def suggest_types(inventory: Inventory) -> DataFrame:
    """Return a ``suggested_type_id`` and a ``confidence`` between 0 and 1 for every specimen.

    Each context that a specimen matches predicts its most frequent type, and the prediction with
    the highest confidence is selected. Folds are assigned by lineage to prevent target leakage: a
    specimen's rules are trained on neither it nor the aliquots that have its type as parent type.
    """
    inventory.load(["specimens", "code_lists"])
    types = inventory.codes("specimen_type").selectExpr(
        "id AS specimen_type_id", "id AS recorded_type_id"
    )
    features_df = materialize(
        add_lineage_features(inventory["specimens"])
        .join(types, "specimen_type_id", "left")
        .withColumn("volume", log_quantity(_VOLUME_STEPS))
        .select(
            "id",
            "recorded_type_id",
            assign_fold(coalesce("top_specimen_id", "id")),
            *_FEATURES,
        )
    )
    group_cols = ["fold", *_FEATURES]
    counts = materialize(features_df.groupBy(*group_cols, "recorded_type_id").count())
    contexts_df = _explode_contexts(counts.select(group_cols).distinct())
    predictions = (
        join_group_summary(contexts_df, _rules(counts), ["fold", "context"], "inner")
        .groupBy(group_cols)
        .agg(F.max(struct("confidence", "type_id")).alias("choice"))
    )
    # A fold that contains all the labelled specimens has no training data, so it needs a fallback.
    fallback_type = lit(counts.agg(F.min("recorded_type_id")).first()[0])
    return join_group_summary(features_df, predictions, group_cols).select(
        col("id").alias("specimen_id"),
        "recorded_type_id",
        coalesce("choice.type_id", fallback_type).alias("suggested_type_id"),
        coalesce("choice.confidence", lit(0.0)).alias("confidence"),
    )


def _explode_contexts(df: DataFrame) -> DataFrame:
    """Explode each row into one row per context, keyed by context index and feature values."""
    context_keys = [
        format_string(
            " ".join([str(index), *["%s"] * len(feature_cols)]), *feature_cols
        )
        for index, feature_cols in enumerate(_CONTEXTS)
    ]
    return df.withColumn("context", explode(array(*context_keys)))


def _rules(counts: DataFrame) -> DataFrame:
    """Return the most frequent out-of-fold type and its confidence for each fold and context."""
    labelled = _explode_contexts(counts.filter("recorded_type_id IS NOT NULL"))
    return (
        replicate_to_other_folds(labelled)
        .groupBy("fold", "context", "recorded_type_id")
        .agg(F.sum("count").alias("votes"))
        .groupBy("fold", "context")
        .agg(
            F.max(struct("votes", "recorded_type_id"))["recorded_type_id"].alias(
                "type_id"
            ),
            (F.max("votes") / (F.sum("votes") + _PRIOR_MISS_COUNT)).alias("confidence"),
        )
    )
