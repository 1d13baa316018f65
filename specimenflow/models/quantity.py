"""Estimate each specimen's quantity from its type, centre and parent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, percentile, rint

from specimenflow.models.crossfit import AdditiveModel, Term, assign_fold
from specimenflow.models.features import add_lineage_features, log_quantity

# Log quantities are quantized to 0.2% steps. All positive decimal(20,10) values span about 23,000
# steps, which bounds the size of the median's aggregation buffer.
_STEPS_PER_LOG_UNIT = 500

_TERMS = (
    Term(("is_root",), damping=0),
    Term(("specimen_type_id",), damping=0),
    Term(("current_center_id",), damping=5),
    Term(("specimen_type_id", "is_root", "parent_type_id"), damping=5),
)


def estimate_quantities(specimens: DataFrame) -> DataFrame:
    """Return an out-of-fold ``estimated_quantity`` for every specimen.

    Volumes vary multiplicatively, so the model is additive on the log scale. Each effect is a
    median, which is robust to outliers such as entries that are off by a factor of 1000.
    """
    features_df = add_lineage_features(specimens).select("*", assign_fold("id"))
    feature_cols = sorted({feature for term in _TERMS for feature in term.features})
    groups = features_df.filter("quantity > 0").groupBy(
        "fold", *feature_cols, log_quantity(_STEPS_PER_LOG_UNIT).alias("log")
    )
    model = AdditiveModel.fit(groups.count(), _TERMS, _median_residual)
    return model.score(features_df).select(
        col("id").alias("specimen_id"),
        "quantity",
        exp(col("score") / _STEPS_PER_LOG_UNIT).alias("estimated_quantity"),
    )


def _median_residual(damping: int) -> Column:
    median = percentile(col("log") - col("score"), 0.5, col("count"))
    return rint(median * F.sum("count") / (F.sum("count") + damping)).cast("bigint")
