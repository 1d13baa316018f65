"""Feature engineering for the specimen models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnull, log, rint, when


def add_lineage_features(specimens: DataFrame) -> DataFrame:
    """Add ``is_root`` and ``parent_type_id``.

    A specimen that is its own parent gets a null parent type, to avoid leaking its own type.
    """
    parents = specimens.selectExpr(
        "id AS _parent", "specimen_type_id AS parent_type_id"
    )
    return (
        # Roots join on their own ID to avoid skew on a null join key.
        specimens.withColumn("_parent", coalesce("parent_specimen_id", "id"))
        .join(parents, "_parent", "left")
        .withColumn("parent_type_id", expr("IF(_parent = id, NULL, parent_type_id)"))
        .withColumn("is_root", isnull("parent_specimen_id"))
        .drop("_parent")
    )


def log_quantity(steps_per_unit: int) -> Column:
    """Quantize the natural log of a positive ``quantity`` to integer steps; otherwise null."""
    steps = rint(log(col("quantity").cast("double")) * steps_per_unit)
    return when(col("quantity") > 0, steps.cast("bigint"))
