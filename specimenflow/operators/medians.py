"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from specimenflow.operators.joins import join_group_summary
from specimenflow.operators.ordering import sum_before


def middle_values(df: DataFrame, value_col: str, group_by: Sequence[str]) -> DataFrame:
    """Return each group's ``lower_middle`` and ``upper_middle``, which are equal for an odd count.

    Nulls are ignored and all-null groups are omitted. Spark's built-in ``median`` holds all of a
    group's distinct values in one task. This instead counts each value and locates the middle
    using a distributed cumulative sum of the counts.
    """
    value_counts = (
        df.dropna(subset=[value_col])
        .groupBy(*group_by, value_col)
        .agg(count("*").alias("_times"))
    )
    cumulative_counts = sum_before(
        value_counts, "_before", col("_times"), group_by, [value_col]
    )
    group_sizes = cumulative_counts.groupBy(*group_by).agg(
        F.sum("_times").alias("_size")
    )
    return (
        join_group_summary(cumulative_counts, group_sizes, group_by, "inner")
        .filter("2 * _before <= _size AND _size <= 2 * (_before + _times)")
        .groupBy(*group_by)
        .agg(
            F.min(value_col).alias("lower_middle"),
            F.max(value_col).alias("upper_middle"),
        )
    )
