"""Merge overlapping or nearby intervals (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def add_chain_start(
    intervals: DataFrame,
    output_col: str,
    group_by: Sequence[str],
    start_col: str,
    end_bound: Column,
) -> DataFrame:
    """Add ``output_col`` with the start of the chain (island) that each interval belongs to.

    An interval continues the chain if it starts no later than an earlier interval's ``end_bound``.
    Each group is sorted in a single task, so pre-aggregate to one interval per day or period: group
    size is then bounded by the date range rather than the data volume.
    """
    window = Window.partitionBy(*group_by).orderBy(start_col, end_bound)
    prev_max_end = F.max(end_bound).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chain_start = when(
        prev_max_end.isNull() | (col(start_col) > prev_max_end), col(start_col)
    )
    return intervals.withColumn(output_col, chain_start).withColumn(
        output_col, F.max(output_col).over(window)
    )
