"""Row numbering and running aggregates that never force a table or group into a single task.

A plain window sorts each group in one task. Here rows are first range-partitioned on the full sort
key, so a large group spans many similarly sized partitions. Each partition is processed
independently and needs only one carry-over value from the preceding ones. The partitions are
materialized because their boundaries are sampled and must be stable across reads and task retries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from specimenflow.operators.joins import join_group_summary
from specimenflow.storage.scratch import materialize

SortKeys = Sequence[Column | str]

# Low bits of ``monotonically_increasing_id`` that hold the row index; the rest is the partition ID.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, output_col: str, order_by: SortKeys = (), start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as the first column.

    Without ``order_by``, row order is preserved and no shuffle occurs. The result is materialized,
    so the numbers are stable across reads.
    """
    ordered_df = df.orderBy(*order_by) if order_by else df
    indexed_df = ordered_df.withColumn("_place", monotonically_increasing_id())
    materialized_df = materialize(indexed_df, compact=True)
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    # Collects only one row per partition, regardless of input size.
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = list(
        accumulate(
            (partition_sizes.get(pid, 0) for pid in partition_ids), initial=start
        )
    )
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[partition_id]
    local_index = col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return materialized_df.select((offset + local_index).alias(output_col), *df.columns)


@contextmanager
def sorted_once(ordered: DataFrame) -> Iterator[DataFrame]:
    """Persist a sorted DataFrame so that every write inside the block reuses the same sort.

    The sort key must be unique so that a partition lost by an executor is recomputed identically.
    """
    try:
        yield ordered.persist()
    finally:
        ordered.unpersist()


def rank_within(
    df: DataFrame, output_col: str, group_by: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Add a 1-based row number per group. ``order_by`` must be unique within each group."""
    ranked_df = sum_before(df, output_col, lit(1), group_by, order_by)
    return ranked_df.withColumn(output_col, col(output_col) + 1)


def sum_before(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: SortKeys,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows; 0 for its first row."""

    def add_null_safe(left: Column, right: Column) -> Column:
        return coalesce(left, lit(0)) + coalesce(right, lit(0))

    return _aggregate_preceding_rows(
        df, output_col, value, group_by, order_by, F.sum, add_null_safe
    )


def max_before(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: SortKeys,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows; null for its first row."""
    return _aggregate_preceding_rows(
        df, output_col, value, group_by, order_by, F.max, greatest
    )


def previous_row(
    df: DataFrame,
    output_col: str,
    columns: Sequence[str],
    group_by: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add a struct of the previous row's ``order_by`` and ``columns`` values, like ``lag``.

    Rows sort ascending with nulls first, so the previous row is the maximum of the preceding rows.
    """
    return max_before(df, output_col, struct(*order_by, *columns), group_by, order_by)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortKeys
) -> DataFrame:
    """Keep each group's first row by ``order_by``. Each task shuffles only one row per group."""
    value_cols = [column for column in df.columns if column not in group_by]
    first_row = min_by(struct(*value_cols), struct(*order_by))
    return (
        df.groupBy(*group_by)
        .agg(first_row.alias("_first"))
        .select(*group_by, "_first.*")
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: SortKeys,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    ).withColumn("_value", value)
    partition_keys = ["_slice", *group_by]
    # Only a partition's first group can continue from earlier partitions, so this DataFrame has
    # fewer rows than there are partitions, which bounds the broadcast size.
    carryover_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(aggregate("_value").alias("_value"))
        .select(
            *partition_keys,
            aggregate("_value")
            .over(_preceding_rows_window(group_by, ["_slice"]))
            .alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    local_agg_df = partitioned_df.withColumn(
        "_local",
        aggregate("_value").over(_preceding_rows_window(partition_keys, order_by)),
    )
    return join_group_summary(
        local_agg_df, broadcast(carryover_df), partition_keys
    ).select(*df.columns, combine(col("_carried"), col("_local")).alias(output_col))


def _preceding_rows_window(group_by: Sequence[str], order_by: SortKeys) -> WindowSpec:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)
