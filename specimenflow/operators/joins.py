"""Equi-join replacements for range joins, and joins that handle skewed keys."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
    xxhash64,
)

_RANGE_CHUNK_SIZE = 4096
_ROWS_PER_TASK = 250_000
_LOOKUP_RANGES = 32


def join_group_summary(
    df: DataFrame,
    summary_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a summary with few rows per group, using null-safe key equality.

    Prefer this to a window over the group or a plain join to an aggregate. A plain join would
    reuse the aggregate's partitioning, and adaptive query execution splits a skewed partition only
    when both sides come directly from a shuffle. Null-safe keys force a shuffle on each side.
    ``where`` is an additional join condition.
    """
    key_aliases = {key: f"_summary_{key}" for key in on}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    if where is not None:
        condition &= where
    return df.join(summary_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` is in the single-column ``keys_df``. Nulls never match.

    Joining on an expression forces a shuffle on each side; see ``join_group_summary`` for why.
    Unlike a null-safe key, this key stays a single value, so broadcast lookups are much faster.
    """
    condition = greatest(column, column) == greatest("_key", "_key")
    return df.join(keys_df.toDF("_key").dropna().distinct(), condition, "left_semi")


def semi_join_with_pushdown(
    df: DataFrame, column: str, keys_df: DataFrame
) -> DataFrame:
    """Apply ``semi_join`` on integer keys and push key-range predicates down to the scan.

    A table stored sorted by ``column`` is scanned only in those ranges. ``keys_df`` is read three
    times.
    """
    keys_df = keys_df.toDF("key").dropna()
    min_key, max_key = keys_df.agg(F.min("key"), F.max("key")).first()
    if min_key is None:
        return df.limit(0)
    bucket_width = (max_key - min_key) // _LOOKUP_RANGES + 1
    ranges = (
        keys_df.groupBy(expr(f"key DIV {bucket_width}"))
        .agg(F.min("key"), F.max("key"))
        .collect()
    )
    range_filter = reduce(
        operator.or_, (col(column).between(low, high) for _, low, high in ranges)
    )
    return semi_join(df.filter(range_filter), column, keys_df)


def band_join(
    probe_df: DataFrame,
    daily_df: DataFrame,
    on: Sequence[str],
    probe_date_col: str,
    day_col: str,
    tolerance_days: int,
    how: str = "inner",
) -> DataFrame:
    """Join on the ``on`` keys where ``day_col`` is within the tolerance of ``probe_date_col``.

    Dates are bucketed into bands as wide as the tolerance window. The band is part of the join key,
    which distributes a skewed key across bands. Each probe row is replicated for the one or two
    bands its window overlaps, so a left or semi join may return it twice. Pre-aggregate
    ``daily_df`` to a few rows per key and day to bound the number of matches per probe row.
    """

    def get_band_id(date_col: str, offset_days: int = 0) -> Column:
        return floor((unix_date(date_col) + offset_days) / (2 * tolerance_days + 1))

    band_ids = sequence(
        get_band_id(probe_date_col, -tolerance_days),
        get_band_id(probe_date_col, tolerance_days),
    )
    return join_group_summary(
        probe_df.withColumn("_band", explode_outer(band_ids)),
        daily_df.dropna(subset=[*on, day_col]).withColumn(
            "_band", get_band_id(day_col)
        ),
        [*on, "_band"],
        how,
        where=F.abs(datediff(day_col, probe_date_col)) <= tolerance_days,
    ).drop("_band")


def expand_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Rows with an empty range are dropped. Ranges are chunked and repartitioned before they are
    exploded, so a long range never ends up in a single array or task. ``df`` is read one extra
    time to count the output rows.
    """
    df = df.filter(first <= last)
    chunk_starts = sequence(first, last, lit(_RANGE_CHUNK_SIZE).cast("bigint"))
    chunks = df.withColumn("_from", explode(chunk_starts))
    chunks = chunks.withColumn(
        "_to", least(last, col("_from") + (_RANGE_CHUNK_SIZE - 1))
    )
    repartitioned_df = spread(chunks, expr("_to - _from + 1"))
    return repartitioned_df.withColumn(
        output_col, explode(sequence("_from", "_to"))
    ).drop("_from", "_to")


def spread(df: DataFrame, fanout: Column) -> DataFrame:
    """Repartition distinct rows before they are exploded into ``fanout`` rows each and joined.

    Spark's size estimates ignore ``explode``. It would size the output from the small input, and
    so compute it in too few tasks and broadcast it regardless of its actual size.
    """
    (total_rows,) = df.agg(F.sum(fanout)).first()
    num_partitions = math.ceil((total_rows or 1) / _ROWS_PER_TASK)
    return df.repartition(num_partitions, xxhash64(*df.columns)).hint("merge")
