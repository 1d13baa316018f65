"""Table-level DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, isnull, lit, struct, xxhash64


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def row_counts(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return the name and row count of each table, including empty tables."""
    return union_all(
        df.agg(lit(table_name).alias(name_col), count("*").alias(count_col))
        for table_name, df in tables.items()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame of static rows, embedded as literals in the query plan."""
    records = [struct(*map(lit, row)) for row in rows]
    return (
        spark.range(1, numPartitions=1).select(inline(array(*records))).toDF(*columns)
    )


def checksum(df: DataFrame) -> str:
    """Compute a checksum over all values and nulls, independent of row and column order.

    Requires one scan and does not shuffle the input rows.
    """
    columns = sorted(df.columns)
    # ``xxhash64`` skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(38,0)")
    row_count, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"{columns} {row_count} {hash_sum}"
