"""Helpers for reading corpus tables, building row keys and limiting scratch disk usage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, nullifzero, struct, xxhash64

from specimenflow.storage.scratch import discarding_intermediates, new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_path: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{table_name}.parquet")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Use as many partitions as rows, since each row references a file of size unknown to Spark."""
    return files.repartition(max(files.count(), 1))


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a compact, non-null ``key`` that distinguishes rows with null or duplicate ids."""
    # xxhash64 skips nulls, so also hash each column's null indicator.
    digest = xxhash64(*content_columns, *map(isnull, content_columns))
    # Match the nullability of keys read from Parquet to avoid a cast and extra shuffle in joins.
    digest = nullifzero(digest)
    return struct(col(id_column).alias("id"), digest.alias("content")).alias("key")


def to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(key, struct("*").alias("row"))


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build_fn`` and delete its intermediate data.

    Shuffle files are deleted after each step rather than at a later garbage collection, so peak
    disk usage is that of the largest step instead of the sum of all steps.
    """
    path = new_scratch_path(spark, "result")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with discarding_intermediates(spark):
            df = build_fn()
            df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
