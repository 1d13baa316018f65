"""Tables stored as a changelog of row versions and resolved to the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead

VERSION_COLUMN = "_release"
DELETED_COLUMN = "_deleted"


def get_latest_versions(changelog: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest version per key. Each key has at most one version per log directory."""
    next_version = lead(VERSION_COLUMN).over(
        Window.partitionBy(*key_columns).orderBy(VERSION_COLUMN)
    )
    return (
        changelog.withColumn("_next", next_version)
        .filter("_next IS NULL")
        .drop("_next")
    )


def get_current_snapshot(changelog: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest row per key, dropping tombstones and changelog metadata columns."""
    return (
        get_latest_versions(changelog, key_columns)
        .filter(~col(DELETED_COLUMN))
        .drop(DELETED_COLUMN, VERSION_COLUMN)
    )
