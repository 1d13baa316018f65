"""Convert user-supplied key lists into job input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from specimenflow.sources.schemas import enforce_schema, declared_schema

Keys = DataFrame | Sequence[str]


def cohort_table(spark: SparkSession, pnumbers: Keys) -> DataFrame:
    """Return a cohort as a DataFrame with a ``pnumber`` column. Duplicates are preserved."""
    if isinstance(pnumbers, DataFrame):
        return enforce_schema(pnumbers, "pull_patients").select("pnumber")
    _require_list(pnumbers, "patient numbers")
    rows = [(pnumber,) for pnumber in pnumbers]
    return spark.createDataFrame(rows, declared_schema("pull_patients"))


def delete_key_table(spark: SparkSession, barcodes: Keys) -> DataFrame:
    """Return barcodes as a DataFrame of ``seq`` and ``inventory_id``. Lists are numbered from 1."""
    if isinstance(barcodes, DataFrame):
        return enforce_schema(barcodes, "delete_keys").select("seq", "inventory_id")
    _require_list(barcodes, "barcodes")
    return spark.createDataFrame(
        list(enumerate(barcodes, 1)), declared_schema("delete_keys")
    )


def _require_list(keys: Sequence[str], description: str) -> None:
    if not keys or isinstance(keys, str):
        raise ValueError(f"expected a table or a non-empty list of {description}")
