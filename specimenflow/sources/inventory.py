"""An inventory snapshot whose tables and job inputs are accessed by name."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from specimenflow.concurrency import map_concurrently
from specimenflow.operators.tables import checksum
from specimenflow.sources.schemas import REQUIRED_COLUMNS, SchemaError, enforce_schema
from specimenflow.storage.files import HadoopPath
from specimenflow.storage.releases import Destination, DraftRelease, Output, Release


class Inventory:
    """Tables keyed by name, e.g. ``inventory["specimens"]``. Schemas are validated on first use."""

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str] | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.paths = dict(paths or {})
        self._frames = {
            name: enforce_schema(df, name) for name, df in (frames or {}).items()
        }

    @classmethod
    def open(cls, spark: SparkSession, directory: str | HadoopPath) -> Inventory:
        """Open a directory's latest release, falling back to its ``<table>.parquet`` files."""
        release = Destination(spark, directory).latest()
        if release is not None:
            return cls.from_release(release)
        return cls(
            spark, {name: f"{directory}/{name}.parquet" for name in REQUIRED_COLUMNS}
        )

    @classmethod
    def from_release(cls, release: Release) -> Inventory:
        tables = [name for name in release.outputs if name in REQUIRED_COLUMNS]
        paths = {
            name: release.path(name)
            for name in tables
            if release.outputs[name].is_plain
        }
        frames = {name: release.read(name) for name in tables if name not in paths}
        return cls(release.spark, paths, frames)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if table not in self.paths:
                raise SchemaError(f"this inventory has no table {table}")
            self._frames[table] = enforce_schema(
                self.spark.read.parquet(self.paths[table]), table
            )
        return self._frames[table]

    def load(self, tables: Iterable[str]) -> Inventory:
        """Eagerly load and validate the tables in parallel, so that invalid input fails fast."""
        unloaded_tables = [
            table for table in dict.fromkeys(tables) if table not in self._frames
        ]
        map_concurrently(self.spark, self.__getitem__, unloaded_tables)
        return self

    def replace(self, **frames: DataFrame) -> Inventory:
        """Return a copy of this inventory with the given tables replaced."""
        paths = {name: path for name, path in self.paths.items() if name not in frames}
        return Inventory(self.spark, paths, {**self._frames, **frames})

    def codes(self, kind: str) -> DataFrame:
        """Return one code list: ``specimen_type``, ``study``, ``center`` or ``container_type``."""
        return self["code_lists"].filter(col("kind") == kind)

    def carry_over(self, draft: DraftRelease) -> None:
        """Add any missing tables to a draft. File-backed tables are referenced, not copied."""
        for table, path in self.paths.items():
            if (
                table not in draft.outputs
                and (location := HadoopPath(self.spark, path)).exists()
            ):
                draft.outputs[table] = Output([str(location)])
        draft.write_all(
            {name: df for name, df in self._frames.items() if not draft.has(name)}
        )

    def fingerprint(self, tables: Iterable[str]) -> list[str]:
        """Return a fingerprint for each table, so that a restart never mixes two snapshots.

        File-backed tables use file metadata; other tables use a checksum of their rows.
        """
        return [
            (
                HadoopPath(self.spark, self.paths[table]).stamp()
                if table in self.paths
                else checksum(self[table])
            )
            for table in tables
        ]
