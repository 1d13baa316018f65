"""Incremental tables where each micro-batch writes only its changes to a new directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from specimenflow.operators.tables import union_all
from specimenflow.storage.releases import DraftRelease, Output, Release
from specimenflow.storage.versions import (
    DELETED_COLUMN,
    VERSION_COLUMN,
    get_current_snapshot,
    get_latest_versions,
)


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table that is written once in every batch.

    Tiered compaction merges every ``fan_in`` directories of a tier into one, so both the directory
    count and write amplification grow logarithmically with the number of batches. Each directory
    is sorted by ``sorted_by`` so that ``semi_join_with_pushdown`` can skip most of its files.
    """

    name: str
    fan_in: int = 16
    sorted_by: str | None = None

    def append(self, draft: DraftRelease, df: DataFrame) -> DataFrame:
        """Append the batch's rows and return them as read back from storage."""
        batch_output = draft.store(self.name, self._laid_out(df))
        existing_paths = (
            draft.outputs[self.name].paths if self.name in draft.outputs else []
        )
        paths = [*existing_paths, *batch_output.paths]
        batch_count, num_to_compact = draft.number, 1
        while batch_count % self.fan_in == 0:
            batch_count = batch_count // self.fan_in
            num_to_compact = num_to_compact + self.fan_in - 1
        if num_to_compact > 1:
            compacted = self._condense(
                Output(paths[-num_to_compact:], batch_output.schema).read(draft.spark)
            )
            paths[-num_to_compact:] = draft.store(
                f"{self.name}-merged", self._laid_out(compacted)
            ).paths
        draft.outputs[self.name] = Output(paths, batch_output.schema)
        return batch_output.read(draft.spark)

    def read(self, release: DraftRelease | Release) -> DataFrame:
        return release.read(self.name)

    def _condense(self, df: DataFrame) -> DataFrame:
        return df

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df.orderBy(self.sorted_by) if self.sorted_by else df


@dataclass(frozen=True, kw_only=True)
class KeyedTable(AppendOnlyTable):
    """A merge-on-read table. Batches append row versions; reads return the latest per ``key``."""

    key: tuple[str, ...]

    def upsert(
        self, draft: DraftRelease, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert the rows in ``df`` and delete any other rows whose keys are in ``deleted``."""
        versions = [df.withColumn(DELETED_COLUMN, lit(False))]
        if deleted is not None:
            versions.append(deleted.withColumn(DELETED_COLUMN, lit(True)))
        self.append(
            draft, union_all(versions).withColumn(VERSION_COLUMN, lit(draft.number))
        )
        draft.outputs[self.name] = replace(draft.outputs[self.name], key=list(self.key))

    def read_part(
        self,
        release: DraftRelease | Release,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Read a subset of the current rows, applying ``filter_fn`` before resolving versions.

        If the filter keeps a version, it must keep that key's later versions, including tombstones.
        """
        return get_current_snapshot(
            filter_fn(release.outputs[self.name].stored_rows(release.spark)), self.key
        )

    def _condense(self, df: DataFrame) -> DataFrame:
        return get_latest_versions(df, self.key)
