"""Atomic publishing of a job's outputs.

A run writes to a new directory, then commits a small manifest listing its outputs. Readers use the
latest manifest, so a rerun replaces all outputs atomically and an interrupted run has no visible
effect. Files are never overwritten::

    destination/
        _releases/0000000002.json            latest manifest
        _progress/<run key>/<output>/        completion markers for a resumable run
        _borrowers/<name>.json               another destination that references data stored here
        20240131T020000-1f3a9c2e/<output>/   data written by one attempt

A destination supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from specimenflow.concurrency import map_concurrently
from specimenflow.storage.files import HadoopPath
from specimenflow.storage.scratch import new_scratch_path
from specimenflow.storage.versions import get_current_snapshot

log = logging.getLogger(__name__)

Writer = Callable[[DataFrame, str], None]

_ATTEMPT_ID_PATTERN = re.compile(r"\d{8}T\d{6}-[0-9a-f]{8}")
_ATTEMPT_PATH_PATTERN = re.compile(rf"(.*)/{_ATTEMPT_ID_PATTERN.pattern}/")


def write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def run_key(*arguments: object) -> str:
    """Hash a run's arguments into a key used to find its progress after a restart."""
    return hashlib.sha256(repr(arguments).encode()).hexdigest()[:32]


@dataclass(frozen=True)
class Output:
    """The paths of one output, plus its JSON schema if it was written by a job.

    Streaming jobs update tables using merge-on-read. If ``key`` is set, the paths contain row
    versions. ``without`` references a delete log (``paths``) whose ids for the given
    ``table_name`` are excluded on read.
    """

    paths: list[str]
    schema: dict[str, Any] | None = None
    key: list[str] | None = None
    without: dict[str, Any] | None = None

    @property
    def is_plain(self) -> bool:
        """Whether the files can be read directly, without merging versions or applying deletes."""
        return not (self.key or self.without)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot of the output."""
        df = self.stored_rows(spark)
        if self.key:
            return get_current_snapshot(df, self.key)
        if self.without:
            delete_log = spark.read.parquet(*self.without["paths"])
            deleted_ids = delete_log.filter(
                delete_log["table_name"] == self.without["table_name"]
            )
            return df.join(deleted_ids, "id", "left_anti").select(*df.columns)
        return df

    def stored_rows(self, spark: SparkSession) -> DataFrame:
        if self.schema is None:
            return spark.read.parquet(*self.paths)
        reader = spark.read.schema(StructType.fromJson(self.schema))
        return reader.parquet(*self.paths, recursiveFileLookup=True)


@dataclass(frozen=True)
class Release:
    """A published set of outputs, with the metadata (``facts``) reported by its job."""

    spark: SparkSession
    number: int
    outputs: Mapping[str, Output]
    facts: Mapping[str, Any]
    run_key: str | None

    def read(self, name: str) -> DataFrame:
        """Read an output that was written as Parquet."""
        return self.outputs[name].read(self.spark)

    def path(self, name: str) -> str:
        """Return the path of a directly readable output stored in a single location."""
        if not self.outputs[name].is_plain:
            raise ValueError(f"no folder holds just the rows of {name}; use read")
        (path,) = self.outputs[name].paths
        return path


class Destination:
    """The directory a job publishes to.

    ``parallel_writes`` limits the number of concurrent writes. ``on_written`` is called with the
    name of each output as soon as it has been written successfully.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | HadoopPath,
        *,
        parallel_writes: int = 6,
        on_written: Callable[[str], None] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = HadoopPath(spark, folder)
        self.parallel_writes = parallel_writes
        self.on_written = on_written

    @classmethod
    def temporary(cls, spark: SparkSession) -> Destination:
        """Create a scratch destination for outputs that need not outlive the Spark application."""
        return cls(spark, new_scratch_path(spark, "destination"))

    def latest(self) -> Release | None:
        """Return the latest release, or ``None`` if nothing has been published."""
        manifest_path = (self.folder / "_releases").last_match("*.json")
        if manifest_path is None:
            return None
        manifest = manifest_path.read_json()
        outputs = {
            name: Output(**output) for name, output in manifest["outputs"].items()
        }
        return Release(
            self.spark,
            manifest["number"],
            outputs,
            manifest["facts"],
            manifest["run_key"],
        )

    def superseded(self) -> list[str]:
        """List attempt directories unused by the latest release of this or a dependent destination.

        Jobs never delete these directories, because readers may still be using them and
        interrupted runs resume from them. Cleanup is left to the retention policy.
        """
        if self.latest() is None:
            return []
        releases = filter(
            None, (destination.latest() for destination in [self, *self._borrowers()])
        )
        outputs = [
            output for release in releases for output in release.outputs.values()
        ]
        live_paths = [path for output in outputs for path in output.paths]
        attempts = [
            f"{self.folder}/{name}"
            for name in self.folder.names()
            if _ATTEMPT_ID_PATTERN.fullmatch(name)
        ]
        return [
            attempt
            for attempt in attempts
            if not any(path.startswith(attempt) for path in live_paths)
        ]

    def lend_to(self, dependent: Destination) -> None:
        """Register a dependent destination whose releases reference data stored in this one."""
        marker = self.folder / f"_borrowers/{run_key(str(dependent.folder))}.json"
        try:
            if not marker.exists():
                marker.create_json({"destination": str(dependent.folder)})
        except Py4JJavaError:
            log.warning(
                "could not note in %s that %s uses it", self.folder, dependent.folder
            )

    def begin(
        self, *, inputs: Iterable[str] = (), run_key: str | None = None
    ) -> DraftRelease:
        """Start the next release. Raises ``ValueError`` if the destination overlaps any input.

        With a ``run_key``, outputs completed by an earlier attempt with the same key are reused.
        """
        for path in inputs:
            if self.folder.overlaps(HadoopPath(self.spark, path)):
                raise ValueError(
                    f"the destination {self.folder} overlaps the input {path}"
                )
        return DraftRelease(self, run_key)

    def _borrowers(self) -> list[Destination]:
        marker_dir = self.folder / "_borrowers"
        names = (
            [name for name in marker_dir.names() if name.endswith(".json")]
            if marker_dir.exists()
            else []
        )
        folders = [(marker_dir / name).read_json()["destination"] for name in names]
        return [Destination(self.spark, folder) for folder in folders]


class DraftRelease:
    """An uncommitted release, invisible to readers until ``publish`` is called."""

    def __init__(self, destination: Destination, run_key: str | None) -> None:
        self.spark = destination.spark
        self.previous = destination.latest()
        self.outputs: dict[str, Output] = {}
        self._destination = destination
        self._run_key = run_key
        self._attempt = (
            f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )

    @property
    def number(self) -> int:
        """The sequence number of this release, starting at 1."""
        return self.previous.number + 1 if self.previous else 1

    @property
    def already_published(self) -> bool:
        """Whether the current release was published with the same run key."""
        return bool(
            self._run_key and self.previous and self.previous.run_key == self._run_key
        )

    def has(self, name: str) -> bool:
        """Return whether this run has completed the output, in this or an earlier attempt."""
        if name not in self.outputs and self._run_key:
            marker = self._progress(name).last_match("*.json")
            completed_output = Output(**marker.read_json()) if marker else None
            # Retention cleanup may have deleted the directory since the marker was written.
            if (
                completed_output
                and HadoopPath(self.spark, completed_output.paths[0]).exists()
            ):
                self.outputs[name] = completed_output
        return name in self.outputs

    def path_for(self, name: str) -> str:
        """Return this attempt's path for the named output."""
        return f"{self._destination.folder}/{self._attempt}/{name}"

    def store(
        self, folder_name: str, rows: DataFrame, writer: Writer = write_parquet
    ) -> Output:
        """Write rows to this attempt's directory without registering them as an output."""
        path = self.path_for(folder_name)
        writer(rows, path)
        return Output([path], rows.schema.jsonValue())

    def write(self, name: str, rows: DataFrame, writer: Writer = write_parquet) -> None:
        """Write an output, unless this run has already completed it."""
        if self.has(name):
            return
        self.outputs[name] = self.store(name, rows, writer)
        if self._run_key:
            marker = self._progress(name) / f"{self._attempt}.json"
            marker.create_json(asdict(self.outputs[name]))
        log.info("wrote %s", self.outputs[name].paths[0])
        if self._destination.on_written:
            self._destination.on_written(name)

    def write_text(self, name: str, text: str) -> None:
        """Write a single small text file as an output."""
        HadoopPath(self.spark, self.path_for(name)).create(text.encode())
        self.outputs[name] = Output([self.path_for(name)])

    def write_all(
        self, outputs: Mapping[str, DataFrame], writer: Writer = write_parquet
    ) -> None:
        """Write independent outputs concurrently."""
        self.for_each(outputs, lambda name: self.write(name, outputs[name], writer))

    def for_each(self, items: Iterable[Any], write: Callable[[Any], None]) -> None:
        """Call ``write`` on each item concurrently, up to the ``parallel_writes`` limit."""
        map_concurrently(self.spark, write, items, self._destination.parallel_writes)

    def read(self, name: str) -> DataFrame:
        """Read back a Parquet output of this draft."""
        return self.outputs[name].read(self.spark)

    def publish(self, **facts: Any) -> Release:
        """Commit the manifest, making all outputs visible atomically."""
        paths = [path for output in self.outputs.values() for path in output.paths]
        for folder in {
            match[1] for match in map(_ATTEMPT_PATH_PATTERN.match, paths) if match
        }:
            owner = Destination(self.spark, folder)
            if not owner.folder.overlaps(self._destination.folder):
                owner.lend_to(self._destination)
        (self._destination.folder / f"_releases/{self.number:010d}.json").create_json(
            {
                "number": self.number,
                "run_key": self._run_key,
                "facts": facts,
                "outputs": {
                    name: asdict(output) for name, output in self.outputs.items()
                },
            }
        )
        log.info("published release %d of %s", self.number, self._destination.folder)
        return Release(
            self.spark, self.number, dict(self.outputs), facts, self._run_key
        )

    def _progress(self, name: str) -> HadoopPath:
        return self._destination.folder / f"_progress/{self._run_key}/{name}"
