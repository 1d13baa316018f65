"""Intermediate tables, stored in the shared directory set by ``spark.checkpoint.dir``.

A materialized table survives executor loss, supports column pruning, and has a known size that
Spark can use to plan downstream joins. Each application gets its own scratch directory, which is
deleted when the application ends; ``discarding_intermediates`` frees the space sooner.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from specimenflow.storage.files import HadoopPath, TemporaryFolder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_lock = threading.Lock()
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory."""
    return f"{_scoped_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. They must not be used afterwards."""
    folder = _get_application_folder(spark).create_temporary_folder("block")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, *, compact: bool = False
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate their lineage.

    The result is bound to ``spark``, which defaults to the session of ``rows``. ``compact`` enables
    zstd compression, which suits large tables that are scanned rather than broadcast.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "table")
    # Plain encoding is faster, and its file sizes give a better estimate of broadcast size.
    writer = rows.write.option("parquet.enable.dictionary", False)
    if compact:
        writer = writer.option("compression", "zstd")
    writer.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    shared_dir = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _lock:
        if cache_key not in _application_folders:
            parent = HadoopPath(spark, shared_dir)
            _application_folders[cache_key] = parent.create_temporary_folder(
                "specimenflow"
            )
        return _application_folders[cache_key]
