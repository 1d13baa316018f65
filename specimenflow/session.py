"""SparkSession factory with the settings the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join over sort-merge when AQE finds one side's partitions small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let AQE choose the partition count of DataFrames that are cached for multiple writes.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A single job exceeds the default codegen cache of 100 classes, and jobs share many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession, or return the active one.

    Results do not depend on these settings, so the jobs also accept an externally created session.
    Leave ``master`` unset under ``spark-submit``.
    """
    builder = SparkSession.builder.appName("specimenflow")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
