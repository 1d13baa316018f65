"""Entry points that run the hierarchy jobs on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from specimenflow.lineage import trees
from specimenflow.lineage.delete import REMOVED_SPECIMENS, run_lineage_delete
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination


def lineage_roots(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each specimen's root from its parent chain and validate its stored top reference."""
    return trees.specimen_roots(Inventory.open(spark, source)["specimens"])


def lineage_descendant_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each specimen's descendants across all generations."""
    return trees.aggregate_descendants(Inventory.open(spark, source)["specimens"])


def container_paths(spark: SparkSession, source: str) -> DataFrame:
    """Build each container's path from its root freezer and validate its stored top reference."""
    return trees.container_roots(Inventory.open(spark, source)["containers"])


def lineage_cascade_delete(spark: SparkSession, source: str) -> DataFrame:
    """Return the specimens removed by deleting those in ``delete_keys`` and their descendants."""
    inventory = Inventory.open(spark, source)
    release = run_lineage_delete(
        inventory, inventory["delete_keys"], Destination.temporary(spark)
    )
    return release.read(REMOVED_SPECIMENS).drop("collection_event_id")
