"""A greedy heuristic for the set cover problem."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct, xxhash64

from specimenflow.operators.joins import join_group_summary, semi_join
from specimenflow.operators.tables import union_all
from specimenflow.storage.scratch import materialize


def minimal_cover(candidates: DataFrame, item_col: str, set_col: str) -> DataFrame:
    """Return a set cover with no redundant sets, as a single-column DataFrame.

    ``candidates`` has one row per item and set that could cover it. Two steps alternate. First, any
    set that is an uncovered item's only candidate is selected, covering all its items. Then each
    uncovered item votes for its candidate with the most uncovered items, and sets with no votes are
    pruned. Each selected set therefore has an item that no other selected set covers. The
    lowest-ranked set with a vote is always some item's only candidate, so every iteration makes
    progress. The result is deterministic for the same input rows.
    """
    candidates = candidates.select(item_col, set_col)
    selected_sets = []
    while True:
        required_sets = materialize(
            candidates.groupBy(item_col)
            .agg(count("*").alias("_options"), F.min(set_col).alias(set_col))
            .filter("_options = 1")
            .select(set_col)
            .distinct()
        )
        selected_sets.append(required_sets)
        covered_items = (
            candidates.join(required_sets, set_col, "left_semi")
            .select(item_col)
            .distinct()
        )
        candidates = materialize(
            join_group_summary(candidates, covered_items, [item_col], "left_anti")
        )
        if candidates.isEmpty():
            return union_all(selected_sets)

        set_sizes = candidates.groupBy(set_col).agg(count("*").alias("_items"))
        # Break ties by hash so that a chain of equal-sized sets is not resolved one per iteration.
        priority = struct("_items", xxhash64(set_col), set_col)
        preferred_sets = (
            join_group_summary(candidates, set_sizes, [set_col], "inner")
            .groupBy(item_col)
            .agg(max_by(set_col, priority).alias(set_col))
            .select(set_col)
        )
        candidates = materialize(semi_join(candidates, set_col, preferred_sets))
