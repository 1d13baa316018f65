"""Per-key audit log and summary totals for a delete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

# The delete steps for each key, in order, mapped to the table they modify. A specimen's top pointer,
# which is a self-reference for a root specimen, is cleared before the row is deleted.
STEP_TABLES = {
    "pointers_cleared": "specimens",
    "links_deleted": "dispatch_specimens",
    "specimens_deleted": "specimens",
    "dispatches_deleted": "dispatches",
    "attrs_deleted": "event_attrs",
    "events_deleted": "collection_events",
}


def delete_log(keys: DataFrame, removals: DataFrame) -> DataFrame:
    """Return one row per key as entered, with a ``found`` flag and each step's affected row count."""
    counts = [
        count_if(col("table_name") == table).alias(step)
        for step, table in STEP_TABLES.items()
    ]
    return (
        keys.join(removals.groupBy("seq").agg(*counts), "seq", "left")
        .select(
            "seq",
            "inventory_id",
            isnotnull("specimens_deleted").alias("found"),
            *STEP_TABLES,
        )
        .fillna(0, list(STEP_TABLES))
    )


def delete_totals(log_df: DataFrame) -> DataFrame:
    """Return the ``table_name`` and total ``row_count`` per ``step``, plus a count of keys not found."""
    agg_exprs = {step: coalesce(F.sum(step), lit(0)) for step in STEP_TABLES}
    agg_exprs["keys_not_found"] = count_if(~col("found"))
    totals = [
        struct(
            lit(step).alias("step"),
            lit(STEP_TABLES.get(step, "delete_keys")).alias("table_name"),
            total.alias("row_count"),
        )
        for step, total in agg_exprs.items()
    ]
    return log_df.agg(array(*totals).alias("totals")).select(inline("totals"))
