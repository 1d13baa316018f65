"""Find rows with null or broken foreign keys, which inner joins silently drop from exports and pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, to_json, when

from specimenflow.operators.tables import create_literal_df, union_all
from specimenflow.sources.inventory import Inventory
from specimenflow.sources.schemas import (
    INVENTORY_TABLES,
    REFERENCES,
    REQUIRED_COLUMNS,
    key_column,
)
from specimenflow.storage.releases import Destination, Release
from specimenflow.storage.scratch import materialize

SUMMARY = "integrity_summary"
BROKEN_ROWS = "broken_rows"

# Foreign keys used by exports, pulls and deletes.
FOREIGN_KEYS = {
    table: {
        column: targets[column]
        for column in targets
        if column in REQUIRED_COLUMNS[table]
    }
    for table, targets in REFERENCES.items()
    if targets.keys() & REQUIRED_COLUMNS[table].keys()
}

_FOREIGN_KEY_COLUMNS = [
    (table, column) for table, columns in FOREIGN_KEYS.items() for column in columns
]
_FOREIGN_KEY_TARGETS = sorted(
    {target for columns in FOREIGN_KEYS.values() for target in columns.values()}
)


def run_integrity_audit(inventory: Inventory, destination: Destination) -> Release:
    """Publish ``integrity_summary`` (one row per foreign key column) and ``broken_rows``.

    Each distinct key value is looked up once, so hot keys add no lookup cost.
    """
    draft = destination.begin(inputs=inventory.paths.values())
    state_counts = materialize(
        _count_references_by_state(inventory.load(INVENTORY_TABLES))
    )
    fk_names = create_literal_df(
        inventory.spark,
        [
            (index, *table_and_column)
            for index, table_and_column in enumerate(_FOREIGN_KEY_COLUMNS)
        ],
        ["_column", "table_name", "column_name"],
    )
    fk_counts = state_counts.groupBy("_column").agg(
        F.sum("n").alias("row_count"),
        F.sum(when(col("state") == "null", col("n"))).alias("null_count"),
        F.sum(when(col("state") == "broken", col("n"))).alias("broken_count"),
        count("_value").alias("broken_values"),
    )
    broken_values = state_counts.filter("state = 'broken'").select("_column", "_value")
    broken_rows = union_all(
        _find_rows_with_values(inventory, name, broken_values) for name in FOREIGN_KEYS
    )
    draft.write_all(
        {
            SUMMARY: fk_names.join(fk_counts, "_column", "left")
            .drop("_column")
            .fillna(0),
            BROKEN_ROWS: fk_names.join(broken_rows, "_column").drop("_column"),
        }
    )
    return draft.publish()


def _explode_foreign_keys(df: DataFrame, table: str) -> DataFrame:
    """Explode each row into one row per foreign key, encoding columns and targets as integer indexes."""
    fk_structs = [
        f"named_struct('_column', {_FOREIGN_KEY_COLUMNS.index((table, column))}, "
        f"'_target', {_FOREIGN_KEY_TARGETS.index(target)}, '_value', {column})"
        for column, target in FOREIGN_KEYS[table].items()
    ]
    return df.selectExpr("*", f"inline(array({', '.join(fk_structs)}))")


def _count_references_by_state(inventory: Inventory) -> DataFrame:
    """Count rows by foreign key column and ``state``. Only broken keys are also grouped by value."""
    ref_cols = ["_column", "_target", "_value"]
    refs = union_all(
        _explode_foreign_keys(inventory[name], name).select(ref_cols)
        for name in FOREIGN_KEYS
    )
    target_keys = union_all(
        (
            inventory[target] if target in INVENTORY_TABLES else inventory.codes(target)
        ).selectExpr(f"{index} AS _target", "id AS _value", "true AS found")
        for index, target in enumerate(_FOREIGN_KEY_TARGETS)
    )
    state = (
        when(isnull("_value"), "null").when(col("found"), "sound").otherwise("broken")
    )
    return (
        refs.groupBy(ref_cols)
        .agg(count("*").alias("n"))
        .join(target_keys, ["_target", "_value"], "left")
        .withColumns({"state": state, "_value": when(isnull("found"), col("_value"))})
        .groupBy("_column", "state", "_value")
        .agg(F.sum("n").alias("n"))
    )


def _find_rows_with_values(
    inventory: Inventory, table: str, fk_values: DataFrame
) -> DataFrame:
    df = inventory[table]
    return (
        _explode_foreign_keys(df, table)
        .join(fk_values, ["_column", "_value"], "left_semi")
        .select(
            "_column",
            col(key_column(table)).alias("row_id"),
            col("_value").alias("broken_value"),
            to_json(struct(*df.columns)).alias("row"),
        )
    )
