"""Split the inventory into one self-contained inventory package per study.

A study *owns* its patients and all their descendant rows. It *borrows* any other row referenced
from its package. Each table is written once, partitioned by study, regardless of the study count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from specimenflow.operators.graphs import reachable_from
from specimenflow.operators.tables import union_all
from specimenflow.sources.inventory import Inventory
from specimenflow.sources.schemas import INVENTORY_TABLES, REFERENCES, key_column
from specimenflow.storage.releases import Destination, DraftRelease, Output, Release
from specimenflow.storage.scratch import discarding_intermediates, materialize

CONTENTS = "contents"
BORROWED = "borrowed_rows"

# The foreign key linking each table to its owning parent, ordered top-down from the study.
_OWNER_FOREIGN_KEYS = {
    "patients": "study_id",
    "collection_events": "patient_id",
    "event_attrs": "collection_event_id",
    "specimens": "collection_event_id",
    "specimen_positions": "specimen_id",
    "dispatch_specimens": "specimen_id",
}
# Topological order: each table comes after all other tables that reference it.
_REFERENCE_RESOLUTION_ORDER = (
    "specimens",
    "containers",
    "dispatches",
    "collection_events",
    "patients",
    "code_lists",
)
# Composite key of a package row: its id, the study, and its table or code kind. The id comes first
# because sorting is only fast when the leading key has high cardinality.
_MEMBERSHIP_COLUMNS = ["_id", "_study", "_kind"]


class PackageIntegrityError(RuntimeError):
    """Raised when a written package is missing a row that one of its rows references."""


def package_name(study_id: int) -> str:
    """Return the output name of a study's package, whose folder ``Inventory.open`` can read."""
    return f"studies/{study_id}"


def run_handover(inventory: Inventory, destination: Destination) -> Release:
    """Publish a package per study, the ``borrowed_rows``, and the ``contents`` of each package.

    Nothing is published unless every foreign key that resolves in the input also resolves within
    its package.
    """
    draft = destination.begin(inputs=inventory.paths.values())
    inventory.load(INVENTORY_TABLES)
    tables = {
        table: _with_row_keys(inventory[table], table) for table in INVENTORY_TABLES
    }
    folders, empty_outputs = {}, {}
    with discarding_intermediates(draft.spark):
        package_tables = _build_packages(tables)

        def write_table(table: str) -> None:
            (folders[table],) = draft.store(
                f"tables/{table}", package_tables[table], _write_by_study
            ).paths
            empty_outputs[table] = draft.store(
                f"empty/{table}", inventory[table].limit(0)
            )

        draft.for_each(INVENTORY_TABLES, write_table)

    written_tables = {}
    for table, folder in folders.items():
        schema = package_tables[table].drop("_kind", "_id").schema
        written_tables[table] = _with_row_keys(
            draft.spark.read.schema(schema).parquet(folder), table
        )
    target_keys = _get_package_members(
        {table: written_tables[table] for table in _REFERENCE_RESOLUTION_ORDER}
    )
    unresolved = materialize(
        _get_referenced_keys(written_tables).join(
            target_keys, _MEMBERSHIP_COLUMNS, "left_anti"
        )
    )
    input_keys = union_all(rows.select("_kind", "_id") for rows in tables.values())
    if missing := unresolved.join(input_keys, ["_id", "_kind"]).first():
        raise PackageIntegrityError(f"a package lacks {missing}")

    owned_keys = _get_package_members(_get_owned_rows(written_tables)).select(
        *_MEMBERSHIP_COLUMNS, lit(True).alias("own")
    )
    members = materialize(
        _get_package_members(written_tables).join(
            owned_keys, _MEMBERSHIP_COLUMNS, "left"
        )
    )
    members = members.selectExpr(
        "_study AS study_id", "_kind AS kind", "_id AS row_id", "table_name", "own"
    )
    draft.write_all(
        {
            BORROWED: members.filter("own IS NULL").drop("own"),
            CONTENTS: _count_package_rows(inventory, members),
        }
    )
    _write_package_manifests(draft, folders, empty_outputs)
    return draft.publish()


def _with_row_keys(rows: DataFrame, table: str) -> DataFrame:
    kind = col("kind") if table == "code_lists" else lit(table)
    return rows.withColumns({"_kind": kind, "_id": col(key_column(table))})


def _get_package_members(package_tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        package_tables[name].select(*_MEMBERSHIP_COLUMNS, lit(name).alias("table_name"))
        for name in package_tables
    )


def _get_owned_rows(
    tables: Mapping[str, DataFrame],
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> dict[str, DataFrame]:
    """Return the rows each ``_study`` owns. Already packaged rows only match within their package.

    ``transform`` is applied to each table before its child tables are joined to it.
    """
    studies = tables["code_lists"].filter("kind = 'study'")
    if "_study" in studies.columns:
        studies = studies.filter("_study = id")
        extra_join_keys = ["_study"]
    else:
        studies = studies.withColumn("_study", col("id"))
        extra_join_keys = []
    owned = {"code_lists": transform(studies)}
    for table, foreign_key in _OWNER_FOREIGN_KEYS.items():
        parents = owned.get(REFERENCES[table][foreign_key], studies)
        parents = parents.selectExpr("_study", f"_id AS {foreign_key}")
        owned[table] = transform(
            tables[table].join(parents, [foreign_key, *extra_join_keys])
        )
    return owned


def _build_packages(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return each table's rows, with one copy for each ``_study`` whose package includes them."""
    package_tables = _get_owned_rows(tables, materialize)
    for table in _REFERENCE_RESOLUTION_ORDER:
        rows = tables[table]
        owned = package_tables.get(
            table, rows.withColumn("_study", col("_id")).limit(0)
        )
        missing_keys = _get_referenced_keys(package_tables, table).join(
            owned, _MEMBERSHIP_COLUMNS, "left_anti"
        )
        if self_references := _get_foreign_keys(rows, table, table):
            edges = rows.unpivot(
                col("_id").alias("node"), list(self_references), "kind", "target"
            )
            reachable = reachable_from(
                missing_keys.selectExpr("_study AS origin", "_id AS node"), edges
            )
            missing_keys = reachable.selectExpr(
                "origin AS _study", f"'{table}' AS _kind", "node AS _id"
            )
            missing_keys = missing_keys.join(owned, _MEMBERSHIP_COLUMNS, "left_anti")
        # Materialize the keys so Spark knows how few there are and can avoid shuffling the table.
        borrowed = rows.join(materialize(missing_keys), ["_id", "_kind"])
        package_tables[table] = owned.unionByName(materialize(borrowed))
    return {
        table: package_tables[table].select(*tables[table].columns, "_study")
        for table in tables
    }


def _get_foreign_keys(
    rows: DataFrame, table: str, target_table: str | None
) -> dict[str, str]:
    """Map the foreign keys in ``rows`` to their targets, limited to ``target_table`` if given."""
    return {
        column: target
        for column, target in REFERENCES.get(table, {}).items()
        if column in rows.columns
        and target_table
        in (None, target if target in INVENTORY_TABLES else "code_lists")
    }


def _get_referenced_keys(
    package_tables: Mapping[str, DataFrame], target_table: str | None = None
) -> DataFrame:
    """Return the distinct keys each package references, limited to ``target_table`` if given."""
    references = []
    for table, rows in package_tables.items():
        if foreign_keys := _get_foreign_keys(rows, table, target_table):
            stack_args = ", ".join(
                f"'{target}', {column}" for column, target in foreign_keys.items()
            )
            references.append(
                rows.selectExpr(
                    "_study",
                    f"stack({len(foreign_keys)}, {stack_args}) AS (_kind, _id)",
                )
            )
    return union_all(references).select(*_MEMBERSHIP_COLUMNS).dropna().distinct()


def _write_by_study(rows: DataFrame, path: str) -> None:
    rows.drop("_kind", "_id").hint("rebalance", "_study").write.partitionBy(
        "_study"
    ).parquet(path)


def _count_package_rows(inventory: Inventory, members: DataFrame) -> DataFrame:
    counts = members.groupBy("study_id", "table_name").agg(
        count("own").alias("own_rows"), count_if(isnull("own")).alias("borrowed_rows")
    )
    study_table_pairs = inventory.codes("study").select(
        col("id").alias("study_id"),
        explode(lit(list(INVENTORY_TABLES))).alias("table_name"),
    )
    return study_table_pairs.join(counts, study_table_pairs.columns, "left").fillna(0)


def _write_package_manifests(
    draft: DraftRelease, folders: Mapping[str, str], empty_outputs: Mapping[str, Output]
) -> None:
    """Write a manifest of all nine tables for each study so its folder can be read as a source."""
    non_empty_tables = collect_list(
        when(expr("own_rows + borrowed_rows > 0"), col("table_name"))
    )
    # Only one row per study is collected to the driver.
    for study_id, tables in (
        draft.read(CONTENTS).groupBy("study_id").agg(non_empty_tables).collect()
    ):
        folder = draft.path_for(package_name(study_id))
        package = Destination(draft.spark, folder).begin()
        package.outputs |= empty_outputs
        package.outputs |= {
            table: Output([f"{folders[table]}/_study={study_id}"]) for table in tables
        }
        package.publish(study_id=study_id)
        draft.outputs[package_name(study_id)] = Output([folder])
