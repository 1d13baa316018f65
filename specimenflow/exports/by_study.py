"""Write the specimen export partitioned by study and draw year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnull,
    lit,
    regexp_replace,
    sha2,
    when,
    year,
)

from specimenflow.exports.rows import build_export_rows
from specimenflow.operators.ordering import number_rows
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination, Output, Release
from specimenflow.storage.scratch import discarding_intermediates, materialize

STUDIES = "studies"
MANIFEST = "manifest"


def run_export_by_study(
    inventory: Inventory,
    destination: Destination,
    only: Sequence[str | None] | None = None,
) -> Release:
    """Publish the export as ``studies``, partitioned by study and year, with a ``manifest``.

    If ``only`` is given, only the studies with those short names are rewritten. All other
    partitions are carried over unchanged, and new rows get IDs that do not collide with theirs.
    """
    draft = destination.begin(inputs=inventory.paths.values())
    rows, previous_release = build_export_rows(inventory), None
    if only is not None:
        rows, previous_release = rows.filter(_is_in_studies(only)), draft.previous
    first_id = previous_release.facts["last_id"] + 1 if previous_release else 1

    with discarding_intermediates(inventory.spark):
        output = draft.store(
            STUDIES, number_rows(rows, "id", start=first_id), _write_partitioned
        )
        manifest = materialize(_build_manifest(output.read(inventory.spark)))
        # Safe to collect: one row per study, bounded by the size of the code list.
        new_studies = (
            manifest.groupBy("study")
            .agg(_study_partition_name(), F.sum("row_count"))
            .collect()
        )
        if previous_release:
            manifest = manifest.unionByName(
                previous_release.read(MANIFEST).filter(~_is_in_studies(only))
            )
        draft.write(MANIFEST, manifest)

    partitions = (
        [entry for entry in previous_release.facts["folders"] if entry[0] not in only]
        if previous_release
        else []
    )
    partitions += [
        [study, f"{output.paths[0]}/study_key={key}"] for study, key, _ in new_studies
    ]
    draft.outputs[STUDIES] = Output(
        [path for _, path in partitions] or output.paths, output.schema
    )
    last_id = first_id - 1 + sum(row_count for _, _, row_count in new_studies)
    return draft.publish(folders=partitions, last_id=last_id)


def _is_in_studies(studies: Sequence[str | None]) -> Column:
    matches_name = col("study").isin([study for study in studies if study is not None])
    return when(isnull("study"), None in studies).otherwise(matches_name)


def _study_partition_name() -> Column:
    """Build a readable partition value, unique per study even on case-insensitive file systems."""
    slug = regexp_replace("study", "[^A-Za-z0-9]+", "_").substr(1, 40)
    digest = sha2("study", 256).substr(1, 12)
    return coalesce(concat(slug, lit("-"), digest), lit("unnamed"))


def _write_partitioned(rows: DataFrame, path: str) -> None:
    partition_columns = {
        "study_key": _study_partition_name(),
        "draw_year": year("date_drawn"),
    }
    # Rebalance so small partitions get a single file and large studies are split across tasks.
    rebalanced = rows.withColumns(partition_columns).hint(
        "rebalance", *partition_columns
    )
    rebalanced.write.partitionBy(*partition_columns).parquet(path)


def _build_manifest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("study", year("date_drawn").alias("draw_year")).agg(
        count("*").alias("row_count"),
        count_distinct("pnumber").alias("patient_count"),
        F.sum("quantity").alias("total_quantity"),
    )
