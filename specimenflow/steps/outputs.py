"""Round-trip each output type by writing it to the scratch directory and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from specimenflow.exports.table import EXPORT_TABLE, run_export
from specimenflow.operators.ordering import number_rows
from specimenflow.pulls.layout import build_pull_list_records
from specimenflow.pulls.matching import RequestMatches, RequestPull
from specimenflow.pulls.request_pull import format_pull_list_csv, format_type_count_csv
from specimenflow.rules import PLASMA, SERUM
from specimenflow.sinks import csv_files
from specimenflow.sinks.catalog import temporary_namespace
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination
from specimenflow.storage.scratch import new_scratch_path


def refresh_export_table(spark: SparkSession, source: str) -> DataFrame:
    """Create and then refresh the export table, returning its rows without ``id``."""
    inventory = Inventory.open(spark, source)
    destination = Destination.temporary(spark)
    with temporary_namespace(spark) as namespace:
        table = f"{namespace}.{EXPORT_TABLE}"
        run_export(inventory, destination, table=table)
        return run_export(inventory, destination, table=table).drop("id")


def pull_list_csv_sink(spark: SparkSession, source: str) -> DataFrame:
    """Write the serum pull list to CSV and read it back."""
    path = new_scratch_path(spark, "pull-list")
    pull = RequestPull.of(Inventory.open(spark, source), [SERUM])
    csv_files.write_csv(format_pull_list_csv(pull.pull_list()), path)
    return csv_files.read_csv(spark, path, csv_files.PULL_LIST_HEADER)


def type_count_csv_sink(spark: SparkSession, source: str) -> DataFrame:
    """Write the serum type counts to CSV and read them back."""
    path = new_scratch_path(spark, "type-counts")
    matches = RequestMatches.of(Inventory.open(spark, source), [SERUM])
    csv_files.write_csv(format_type_count_csv(matches.type_counts()), path)
    return csv_files.read_csv(spark, path, csv_files.TYPE_COUNT_HEADER)


def grouped_report_sink(spark: SparkSession, source: str) -> DataFrame:
    """Write the plasma pull list report for staff and read it back as numbered lines."""
    path = new_scratch_path(spark, "report")
    pull = RequestPull.of(Inventory.open(spark, source), [PLASMA])
    csv_files.write_report(build_pull_list_records(pull, PLASMA), path)
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    numbered_lines = number_rows(
        lines, "line_no", ["file_path", "file_block_start", "place"]
    )
    return numbered_lines.select("line_no", "line")
