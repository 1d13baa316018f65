"""CSV sinks. Each output is a directory of part files whose filename order preserves row order."""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from specimenflow.functions.text import csv_line
from specimenflow.storage.files import HadoopPath

# File names and column-to-header mappings for the staff reports.
PULL_LIST_FILE = "specimens.csv"
PULL_LIST_HEADER = {
    "pnumber": "pnumber",
    "visit_number": "visitNumber",
    "date_drawn": "dateDrawn",
    "inventory_id": "inventoryId",
    "specimen_type": "specimenType",
    "centre": "centre",
    "label": "label",
    "top_container_type": "topContainerType",
}
TYPE_COUNT_FILE = "spcTypeCounts.csv"
TYPE_COUNT_HEADER = {
    "pnumber": "pnumber",
    "visit_number": "visitNumber",
    "date_drawn": "dateDrawn",
    "specimen_type": "specimenType",
    "specimen_count": "specimenCount",
}

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# This name sorts before every part file that Spark writes.
HEADER_PART = "part-0-header.csv"


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV with a header in every part file, so each can be read independently."""
    rows.write.partitionBy(*partition_by).csv(path, header=True, **_DIALECT)


def write_joinable_csv(rows: DataFrame, path: str) -> None:
    """Write part files that concatenate into one CSV file; the first contains only the header."""
    rows.write.csv(path, **_DIALECT)
    write_header_part(rows.sparkSession, path, rows.columns)


def write_header_part(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> None:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(column_names)
    (HadoopPath(spark, path) / HEADER_PART).create(buffer.getvalue().encode())


def read_csv(spark: SparkSession, path: str, header: Mapping[str, str]) -> DataFrame:
    """Read ``write_csv`` output as strings, reversing the header mapping. Empty fields are null."""
    schema = ", ".join(f"{column_name} string" for column_name in header.values())
    return spark.read.csv(path, schema, header=True, multiLine=True, escape='"').toDF(
        *header
    )


def apply_header(
    rows: DataFrame, header: Mapping[str, str], order_by: Sequence[str]
) -> DataFrame:
    """Sort the rows, then select and rename columns using the ``header`` mapping."""
    return rows.orderBy(*order_by).select(*header).toDF(*header.values())


def write_report(records: DataFrame, path: str) -> None:
    """Write pre-sorted, variable-length records as CSV; one without ``fields`` is a blank line.

    The header is an ordinary record, so concatenating the part files produces the full report.
    """
    records.select(csv_line("fields")).write.text(path)
