"""Ingest raw request CSV files, allowing extra columns and any column order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from specimenflow.functions.parsing import parse_count, parse_date
from specimenflow.operators.ordering import number_rows
from specimenflow.sources.csv_records import field, read_records_with_header
from specimenflow.storage.releases import Destination, Release

# Maps each request column to its CSV header. ``StudyNum`` is a patient number, despite its name.
REQUEST_HEADER = {
    "study_num": "StudyNum",
    "collection_date": "lbCollectionDate",
    "count_text": "Count",
}


def read_requests(
    spark: SparkSession, paths: str | Sequence[str], require_count: bool = False
) -> DataFrame:
    """Read request CSV files or directories as a ``pull_requests`` table.

    ``request_id`` numbers the records from 1, ordered by file name and position in the file. Values
    are preserved verbatim, except that empty fields become null. Raises if a file is unreadable, is
    not well-formed UTF-8 CSV, or is missing a required column. Large files are split across tasks.
    """
    required = [
        header
        for header in REQUEST_HEADER.values()
        if require_count or header != "Count"
    ]
    records = read_records_with_header(spark, paths, required).select(
        "file",
        "place",
        *(field(header).alias(name) for name, header in REQUEST_HEADER.items()),
    )
    return number_rows(records, "request_id", ["file", "place"]).drop("file", "place")


def flag_problems(requests: DataFrame) -> DataFrame:
    """Add the parsed ``request_date`` and ``requested_count``, and the first ``problem`` if any."""
    parsed = requests.withColumns(
        {
            "request_date": parse_date("collection_date"),
            "requested_count": parse_count("count_text"),
        }
    )
    return parsed.withColumn(
        "problem",
        when(isnull("study_num"), "no_patient")
        .when(isnull("request_date"), "bad_date")
        .when(isnull("requested_count"), "bad_count"),
    )


def run_request_ingestion(
    paths: str | Sequence[str], destination: Destination
) -> Release:
    """Parse request files, flag invalid records and publish the ``pull_requests`` table."""
    draft = destination.begin(inputs=[paths] if isinstance(paths, str) else paths)
    requests = read_requests(destination.spark, paths, require_count=True)
    draft.write("pull_requests", flag_problems(requests))
    return draft.publish()
