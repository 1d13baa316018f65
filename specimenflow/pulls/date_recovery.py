"""Recover requests that were unmatched only because they used a different date format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, array_min, coalesce, col, when

from specimenflow.functions.parsing import ISO_DATE, parse_date
from specimenflow.pulls.matching import RequestPull
from specimenflow.pulls.request_pull import format_pull_list_csv
from specimenflow.rules import SERUM, RequestRules
from specimenflow.sinks.csv_files import PULL_LIST_FILE, write_joinable_csv
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination, Release
from specimenflow.storage.scratch import discarding_intermediates

REQUEST_DATES = "request_dates"
DOUBTFUL = "doubtful_requests"

# Date formats that requesters use, in the order they are tried.
COMMON_DATE_FORMATS = (
    ISO_DATE,
    "yyyy/M/d",
    "yyyy.M.d",
    "yyyyMMdd",
    "d/M/yyyy",
    "M/d/yyyy",
)


def detect_date_format(requests: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Add the first matching format as ``date_style``, and flag ``ambiguous`` if formats disagree."""
    parsed_dates = [parse_date("collection_date", [fmt]) for fmt in date_formats]
    matching_formats = [
        when(col("_dates")[i].isNotNull(), fmt) for i, fmt in enumerate(date_formats)
    ]
    return (
        requests.withColumn("_dates", array(*parsed_dates))
        .withColumn("date_style", coalesce(*matching_formats))
        .withColumn(
            "ambiguous", (array_min("_dates") < array_max("_dates")).eqNullSafe(True)
        )
        .drop("_dates")
    )


def run_date_recovery(
    inventory: Inventory,
    destination: Destination,
    date_formats: Sequence[str] = COMMON_DATE_FORMATS,
) -> Release:
    """Publish the serum pull list using ``date_formats``, and how each request's date was parsed.

    ``doubtful_requests`` lists requests with an ambiguous or unparseable date, including the raw
    value, for follow-up.
    """
    rules = RequestRules(date_styles=tuple(date_formats))
    draft = destination.begin(inputs=inventory.paths.values())
    with discarding_intermediates(draft.spark):
        pull = RequestPull.of(inventory, [SERUM], rules)
        parsed_requests = detect_date_format(pull.availability, date_formats)
        parse_result_cols = ["date_style", "request_date", "ambiguous"]
        flagged_requests = parsed_requests.filter("ambiguous OR request_date IS NULL")
        draft.write_all(
            {
                REQUEST_DATES: parsed_requests.selectExpr(
                    "request_id", *parse_result_cols, "available AS match_count"
                ),
                DOUBTFUL: flagged_requests.select(
                    "request_id", "pnumber", "collection_date", *parse_result_cols
                ),
            }
        )
        draft.write(
            PULL_LIST_FILE, format_pull_list_csv(pull.written_list), write_joinable_csv
        )
    return draft.publish()
