"""Layout of the request pull's two staff reports: grouped by request, with blank separator rows.

A report is a sorted DataFrame of records with ``kind``, ``request_id`` and a ``fields`` array.
Each report covers a single pull mode.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from specimenflow.functions.text import text_fields
from specimenflow.operators.tables import union_all
from specimenflow.pulls.matching import RequestMatches, RequestPull
from specimenflow.rules import PullMode
from specimenflow.sinks.csv_files import PULL_LIST_HEADER, TYPE_COUNT_HEADER

_HEADER, _BODY, _BREAK, _MESSAGES = range(4)


def build_pull_list_records(pull: RequestPull, mode: PullMode) -> DataFrame:
    """Build the pull list report: header, specimens per matched request, then unmatched requests.

    Each matched request ends with a blank row, even if its cap leaves it with no specimens. One
    more blank row precedes the unmatched-request messages, if there are any.
    """
    in_mode = col("mode") == mode.name
    pull_list = pull.written_list.filter(in_mode)
    unmatched = pull.unmatched().filter(in_mode)
    return _union_and_order_records(
        _build_header(unmatched.sparkSession, PULL_LIST_HEADER),
        _build_records(
            pull_list, _BODY, "row", list(PULL_LIST_HEADER), place="pick_no"
        ),
        _build_records(
            pull.availability.filter(in_mode).filter("available > 0"), _BODY, "blank"
        ),
        _build_records(unmatched.select("mode").distinct(), _BREAK, "blank"),
        _build_records(unmatched, _MESSAGES, "message", ["message"]),
    )


def build_type_count_records(matches: RequestMatches, mode: PullMode) -> DataFrame:
    """Build the type count report: header, then each accepted request's counts by specimen type.

    Every accepted request ends with a blank row, whether or not it matched.
    """
    in_mode = col("mode") == mode.name
    counts = matches.written_counts.filter(in_mode)
    return _union_and_order_records(
        _build_header(counts.sparkSession, TYPE_COUNT_HEADER),
        _build_records(
            counts, _BODY, "row", list(TYPE_COUNT_HEADER), place="specimen_type"
        ),
        _build_records(matches.accepted.filter(in_mode), _BODY, "blank"),
    )


def _build_header(spark: SparkSession, header: Mapping[str, str]) -> DataFrame:
    headings = [lit(heading) for heading in header.values()]
    return _build_records(spark.range(1, numPartitions=1), _HEADER, "header", headings)


def _build_records(
    df: DataFrame,
    section: int,
    kind: str,
    fields: Sequence[Column | str] = (),
    place: str | None = None,
) -> DataFrame:
    return df.select(
        lit(section).alias("section"),
        lit(kind).alias("kind"),
        text_fields(fields).alias("fields"),
        *(["request_id"] if "request_id" in df.columns else []),
        *([col(place).alias("place")] if place else []),
    )


def _union_and_order_records(*dfs: DataFrame) -> DataFrame:
    """Union and sort records. Blank rows have a null ``place``, so they sort last in a request."""
    sort_keys = ["section", "request_id", asc_nulls_last("place")]
    return union_all(dfs).orderBy(sort_keys).select("kind", "request_id", "fields")
