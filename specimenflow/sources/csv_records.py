"""A splittable CSV reader that never drops or alters a record.

Spark's built-in reader processes each file in a single task when fields may contain line breaks,
and an unclosed quote then silently consumes the following records. This reader reads files line by
line instead. A line starts a record if an even number of quotes precede it in the file; otherwise
it continues a quoted field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    every,
    expr,
    get,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from specimenflow.operators.joins import join_group_summary
from specimenflow.operators.ordering import max_before, sum_before
from specimenflow.sources.schemas import SchemaError
from specimenflow.storage.scratch import materialize

_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_LINES_PER_CHUNK = 256


class MalformedCsvError(ValueError):
    """Raised when a file is not valid UTF-8 or its quoting makes record boundaries ambiguous."""


def read_records(
    spark: SparkSession, paths: str | Sequence[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Return one row per record with its ``file``, position (``place``) and raw ``fields``.

    Fields keep their quotes. A record ends at LF or CRLF outside quotes, and blank lines are
    skipped. Every file is eagerly validated against RFC 4180. The encoding must be
    ASCII-compatible.
    """
    value = (
        col("value") if encoding == "UTF-8" else decode(expr("binary(value)"), encoding)
    )
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("line")
    )
    lines = _read_lines(spark, paths).select(
        col("_metadata.file_path").alias("file"),
        position.alias("place"),
        is_valid_utf8(value).alias("decodable"),
        make_valid_utf8(value).alias("value"),
    )
    lines = lines.withColumn("quotes", regexp_count("value", lit('"')))
    lines = (
        _with_quote_state(materialize(lines, compact=True))
        .withColumn(
            "value", expr(r"IF(ends_open, value, regexp_replace(value, r'\r\z', ''))")
        )
        .filter("starts_open OR value != ''")
    )
    _require_well_formed(lines)
    fields = regexp_extract_all(concat(lit(","), "value"), lit(f",({_FIELD})"))
    return _merge_multiline_records(lines).select(
        "file", "place", fields.alias("fields")
    )


def read_records_with_header(
    spark: SparkSession, paths: str | Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Return each file's data records, with the file's first record attached as ``header``.

    Every header must contain the ``required`` column names.
    """
    records = read_records(spark, paths)
    headers = materialize(
        records.groupBy("file").agg(
            F.min("place").alias("header_place"),
            transform(min_by("fields", "place"), unquoted).alias("header"),
        )
    )
    _require_headings(headers, len(_read_lines(spark, paths).inputFiles()), required)
    return join_group_summary(records, headers, ["file"], "inner").filter(
        "place != header_place"
    )


def field(header_name: str) -> Column:
    """Look up a record's field by header name, returning null if it is empty or missing."""
    index = array_position("header", header_name).cast("int") - 1
    return nullif(unquoted(get("fields", index)), lit(""))


def unquoted(text: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    unescaped = replace(substr(text, lit(2), length(text) - 2), lit('""'), lit('"'))
    return when(text.startswith('"'), unescaped).otherwise(text)


def _read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    return spark.read.text(
        paths if isinstance(paths, str) else list(paths), lineSep="\n"
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add ``starts_open`` and ``ends_open``: whether each line starts or ends inside quotes.

    Only a line with an odd number of quotes toggles the quote state. These lines are collected per
    file chunk, so the running total sorts one small row per chunk instead of the full text.
    """
    chunk_keys = ["file", "block", "stretch"]
    chunked_lines = lines.selectExpr(
        "*",
        "place.file_block_start AS block",
        f"place.line DIV {_LINES_PER_CHUNK} AS stretch",
    )
    toggle_line = when(col("quotes") % 2 == 1, col("place.line"))
    chunks = chunked_lines.groupBy(*chunk_keys).agg(
        collect_list(toggle_line).alias("turns")
    )
    running_totals = sum_before(
        chunks, "earlier", size("turns"), ["file"], ["block", "stretch"]
    )
    affected_chunks = materialize(
        running_totals.filter("earlier % 2 = 1 OR size(turns) > 0")
    )
    is_open = expr(
        "((earlier + size(filter(turns, turn -> turn < place.line))) % 2 = 1) IS TRUE"
    )
    return (
        chunked_lines.join(affected_chunks, chunk_keys, "left")
        .select(*lines.columns, is_open.alias("starts_open"))
        .withColumn("ends_open", expr("starts_open != (quotes % 2 = 1)"))
    )


def _require_well_formed(lines: DataFrame) -> None:
    """Validate each line independently, balancing quotes that open or close on other lines."""
    balanced_line = expr(
        """concat(IF(starts_open, '"', ''), value, IF(ends_open, '"', ''))"""
    )
    problem = (
        when(~every("decodable"), "is not UTF-8")
        .when(F.sum("quotes") % 2 == 1, "has a quote that is never closed")
        .when(
            ~every(balanced_line.rlike(_RECORD)), "has a stray quote or carriage return"
        )
    )
    malformed = (
        lines.groupBy("file")
        .agg(problem.alias("problem"))
        .dropna()
        .orderBy("file")
        .first()
    )
    if malformed:
        raise MalformedCsvError(f"{malformed.file} {malformed.problem}")


def _require_headings(
    headers: DataFrame, file_count: int, required: Sequence[str]
) -> None:
    missing = array_except(lit(list(required)).cast("array<string>"), "header")
    header_error = when(size(missing) > 0, struct("file", missing.alias("missing")))
    header_count, first_error = headers.agg(count("*"), F.min(header_error)).first()
    if not header_count or header_count < file_count:
        raise SchemaError(
            f"every file needs a header, but {header_count} of {file_count} have one"
        )
    if first_error:
        raise SchemaError(
            f"{first_error.file} lacks the heading {', '.join(first_error.missing)}"
        )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record. Single-line records are not reshuffled."""
    is_multiline = expr("starts_open OR ends_open")
    record_start = when(~col("starts_open"), col("place"))
    sorted_lines = sort_array(collect_list(struct("place", "value")))
    merged = (
        max_before(
            lines.filter(is_multiline), "opened", record_start, ["file"], ["place"]
        )
        .groupBy("file", coalesce(record_start, "opened").alias("first_place"))
        .agg(array_join(sorted_lines["value"], "\n").alias("value"))
    )
    return (
        lines.filter(~is_multiline)
        .select("file", "place", "value")
        .union(materialize(merged))
    )
