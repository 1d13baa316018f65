"""Column expressions for normalizing and formatting identifiers and labels."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    octet_length,
    regexp_like,
    replace,
    transform,
    translate,
    trim,
    upper,
    when,
)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters. Unlike ``upper``, this never changes other letters or the length."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def trimmed_upper(text: Column | str) -> Column:
    """Trim leading and trailing spaces, then apply ``ascii_upper``."""
    return ascii_upper(trim(text))


def normal_form(identifier: Column | str) -> Column:
    """Normalize an identifier by removing spaces and hyphens and uppercasing ASCII letters."""
    stripped = replace(replace(identifier, lit(" ")), lit("-"))
    # On pure ASCII input, ``upper`` is equivalent to ``ascii_upper`` and twice as fast.
    is_ascii = length(identifier) == octet_length(identifier)
    return when(is_ascii, upper(stripped)).otherwise(ascii_upper(stripped))


def beyond_latin1(text: Column | str) -> Column:
    """Check whether the text contains a code point above U+00FF."""
    return regexp_like(text, lit(r"[^\x00-\xFF]"))


def position_label(label: Column | str, position: Column | str) -> Column:
    """Concatenate the container label and position, returning null if either is null."""
    return concat(label, position)


def pull_label(label: Column | str, position: Column | str) -> Column:
    """Concatenate the container label and position, skipping nulls.

    If the position is missing, staff can still locate the container by its label.
    """
    return concat_ws("", label, position)


def as_text(value: Column | str) -> Column:
    """Cast a value to a string for report output, replacing null with an empty string."""
    column = col(value) if isinstance(value, str) else value
    return coalesce(column.cast("string"), lit(""))


def text_fields(values: Sequence[Column | str]) -> Column:
    """Return the fields of a report record as an array of strings."""
    return array(*map(as_text, values)).cast("array<string>")


def csv_line(fields: Column | str) -> Column:
    """Join an array of strings into a CSV record, quoting only the fields that need it."""

    def quote_if_needed(field: Column) -> Column:
        escaped = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike(r'[",\r\n]'), escaped).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",")


def unmatched_message(pnumber: Column | str, date_text: Column | str) -> Column:
    """Format the message for a request with no matching specimens, using its raw input values."""
    template = "no specimens found for patient: patient: %s, date: %s"
    return format_string(template, as_text(pnumber), as_text(date_text))
