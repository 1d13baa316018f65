"""Strict parsers for manually entered values. Invalid input yields null instead of an error.

Spark's casts accept surrounding spaces, partial dates and trailing text, so values are validated
with a regex before casting.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
)

ISO_DATE = "yyyy-M-d"

# Regex for each date format token.
_DATE_TOKEN_PATTERNS = {
    "yyyy": "((?!0000)[0-9]{4})",
    "MM": "([0-9]{2})",
    "M": "([0-9]{1,2})",
    "dd": "([0-9]{2})",
    "d": "([0-9]{1,2})",
}
_COUNT_PATTERN = r"\A([+-]?[0-9]+)\z"
_WEIGHT_PATTERN = r"\A([0-9]{1,3}(?:\.[0-9]{1,2})?)\z"


def parse_date(text: Column | str, styles: Sequence[str] = ()) -> Column:
    """Parse the text before the first space as a valid calendar date.

    The formats in ``styles`` are tried in order, ignoring leading spaces. If none are given, the
    text must start with a date in yyyy-M-d format.
    """
    if not styles:
        return _parse_date_with_format(text, ISO_DATE)
    return coalesce(
        *(_parse_date_with_format(ltrim(text), date_format) for date_format in styles)
    )


def date_format_to_regex(date_format: str) -> tuple[str, str]:
    """Convert a format such as d/M/yyyy to a regex and a replacement that yields yyyy-M-d.

    The format must contain a year, a month and a day, with ``-``, ``/`` or ``.`` between
    variable-width fields.
    """
    tokens = re.findall("y+|M+|d+|.", date_format, re.DOTALL)
    fields = [token[0] for token in tokens if token in _DATE_TOKEN_PATTERNS]
    unknown_tokens = set(tokens) - {*_DATE_TOKEN_PATTERNS, "-", "/", "."}
    if (
        unknown_tokens
        or sorted(fields) != ["M", "d", "y"]
        or {"M", "d"} in map(set, pairwise(tokens))
    ):
        raise ValueError(f"not a date style: {date_format!r}")
    pattern = "".join(
        _DATE_TOKEN_PATTERNS.get(token) or re.escape(token) for token in tokens
    )
    return pattern, "-".join(f"${fields.index(field) + 1}" for field in "yMd")


def parse_count(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, returning null on overflow."""
    return regexp_extract(text, _COUNT_PATTERN, 1).try_cast("int")


def parse_weight(text: Column | str) -> Column:
    """Parse up to three ASCII digits with up to two decimal places as ``decimal(5,2)``."""
    return nullif(regexp_extract(text, _WEIGHT_PATTERN, 1), lit("")).cast(
        "decimal(5,2)"
    )


def _parse_date_with_format(text: Column | str, date_format: str) -> Column:
    pattern, iso_replacement = date_format_to_regex(date_format)
    date_text = regexp_extract(text, rf"\A{pattern}(?= |\z)", 0)
    return regexp_replace(date_text, pattern, iso_replacement).try_cast("date")
