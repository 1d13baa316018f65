"""An exact similarity join for strings within a Levenshtein distance of 1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    size,
    substr,
    when,
    xxhash64,
)

from specimenflow.operators.joins import spread


def match_within_one_edit(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Join two single-column DataFrames on strings at most one edit apart, adding ``distance``.

    An edit inserts, deletes or substitutes one code point. Each reference string is indexed in
    full, and once per character with that character as a wildcard; a query string looks up the
    patterns it matches. Patterns include the wildcard position, so only true matches share a
    blocking key and a common prefix does not create a large block.
    """
    (query_col,), (reference_col,) = query_df.columns, reference_df.columns
    pos = col("_at")

    # Position 0 represents the full string.
    text = col(reference_col)
    index_df = _explode_positions(reference_df, text).select(
        reference_col,
        when(pos == 0, _hash_full_text(text))
        .otherwise(_gap(text, pos - 1, pos))
        .alias("_pattern"),
    )

    text = col(query_col)
    insertion_key = _gap(text, pos, pos)
    substitution_key = _gap(text, pos - 1, pos)
    deletion_key = _hash_full_text(concat(left(text, pos - 1), substr(text, pos + 1)))
    patterns = when(pos == 0, array(_hash_full_text(text), insertion_key)).otherwise(
        array(insertion_key, substitution_key, deletion_key)
    )
    probe_df = _explode_positions(query_df, text).select(
        query_col, explode(patterns).alias("_pattern")
    )

    return (
        probe_df.join(index_df, "_pattern")
        .select(query_col, reference_col)
        .distinct()
        # ``levenshtein`` returns -1 above its threshold, which here indicates a hash collision.
        .withColumn("distance", levenshtein(query_col, reference_col, 1))
        .filter("distance >= 0")
    )


def _explode_positions(df: DataFrame, text: Column) -> DataFrame:
    positions = sequence(lit(0), length(text))
    return spread(df.distinct(), size(positions)).withColumn("_at", explode(positions))


def _hash_full_text(text: Column) -> Column:
    return xxhash64(lit(-1), text)


def _gap(text: Column, prefix_len: Column, suffix_offset: Column) -> Column:
    """Hash a pattern of ``prefix_len`` characters, a wildcard and the text after ``suffix_offset``."""
    return xxhash64(prefix_len, left(text, prefix_len), substr(text, suffix_offset + 1))
