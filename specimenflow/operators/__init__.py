"""Generic operators that Spark does not provide, built from DataFrame transformations.

They take column names and contain no specimen-specific logic. Each is designed for skewed data, in
which one key accounts for a large share of the rows.
"""
