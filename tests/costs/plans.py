"""Helpers for counting shuffles and memory-intensive operators in physical plans."""

from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter


@contextmanager
def written_tables():
    """Capture the DataFrames written as Parquet inside the ``with`` block."""
    written_dfs = []
    write_parquet = DataFrameWriter.parquet

    def capture_write(writer, path):
        written_dfs.append(writer._df)
        write_parquet(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_write):
        yield written_dfs


def count_shuffles_with_columns(dfs, *columns):
    """Count the shuffles whose schema contains all the given columns."""

    def count_shuffles(node):
        is_match = node.nodeName() == "Exchange" and set(columns) <= set(
            node.schema().fieldNames()
        )
        return is_match + sum(map(count_shuffles, _get_children(node)))

    return sum(count_shuffles(_get_executed_plan(df)) for df in dfs)


def max_buffering_operators_per_task(dfs):
    """Return the maximum number of sorts and hash aggregates that run in a single task."""
    counts = []

    def count_operators(node):
        name = node.nodeName()
        child_counts = [count_operators(child) for child in _get_children(node)]
        upstream_count = max(child_counts) if name == "Union" else sum(child_counts)
        counts.append(upstream_count + (name in ("Sort", "HashAggregate")))
        return 0 if name.endswith("Exchange") else counts[-1]

    for df in dfs:
        count_operators(_get_executed_plan(df))
    return max(counts)


def _get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan()


def _get_children(node):
    children = node.children()
    return [children.apply(i) for i in range(children.size())]
