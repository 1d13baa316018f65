import pytest

from specimenflow.deletes import queries
from specimenflow.steps import deletes as steps
from tests.costs.plans import max_buffering_operators_per_task, written_tables

DELETE_QUERIES = [
    queries.cascade_delete,
    queries.cascade_delete_all_dispatches,
    queries.delete_archive_restore,
    steps.delete_emptied_events,
    queries.cascade_delete_log,
    steps.delete_audit,
    queries.delete_dangling_references,
    steps.delete_event_attrs,
]


@pytest.mark.parametrize("query", DELETE_QUERIES, ids=lambda query: query.__name__)
def test_delete_limits_sorts_and_aggregates_per_task(
    spark, large, clinic_folder, query
):
    with written_tables() as written_dfs:
        result_df = query(spark, clinic_folder)
    assert max_buffering_operators_per_task([*written_dfs, result_df]) <= 4
