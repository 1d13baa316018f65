from specimenflow.nightly import run_nightly
from tests.costs.plans import count_shuffles_with_columns, written_tables


def test_nightly_run_does_not_shuffle_aliquots_for_top_event_join(large, destination):
    with written_tables() as written_dfs:
        run_nightly(large, destination)
    assert count_shuffles_with_columns(written_dfs, "top_event_id")
    assert not count_shuffles_with_columns(written_dfs, "top_event_id", "quantity")
