from specimenflow.deletes.preview import find_pull_conflicts
from tests.costs.plans import count_shuffles_with_columns, written_tables


def test_conflict_detection_does_not_shuffle_display_only_columns(large):
    with written_tables() as written_dfs:
        conflicts_df = find_pull_conflicts(large, large["delete_keys"])
    assert count_shuffles_with_columns(written_dfs, "pnumber")
    for column in ("top_inventory_id", "type_name"):
        assert not count_shuffles_with_columns([*written_dfs, conflicts_df], column)
