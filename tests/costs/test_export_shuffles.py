from specimenflow.exports.rows import build_export_rows, get_referenced_top_specimens
from tests.compare import count_rows, create_df
from tests.costs.plans import count_shuffles_with_columns


def test_export_shuffles_specimens_only_for_position_and_top_specimen_joins(large):
    assert count_shuffles_with_columns([build_export_rows(large)], "quantity") == 2


def test_top_specimen_does_not_require_self_reference(spark):
    top_rows = [(1, 1), (1, 1), (2, 1), (4, None), (4, None), (7, 7), (7, 9)]
    unreferenced_rows = [(3, 2), (5, 4), (6, 99), (8, None), (None, 2)]
    specimens_df = create_df(spark, top_rows + unreferenced_rows, "id top_specimen_id")
    assert count_rows(get_referenced_top_specimens(specimens_df)) == count_rows(
        create_df(spark, top_rows, "id top_specimen_id")
    )
