from specimenflow.streaming.export import ExportStream
from tests.costs.plans import count_shuffles_with_columns, written_tables


def test_micro_batch_does_not_shuffle_top_specimen_columns_with_aliquots(
    large, destination
):
    job = ExportStream(large, destination)
    with written_tables() as written_dfs:
        job.process(job.prepare(large["specimens"]), 0)
    assert count_shuffles_with_columns(written_dfs, "quantity")
    assert not count_shuffles_with_columns(written_dfs, "quantity", "top_inventory_id")
