from types import SimpleNamespace

import pytest

from specimenflow import Destination
from specimenflow.concurrency import map_concurrently
from specimenflow.storage import scratch
from tests.compare import count_rows, to_local_path


def publish(destination, **tables):
    draft = destination.begin()
    draft.write_all(tables)
    return draft.publish()


def test_outputs_become_visible_atomically_on_publish(spark, destination):
    first = publish(destination, a=spark.range(1), b=spark.range(2))
    draft = destination.begin()
    draft.write("a", spark.range(10))
    assert destination.latest() == first

    draft.write("b", spark.range(20))
    draft.publish(note="second")
    second = destination.latest()
    assert (second.number, second.facts) == (2, {"note": "second"})
    assert [second.read(name).count() for name in "ab"] == [10, 20]
    assert first.read("a").count() == 1
    assert destination.superseded() == [first.path("a").removesuffix("/a")]


def test_shared_output_folder_is_superseded_only_when_unreferenced(
    spark, destination, tmp_path
):
    first = publish(destination, a=spark.range(1))
    downstream = Destination(spark, str(tmp_path / "next"))
    draft = downstream.begin()
    draft.outputs.update(first.outputs)
    draft.publish()
    publish(destination, a=spark.range(2))
    assert destination.superseded() == []
    publish(downstream, a=spark.range(3))
    assert destination.superseded() == [first.path("a").removesuffix("/a")]


def test_second_concurrent_writer_fails_to_publish(destination):
    first_draft = destination.begin()
    second_draft = destination.begin()
    first_draft.publish(winner=True)
    with pytest.raises(FileExistsError):
        second_draft.publish(winner=False)
    assert destination.latest().facts == {"winner": True}


def test_completed_outputs_are_scoped_to_run_key(spark, destination):
    destination.begin(run_key="monday").write("a", spark.range(3))
    assert destination.begin(run_key="monday").has("a")
    assert not destination.begin(run_key="tuesday").has("a")


def test_output_with_missing_folder_is_not_reused(spark, destination):
    destination.begin(run_key="monday").write(
        "a", spark.range(3), writer=lambda df, path: None
    )
    assert not destination.begin(run_key="monday").has("a")


@pytest.mark.parametrize(
    "folder", ["data", "data/table", "data/table/inner", "data/x/../table/"]
)
def test_rejects_destination_overlapping_input(spark, tmp_path, folder):
    with pytest.raises(ValueError, match="overlaps"):
        Destination(spark, f"{tmp_path}/{folder}").begin(
            inputs=[f"file:{tmp_path}/data/table"]
        )


def test_accepts_destination_that_is_sibling_of_input(spark, tmp_path):
    Destination(spark, f"{tmp_path}/table2").begin(inputs=[f"{tmp_path}/table"])


def test_intermediates_use_checkpoint_dir_and_cleanup_is_scoped_to_context(spark):
    retained_df = scratch.materialize(spark.range(2))
    with scratch.discarding_intermediates(spark):
        temp_dfs = map_concurrently(
            spark, scratch.materialize, [spark.range(1), spark.range(1)]
        )
    assert to_local_path(retained_df.inputFiles()[0]).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert set(count_rows(retained_df)) == {(0,), (1,)}
    assert not any(to_local_path(df.inputFiles()[0]).exists() for df in temp_dfs)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
