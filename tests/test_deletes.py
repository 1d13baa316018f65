from collections import Counter

import pytest
from pyspark.sql.functions import col

from specimenflow import (
    Destination,
    Inventory,
    run_cascade_delete,
    run_clear_top_pointers,
    run_restore,
)
from specimenflow.deletes.cascade import CHANGED_TABLES, plan_removals
from specimenflow.deletes.jobs import REMOVALS, RestoreMismatchError
from specimenflow.lineage.delete import REMOVED_SPECIMENS, run_lineage_delete
from tests import by_hand, inventories
from tests.compare import count_rows, records, read_table_records
from tests.stops import Stopped, with_write_tracking, with_failure_after

EXPECTED_CLINIC_DELETES = {
    "specimens": {104: 3, 200: 2, 201: 1},
    "dispatch_specimens": {1: 1, 2: 1, 3: 3},
    "dispatches": {1: 1},
    "event_attrs": {2: 2, 3: 2},
    "collection_events": {20: 2},
}


def assert_clinic_after_delete(clinic, published):
    for table, removed in EXPECTED_CLINIC_DELETES.items():
        expected = Counter(
            row for row in count_rows(clinic[table]) if row[0] not in removed
        )
        assert (
            published[table].dtypes == clinic[table].dtypes
            and count_rows(published[table]) == expected
        )
    assert count_rows(published["specimen_positions"]) == count_rows(
        clinic["specimen_positions"]
    )


def test_cascade_delete_publishes_full_inventory_and_reports(
    spark, clinic, destination
):
    release = run_cascade_delete(
        clinic, ["A201", "T200", "A104", "NOPE", "A201"], destination
    )
    assert set(count_rows(release.read(REMOVALS))) == {
        (table, *removal)
        for table, rows in EXPECTED_CLINIC_DELETES.items()
        for removal in rows.items()
    }
    assert (release.facts["keys_not_found"], release.facts["links_deleted"]) == (2, 3)
    published = Inventory.open(spark, destination.folder)
    assert_clinic_after_delete(clinic, published)
    assert plan_removals(published, clinic["delete_keys"]).isEmpty()


def test_all_dispatches_deletes_newly_emptied_but_not_already_empty_dispatches(clinic):
    removals = plan_removals(clinic, clinic["delete_keys"], all_dispatches=True)
    assert {row.id for row in records(removals) if row.table_name == "dispatches"} == {
        1,
        2,
    }


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_join_based_delete_matches_sequential_reference(spark, tmp_path, seed):
    folder = inventories.write(tmp_path, inventories.messy(seed))
    inventory = Inventory.open(spark, folder)
    expected = by_hand.simulate_sequential_delete(folder)
    assert {table for table, _, _ in expected} == set(CHANGED_TABLES)
    assert count_rows(plan_removals(inventory, inventory["delete_keys"])) == Counter(
        expected
    )


def test_cascade_delete_rejects_invalid_arguments(
    spark, clinic, clinic_folder, destination
):
    for keys in (None, [], "A201"):
        with pytest.raises(ValueError, match="list of barcodes"):
            run_cascade_delete(clinic, keys, destination)
    with pytest.raises(ValueError, match="overlaps"):
        run_cascade_delete(
            clinic, clinic["delete_keys"], Destination(spark, clinic_folder)
        )


@pytest.mark.parametrize("finished", [1, 4])
def test_interrupted_delete_publishes_nothing_and_resumes(
    spark, clinic, destination, finished
):
    keys, written = clinic["delete_keys"], []
    with pytest.raises(Stopped):
        run_cascade_delete(
            clinic, keys, with_failure_after(destination, CHANGED_TABLES[finished - 1])
        )
    assert destination.latest() is None

    release = run_cascade_delete(
        clinic, keys, with_write_tracking(destination, written)
    )
    assert set(written) & set(CHANGED_TABLES) == set(CHANGED_TABLES[finished:])
    assert_clinic_after_delete(clinic, Inventory.open(spark, destination.folder))

    written.clear()
    assert (
        run_cascade_delete(clinic, keys, with_write_tracking(destination, written))
        == release
    )
    assert not written


def test_restart_recomputes_outputs_when_input_changes(spark, tmp_path, destination):
    folder = inventories.write(tmp_path / "source", inventories.CLINIC_INVENTORY)
    failing_destination = with_failure_after(destination, "specimens")
    with pytest.raises(Stopped):
        run_cascade_delete(Inventory.open(spark, folder), ["A104"], failing_destination)
    inventories.write(
        tmp_path / "source", {**inventories.CLINIC_INVENTORY, "specimens": [(7, "NEW")]}
    )
    release = run_cascade_delete(Inventory.open(spark, folder), ["A104"], destination)
    assert [row.inventory_id for row in records(release.read("specimens"))] == ["NEW"]


def test_restore_recovers_all_rows_and_detects_mismatches(spark, messy, destination):
    delete_release = run_cascade_delete(
        messy, messy["delete_keys"], destination, archive=True
    )
    remaining = Inventory.from_release(delete_release)
    target = Destination.temporary(spark)
    altered = messy.replace(dispatches=messy["dispatches"].withColumn("id", -col("id")))
    with pytest.raises(RestoreMismatchError, match="dispatches"):
        run_restore(remaining, delete_release, target, expected=altered)
    assert target.latest() is None

    restored = run_restore(remaining, delete_release, target)
    for table in CHANGED_TABLES:
        assert count_rows(restored.read(table)) == count_rows(messy[table])


def test_clear_top_pointers_updates_only_listed_specimens(clinic, destination):
    release = run_clear_top_pointers(
        clinic, ["T100", "A109", "T100", "t200"], destination
    )
    assert release.facts == {"listed_specimens": 2}
    changed = count_rows(release.read("specimens")) - count_rows(clinic["specimens"])
    assert [row[:3] for row in changed] == [(100, "T100", None)]


def test_lineage_delete_leaves_no_references_to_deleted_specimens(
    messy, messy_folder, destination
):
    specimens = read_table_records(messy_folder, "specimens")
    delete_keys = {
        key.inventory_id for key in read_table_records(messy_folder, "delete_keys")
    }
    ids_with_position = {
        row.specimen_id
        for row in read_table_records(messy_folder, "specimen_positions")
    }
    expected_deletes = by_hand.bfs_distances(
        [row.id for row in specimens if row.inventory_id in delete_keys],
        [
            (row.id, ancestor_id)
            for row in specimens
            for ancestor_id in (row.parent_specimen_id, row.top_specimen_id)
        ],
    )
    release = run_lineage_delete(messy, messy["delete_keys"], destination)
    removed = release.read(REMOVED_SPECIMENS).select(
        "specimen_id", "distance", "had_position"
    )
    assert count_rows(removed) == Counter(
        (n, distance, n in ids_with_position)
        for n, distance in expected_deletes.items()
    )

    def get_distinct_values(table, column, after):
        rows = (
            records(release.read(table))
            if after
            else read_table_records(messy_folder, table)
        )
        return {vars(row)[column] for row in rows}

    def get_deleted_values(table, column):
        return get_distinct_values(table, column, after=False) - get_distinct_values(
            table, column, after=True
        )

    assert get_deleted_values("specimens", "id") == set(expected_deletes)
    for table in ("specimen_positions", "dispatch_specimens"):
        assert get_deleted_values(table, "specimen_id") == get_distinct_values(
            table, "specimen_id", after=False
        ) & set(expected_deletes)
    for parent_table, child_table, foreign_key in [
        ("dispatches", "dispatch_specimens", "dispatch_id"),
        ("collection_events", "specimens", "collection_event_id"),
    ]:
        assert get_deleted_values(parent_table, "id") == get_deleted_values(
            child_table, foreign_key
        ) & get_distinct_values(parent_table, "id", after=False)
