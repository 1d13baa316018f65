import math
from collections import Counter

import pytest

from specimenflow import Inventory
from specimenflow.exports.rows import build_export_rows
from specimenflow.maintenance import (
    checkout,
    consolidation,
    handover,
    patient_merge,
    repair,
    sql,
)
from specimenflow.pulls.sql import PULL_PICK_SHEET
from specimenflow.sources.schemas import INVENTORY_TABLES, REFERENCES, key_column
from tests import inventories
from tests.compare import (
    assert_equals_sql,
    count_rows,
    records,
    run_sql,
    read_table_records,
)
from tests.stops import Stopped, with_write_tracking, with_failure_after


def test_interrupted_checkout_resumes_idempotently_into_new_boxes(
    spark, tmp_path, destination
):
    tables = inventories.messy(seed=7)
    tables["containers"] += [(2**63 - 1, "SS-9004")]
    tables["specimens"] = [
        (*row[:5], row[5] and min(row[5], 2), *row[6:]) for row in tables["specimens"]
    ]
    folder = inventories.write(tmp_path / "source", tables)
    source = Inventory.open(spark, folder)
    written = []
    with pytest.raises(Stopped):
        checkout.run_checkout(source, with_failure_after(destination, checkout.MOVES))
    release = checkout.run_checkout(source, with_write_tracking(destination, written))
    assert (
        checkout.MOVES not in written
        and checkout.run_checkout(source, destination) == release
    )

    moves = records(release.read(checkout.MOVES))
    updated = Inventory.open(spark, destination.folder)
    barcodes = {row[0]: row[1] for row in tables["specimens"]}
    pick_sheet = records(run_sql(folder, PULL_PICK_SHEET))
    assert sorted(
        (barcodes[m.specimen_id], m.pull, m.old_container_id) for m in moves
    ) == sorted((row.inventory_id, row.pull, row.container_id) for row in pick_sheet)
    assert len({(m.new_container_id, m.new_position) for m in moves}) == len(moves)
    boxes = {(m.new_container_id, m.new_label, m.center_id) for m in moves}
    move_counts = Counter(m.center_id for m in moves)
    assert Counter(center_id for *_, center_id in boxes) == {
        c: math.ceil(n / 100) for c, n in move_counts.items()
    }
    assert sorted(box[:2] for box in boxes) == [
        (9004 + n, f"SS--{9004 + n}") for n in range(len(boxes))
    ]
    assert count_rows(updated["containers"]) == count_rows(
        source["containers"]
    ) + Counter((box, label, box, None, None, 100) for box, label, _ in boxes)
    positions = {row[0]: row for row in tables["specimen_positions"]}
    positions |= {
        m.specimen_id: (m.specimen_id, m.new_container_id, m.new_position)
        for m in moves
    }
    assert count_rows(updated["specimen_positions"]) == Counter(positions.values())
    exported_ids = {row.inventory_id for row in records(build_export_rows(updated))}
    assert exported_ids and not exported_ids & {row.inventory_id for row in pick_sheet}


def test_repair_is_idempotent(messy, messy_folder, destination, tmp_path):
    release = repair.run_repair(messy, destination)
    assert_equals_sql(release.read(repair.CHANGES), messy_folder, sql.INVENTORY_REPAIR)
    changes = records(release.read(repair.CHANGES))
    repaired = Inventory.from_release(release)
    assert {row.action for row in changes} == {
        "top_reset",
        "orphan_removed",
        "repeat_removed",
    }
    tables = {
        table: repaired[table].toArrow().to_pylist() for table in INVENTORY_TABLES
    }
    for table, rows in tables.items():
        changed_rows = [
            row
            for row in map(vars, read_table_records(messy_folder, table))
            if row not in rows
        ]
        logged_ids = [row.row_id for row in changes if row.table_name == table]
        assert sorted(row[key_column(table)] for row in changed_rows) == sorted(
            logged_ids
        )
    assert not run_sql(
        inventories.write(tmp_path / "after", tables), sql.INVENTORY_REPAIR
    )
    assert {row.verdict for row in records(release.read(repair.UNREPAIRABLE))} == {
        "broken",
        "cycle",
    }


def test_merges_only_undisputed_groups_containing_a_patient(
    spark, tmp_path, destination
):
    reviews = [
        (3, 1, False),
        (1, 3, True),
        (1, 2, True),
        (4, 5, True),
        (5, 6, True),
        (6, 4, False),
    ]
    reviews += [
        (7, 8, True),
        (2, 9, True),
        (9, 2, None),
        (2, 99, True),
        (9, 99, True),
        (9, 9, True),
    ]
    tables = {
        "patients": [(n, f"P{n}", 1) for n in (2, 3, 4, 5, 9)],
        "site_patients": [(n, f"S{n}") for n in (1, 3, 6, 7, 8)],
        "patient_reviews": [(n, *review) for n, review in enumerate(reviews)],
        "collection_events": [
            (10, 1, 1),
            (20, 2, 1),
            (30, 3, 1),
            (31, 3, 2),
            (50, 5, 1),
        ],
    }
    source = Inventory.open(spark, inventories.write(tmp_path / "source", tables))
    release = patient_merge.run_patient_merge(source, destination)
    assert sorted(count_rows(release.read(patient_merge.GROUPS))) == [
        *((n, 1, 3, "merged", 2, moved) for n, moved in [(1, 0), (2, 0), (3, 2)]),
        *((n, 4, 3, "disputed", None, 0) for n in (4, 5, 6)),
        *((n, 7, 2, "no_patient", None, 0) for n in (7, 8)),
    ]
    assert sorted(row[0] for row in count_rows(release.read("patients"))) == [
        2,
        4,
        5,
        9,
    ]
    expected_visits = [(10, 1, 1), (20, 2, 1), (30, 2, 1), (31, 2, 2), (50, 5, 1)]
    assert sorted(count_rows(release.read("collection_events"))) == expected_visits
    expected_numbers = [(1, "S1", 2, "P2"), (2, "P2", 2, "P2"), (3, "P3", 2, "P2")]
    assert (
        sorted(count_rows(release.read(patient_merge.MERGED_NUMBERS)))
        == expected_numbers
    )
    assert release.read(patient_merge.DISPUTED).count() == 3


def test_consolidation_respects_capacity_and_is_idempotent(
    spark, tmp_path, destination
):
    tables = inventories.messy(seed=7)
    capacities = [None, 20, 40, 40, 40, 2**31 - 1]
    tables["containers"] = [
        (*row[:5], capacities[row[0] % 6]) for row in tables["containers"]
    ]
    folder = inventories.write(tmp_path / "source", tables)
    release = consolidation.run_consolidation(
        Inventory.open(spark, folder), destination
    )
    moves_df = release.read(consolidation.MOVES)
    assert_equals_sql(
        moves_df.drop("to_container_id"), folder, sql.CONSOLIDATED_SPECIMENS
    )

    moves = records(moves_df)
    boxes = {row[0]: (row[2], row[5]) for row in tables["containers"]}
    targets = {move.specimen_id: move.to_container_id for move in moves}
    new_positions = [
        (n, targets.get(n, box), slot) for n, box, slot in tables["specimen_positions"]
    ]
    occupancy = Counter(
        box for n, box, _ in new_positions if n <= len(tables["specimens"])
    )
    for move in moves:
        assert boxes[move.to_container_id] == boxes[move.from_container_id]
        assert occupancy[move.to_container_id] <= boxes[move.to_container_id][1]
        assert occupancy[move.from_container_id] == 0
    assert (
        release.facts["freed_boxes"]
        == len({move.from_container_id for move in moves})
        > 3
    )
    consolidated_folder = inventories.write(
        tmp_path / "after", tables | {"specimen_positions": new_positions}
    )
    assert not run_sql(consolidated_folder, sql.CONSOLIDATED_SPECIMENS)


def test_handover_packages_match_transitive_closure_of_foreign_keys(
    spark, messy, messy_folder, destination
):
    rows = {
        (getattr(row, "kind", table), getattr(row, key_column(table))): (table, row)
        for table in INVENTORY_TABLES
        for row in read_table_records(messy_folder, table)
    }
    owner_columns = ("study_id", "patient_id", "collection_event_id", "specimen_id")

    def get_referenced_keys(key, columns=None):
        table, row = rows[key]
        foreign_keys = REFERENCES.get(table, {})
        refs = [
            (foreign_keys[c], getattr(row, c))
            for c in columns or foreign_keys
            if c in foreign_keys
        ]
        return [ref for ref in refs if ref in rows]

    def find_root_owner(key):
        return next(map(find_root_owner, get_referenced_keys(key, owner_columns)), key)

    release = handover.run_handover(messy, destination)
    expected = Counter()
    packages = {}
    for study in [key for key in rows if key[0] == "study"]:
        owned_keys = {key for key in rows if find_root_owner(key) == study}
        package = set(owned_keys)
        while (
            new_keys := {ref for key in package for ref in get_referenced_keys(key)}
            - package
        ):
            package |= new_keys
        counts = [
            Counter(rows[key][0] for key in keys)
            for keys in (owned_keys, package - owned_keys)
        ]
        expected.update(
            (study[1], table, counts[0][table], counts[1][table])
            for table in INVENTORY_TABLES
        )
        packages[study[1]] = package
    assert count_rows(release.read(handover.CONTENTS)) == expected
    assert release.read(handover.BORROWED).count() == sum(row[3] for row in expected)

    study_inventory = Inventory.open(spark, release.path(handover.package_name(2)))
    for table in INVENTORY_TABLES:
        expected_rows = [
            tuple(vars(rows[key][1]).values())
            for key in packages[2]
            if rows[key][0] == table
        ]
        assert count_rows(study_inventory[table]) == Counter(expected_rows)
    assert (
        build_export_rows(study_inventory).count() > 0
        and destination.superseded() == []
    )
