"""Test that record linkage finds injected duplicate registrations. All data is synthetic."""

from collections import Counter
from datetime import datetime, timedelta

from specimenflow.audits import linkage
from specimenflow.audits.queries import patient_record_linkage, site_register_linkage
from specimenflow.audits.sql import LOOKALIKE_IDENTIFIERS
from tests import inventories
from tests.compare import count_rows, records, run_sql, read_table_records

# Patient ID -> (patient number, study, centre, weight, kit lot, visit day offsets).
REGISTRATIONS = {
    1: ("PA1000", 1, 1, "70", None, [0]),
    2: ("pa-1000 ", 1, 1, "71", None, [40]),
    3: ("PA1001", 1, 1, "70", None, [0, 90]),
    4: ("PA1002", 2, 2, "110", None, [300]),
    5: ("QB5555", 1, 2, "64", "L1", [10, 20]),
    6: ("XZ0000", 1, 2, "64", "L1", [10, 20]),
    7: ("MM7777", 1, 3, "90", None, [500]),
    8: ("NN8888", 2, 1, "55", None, [600]),
    9: ("-", None, None, None, None, []),
    10: ("--", None, None, None, None, []),
    11: ("IMPORTED-STOCK", 1, 1, None, None, [700, 710, 720]),
    **{n: (f"K{n}{n}{n}", 1, 1, None, None, [700, 710, 720]) for n in range(20, 32)},
}


def build_registration_tables(registrations=REGISTRATIONS):
    tables = {
        "patients": [],
        "collection_events": [],
        "specimens": [],
        "event_attrs": [],
    }
    for patient_id, (
        pnumber,
        study_id,
        center_id,
        weight,
        lot,
        days,
    ) in registrations.items():
        tables["patients"].append((patient_id, pnumber, study_id))
        for day in days:
            visit_id = 1000 * patient_id + day
            drawn_at = datetime(2020, 1, 1) + timedelta(days=day)
            tables["collection_events"].append((visit_id, patient_id, None))
            tables["specimens"].append(
                (
                    visit_id,
                    f"T{visit_id}",
                    visit_id,
                    1,
                    visit_id,
                    center_id,
                    1,
                    drawn_at,
                )
            )
            tables["event_attrs"].append((2 * visit_id, visit_id, "weight_kg", weight))
            tables["event_attrs"].append((2 * visit_id + 1, visit_id, "kit_lot", lot))
    # One aliquot of patient 7, misfiled under patient 8.
    tables["specimens"].append((1, "A1", 7500, 2, 8600, 3, 1, None))
    # Aliquots of many patients, filed under the catch-all account.
    top_ids = [
        1000 * patient_id + day
        for patient_id in range(20, 32)
        for day in (700, 710, 720)
    ]
    tables["specimens"] += [
        (-top_id, f"A{top_id}", top_id, 2, 11_700, 1, 1, None) for top_id in top_ids
    ]
    return tables


def test_links_on_strong_evidence_but_not_weak_evidence_or_catch_all_accounts(
    spark, tmp_path
):
    pairs = records(
        patient_record_linkage(
            spark, inventories.write(tmp_path, build_registration_tables())
        )
    )
    assert {
        (pair.patient_id, pair.other_id, pair.verdict, pair.person_id) for pair in pairs
    } == {
        (1, 2, "same_person", 1),
        (1, 3, "possible", None),
        (5, 6, "same_person", 5),
    }


def test_finds_match_among_similar_records_and_skips_oversized_blocks(
    spark, tmp_path, monkeypatch
):
    # Two patients with lower IDs each have one visit identical to a visit of patients 5 and 6.
    similar = {
        -1: ("RR1", 2, 2, "64", "L1", [10]),
        -2: ("TTT22", 3, 2, "64", "L1", [20]),
    }
    consecutive = {
        100 + n: (f"CN{4000 + n}", 1, 1, "70", None, [100 + n]) for n in range(200)
    }
    oversized_block = {
        1000 + n: (f"{n}W{n}", 1, 1, "80", "L9", [900, 901]) for n in range(3000)
    }
    tables = build_registration_tables(
        REGISTRATIONS | similar | consecutive | oversized_block
    )
    # Aliquots of twelve other patients, misfiled under patient 5.
    tables["specimens"] += [
        (n, f"M{n}", 1000 * n + 700, 2, 5010, 2, 1, None) for n in range(20, 32)
    ]

    candidate_pairs = []
    original_shared_points = linkage._shared_points
    monkeypatch.setattr(
        linkage,
        "_shared_points",
        lambda pairs_df, evidence: candidate_pairs.extend(count_rows(pairs_df))
        or original_shared_points(pairs_df, evidence),
    )
    pairs = records(patient_record_linkage(spark, inventories.write(tmp_path, tables)))
    assert {(pair.patient_id, pair.other_id, pair.verdict) for pair in pairs} == {
        (1, 2, "same_person"),
        (1, 3, "possible"),
        (5, 6, "same_person"),
    }
    assert len(candidate_pairs) < len(oversized_block) and not any(
        other_id in oversized_block for _, other_id in candidate_pairs
    )


def test_finds_duplicate_registrations_in_sample_with_few_extra_pairs(
    spark, sample_folder
):
    lookalikes = records(run_sql(sample_folder, LOOKALIKE_IDENTIFIERS))
    known_pairs = {
        (row.first_id, row.id) for row in lookalikes if row.kind == "patient"
    }
    known_pairs = {(first, second) for first, second in known_pairs if first != second}
    pairs = records(patient_record_linkage(spark, sample_folder))
    linked_pairs = {(pair.patient_id, pair.other_id) for pair in pairs}
    assert (
        known_pairs
        and known_pairs <= linked_pairs
        and len(linked_pairs) <= 1.5 * len(known_pairs)
    )


def test_site_register_linkage_precision_and_recall_against_manual_reviews(
    spark, sample_folder
):
    reviews = sorted(
        read_table_records(sample_folder, "patient_reviews"), key=lambda row: row.id
    )
    labels = {
        frozenset([row.patient_a_id, row.patient_b_id]): row.same_person
        for row in reviews
    }
    pairs = records(site_register_linkage(spark, sample_folder))
    label_counts = Counter(
        labels.get(frozenset([pair.patient_id, pair.other_id])) for pair in pairs
    )
    assert label_counts[True] > 0.85 * (label_counts[True] + label_counts[False])
    assert label_counts[True] > 0.6 * Counter(labels.values())[True]
