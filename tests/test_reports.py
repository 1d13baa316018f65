"""Tests for reports with no SQL equivalent: approximate aggregates and connected components."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from specimenflow.exports.sql import EXPORT_ROWS
from specimenflow.reports import queries
from specimenflow.reports.estimates import estimate_type_overlap
from tests import by_hand
from tests.compare import count_rows, records, run_sql, read_table_records


@pytest.fixture(params=["messy_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_patient_counts_are_within_tolerance(spark, folder):
    groups = defaultdict(list)
    for row in records(run_sql(folder, EXPORT_ROWS)):
        groups["study_type", row.study, row.specimen_type].append(row.pnumber)
        groups["study", row.study, None].append(row.pnumber)
        groups["type", None, row.specimen_type].append(row.pnumber)
        groups["all", None, None].append(row.pnumber)
    estimates = records(queries.approx_patient_counts(spark, folder))
    assert len(estimates) == len(groups)
    for row in estimates:
        patients = groups[row.scope, row.study, row.specimen_type]
        assert row.specimen_count == len(patients) and row.approx_patients >= 1
        assert row.approx_patients == pytest.approx(len(set(patients)), rel=0.05, abs=2)


def test_type_overlap_is_exact_below_sketch_capacity(spark, messy_folder):
    patients_sql = """
        SELECT ty.id, list(DISTINCT p.id) AS patients FROM specimens s
        JOIN code_lists ty ON ty.kind = 'specimen_type' AND ty.id = s.specimen_type_id
        JOIN collection_events v ON v.id = s.collection_event_id
        JOIN patients p ON p.id = v.patient_id
        WHERE activity_status_id = 1 GROUP BY ty.id"""
    patients = {
        row.id: set(row.patients)
        for row in records(run_sql(messy_folder, patients_sql))
    }
    assert count_rows(queries.approx_type_overlap(spark, messy_folder)) == Counter(
        (a, b, len(patients[a] & patients[b]), len(patients[a] | patients[b]))
        for a, b in combinations(sorted(patients), 2)
    )


def test_type_overlap_is_within_tolerance_at_high_cardinality(spark, clinic):
    ids_df = spark.range(150_000)
    specimens_df = ids_df.selectExpr(
        "id AS collection_event_id",
        "1 AS activity_status_id",
        "explode(array(IF(id < 100000, 1L, NULL), IF(id >= 60000, 2L, NULL))) AS specimen_type_id",
    )
    large_inventory = clinic.replace(
        patients=ids_df.selectExpr("id", "string(id) AS pnumber", "1 AS study_id"),
        collection_events=ids_df.selectExpr(
            "id", "id AS patient_id", "1 AS visit_number"
        ),
        specimens=clinic["specimens"]
        .limit(0)
        .unionByName(specimens_df, allowMissingColumns=True),
    )
    (pair,) = records(estimate_type_overlap(large_inventory))
    assert (pair.approx_both, pair.approx_either) == pytest.approx(
        (40_000, 150_000), abs=7_500
    )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    specimens = {row.id: row for row in read_table_records(folder, "specimens")}
    delays = defaultdict(list)
    for row in specimens.values():
        top = specimens.get(row.top_specimen_id, row)
        is_dated_aliquot = top is not row and row.created_at and top.created_at
        if is_dated_aliquot and row.created_at >= top.created_at:
            hours = (row.created_at - top.created_at).total_seconds() / 3600
            delays[row.current_center_id, row.specimen_type_id].append(hours)
    estimates = records(queries.approx_delay_quantiles(spark, folder))
    assert len(estimates) == len(delays)
    for row in estimates:
        hours = sorted(delays[row.center_id, row.specimen_type_id])
        assert row.aliquot_count == len(hours)
        for quantile, value in [
            (0.5, row.p50_hours),
            (0.9, row.p90_hours),
            (0.99, row.p99_hours),
        ]:
            assert value in hours
            assert bisect_left(hours, value) <= (quantile + 0.005) * len(hours) + 1
            assert bisect_right(hours, value) >= (quantile - 0.005) * len(hours) - 1


def test_contact_groups_match_reference_connected_components(spark, messy_folder):
    dispatch_ids = {row.id for row in read_table_records(messy_folder, "dispatches")}
    specimen_ids = {row.id for row in read_table_records(messy_folder, "specimens")}
    edges = [
        (("dispatch", node_id), ("dispatch", node_id)) for node_id in dispatch_ids
    ] + [
        (("dispatch", link.dispatch_id), ("specimen", link.specimen_id))
        for link in read_table_records(messy_folder, "dispatch_specimens")
        if link.dispatch_id in dispatch_ids and link.specimen_id in specimen_ids
    ]
    groups = {node: min_id for node, (_, min_id) in by_hand.components(edges).items()}
    sizes = Counter((node_type, group) for (node_type, _), group in groups.items())
    assert count_rows(queries.dispatch_contact_groups(spark, messy_folder)) == Counter(
        (node_id, group, sizes["dispatch", group], sizes["specimen", group])
        for (node_type, node_id), group in groups.items()
        if node_type == "dispatch"
    )
