from collections import Counter, defaultdict
from itertools import chain

import pytest

from specimenflow import (
    Inventory,
    PullMode,
    RequestRules,
    run_cohort_pull,
    run_request_pull,
)
from specimenflow.pulls import queries, sql
from specimenflow.pulls.cohort import pick_from_minimal_containers
from specimenflow.pulls.matching import RequestPull
from specimenflow.pulls.picking import PICK_SHEETS, run_pick_sheets
from specimenflow.pulls.request_pull import RejectedRequestsError
from specimenflow.steps.outputs import grouped_report_sink
from tests import by_hand
from tests.compare import (
    assert_equals_sql,
    count_rows,
    read_csv_parts,
    records,
    run_sql,
    create_df,
    read_table_records,
)

PULL_HEADER = "pnumber,visitNumber,dateDrawn,inventoryId,specimenType,centre,label,topContainerType"
COUNT_HEADER = "pnumber,visitNumber,dateDrawn,specimenType,specimenCount"


def read_data_lines(path, header):
    parts = read_csv_parts(path)
    assert {",".join(part[0]) for part in parts} == {header}
    return [",".join(row) for part in parts for row in part[1:]]


def test_serum_pull_writes_expected_files(clinic, destination):
    run_request_pull(clinic, clinic["pull_requests"], destination)
    release = destination.latest()
    assert read_data_lines(release.path("specimens.csv"), PULL_HEADER) == 3 * [
        "P1,1,2020-03-10,A101,SerumB100,North,FZ01A1,Freezer",
        "P1,1,2020-03-10,A102,SerumB100,North,SSBH08A1,Freezer",
        "P1,2,2020-03-10,A108,SerumB100,North,FZ01A4,Freezer",
    ]
    counts = read_data_lines(release.path("spcTypeCounts.csv"), COUNT_HEADER)
    assert counts == 3 * ["P1,1,2020-03-10,SerumB100,3"]
    unmatched = chain.from_iterable(
        part[1:] for part in read_csv_parts(release.path("unmatched.csv"))
    )
    assert sorted(row[0] for row in unmatched) == ["3", "4", "5", "6", "7"]
    assert (release.facts["unmatched_requests"], release.facts["listed_specimens"]) == (
        5,
        9,
    )


def test_plasma_pull_reads_csv_caps_counts_and_quarantines_bad_rows(
    clinic, destination, tmp_path
):
    requests_path = tmp_path / "requests.csv"
    requests_path.write_text(
        "Count,StudyNum,lbCollectionDate\n1,P1,2020-3-10\nall,P1,2020-3-10\n"
    )
    run_request_pull(clinic, str(requests_path), destination, "plasma")
    release = destination.latest()
    assert read_data_lines(release.path("specimens.csv"), PULL_HEADER) == [
        "P1,1,2020-03-10,A106,Plasma,North,FZ01A3,Freezer"
    ]
    counts = read_data_lines(release.path("spcTypeCounts.csv"), COUNT_HEADER)
    assert counts == ["P1,1,2020-03-10,Plasma,2"]
    header = "request_id,study_num,collection_date,count_text"
    assert read_data_lines(release.path("rejected.csv"), header) == [
        "2,P1,2020-3-10,all"
    ]


def test_invalid_arguments_fail_before_writing_output(clinic, destination):
    with pytest.raises(ValueError, match="unknown pull mode"):
        run_request_pull(clinic, clinic["pull_requests"], destination, "urine")
    with pytest.raises(RejectedRequestsError, match="the first is 8"):
        run_request_pull(
            clinic, clinic["pull_requests"], destination, "plasma", strict=True
        )
    with pytest.raises(ValueError, match="specimen types"):
        run_cohort_pull(clinic, ["P1"], destination, types="Plasma")
    with pytest.raises(ValueError, match="negative"):
        RequestRules(tolerance_days=-1)
    assert not destination.folder.exists()


def test_study_tolerance_and_types_are_configurable(clinic):
    custom_mode = PullMode("any", ("Plasma", "SerumB100"), capped=False)
    pull = RequestPull.of(
        clinic, [custom_mode], RequestRules(study="kdcs", tolerance_days=0)
    )
    assert list(count_rows(pull.pull_list().select("request_id", "inventory_id"))) == [
        (6, "A301")
    ]


def test_cohort_pull_is_complete_for_patient_subset(spark, sample_folder, destination):
    cohort_sql = f"SELECT * EXCLUDE (line_no) FROM ({sql.COHORT_PULL})"
    pnumbers = sorted(
        {row.pnumber for row in records(run_sql(sample_folder, cohort_sql))}
    )[:3]
    pull_df = run_cohort_pull(
        Inventory.open(spark, sample_folder), pnumbers, destination
    )
    assert_equals_sql(
        pull_df.drop("line_no"),
        sample_folder,
        f"{cohort_sql} WHERE pnumber IN {pnumbers}",
    )


def test_grouped_report_layout(spark, clinic_folder):
    assert [
        line
        for _, line in sorted(count_rows(grouped_report_sink(spark, clinic_folder)))
    ] == [
        PULL_HEADER,
        "P1,1,2020-03-10,A106,Plasma,North,FZ01A3,Freezer",
        "",
        "P1,1,2020-03-10,A106,Plasma,North,FZ01A3,Freezer",
        "P1,1,2020-03-10,A107,Plasma,North,ss03A1,",
        "",
        "",
        "",
        '"no specimens found for patient: patient: P1, date: 2020-03-04"',
        '"no specimens found for patient: patient: P1, date: 2020-03-16"',
        '"no specimens found for patient: patient: P3, date: 2020-03-10"',
        '"no specimens found for patient: patient: P1, date: not-a-date"',
    ]


def test_grouped_report_part_files_concatenate_in_order(
    many_partitions, messy, messy_folder, destination
):
    run_request_pull(messy, messy["pull_requests"], destination, grouped=True)
    reports = {
        "specimens.csv": sql.PULL_LIST_REPORT,
        "spcTypeCounts.csv": sql.TYPE_COUNT_REPORT,
    }
    for name, statement in reports.items():
        parts = read_csv_parts(destination.latest().path(name))
        expected = run_sql(
            messy_folder, f"{statement} WHERE mode = 'serum' ORDER BY record_no"
        )
        assert len(parts) > 1
        assert ["|".join(row) for row in chain(*parts)] == expected[
            "content"
        ].to_pylist()


def test_ungrouped_part_files_concatenate_with_single_header(
    many_partitions, messy, messy_folder, destination
):
    run_request_pull(messy, messy["pull_requests"], destination, one_header=True)
    parts = read_csv_parts(destination.latest().path("specimens.csv"))
    clauses = "WHERE mode = 'serum' AND kind IN ('header', 'row') ORDER BY record_no"
    expected = run_sql(messy_folder, f"FROM ({sql.PULL_LIST_REPORT}) {clauses}")
    assert len(parts) > 2
    assert ["|".join(row) for row in chain(*parts)] == expected["content"].to_pylist()


@pytest.mark.parametrize(
    "style", ["", "yy-M-d", "yyyy-M", "yyyyMd", "d M yyyy", "yyyy-M-d-d"]
)
def test_rejects_invalid_date_style(style):
    with pytest.raises(ValueError, match="date style"):
        RequestRules(date_styles=("yyyy-M-d", style))


def test_cohort_pull_filters_by_patients_and_types(clinic, destination):
    run_cohort_pull(
        clinic, ["P3", "P1", "P2", "P1", "P9"], destination, types=["Plasma"]
    )
    assert read_data_lines(destination.latest().path("specimens.csv"), PULL_HEADER) == [
        "P1,1,2020-03-10,A106,Plasma,North,FZ01A3,Freezer",
        "P2,1,2020-06-01,A201,Plasma,North,FZ01,Freezer",
        "P3,1,2020-03-10,A301,Plasma,North,FZ01B1,Freezer",
    ]


def test_pick_sheets_are_partitioned_by_center_and_sorted(
    many_partitions, messy, destination
):
    row_counts = Counter(
        row.center_id for row in records(run_pick_sheets(messy, destination))
    )
    assert len(row_counts) == 3
    for center_id, row_count in row_counts.items():
        parts = read_csv_parts(
            f"{destination.latest().path(PICK_SHEETS)}/center_id={center_id}"
        )
        assert [int(row[0]) for part in parts for row in part[1:]] == list(
            range(1, row_count + 1)
        )


def test_patient_suggestions_match_brute_force_comparison(spark, messy_folder):
    def normalize(pnumber):
        return "".join(
            char.upper() if char.isascii() else char for char in pnumber.strip(" ")
        )

    patients = read_table_records(messy_folder, "patients")
    request_counts = Counter(
        request.study_num
        for request in read_table_records(messy_folder, "pull_requests")
    )
    unmatched_pnumbers = set(request_counts) - {
        None,
        *(patient.pnumber for patient in patients),
    }
    pairs = [
        (
            pnumber,
            patient.pnumber,
            by_hand.edit_distance(normalize(pnumber), normalize(patient.pnumber)),
        )
        for pnumber in unmatched_pnumbers
        for patient in patients
        if patient.study_id == 1 and normalize(pnumber) and normalize(patient.pnumber)
    ]
    expected = Counter(
        (*pair, request_counts[pair[0]]) for pair in pairs if pair[2] <= 1
    )
    assert (
        expected
        and count_rows(queries.request_patient_suggestions(spark, messy_folder))
        == expected
    )


def test_minimal_container_pull_covers_all_visits_without_redundant_containers(
    spark, messy_folder
):
    candidates_by_visit = defaultdict(dict)
    for row in records(
        run_sql(messy_folder, f"{sql.WITH_PULLS} FROM cohort_candidates")
    ):
        candidates_by_visit[row.pnumber, row.visit_number][
            row.inventory_id
        ] = row.container_id
    baseline_picks = records(run_sql(messy_folder, f"{sql.WITH_PULLS} FROM cohort"))
    picks = records(queries.cohort_pull_few_containers(spark, messy_folder))
    used_containers = {pick.container_id for pick in picks}

    assert Counter((pick.pnumber, pick.visit_number) for pick in picks) == Counter(
        list(candidates_by_visit)
    )
    for pick in picks:
        candidates = candidates_by_visit[pick.pnumber, pick.visit_number]
        assert pick.candidate_count == len(candidates)
        assert pick.container_id == candidates[pick.inventory_id]
    for container in used_containers:
        assert any(
            set(candidates.values()) & used_containers == {container}
            for candidates in candidates_by_visit.values()
        )
    assert len(used_containers) < len({row.container_id for row in baseline_picks})


def test_minimal_container_pull_never_uses_more_containers_than_baseline(spark):
    # Box 3 is the greedy choice but requires two more boxes. The baseline picks the earliest
    # specimens, which are all in boxes 1 and 2.
    visits_by_box = {1: range(7), 2: range(7, 14), 3: range(3, 11)}
    visits_by_box |= {4: [0, 1, 11, *range(3, 8)], 5: [2, 12, 13, *range(3, 8)]}
    rows = [
        ("P1", visit, box, 100 * box + visit)
        for box in visits_by_box
        for visit in visits_by_box[box]
    ]
    candidates_df = create_df(
        spark, rows, "pnumber visit_number container_id specimen_id"
    ).selectExpr(
        "*",
        "string(specimen_id) AS inventory_id",
        "TIMESTAMP_NTZ '2020-01-01' AS date_drawn",
    )
    assert {
        pick.container_id
        for pick in records(pick_from_minimal_containers(candidates_df))
    } == {1, 2}


def test_pull_without_requests_writes_headers_only(spark, empty_folder, destination):
    inventory = Inventory.open(spark, empty_folder)
    run_request_pull(inventory, inventory["pull_requests"], destination)
    assert (
        read_data_lines(destination.latest().path("specimens.csv"), PULL_HEADER) == []
    )
