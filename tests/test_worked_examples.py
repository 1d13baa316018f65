"""Tests against hand-computed results on small inventories. All names and answers are synthetic."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from specimenflow.audits import queries as audits
from specimenflow.pulls import queries as pulls
from specimenflow.reports import queries as reports
from tests import inventories
from tests.compare import count_rows
from tests.inventories import CLINIC_INVENTORY, CODES, PLASMA, SERUM


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query, tables, expected):
        folder = inventories.write(tmp_path, {"code_lists": CODES, **tables})
        assert count_rows(query(spark, folder)) == Counter(expected)

    return assert_query_result


def march_datetime(day, hour=12):
    return datetime(2020, 3, day, hour)


def make_top_specimen(specimen_id, visit_id, day, kind=SERUM, centre=1, status=1):
    """Build a top-level specimen row, whose top_specimen_id is its own ID."""
    return (
        specimen_id,
        f"T{specimen_id}",
        specimen_id,
        kind,
        visit_id,
        centre,
        status,
        day and march_datetime(day),
    )


# Active specimens: one from visit 10 drawn on 1 March, and two from visit 11 drawn on 21 March.
TWO_DRAW_INVENTORY = CLINIC_INVENTORY | {
    "specimens": [
        make_top_specimen(1, 10, 1),
        make_top_specimen(2, 11, 21),
        make_top_specimen(3, 11, 21),
        make_top_specimen(4, 11, 12, status=2),
    ],
    "specimen_positions": [(n, 2) for n in (1, 2, 3, 4)],
}


def test_reports_each_unmatched_request_reason(expect):
    specimens = [
        make_top_specimen(1, 1, 10),
        make_top_specimen(3, 3, 10, kind=PLASMA),
        make_top_specimen(4, 4, 10, status=2),
        make_top_specimen(14, 4, 10, kind=PLASMA),
        make_top_specimen(5, 5, 10),
        make_top_specimen(6, 6, 10),
        make_top_specimen(16, 6, 10),
        make_top_specimen(7, 7, 10, centre=99),
    ]
    tables = {
        "patients": [(n, f"P{n}", 2 if n == 2 else 1) for n in range(1, 8)],
        "collection_events": [(n, n, 1) for n in range(1, 8)],
        "containers": CLINIC_INVENTORY["containers"],
        "specimens": specimens,
        "specimen_positions": [
            (1, 2),
            (3, 2),
            (4, 2),
            (14, 2),
            (5, 99),
            (6, 4),
            (16, 6),
            (7, 2),
        ],
        "pull_requests": [(n, f"P{n}", "2020-3-15") for n in range(1, 9)]
        + [(9, "P1", "2020-2-30"), (10, "P1", "2020-3-16"), (11, None, None)],
    }
    reasons = """other_study no_serum not_active not_stored blocked_label no_centre
                 unknown_patient bad_date nothing_drawn unknown_patient"""
    expect(pulls.unmatched_request_reasons, tables, enumerate(reasons.split(), start=2))


def test_nearest_draw_breaks_ties_by_earlier_date(expect):
    inputs = [
        ("P1", "2020-3-11"),
        ("P1", "2020-3-12"),
        ("P1", "2020-3-16"),
        ("P9", "2020-3-1"),
    ]
    requests = [
        (n, *request) for n, request in enumerate([*inputs, ("P1", "soon")], start=1)
    ]
    expected = [
        (1, date(2020, 3, 11), date(2020, 3, 1), -10, 1),
        (2, date(2020, 3, 12), date(2020, 3, 21), 9, 2),
        (4, date(2020, 3, 1), None, None, 0),
    ]
    expect(
        pulls.nearest_draw_for_request,
        TWO_DRAW_INVENTORY | {"pull_requests": requests},
        expected,
    )


def test_sweep_counts_change_at_tolerance_boundaries(expect):
    # The first request is 3 and 17 days from the two draws; the second is 10 days from both.
    requests = [(1, "P1", "2020-3-4"), (2, "P1", "2020-3-11"), (3, "P1", None)]
    counts_by_range = {
        range(0, 3): (0, 0, 3, 0),
        range(3, 10): (1, 1, 2, 0),
        range(10, 17): (4, 2, 1, 1),
        range(17, 31): (6, 2, 1, 2),
    }
    expected = [
        (days, *counts)
        for day_range, counts in counts_by_range.items()
        for days in day_range
    ]
    expect(
        pulls.request_tolerance_sweep,
        TWO_DRAW_INVENTORY | {"pull_requests": requests},
        expected,
    )


def test_date_recovery_parses_alternative_formats(expect):
    cases = {
        "2020-3-1 9:30": ("yyyy-M-d", date(2020, 3, 1), False, 1),
        "  2020/03/21": ("yyyy/M/d", date(2020, 3, 21), False, 2),
        "2020.3.11": ("yyyy.M.d", date(2020, 3, 11), False, 0),
        "20200229": ("yyyyMMdd", date(2020, 2, 29), False, 1),
        "1/3/2020": ("d/M/yyyy", date(2020, 3, 1), True, 1),
        "3/03/2020": ("d/M/yyyy", date(2020, 3, 3), False, 1),
        "3/21/2020": ("M/d/yyyy", date(2020, 3, 21), False, 2),
        "0001-1-1": ("yyyy-M-d", date(1, 1, 1), False, 0),
    }
    invalid = [
        None,
        "",
        "2020301",
        "30/2/2020",
        "2020-3/1",
        "1/3/20",
        "0000.1.1",
        "2020/3/1\n",
    ]
    cases |= dict.fromkeys(invalid, (None, None, False, 0))
    requests = [(n, "P1", raw_date) for n, raw_date in enumerate(cases)]
    expected = [(n, *result) for n, result in enumerate(cases.values())]
    expect(
        pulls.request_date_recovery,
        TWO_DRAW_INVENTORY | {"pull_requests": requests},
        expected,
    )


def test_custody_chain_flags_gaps_and_misplaced_specimens(expect):
    tables = {
        "specimens": [
            make_top_specimen(1, 1, 1, centre=1),
            make_top_specimen(2, 1, 1, centre=3),
            make_top_specimen(3, 1, 1),
        ],
        "dispatches": [
            (7, 1, 2, march_datetime(2), march_datetime(3)),
            (5, 3, 2, march_datetime(4), march_datetime(5)),
            (9, None, 1, None, None),
            (8, 2, 1, march_datetime(2), None),
        ],
        "dispatch_specimens": [
            (n, *link)
            for n, link in enumerate(
                [(7, 1), (7, 1), (5, 1), (9, 1), (8, 2), (7, 2), (99, 3)]
            )
        ],
    }
    expect(
        reports.custody_chain,
        tables,
        [(1, 3, None, 5, 2, 1, True), (2, 2, 1, 8, 1, 0, False)],
    )


def test_visit_timeline_flags_short_intervals_and_out_of_order_visits(expect):
    tables = {
        "patients": [(1, "P1", 1)],
        "collection_events": [
            (1, 1, 2),
            (2, 1, 2),
            (3, 1, None),
            (4, 1, 1),
            (5, 1, 9),
            (6, 99, 1),
        ],
        "specimens": [
            make_top_specimen(n, n, day)
            for n, day in enumerate([1, 11, 22, 22, None, 1], start=1)
        ]
        + [make_top_specimen(7, 1, 5), (8, "A8", 1, SERUM, 2, 1, 1, march_datetime(2))],
    }
    expected = [
        (1, 1, 2, march_datetime(1), None, None, False, False),
        (2, 1, 2, march_datetime(11), 1, 10, True, True),
        (3, 1, None, march_datetime(22), 2, 11, False, False),
        (4, 1, 1, march_datetime(22), 3, 0, True, False),
    ]
    expect(reports.visit_timeline, tables, expected)


def test_freezer_occupancy_aggregates_capacity_and_usage(expect):
    tables = {
        "containers": [
            (1, "FZ", 1, 1),
            (2, "B2", 1, 2, 1, 2),
            (3, "B3", 1, 2, 1, 6),
            (4, "B4", 1, 2, 1, -1),
            (5, "Loose", 99, 77),
            (6, "B6", 5, 2, 5, None),
        ],
        "specimens": [
            make_top_specimen(1, 1, 1),
            make_top_specimen(2, 1, 1, status=2),
            make_top_specimen(3, 1, 1, status=None),
        ],
        "specimen_positions": [(1, 2, "A1"), (2, 2, "A1"), (3, 2, None), (99, 4, "A1")],
    }
    expected = [
        (1, "FZ", "Freezer", 4, 8, 4, 3, 1, 0.5),
        (5, "Loose", None, 1, 0, 0, 0, 0, None),
    ]
    expect(reports.freezer_occupancy, tables, expected)


def test_reports_each_export_exclusion_reason(expect):
    tables = {
        "patients": [(1, "P1", 1), (2, "P2", 99)],
        "collection_events": [(1, 1), (2, 2), (3, 99)],
        "containers": CLINIC_INVENTORY["containers"],
        "specimens": [
            make_top_specimen(1, 1, 1),
            (2, "T2", 99, SERUM, 1, 1, 1),
            *(
                make_top_specimen(n, visit_id, 1)
                for n, visit_id in [(3, 99), (4, 3), (5, 2), (8, 1)]
            ),
            make_top_specimen(6, 1, 1, kind=None),
            make_top_specimen(7, 1, 1, centre=99),
            make_top_specimen(9, 99, 1, status=2),
        ],
        "specimen_positions": [(1, 3), (8, 6)],
    }
    reasons = (
        "already_pulled no_top no_visit no_patient no_study no_type no_centre".split()
    )
    expected = [(n, f"T{n}", reason) for n, reason in enumerate(reasons, start=1)]
    expect(audits.export_exclusion_reasons, tables, expected)


def test_audit_flags_aliquots_that_exceed_or_predate_parent(expect):
    def make_specimen(specimen_id, parent_id, quantity_ml, day):
        return (
            *make_top_specimen(specimen_id, 1, day),
            Decimal(quantity_ml),
            parent_id,
        )

    specimens = [
        make_specimen(1, None, 2, 5),
        make_specimen(2, 1, 2, 5),
        make_specimen(3, 1, 1, 6),
        make_specimen(4, 1, -9, 6),
    ]
    specimens += [
        make_specimen(5, 2, 2, 4),
        make_specimen(6, 3, 1, 6),
        make_specimen(7, 7, 1, 1),
    ]
    expected = [(1, 2, 3, 3, True, False), (2, 2, 1, 2, False, True)]
    expect(audits.aliquot_consistency_audit, {"specimens": specimens}, expected)


def test_consent_audit_flags_only_active_withdrawals(expect):
    consent_attrs = [(1, 11, "consent", "yes"), (2, 11, "consent", " Withdrawn")]
    consent_attrs += [(3, 20, "consent", "withdrawn"), (4, 20, "consent", "yes")]
    tables = TWO_DRAW_INVENTORY | {
        "specimens": [
            make_top_specimen(1, 10, 1),
            make_top_specimen(2, 11, 21),
            make_top_specimen(3, 20, 1),
        ],
        "event_attrs": consent_attrs,
        "pull_requests": [(1, "P1", "2020-3-1"), (2, "P2", "2020-3-1")],
    }
    expect(audits.withdrawn_consent_pulls, tables, [("T1", "serum", "P1", 10, 11)])
