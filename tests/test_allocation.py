import random
import re
from collections import Counter, defaultdict

import pytest

from specimenflow.operators import allocation as turns
from specimenflow.pulls import allocation, sql
from specimenflow.pulls.queries import plasma_exclusive_allocation
from tests import by_hand
from tests.compare import count_rows, get_executed_plan, records, run_sql, create_df


@pytest.fixture(scope="module")
def matches(messy_folder):
    """Map each competing plasma request, ordered by ID, to its matches in pull order."""
    statement = f"""{sql.WITH_PULLS} FROM matches WHERE mode = 'plasma' AND requested_count > 0
                    ORDER BY request_id, pick_no"""
    by_request = defaultdict(list)
    for match in records(run_sql(messy_folder, statement)):
        by_request[match.request_id].append(match)
    return by_request


@pytest.fixture(scope="module")
def served_in_turn(matches):
    allocated = {}
    for request_id, candidates in matches.items():
        available = [
            match.inventory_id
            for match in candidates
            if match.inventory_id not in allocated
        ]
        for pick_no, barcode in enumerate(
            available[: candidates[0].requested_count], 1
        ):
            allocated[barcode] = (barcode, request_id, pick_no)
    return Counter(allocated.values())


def test_fifo_allocation_matches_sequential_reference(
    spark, messy_folder, served_in_turn
):
    assert (
        count_rows(plasma_exclusive_allocation(spark, messy_folder)) == served_in_turn
    )


def test_skewed_queue_is_allocated_in_few_iterations_without_udfs(
    spark, many_partitions, monkeypatch
):
    rng = random.Random(1)
    requests = []
    used = Counter()
    expected = Counter()
    sizes = defaultdict(lambda: rng.randint(1, 3000))
    for priority in sorted(rng.sample(range(-40_000, 40_000), 20_000)):
        queue, day = rng.choice([0, rng.randint(1, 300)]), rng.randrange(8)
        starts = [
            100_000 * queue + 5000 * lot_day for lot_day in range(8)[day : day + 3]
        ]
        lots = [
            {"start": n, "size": sizes[n] % 9 + 1 if queue else sizes[n]}
            for n in starts
        ]
        requested = 2000 if rng.random() < 0.001 else rng.randint(1, 3)
        requests.append((queue, priority, requested, lots))
        allocated = 0
        for start, size in map(dict.values, lots):
            if quantity := min(requested - allocated, size - used[start]):
                expected[queue, priority, start + used[start], quantity, allocated] += 1
                used[start], allocated = used[start] + quantity, allocated + quantity

    hot_key_counts = []
    original_lot_ends = turns._lot_ends

    def lot_ends_spy(pools):
        hot_key_counts.append(pools.filter("queue = 0").count())
        assert not re.search(
            "Python|Arrow", get_executed_plan(original_lot_ends(pools))
        )
        return original_lot_ends(pools)

    monkeypatch.setattr(turns, "_lot_ends", lot_ends_spy)
    assert (
        count_rows(
            turns.allocate_in_order(
                create_df(spark, requests, "queue turn wanted lots")
            )
        )
        == expected
    )
    assert 1 < len(hot_key_counts) < 12 and max(hot_key_counts) < 10_000 / 4


def test_optimal_allocation_is_a_valid_maximum_matching(messy, destination, matches):
    release = allocation.run_allocation(messy, destination, maximise=True)
    reservations = records(release.read(allocation.RESERVATIONS))
    assert len({row.inventory_id for row in reservations}) == len(reservations)
    assert len({(row.request_id, row.pick_no) for row in reservations}) == len(
        reservations
    )
    for row in reservations:
        assert row.inventory_id in {
            match.inventory_id for match in matches[row.request_id]
        }
        assert 1 <= row.pick_no <= matches[row.request_id][0].requested_count

    by_patient = defaultdict(list)
    for request_matches in matches.values():
        barcodes = [match.inventory_id for match in request_matches]
        by_patient[request_matches[0].pnumber].append(
            (request_matches[0].requested_count, barcodes)
        )
    expected = Counter()
    for pnumber, requests in by_patient.items():
        adjacency = [options for count, options in requests for _ in options[:count]]
        candidates = {barcode for options in adjacency for barcode in options}
        requested = sum(count for count, _ in requests)
        max_allocated = by_hand.max_matching_size(adjacency)
        expected[pnumber, len(requests), requested, len(candidates), max_allocated] += 1
    assert count_rows(release.read(allocation.SUMMARY)) == expected
