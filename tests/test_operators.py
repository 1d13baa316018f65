"""Test the generic operators against naive reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, expr

from specimenflow.operators import graphs, ordering
from specimenflow.operators.graphs import connected_components, distances_to
from specimenflow.operators.hierarchy import descendant_totals, trace_roots
from specimenflow.operators.joins import join_group_summary, band_join, expand_range
from specimenflow.operators.medians import middle_values
from specimenflow.operators.set_cover import minimal_cover
from specimenflow.operators.similarity import match_within_one_edit
from specimenflow.operators.tables import checksum
from tests import by_hand
from tests.compare import count_rows, create_df

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed (group, key, value) rows that include a hot group and a null group."""
    rng = random.Random(1)
    groups = ["hot"] * 12 + [None, None, "a", "b", "z"]
    keys = rng.sample(range(999), 300)
    return [(rng.choice(groups), key, rng.randint(-5, 20)) for key in keys]


@pytest.fixture(scope="module")
def parents():
    """Map nodes to parents: a random graph, deep chain, long cycle with a tail, self-loops and orphans."""
    rng = random.Random(2)
    random_graph = {
        n: rng.choice([None, 9999, *rng.choices(range(120), k=30)]) for n in range(120)
    }
    chain = {200: None, **{n: n - 1 for n in range(201, 266)}}
    cycle_nodes = rng.sample(range(300, 340), 40)
    cycle = dict(zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1])) | {
        n: n - 1 for n in range(340, 350)
    }
    return (
        random_graph
        | chain
        | cycle
        | {400: 400, 401: 401, 402: 401, 500: 9999, 501: 500, 502: 501}
    )


def test_number_rows_preserves_order_across_partitions(spark, lopsided):
    numbered_df = ordering.number_rows(
        create_df(spark, lopsided, "g key v"), "n", ["key"], start=10
    )
    expected = enumerate(sorted(key for _, key, _ in lopsided), 10)
    assert count_rows(numbered_df.select("n", "key")) == Counter(expected)


def test_number_rows_without_ordering_skips_empty_partitions(spark):
    sparse_df = spark.range(0, 80, numPartitions=8).filter(
        "id BETWEEN 15 AND 25 OR id IN (61, 62)"
    )
    assert sorted(count_rows(ordering.number_rows(sparse_df, "n").select("n"))) == [
        (n,) for n in range(1, 14)
    ]


def test_window_operators_span_partitions_of_skewed_group(spark, lopsided):
    df = create_df(spark, lopsided, "g key v")
    window_args = (["g"], ["key"])
    df = ordering.rank_within(df, "rank", *window_args)
    df = ordering.sum_before(df, "total", col("v"), *window_args)
    df = ordering.max_before(df, "peak", col("v"), *window_args)
    df = ordering.previous_row(df, "before", ["v"], *window_args)
    expected = Counter()
    values_by_group = defaultdict(list)
    for group, key, value in sorted(lopsided, key=lambda row: row[1]):
        preceding = values_by_group[group]
        previous = preceding[-1] if preceding else None
        expected[
            key,
            len(preceding) + 1,
            sum(preceding),
            max(preceding, default=None),
            previous,
        ] += 1
        preceding.append(value)
    assert count_rows(df.select("key", "rank", "total", "peak", "before.v")) == expected


def test_low_and_high_medians_are_exact(spark, lopsided):
    rows = [
        *lopsided,
        ("even", 1, 1),
        ("even", 2, 9),
        ("even", 3, None),
        ("void", 1, None),
    ]
    values_by_group = defaultdict(list)
    for group, _, value in rows:
        if value is not None:
            values_by_group[group].append(value)
    assert count_rows(
        middle_values(create_df(spark, rows, "g key v"), "v", ["g"])
    ) == Counter(
        (group, statistics.median_low(values), statistics.median_high(values))
        for group, values in values_by_group.items()
    )


def test_join_group_summary_is_null_safe(spark):
    df = create_df(spark, [("a", 1), (None, 2), ("b", 3)], "g v")
    summary_df = create_df(spark, [("a", 10), (None, 20)], "g total")
    assert set(count_rows(join_group_summary(df, summary_df, ["g"]))) == {
        ("a", 1, 10),
        (None, 2, 20),
        ("b", 3, None),
    }


def test_band_join_has_inclusive_bounds_and_never_matches_nulls(spark):
    probe_date = date(2020, 3, 1)
    probes_df = create_df(
        spark, [("p", probe_date), ("p", None), (None, probe_date)], "who asked"
    )
    events = [
        ("p", probe_date + timedelta(days=offset), offset) for offset in range(-4, 5)
    ]
    events_df = create_df(
        spark, [*events, ("p", None, 98), (None, probe_date, 99)], "who day off"
    )
    joined_df = band_join(probes_df, events_df, ["who"], "asked", "day", 2)
    assert count_rows(joined_df.select("off")) == Counter(
        (offset,) for offset in range(-2, 3)
    )


def test_expand_range_emits_each_value_once_for_any_length(spark):
    ranges = [(5, 5), (7, 6), (1, 4096), (1, 4097), (-3, 10_000)]
    expanded_df = expand_range(create_df(spark, ranges, "a b"), "n", col("a"), col("b"))
    assert count_rows(expanded_df) == Counter(
        (a, b, n) for a, b in ranges for n in range(a, b + 1)
    )


def test_fuzzy_join_returns_exactly_the_pairs_within_one_edit(spark):
    words = [
        "".join(letters)
        for size in range(5)
        for letters in product("aŽ😀", repeat=size)
    ]
    input_words, known_words = words[::2], words[::3]
    matches_df = match_within_one_edit(
        create_df(spark, [(word,) for word in input_words * 2], "typed"),
        create_df(spark, [(word,) for word in known_words], "known"),
    )
    distances = [
        (a, b, by_hand.edit_distance(a, b))
        for a, b in product(input_words, known_words)
    ]
    assert count_rows(matches_df) == Counter(pair for pair in distances if pair[2] <= 1)


def test_trace_roots_handles_deep_chains_cycles_and_missing_parents(spark, parents):
    roots_df = trace_roots(
        create_df(spark, parents.items(), "node parent"), expr("string(node)")
    )
    expected = Counter()
    for node in parents:
        chain, status = by_hand.trace_ancestors(parents, node)
        root_fields = (chain[-1], len(chain) - 1, "/".join(map(str, reversed(chain))))
        expected[
            (node, status, *(root_fields if status == "root" else [None] * 3))
        ] += 1
    assert count_rows(roots_df.drop("parent")) == expected


def test_descendants_are_counted_once_even_in_cycles(spark, parents):
    nodes_df = create_df(
        spark, [(n, parent, n * n) for n, parent in parents.items()], "node parent w"
    )
    descendants_by_node = defaultdict(list)
    for node in parents:
        for depth, ancestor in enumerate(
            by_hand.trace_ancestors(parents, node)[0][1:], 1
        ):
            descendants_by_node[ancestor].append((depth, node * node))
    totals_df = descendant_totals(nodes_df, ["w"]).select(
        "node", "descendants", "generations", "w"
    )
    assert count_rows(totals_df) == Counter(
        (
            node,
            len(descendants),
            max(descendants)[0],
            sum(weight for _, weight in descendants),
        )
        for node, descendants in descendants_by_node.items()
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1100)]
    edges += [(rng.randint(2000, 2200), rng.randint(2000, 2200)) for _ in range(120)]
    edges += [(5000, 5000), (1, 0)]
    components_df = connected_components(create_df(spark, edges, "a b"))
    assert count_rows(components_df) == Counter(by_hand.components(edges).items())


def test_distances_to_finds_shortest_paths_with_shortcut_edges(spark, parents):
    rng = random.Random(4)
    edges = [(node, "parent", parent) for node, parent in parents.items()]
    edges += [
        (n, "top", rng.choice([None, n, *parents])) for n in rng.sample([*parents], 25)
    ]
    seeds = [3, 200, 310, 400, 7777]
    distances_df = distances_to(
        create_df(spark, [(seed,) for seed in seeds], "node"),
        create_df(spark, edges, "node kind target"),
    )
    expected = by_hand.bfs_distances(
        seeds, [(node, target) for node, _, target in edges]
    )
    assert count_rows(distances_df) == Counter(expected.items())


def test_traversals_converge_in_few_iterations_with_alternating_edge_types(
    spark, monkeypatch
):
    iterations = []
    original_double_paths = graphs._twice_as_long
    monkeypatch.setattr(
        graphs,
        "_twice_as_long",
        lambda paths_df: iterations.append(1) or original_double_paths(paths_df),
    )
    edge_types = ["parent", "top"]
    chain = [(n, edge_types[n % 2], n - 1) for n in range(1, 1001)]
    dead_ends = [(n, edge_types[1 - n % 2], -n) for n in range(1, 1001, 3)]
    edges_df = create_df(spark, chain + dead_ends, "node kind target")
    distances_df = distances_to(create_df(spark, [(0,)], "node"), edges_df)
    assert (
        count_rows(distances_df) == Counter((n, n) for n in range(1001))
        and len(iterations) <= 11
    )

    iterations.clear()
    origins_df = create_df(spark, [("far", 60), ("near", 2)], "origin node")
    reachable_df = graphs.reachable_from(
        origins_df, create_df(spark, chain, "node kind target")
    )
    assert (
        count_rows(reachable_df.select("origin")) == {("far",): 61, ("near",): 3}
        and len(iterations) <= 7
    )


def test_set_cover_is_complete_and_minimal(spark):
    rng = random.Random(5)
    sets_by_item = {item: {item, item + 1} for item in range(100)}
    sets_by_item |= {
        n: set(rng.sample(range(200, 240), rng.randint(2, 4))) for n in range(200, 290)
    }
    memberships = [
        (item, set_id) for item, set_ids in sets_by_item.items() for set_id in set_ids
    ]
    cover_counts = count_rows(
        minimal_cover(create_df(spark, memberships, "item holder"), "item", "holder")
    )
    selected = {set_id for (set_id,) in cover_counts}
    assert set(cover_counts.values()) == {1}
    assert all(set_ids & selected for set_ids in sets_by_item.values())
    assert all(
        any(set_ids & selected == {set_id} for set_ids in sets_by_item.values())
        for set_id in selected
    )


def test_checksum_detects_null_position_and_ignores_row_and_column_order(spark):
    rows = [(1, None), (2, 3)]
    baseline = checksum(create_df(spark, rows, "a b"))
    assert checksum(create_df(spark, rows[::-1], "a b").select("b", "a")) == baseline
    assert checksum(create_df(spark, [(None, 1), (2, 3)], "a b")) != baseline
