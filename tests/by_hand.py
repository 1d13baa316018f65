"""Slow and obvious versions of the algorithms, one row at a time, to compare the jobs with."""

from __future__ import annotations

from collections import defaultdict, deque

from tests.compare import read_table_records


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        above, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (left != right)))
    return row[-1]


def trace_ancestors(parents: dict, node: int) -> tuple[list[int], str]:
    """The existing nodes from this one upwards, each once, and how the chain ends."""
    chain = [node]
    while (parent := parents[chain[-1]]) is not None:
        if parent not in parents:
            return chain, "broken"
        if parent in chain:
            return chain, "cycle"
        chain.append(parent)
    return chain, "root"


def bfs_distances(seeds, pointers) -> dict:
    """Breadth-first search from the seeds, against the direction of (node, target) pointers."""
    pointing_at = defaultdict(list)
    for node, target in pointers:
        pointing_at[target].append(node)
    found = dict.fromkeys(seeds, 0)
    queue = deque(seeds)
    while queue:
        target = queue.popleft()
        for node in pointing_at[target]:
            if node not in found:
                found[node] = found[target] + 1
                queue.append(node)
    return found


def components(edges) -> dict:
    """Each node's least connected node."""
    both_ways = [*edges, *((b, a) for a, b in edges)]
    labels = {}
    for node in sorted({a for a, _ in both_ways}):
        if node not in labels:
            labels.update(dict.fromkeys(bfs_distances([node], both_ways), node))
    return labels


def max_matching_size(wishes: list[list]) -> int:
    """How many wishes can get one of their options each, by augmenting paths."""
    holder = {}

    def place(wish: int, tried: set) -> bool:
        for option in wishes[wish]:
            if option not in tried:
                tried.add(option)
                if option not in holder or place(holder[option], tried):
                    holder[option] = wish
                    return True
        return False

    return sum(place(wish, set()) for wish in range(len(wishes)))


def simulate_sequential_delete(folder: str) -> list[tuple[str, int, int]]:
    """The table, id and turn of every row that a delete removes."""
    names = [
        "specimens",
        "dispatch_specimens",
        "dispatches",
        "event_attrs",
        "collection_events",
    ]
    tables = {name: read_table_records(folder, name) for name in names}
    removals = []

    def find(table: str, column: str, value) -> list:
        return [
            row
            for row in tables[table]
            if value is not None and vars(row)[column] == value
        ]

    def remove(table: str, column: str, value, seq: int) -> list:
        rows = find(table, column, value)
        for row in rows:
            tables[table].remove(row)
            removals.append((table, row.id, seq))
        return rows

    for key in sorted(
        read_table_records(folder, "delete_keys"), key=lambda key: key.seq
    ):
        for specimen in remove("specimens", "inventory_id", key.inventory_id, key.seq):
            links = remove("dispatch_specimens", "specimen_id", specimen.id, key.seq)
            dispatch = min({link.dispatch_id for link in links} - {None}, default=None)
            if not find("dispatch_specimens", "dispatch_id", dispatch):
                remove("dispatches", "id", dispatch, key.seq)
            visit = specimen.collection_event_id
            emptied = not find("specimens", "collection_event_id", visit)
            if emptied and remove("collection_events", "id", visit, key.seq):
                remove("event_attrs", "collection_event_id", visit, key.seq)
    return removals
