import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from specimenflow.llm import near_duplicates, queries, sql
from specimenflow.llm.hyperminhash import estimate_jaccard, expected_collisions, sketch
from specimenflow.llm.near_duplicates import (
    DedupSettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from specimenflow.llm.words import RaggedArray
from tests.compare import count_rows
from tests.llm.corpora import (
    assert_equals_sql,
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
    words,
)

LONG_TEXT = generate_text(100_000, 9)
EDGE_CASE_ROWS = [
    (1, None),
    (2, None),
    (3, ""),
    (4, " \n"),
    (5, "Two\twords"),
    (6, " two WORDS "),
    (None, "two words"),
    (7, "É"),
    (8, "é"),
    (8, "é"),
    (9, "a b\x1fc"),
    (10, LONG_TEXT + " end"),
    (11, LONG_TEXT),
    (12, LONG_TEXT[: len(LONG_TEXT) // 2]),
]


def brute_force_duplicate_groups(texts, width):
    shingle_sets = []
    for tokens in map(split_words, texts):
        shingle_sets.append(
            {
                tuple(tokens[n : n + width])
                for n in range(max(len(tokens) - width + 1, 1))
            }
        )
    groups = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if groups[i] != groups[j] and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return Counter(
        (n, len(shingle_sets[n]), groups[n], groups[n] == n) for n in range(len(texts))
    )


def apply_random_edits(original, n_edits, seed):
    edited = list(original)
    for position in random.Random(seed).sample(range(len(edited)), n_edits):
        edited[position] = f"edit{seed}.{position}"
    return " ".join(edited)


def compute_sketches(matrix):
    return sketch(
        RaggedArray.of_sizes(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
    )


@pytest.mark.parametrize(
    ("size", "shared"), [(9, 8), (90, 80), (3000, 2000), (3000, 0)]
)
def test_jaccard_estimate_is_unbiased(size, shared):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (600, 2 * size - shared), np.uint64
    )
    left = compute_sketches(hashes[:, :size])
    right = compute_sketches(hashes[:, -size:])
    sizes = np.full(600, size)
    estimates, _ = estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(
        shared / hashes.shape[1], rel=0.01, abs=1e-4
    )
    assert (left == right).mean() == pytest.approx(shared / hashes.shape[1], abs=0.01)
    if not shared:
        expected = expected_collisions(sizes, sizes)[0]
        assert (left == right).sum(axis=1).mean() == pytest.approx(expected, rel=0.4)


@pytest.mark.parametrize("width", [2, 5])
def test_groups_near_similarity_threshold_match_brute_force(
    spark, many_partitions, width
):
    chain = words(500, 2)
    passage = generate_text(100, 3)
    texts = [
        *(apply_random_edits(words(30 * width, 1), 1 + n % 4, n) for n in range(80)),
        *(" ".join(chain[n : n + 100]) for n in range(0, 400, 9)),
        *(f"{passage} {generate_text(8 + n, 100 + n)}" for n in range(60)),
        *(generate_text(size + width - 1, 4) for size in (4, 5, 80, 100, 126)),
    ]
    random.Random(0).shuffle(texts)
    settings = DedupSettings(shingle_words=width, tile_nodes=8)
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)), settings)
    assert count_rows(groups_df) == brute_force_duplicate_groups(texts, width)


def test_large_group_with_non_duplicates_has_bounded_intermediate_rows(
    spark, monkeypatch
):
    compared_rows, edge_counts = Counter(), []
    original_compared = near_duplicates._compared
    original_merges = near_duplicates._merges

    def compared_spy(rows, content, comparison):
        compared_rows[content] += rows.count()
        return original_compared(rows, content, comparison)

    monkeypatch.setattr(near_duplicates, "_compared", compared_spy)
    monkeypatch.setattr(
        near_duplicates,
        "_merges",
        lambda edges: edge_counts.append(edges.count()) or original_merges(edges),
    )
    original = words(200, 1)
    texts = [apply_random_edits(original, 1, n) for n in range(1500)] + [
        generate_text(50, 2)
    ] * 1500
    texts += [" ".join(original[:170] + words(30, 10 + n)) for n in range(20)]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), DedupSettings(tile_nodes=64)
    )
    singletons = {(3000 + n,): 1 for n in range(20)}
    assert count_rows(groups_df.select("component_id")) == {
        (0,): 1500,
        (1500,): 1500,
        **singletons,
    }
    assert (
        sum(edge_counts) < 10 * 1500
        and compared_rows["text"] < 4 * 1500
        and compared_rows["sketch"] < 60 * 1500
    )


def test_grouping_handles_edge_case_rows(spark):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    components = [1, 2, 3, 4, 5, 5, 5, 7, 8, 8, 9, 10, 10, 12]
    expected = Counter(
        (row[0], component, row[0] == component)
        for row, component in zip(EDGE_CASE_ROWS, components)
    )
    assert count_rows(groups_df.drop("n_shingles")) == expected
    shingle_counts = dict(count_rows(groups_df.select("doc_id", "n_shingles")).keys())
    assert [shingle_counts[n] for n in (1, 3, 4, 5, 9, 11)] == [0, 0, 0, 1, 1, 99_996]


def test_deduplication_keeps_one_original_row_per_group(spark):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and not count_rows(
        deduplicated_df
    ) - count_rows(docs)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        12,
    ]
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_duplicate_documents_matches_reference_sql(spark, sample_folder):
    result = queries.duplicate_documents(spark, sample_folder)
    assert_equals_sql(result, sample_folder, "documents", sql.DUPLICATE_DOCUMENTS)
