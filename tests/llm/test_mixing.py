from collections import Counter

import numpy as np
import pytest

from specimenflow.llm import queries
from specimenflow.llm.mixing import (
    MixSettings,
    permute,
    plan_mix,
    compute_source_targets,
)
from tests.compare import count_rows, records, read_table_records
from tests.llm.corpora import documents, split_words, with_conflicting_columns

SETTINGS = MixSettings(total_share=1.5, max_epochs=2, block_words=16, shard_blocks=20)
WEIGHTS = {"hot": 1, "small": 5, None: 1, "wordless": 3}


def make_numbered_text(doc_id, size):
    """Build text in which each word encodes its document ID and position."""
    return " " + "".join(f"{doc_id}.{n}" + " \n\t"[n % 3] for n in range(size))


ROWS = [
    *((n, make_numbered_text(n, 5 + n), "aa", "hot") for n in range(40)),
    (50, make_numbered_text(50, 3000), "aa", "hot"),
    (51, make_numbered_text(51, 37), None, "small"),
    (None, make_numbered_text(None, 21), None, "small"),
    *((n, make_numbered_text(n, 400), "aa", None) for n in range(60, 70)),
    (70, None, "aa", "wordless"),
    (71, " ", "aa", "hot"),
    (72, make_numbered_text(72, 9), "aa", "unweighted"),
]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(
        with_conflicting_columns(documents(spark, ROWS + ROWS[:3])), WEIGHTS, SETTINGS
    )


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(count):
    positions = np.arange(count)
    counts = np.full(count, count)
    first, second = (
        permute(positions, counts, np.full(count, key, np.uint64)) for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(positions)
    assert count < 16 or list(first) != list(second) != list(positions)


def test_source_targets_redistribute_excess_over_epoch_cap():
    assert compute_source_targets([10, 40, 150], [5, 2, 1], SETTINGS) == [20, 80, 200]
    assert compute_source_targets([100, 100], [1, 1], SETTINGS) == [150, 150]
    assert compute_source_targets([0, 10, 90], [1, 1, 0], SETTINGS) == [0, 20, 0]


def test_sources_meet_targets_within_document_epoch_bounds(mix):
    usage = records(mix.usage())
    sampled_words = Counter()
    assert Counter(r.doc_id for r in usage) == Counter(row[0] for row in ROWS)
    for row in usage:
        sampled_words[row.source] += row.taken
        epochs = row.target / max(row.source_size, 1)
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
    assert dict(sampled_words) == {row.source: round(row.target) for row in usage}
    assert (sampled_words["small"], sampled_words["unweighted"]) == (
        2 * 58,
        0,
    ) and sampled_words["hot"] == sampled_words[None]


def test_word_counts_match_across_blocks_passages_and_usage(mix):
    blocks = records(mix.blocks())
    passages = records(mix.documents())
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in passages for word in split_words(row.text)
    )
    assert max(word_counts.values()) == 2
    words_per_doc = Counter(word.split(".")[0] for word in word_counts.elements())
    assert words_per_doc == {
        str(r.doc_id): r.taken for r in records(mix.usage()) if r.taken
    }

    assert sorted(20 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert (
        max(
            Counter(block.source for block in blocks if len(block.words) != 16).values()
        )
        <= 2
    )
    hot_block_counts = Counter(block.shard for block in blocks if block.source == "hot")
    assert (
        1 < np.std([hot_block_counts[shard] for shard in range(len(blocks) // 20)]) < 4
    )

    texts = {row[0]: row[1] for row in ROWS}
    assert mix.documents().dtypes == mix.docs.dtypes
    assert all(r.text in texts[r.doc_id] and r.n_chars == len(r.text) for r in passages)
    assert [r.text for r in passages if r.doc_id == 51] == [texts[51]] * 2


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix, many_partitions):
    reordered_mix = plan_mix(documents(spark, ROWS[::-1], 7), WEIGHTS, SETTINGS)
    columns = ["shard", "slot", "key.id", "first_word", "n_words"]
    assert count_rows(reordered_mix.spans().select(columns)) == count_rows(
        mix.spans().select(columns)
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_or_null_text_yields_empty_mix(spark, rows):
    mix = plan_mix(documents(spark, rows), WEIGHTS)
    assert [row.taken for row in records(mix.usage())] == [0] * len(rows)
    assert mix.documents().isEmpty()


def test_source_mix_matches_iteratively_redistributed_targets(spark, sample_folder):
    docs = read_table_records(sample_folder, "documents")
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    capped_targets = {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        per_weight = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: 2 * sizes[s] for s in uncapped if uncapped[s] * per_weight > 2 * sizes[s]
        }
        if not newly_capped:
            break
        capped_targets |= newly_capped
    targets = capped_targets | {
        source: weight * per_weight for source, weight in uncapped.items()
    }

    actual = {
        row.doc_id: row for row in records(queries.source_mix(spark, sample_folder))
    }
    sampled_words = Counter()
    for doc in docs:
        row = actual[doc.doc_id]
        assert (row.size, row.source_size) == (
            len(split_words(doc.text)),
            sizes[doc.source],
        )
        assert (
            row.target == pytest.approx(targets[doc.source])
            and row.taken <= 2 * row.size
        )
        sampled_words[doc.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.51)
