import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from specimenflow.llm import decontamination, queries
from specimenflow.llm.decontamination import (
    FINGERPRINT_BITS,
    DecontaminationSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    join_within_radius,
    simhash,
)
from tests.compare import count_rows, get_executed_plan, records, read_table_records
from tests.llm.corpora import documents, generate_text, with_conflicting_columns, words

ITEM_SCHEMA = "item_id long, text string"


def brute_force_similarities(rows, items):
    """Return the best passage similarity for each (document, item) pair scoring at least 0.8."""

    def get_shingles(text):
        return list(pairwise(text.lower().split()))

    item_freq = Counter(s for _, text in items for s in set(get_shingles(text)))
    similarities = {}
    shingled_docs = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    for item_id, item in items:
        weights = {
            s: math.ceil(1000 * math.log1p(len(items) / item_freq[s]))
            for s in get_shingles(item)
        }
        window_size, total_weight = 2 * len(get_shingles(item)), sum(weights.values())
        for doc_id, shingles in shingled_docs:
            passages = (
                set(shingles[n : n + window_size])
                for n in range(len(shingles))
                if shingles[n] in weights
            )
            matched_weight = max(
                (sum(weights.get(s, 0) for s in passage) for passage in passages),
                default=0,
            )
            if matched_weight / total_weight >= 0.8:
                similarities[doc_id, item_id] = matched_weight / total_weight
    return similarities


def compute_similarities(spark, rows, items):
    leaks_df = find_leaks(
        documents(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    return {(leak.doc_id, leak.item_id): leak.similarity for leak in records(leaks_df)}


def test_simhash_is_bitwise_majority_of_hashes(spark):
    rng = random.Random(0)
    arrays = [[rng.getrandbits(64) - 2**63 for _ in range(size)] for size in range(64)]
    arrays += [[-1] * 63, [0] * 63, [-1, 0]]
    df = spark.createDataFrame([(array,) for array in arrays], "hashes array<long>")
    for hashes, fingerprint in df.select("hashes", simhash("hashes", 63)).collect():
        votes = [
            sum(value >> bit & 1 for value in hashes) for bit in range(FINGERPRINT_BITS)
        ]
        assert fingerprint == sum(
            1 << bit for bit, n in enumerate(votes) if 2 * n > len(hashes)
        )


@pytest.mark.parametrize("radius", [0, 3, 11, 12])
def test_block_join_finds_exactly_the_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    settings = DecontaminationSettings(radius=radius)
    target = rng.getrandbits(FINGERPRINT_BITS)
    bit_flips = [
        rng.sample(range(FINGERPRINT_BITS), n % (radius + 3)) for n in range(1000)
    ]
    # Worst case: the flipped bits are spread evenly across the blocks.
    bit_flips.append(
        [start + n for n in (0, 1) for start, _ in settings.blocks][:radius]
    )
    probes = [
        (n, 5, target ^ sum(1 << bit for bit in bits))
        for n, bits in enumerate(bit_flips)
    ]
    matches_df = join_within_radius(
        spark.createDataFrame(
            [*probes, (-1, 8, target)], "n long, size int, fingerprint long"
        ),
        spark.createDataFrame([(5, target)], "size int, fingerprint long"),
        settings,
    )
    assert {row.n for row in matches_df.collect()} == {
        n for n, bits in enumerate(bit_flips) if len(bits) <= radius
    }


def test_finds_items_of_any_length_at_any_offset_without_python_udfs(
    spark, monkeypatch
):
    plans = []
    materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    items = [(size, generate_text(size, size, "bb")) for size in [*range(2, 80), 300]]
    rows = [
        (
            100 * size + offset,
            f"{generate_text(offset, 0)} {text.upper().replace(' ', ',  ')}",
        )
        for size, text in items
        for offset in range(16)
    ]
    multi_pass_settings = DecontaminationSettings(windows_per_pass=800)
    leaks_df = find_leaks(
        documents(spark, rows),
        spark.createDataFrame(items, ITEM_SCHEMA),
        multi_pass_settings,
    )
    assert count_rows(leaks_df) == Counter((n, n // 100, 1.0, n % 100) for n, _ in rows)
    assert sum("bit_count" in plan for plan in plans) == 2
    assert not any(
        re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan) for plan in plans
    )


def test_detects_edited_items_and_ignores_shared_instructions(spark):
    instructions = generate_text(40, 0, "cc")
    items = [(n, generate_text(25 + n, n, "bb")) for n in range(40)]
    items += [
        (100 + n, f"{instructions} {generate_text(6, 100 + n, 'bb')}")
        for n in range(60)
    ]
    rows = [(-1, f"{generate_text(9, 1)} {instructions} {generate_text(30, 2)}")]
    for n in range(40):
        edited = words(25 + n, n, "bb")
        shuffled = words(25 + n, n, "bb")
        edited[n % 20 + 2 : n % 20 + 3] = [["other"], [], ["one", edited[n % 20 + 2]]][
            n % 3
        ]
        random.Random(n).shuffle(shuffled)
        rows += [
            (n, f"{generate_text(n, n)} {' '.join(edited)} {generate_text(20, n)}"),
            (-2, " ".join(shuffled)),
        ]
    leaks = records(
        find_leaks(documents(spark, rows), spark.createDataFrame(items, ITEM_SCHEMA))
    )
    assert all(
        leak.doc_id == leak.item_id and 0.8 <= leak.similarity < 1 for leak in leaks
    )
    assert len(leaks) >= 38


def test_finds_all_copies_near_similarity_threshold(spark):
    # The benchmark items and their corrupted copies are synthetic.
    rng, rows = random.Random(0), []
    items = [(n, generate_text(20 + n, n, "bb")) for n in range(50)]
    for n in range(600):
        tokens = items[n % 50][1].split()
        for index in rng.sample(
            range(len(tokens)), len(tokens) // rng.choice([9, 10, 12, 16])
        ):
            tokens[index] = "other"
        rows.append(
            (
                n,
                f"{generate_text(rng.randrange(300), n)} {' '.join(tokens)} {generate_text(n % 7, n)}",
            )
        )
    expected = brute_force_similarities(rows, items)
    actual = compute_similarities(spark, rows, items)
    assert sum(score < 0.85 for score in expected.values()) > 200 and len(
        expected
    ) < len(rows)
    assert actual == expected, f"found {len(actual)} of {len(expected)}"


def test_verifies_full_span_of_copies_with_inserted_words(spark):
    # The benchmark items and their corrupted copies are synthetic.
    rng, rows = random.Random(0), []
    items = [(n, generate_text(20 + n, n, "bb")) for n in range(50)]
    for n in range(300):
        tokens = items[n % 50][1].split()
        random_indices = rng.sample(range(1, len(tokens)), 4)
        middle = len(tokens) // 2
        for index in [
            random_indices,
            [middle] * 3,
            [middle] * 7,
            [middle] * (len(tokens) - 1),
        ][n // 75]:
            tokens.insert(index, "other")
        rows.append(
            (
                n,
                f"{generate_text(rng.randrange(300), n)} {' '.join(tokens)} {generate_text(n % 7, n)}",
            )
        )
    expected = brute_force_similarities(rows, items)
    actual = compute_similarities(spark, rows, items)
    assert all((n, n % 50) in expected for n in range(75, 300))
    assert actual == expected, f"found {len(actual)} of {len(expected)}"


def test_isolated_shingles_do_not_shift_offsets_or_cause_false_positives(spark):
    item = words(40, 1, "bb")
    # Synthetic cases: a copy with insertions after an isolated shingle, and distant fragments.
    with_insertions = [*item[9:11], *words(3, 1), *item[:20], *words(7, 2), *item[20:]]
    fragmented = [
        word for n in range(0, 40, 10) for word in [*item[n : n + 10], *words(200, n)]
    ]
    docs_df = documents(
        spark, [(1, " ".join(with_insertions)), (2, " ".join(fragmented))]
    )
    leaks_df = find_leaks(
        docs_df, spark.createDataFrame([(1, " ".join(item))], ITEM_SCHEMA)
    )
    assert leaks_df.collect() == [(1, 1, 38 / 39, 5)]


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text(20, 1, "bb")
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, item),
        (3, None),
        (4, ""),
        (5, "alone"),
    ]
    benchmark_df = with_conflicting_columns(spark.createDataFrame(items, ITEM_SCHEMA))
    clean = [
        (1, None),
        (2, ""),
        (3, "alone"),
        (3, "alone"),
        (None, generate_text(30, 1)),
        (5, "same id"),
    ]
    contaminated = [
        (None, item),
        (5, f"{generate_text(100_000, 2)} {item}"),
        (6, item),
        (6, item),
    ]
    docs_df = with_conflicting_columns(documents(spark, clean + contaminated))
    flagged_df = flag_contaminated(docs_df, benchmark_df).withColumn(
        "item_ids", col("item_ids").cast("string")
    )
    assert count_rows(flagged_df) == Counter(
        [(n, False, "[]", 0.0) for n, _ in clean]
        + [(n, True, "[1, 2]", 1.0) for n, _ in contaminated]
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and count_rows(
        clean_df.select("doc_id", "text")
    ) == Counter(clean)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert flag_contaminated(docs_df.limit(0), benchmark_df).isEmpty()


def test_query_matches_substring_search(spark, sample_folder):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        (item.item_id, normalize(item.text))
        for item in read_table_records(sample_folder, "benchmark")
    ]
    texts = {
        doc.doc_id: normalize(doc.text)
        for doc in read_table_records(sample_folder, "documents")
    }
    expected = {
        n: sorted(i for i, item in items if item in text) for n, text in texts.items()
    }
    actual = records(queries.contaminated_documents(spark, sample_folder))
    assert (
        any(expected.values())
        and {row.doc_id: row.item_ids for row in actual} == expected
    )
