import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from specimenflow.llm import queries
from specimenflow.llm.packing import (
    PackedTokens,
    PackingSettings,
    best_fit_decreasing,
    write_packed_tokens,
)
from specimenflow.llm.tokenizer import Tokenizer, batch_encoder
from tests.compare import count_rows, records, read_table_records
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

WIDTH = 64
ROWS = [
    *((n, generate_text(n % 30, n)) for n in range(150)),
    (200, None),
    (None, "no id"),
    (201, "<|endoftext|> \0 😀  two\r\n\n spaces  "),
    (202, generate_text(30_000, 1)),
    *[(203, " a" * (2 * WIDTH - 1))] * 2,
    (204, " a" * WIDTH),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def folder(spark, tokenizer, tmp_path_factory):
    path = tmp_path_factory.mktemp("packed") / "all tokens"
    docs = documents(spark, ROWS)
    packing_settings = PackingSettings(row_tokens=WIDTH, shard_tokens=1500)
    write_packed_tokens(
        with_conflicting_columns(docs), str(path), tokenizer, packing_settings
    )
    return path


@given(st.lists(st.integers(1, 16), min_size=1, max_size=60), st.integers(16, 33))
@settings(database=None, deadline=None)
def test_segment_tree_packing_matches_linear_search(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in loads if load + length <= capacity]
        if candidates:
            loads.remove(max(candidates))
        loads.append(max(candidates, default=0) + length)
    rows, starts = best_fit_decreasing(np.array(lengths), capacity)
    assert sorted(np.bincount(rows, lengths)) == sorted(loads)
    occupied_cells = {
        (r, n)
        for r, start, size in zip(rows, starts, lengths)
        for n in range(start, start + size)
    }
    assert len(occupied_cells) == sum(lengths) and all(
        n < capacity for _, n in occupied_cells
    )


def test_per_word_encoding_matches_full_text_encoding(tokenizer):
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "'s",
        "'",
        "a",
        "The",
        "é",
        "7",
        "!",
        "😀",
    ]
    rng = random.Random(0)
    encoding = tokenizer.encoding()
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(5000)] + [
        "x" * 500
    ]
    encoded = batch_encoder(encoding)(pa.array(["skipped", *texts])[1:])
    assert [encoded[n].tolist() for n in range(len(texts))] == list(
        map(encoding.encode_ordinary, texts)
    )


def test_packed_texts_round_trip(spark, folder, tokenizer):
    texts = PackedTokens(spark, str(folder)).texts(tokenizer)
    assert count_rows(texts) == Counter((doc_id, text or "") for doc_id, text in ROWS)


def test_position_ids_reset_at_sequence_boundaries(spark, folder, tokenizer):
    encoding = tokenizer.encoding()
    chunk_counts = Counter()
    for row in records(PackedTokens(spark, str(folder)).rows()):
        ids, positions = (
            np.frombuffer(buffer, "<u2") for buffer in (row.input_ids, row.position_ids)
        )
        expected = [
            n for start, end in pairwise(row.cu_seqlens) for n in range(end - start)
        ]
        assert row.cu_seqlens[0] == 0 and row.cu_seqlens[-1] == row.n_tokens
        assert positions.tolist() == expected + [0] * (WIDTH - row.n_tokens)
        assert len(ids) == WIDTH and set(ids[row.n_tokens :]) <= {encoding.n_vocab}
        chunk_counts.update(row.doc_ids)
    for doc_id, text in ROWS:
        chunk_counts[doc_id] -= len(encoding.encode_ordinary(text or "")) // WIDTH + 1
    assert set(chunk_counts.values()) == {0}


def test_shards_are_readable_with_plain_numpy(spark, folder):
    index = records(PackedTokens(spark, str(folder)).index)
    assert len(index) > 3
    for entry in index:
        with np.load(folder / "shards" / entry.shard) as arrays:
            for array_name in ("input_ids", "position_ids"):
                assert arrays[array_name].shape == (entry.n_rows, WIDTH)


@pytest.mark.parametrize(("rows", "sizes"), [([], []), ([(1, None)], [1])])
def test_packing_handles_empty_input_and_null_text(
    spark, tmp_path, tokenizer, rows, sizes
):
    packed = write_packed_tokens(
        documents(spark, rows), str(tmp_path / "out"), tokenizer
    )
    assert [row.n_tokens for row in records(packed.rows())] == sizes


def test_packed_documents_preserves_token_counts_with_low_padding(
    spark, sample_folder, tokenizer
):
    encode = tokenizer.encoding().encode_ordinary
    expected = {
        d.doc_id: len(encode(d.text)) + 1
        for d in read_table_records(sample_folder, "documents")
    }
    rows = records(queries.packed_documents(spark, sample_folder))
    token_counts = Counter()
    for row in rows:
        for doc_id, (start, end) in zip(row.doc_ids, pairwise(row.cu_seqlens)):
            token_counts[doc_id] += end - start
    assert token_counts == expected
    assert token_counts.total() > 0.99 * len(rows) * PackingSettings().row_tokens
