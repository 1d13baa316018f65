import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from specimenflow.llm.tokenizer import Tokenizer
from specimenflow.storage.scratch import materialize
from tests.compare import records
from tests.llm.corpora import (
    documents,
    generate_text,
    split_words,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(25, 999)
CLEAN_ROWS = [
    (n, generate_text(80, n, lang), lang, f"s{n % 2}")
    for n, lang in enumerate(["aa", "bb"] * 40)
]
CLEAN_ROWS += [
    (100, generate_text(80, 100), None, "s0"),
    (None, generate_text(80, 101), "aa", None),
]
CLEAN_ROWS += [(102, generate_text(3000, 102), "aa", "s1")]
UNKNOWN_LANGUAGE_ROWS = [
    (200, generate_text(80, 1, "dd"), None, "s0"),
    (201, None, "aa", "s0"),
    (202, "", "aa", "s0"),
]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (300, CLEAN_ROWS[0][1].upper(), "aa", "s1"),
    (301, CLEAN_ROWS[2][1] + " than", "aa", "s0"),
]
CONTAMINATED_ROWS = [
    (
        400,
        f"{generate_text(70, 400)} {BENCHMARK_ITEM} {generate_text(9, 401)}",
        "aa",
        "s0",
    )
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_expected_rows(spark, folder):
    docs = with_conflicting_columns(
        documents(
            spark,
            CLEAN_ROWS + UNKNOWN_LANGUAGE_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS,
        )
    )
    input_dtypes, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        outputs.append(records(docs))
    *filtered, mixed, packed = outputs
    for actual, expected in zip(
        filtered,
        [
            CLEAN_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS,
            CLEAN_ROWS + CONTAMINATED_ROWS,
            CLEAN_ROWS,
        ],
    ):
        assert sorted(row.text for row in actual) == sorted(row[1] for row in expected)
    clean_word_count = sum(len(split_words(row[1])) for row in CLEAN_ROWS)
    assert sum(len(split_words(row.text)) for row in mixed) == pytest.approx(
        1.5 * clean_word_count, abs=2
    )
    assert sum(row.pieces.count(0) for row in packed) == len(mixed)
    assert {n for row in packed for n in row.doc_ids} == {row.doc_id for row in mixed}


def test_pipeline_handles_invalid_utf8(spark, folder):
    # Append synthetic invalid UTF-8 bytes.
    corrupt_text = expr("concat(text, string(X'20C328FF'))")
    documents(spark, CLEAN_ROWS[:2]).withColumn("text", corrupt_text).write.parquet(
        f"{folder}/documents.parquet"
    )
    packed = corpus_pipeline.write_shards(spark, folder, f"{folder}/tokens")
    texts = [row.text for row in records(packed.texts(Tokenizer.from_file()))]
    assert texts.count(CLEAN_ROWS[0][1] + " \ufffd(\ufffd") == 2


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.isEmpty() and "input_ids" in packed.columns
