"""Pipeline that converts raw documents into packed training tokens.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
corpus tables. All stages except the last preserve the input columns. Each stage documents how it
handles null, empty and duplicate rows, and all stages accept an empty table.

``python corpus_pipeline.py SOURCE DESTINATION`` runs the pipeline and saves the shards.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from specimenflow.llm.corpus import materialize_with_cleanup, read_table
from specimenflow.llm.decontamination import drop_contaminated
from specimenflow.llm.language import drop_rejected_languages, fit_language_identifier
from specimenflow.llm.mixing import plan_mix
from specimenflow.llm.near_duplicates import drop_near_duplicates
from specimenflow.llm.packing import PackedTokens, write_packed_tokens
from specimenflow.llm.queries import TRAINING_MIX, training_weights
from specimenflow.llm.tokenizer import Tokenizer
from specimenflow.session import build_session
from specimenflow.storage.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop those matching no known language.

    Null texts and texts with no letters are dropped. Unlabelled documents are classified as usual.
    """
    return drop_rejected_languages(docs, fit_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, 0.8 similarity threshold).

    Duplicate rows are kept once. Texts with no words are not clustered and are retained.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table and keep all other rows."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, including a document twice, once, partially or never.

    A null source is weighted like any other. Texts with no words are dropped, and duplicate rows
    count once.
    """
    return plan_mix(docs, training_weights, TRAINING_MIX).documents()


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every row, including duplicates, and return the packed rows.

    A null or empty text is encoded as a single end token.
    """
    return write_packed_tokens(
        docs, new_scratch_path(spark, "tokens"), Tokenizer.from_file()
    ).rows()


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_shards(spark: SparkSession, sf_dir: str, destination: str) -> PackedTokens:
    """Like ``run``, but write the shards to a new directory that persists after the application exits."""
    mixed_docs = _apply_stages(STAGES[:-1], spark, sf_dir)
    return write_packed_tokens(mixed_docs, destination, Tokenizer.from_file())


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training tokens."
    )
    parser.add_argument(
        "source", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "destination", help="a new folder for the shards and their index"
    )
    options = parser.parse_args()
    packed = write_shards(build_session(), options.source, options.destination)
    packed.index.groupBy().sum("n_rows", "n_tokens").show()
