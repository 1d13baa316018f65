"""Queries that run each corpus operator with production settings on the tables in a directory."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from specimenflow.llm.corpus import read_table
from specimenflow.llm.decontamination import flag_contaminated
from specimenflow.llm.language import fit_language_identifier
from specimenflow.llm.licenses import scan_licenses
from specimenflow.llm.mixing import MixSettings, Source, plan_mix
from specimenflow.llm.near_duplicates import DedupSettings, near_duplicate_groups
from specimenflow.llm.packing import write_packed_tokens
from specimenflow.llm.quality import fit_quality_model
from specimenflow.llm.tokenizer import Tokenizer
from specimenflow.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from specimenflow.llm.vector_search import build_vector_index, to_fixed_point
from specimenflow.llm.warc import write_archive
from specimenflow.operators.tables import create_literal_df
from specimenflow.storage.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.3
TRAINING_MIX = MixSettings(total_share=1.5, max_epochs=2)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def training_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign weights to the sources in order, cycling through 5, 2, 1."""
    return dict(zip(sources, cycle([5, 2, 1])))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with payload deduplication and read them back."""
    archive = write_archive(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archive")
    )
    pages = archive.pages(
        payload_bytes=length("payload").cast("long"),
        payload_digest=sha2("payload", 256),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices found in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    identifier = fit_language_identifier(docs.filter(~held_out))
    predictions = identifier.with_prediction(
        docs.select("doc_id", "text"), "prediction"
    )
    return predictions.select("doc_id", held_out.alias("held_out"), "prediction.*")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each ``vec_id`` divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", to_fixed_point("embedding", 1024).alias("vector")
    )
    return build_vector_index(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five label folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into rows of token ids, write them to files and read them back."""
    docs = read_table(spark, data_dir, "documents")
    return write_packed_tokens(
        docs, new_scratch_path(spark, "tokens"), Tokenizer.from_file()
    ).rows()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), training_weights, TRAINING_MIX
    ).usage()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``; pages that match no rule are allowed."""
    rules = create_literal_df(spark, URL_RULES, ["host", "path", "verdict"])
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, DedupSettings(shingle_words=2))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items, if any, found in each document."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
