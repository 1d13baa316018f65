"""Document quality classifier: a factorisation machine over words, text statistics and metadata.

The model is trained on a bounded sample of labelled rows and serialised in the UDF closure, so
scoring is a single scan with no shuffle, in time linear in the length of each text.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    floor,
    lit,
    log2,
    pmod,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from specimenflow.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from specimenflow.llm.words import (
    RaggedArray,
    hash_string_lists,
    hash_shingles,
    slice_by_bytes,
    encode_utf8,
    hash_words,
)

# Byte classes whose frequencies are used as statistics. All other ASCII characters form one extra
# class, and non-ASCII bytes are counted as lowercase letters.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    ".,",
)
_BYTE_TO_CLASS = np.array(
    [
        next((i for i, chars in enumerate(_BYTE_CLASSES) if chr(b) in chars), 6)
        for b in range(128)
    ]
    + [0] * 128
)
_NUM_STATISTICS = 14
_NUM_KNOTS = 9
_METADATA_BUCKETS = 256
_WORD_BUCKETS = 1 << 17
# Feature layout: bias, knots for each statistic, word buckets, then buckets per metadata column.
_WORD_FEATURE_OFFSET = 1 + _NUM_STATISTICS * _NUM_KNOTS
_METADATA_FEATURE_OFFSET = _WORD_FEATURE_OFFSET + _WORD_BUCKETS


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. Up to ``max_training_rows`` labelled rows are sampled by lowest id hash.

    ``metadata`` lists extra feature columns. Numeric columns are bucketed by order of magnitude and
    all others are categorical; null is its own category. Word features are regularised more
    strongly than the rest, because a rare word would let the model memorise a wrong label.
    """

    metadata: Sequence[str] = ("n_chars",)
    max_training_rows: int = 20_000
    rank: int = 4
    steps: int = 800
    penalty: float = 0.002
    word_penalty: float = 0.02


@dataclass(frozen=True)
class QualityModel:
    machine: FactorizationMachine
    metadata: Sequence[str]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (probability of label 1) per row, including duplicates.

        A null ``text`` is treated as empty. Only the text and metadata columns affect the score.
        """
        machine = self.machine

        @arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            batches = (
                _extract_features(texts[chunk], metadata[chunk])
                for chunk in slice_by_bytes(texts)
            )
            return pa.array(
                np.concatenate([machine.probabilities(rows) for rows in batches])
            )

        metadata = _metadata_features(docs, self.metadata)
        return docs.select("doc_id", predict_quality("text", metadata).alias("score"))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a model on ``labels`` (``doc_id``, and ``quality`` 0 or 1) and the matching ``docs``.

    Null labels and labels with no matching document are ignored, and multiple labels for one id are
    averaged. Training examples are deduplicated by id. If there are no training examples, every
    score is 0.5.
    """

    @arrow_udf("features array<int>, values array<float>")
    def featurize(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        batches = (
            _extract_features(texts[chunk], metadata[chunk])
            for chunk in slice_by_bytes(texts)
        )
        return pa.concat_arrays([_to_arrow(rows) for rows in batches])

    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(settings.max_training_rows)
    )
    examples = (
        docs.select(
            "doc_id",
            "text",
            _metadata_features(docs, settings.metadata).alias("metadata"),
        )
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", featurize("text", "metadata").alias("row"))
        .groupBy("doc_id", "label")
        .agg(F.min("row").alias("row"))
        .select("doc_id", "label", "row.*")
        .toArrow()
        .sort_by("doc_id")
    )
    sizes = pc.list_value_length(examples["features"]).to_numpy()
    features = RaggedArray.of_sizes(
        pc.list_flatten(examples["features"]).to_numpy(), sizes
    )
    rows = SparseRows(features, pc.list_flatten(examples["values"]).to_numpy())
    feature_count = (
        _METADATA_FEATURE_OFFSET + len(settings.metadata) * _METADATA_BUCKETS
    )
    penalties = np.full(feature_count, settings.penalty)
    penalties[0], penalties[_WORD_FEATURE_OFFSET:_METADATA_FEATURE_OFFSET] = (
        0,
        settings.word_penalty,
    )
    targets = examples["label"].to_numpy()
    machine = fit_factorization_machine(
        rows, targets, penalties, settings.rank, settings.steps
    )
    return QualityModel(machine, settings.metadata)


def _metadata_features(docs: DataFrame, columns: Sequence[str]) -> Column:
    def hash_feature(column_index: int, name: str) -> Column:
        value = docs[name]
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * floor(log2(F.abs(value.cast("double")) + 1))
        bucket = pmod(xxhash64(value), lit(_METADATA_BUCKETS))
        return bucket + _METADATA_FEATURE_OFFSET + column_index * _METADATA_BUCKETS

    return array(*(hash_feature(*item) for item in enumerate(columns))).cast(
        "array<int>"
    )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    row_count = len(texts)
    words = hash_words(texts)
    buckets, term_counts = RaggedArray(
        (words.values % _WORD_BUCKETS).astype(np.int32), words.offsets
    ).counted()
    word_values = np.sqrt(term_counts / words.sizes()[buckets.owners()])

    # Interpolate each statistic between its two nearest knots so its effect can be non-linear.
    positions = np.clip(_compute_text_statistics(texts, words), 0, 1 - 1e-9) * (
        _NUM_KNOTS - 1
    )
    knots = 1 + np.arange(_NUM_STATISTICS) * _NUM_KNOTS + positions.astype(int)
    metadata_ids = metadata.flatten().to_numpy().reshape(row_count, len(metadata[0]))
    fixed_ids = np.hstack(
        [np.zeros((row_count, 1), int), knots, knots + 1, metadata_ids]
    )
    fixed_values = np.hstack(
        [np.ones((row_count, 1)), 1 - positions % 1, positions % 1, metadata_ids >= 0]
    )

    row_indices = np.append(
        np.arange(row_count).repeat(fixed_ids.shape[1]), buckets.owners()
    )
    row_order = np.argsort(row_indices, kind="stable")
    features = np.append(fixed_ids, buckets.values + _WORD_FEATURE_OFFSET)[
        row_order
    ].astype(np.int32)
    values = np.append(fixed_values, word_values)[row_order].astype(np.float32)
    return SparseRows(
        RaggedArray.of_sizes(features, fixed_ids.shape[1] + buckets.sizes()), values
    )


def _compute_text_statistics(texts: pa.Array, words: RaggedArray) -> np.ndarray:
    """Return square-rooted ratios and log sizes for each text, scaled to roughly [0, 1]."""
    encoded = encode_utf8(texts)
    class_count = len(_BYTE_CLASSES) + 1
    bin_indices = encoded.owners() * class_count + _BYTE_TO_CLASS.take(encoded.values)
    byte_counts = np.bincount(bin_indices, minlength=len(texts) * class_count).reshape(
        -1, class_count
    )
    lines = hash_string_lists(pc.split_pattern(texts.fill_null(""), "\n"))

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def duplicate_ratio(items: RaggedArray) -> np.ndarray:
        return safe_divide(items.sizes() - items.distinct().sizes(), items.sizes())

    ratios = [
        *safe_divide(byte_counts.T, encoded.sizes()),
        duplicate_ratio(words),
        duplicate_ratio(hash_shingles(words, 3)),
        duplicate_ratio(lines),
    ]
    log_sizes = [
        np.log2(1 + words.sizes()) / 12,
        np.log2(1 + lines.sizes()) / 8,
        np.log2(1 + safe_divide(words.sizes(), lines.sizes())) / 8,
        np.log2(1 + safe_divide(encoded.sizes(), words.sizes())) / 5,
    ]
    return np.column_stack([*np.sqrt(ratios), *log_sizes])


def _to_arrow(rows: SparseRows) -> pa.Array:
    offsets = pa.array(rows.features.offsets, pa.int32())
    columns = (rows.features.values, rows.values)
    list_arrays = [pa.ListArray.from_arrays(offsets, column) for column in columns]
    return pa.StructArray.from_arrays(list_arrays, names=["features", "values"])
