"""Language identification with one character language model per language.

Spark counts the n-grams of all labelled texts, and by default none are pruned. Small models are
serialized in the task closure, so prediction is a single scan without a shuffle; large ones stay in
DataFrames and produce the same scores through joins. Each text is assigned the language with the
lowest cross-entropy (bits per character), and is rejected if that exceeds the language's threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    log2,
    make_valid_utf8,
    map_from_arrays,
    percentile,
    pmod,
    posexplode,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from specimenflow.llm.kneser_ney import (
    CODE_POINTS,
    CharacterModel,
    PrunedNgrams,
    hash_ngrams,
)
from specimenflow.llm.words import (
    RaggedArray,
    concat_ranges,
    split_batches_by_bytes,
    slice_by_bytes,
)
from specimenflow.operators.joins import join_group_summary
from specimenflow.operators.ordering import rank_within
from specimenflow.storage.scratch import discarding_intermediates, materialize

UNDETERMINED = "und"

_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "cross_entropy": pa.float64(),
        "rejected": pa.bool_(),
    }
)
# Normalize all ASCII digits to "0" and all ASCII whitespace to a space.
_NORMALIZATION_TABLE = bytes.maketrans(b"123456789\t\n\v\f\r", b"0" * 9 + b" " * 5)
_USUAL_ODDS = 99
# Counting or scoring needs about 60 bytes of memory per character.
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageSettings:
    """Training and calibration settings. ``order`` is the maximum n-gram length.

    Models with more than ``max_local_ngrams`` n-grams in total stay distributed, which does not
    affect results. Nothing is pruned unless ``max_ngrams`` is set: for each order, every language
    then keeps its most frequent n-grams, up to an equal share of that budget. Their probabilities
    are estimated from the full counts, and the pruned mass backs off to the next lower order. One
    in ``calibration_folds`` texts is held out to calibrate the rejection thresholds, which reject
    at most a ``max_false_rejections`` fraction of the holdout set.
    """

    order: int = 4
    max_ngrams: int | None = None
    calibration_folds: int = 10
    max_false_rejections: float = 0.05
    max_local_ngrams: int = 2_000_000


@dataclass(frozen=True)
class Calibration:
    """A language's median (``usual``) and rejection threshold (``limit``) in bits per character."""

    usual: float = 0.0
    limit: float = math.log2(CODE_POINTS)


@dataclass(frozen=True)
class LanguageIdentifier:
    """In-memory models, keyed and sorted by language name.

    An uncalibrated language rejects only texts that score worse than a uniform distribution.
    """

    order: int
    models: Mapping[str, CharacterModel]
    calibrations: Mapping[str, Calibration] = field(default_factory=dict)

    @property
    def languages(self) -> list[str]:
        return list(self.models)

    def predict(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

        The score falls from 0.99 at a language's median to 0.5 at its threshold; beyond that the
        text is ``rejected``, though ``lang_pred`` still holds the closest language. Ties are broken
        by name. A text that is null or has no letter is ``und``, scores 0 and is rejected. If no
        language was trained, all other texts are also ``und``, but are not rejected.
        """

        @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def predict_language(texts: pa.Array) -> pa.Array:
            return _predict_languages(
                self.languages, self.calibrations, texts, self.cross_entropies(texts)
            )

        return predict_language(make_valid_utf8(text))

    def with_prediction(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the result of ``predict`` for each row's ``text``."""
        return docs.withColumn(output_col, self.predict("text"))

    def with_cross_entropies(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add an array column with the cross-entropy of ``text`` under each language model."""

        @arrow_udf("array<double>")
        def cross_entropies(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.cross_entropies(texts).tolist(), pa.list_(pa.float64())
            )

        return docs.withColumn(output_col, cross_entropies(make_valid_utf8("text")))

    def cross_entropies(self, texts: pa.Array) -> np.ndarray:
        """Return cross-entropies in bits per character, with shape (texts, languages)."""
        result = np.empty((len(texts), len(self.models)))
        for chunk in slice_by_bytes(texts, _SLICE_BYTES):
            ngrams, ngram_ids = _extract_character_ngrams(texts[chunk], self.order)
            for lang_idx, model in enumerate(self.models.values()):
                bits = -np.log2(model.probabilities(ngrams))
                total_bits = np.add.reduceat(
                    bits.take(ngram_ids.values), ngram_ids.offsets[:-1]
                )
                result[chunk, lang_idx] = total_bits / ngram_ids.sizes()
        return result


@dataclass(frozen=True)
class DistributedLanguageIdentifier:
    """A DataFrame-backed ``LanguageIdentifier`` for models too large to fit in a task's memory.

    ``orders`` holds each n-gram's discounted probability (``share``) and each context's backoff
    weight (``leftover``), from order 1 upwards.
    """

    languages: list[str]
    orders: Sequence[tuple[DataFrame, DataFrame]]
    calibrations: Mapping[str, Calibration] = field(default_factory=dict)

    def with_prediction(self, docs: DataFrame, output_col: str) -> DataFrame:
        languages = self.languages
        calibrations = self.calibrations

        @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def predict_language(texts: pa.Array, entropy_lists: pa.Array) -> pa.Array:
            entropies = entropy_lists.flatten().to_numpy().reshape(-1, len(languages))
            return _predict_languages(languages, calibrations, texts, entropies)

        scored = self.with_cross_entropies(docs, output_col)
        return scored.withColumn(
            output_col, predict_language(make_valid_utf8("text"), output_col)
        )

    def with_cross_entropies(self, docs: DataFrame, output_col: str) -> DataFrame:
        text = coalesce(make_valid_utf8("text"), lit(""))
        digest = unhex(sha2(text, 256))
        join_key = _unique_column_name(docs, f"{output_col}_digest")
        texts = docs.select(digest.alias("digest"), text.alias("text")).distinct()
        schema = "digest binary, gram binary, uses long"
        counts = materialize(
            texts.mapInArrow(partial(_extract_ngrams_by_text, len(self.orders)), schema)
        )
        weighted_bits = [
            F.col("uses") * F.col("bits")[i] for i in range(len(self.languages))
        ]
        entropies = (
            join_group_summary(
                counts, self._bits(counts.select("gram").distinct()), ["gram"], "inner"
            )
            .groupBy(F.col("digest").alias(join_key))
            .agg(
                array(*(F.sum(bits) / F.sum("uses") for bits in weighted_bits)).alias(
                    output_col
                )
            )
        )
        return join_group_summary(
            docs.withColumn(join_key, digest), materialize(entropies), [join_key]
        ).drop(join_key)

    def _bits(self, ngrams: DataFrame) -> DataFrame:
        """Return -log2 P(last character | context) for each n-gram, as an array by language."""
        languages = posexplode(lit(self.languages)).alias("place", "lang")
        probs = materialize(
            ngrams.select("gram", languages, lit(1 / CODE_POINTS).alias("chance"))
        )
        for length, (discounted_probs, backoff_weights) in enumerate(
            self.orders, start=1
        ):
            probs = probs.withColumn(
                "recent", substring("gram", -4 * length, 4 * length)
            )
            probs = probs.withColumn(
                "context", substring("recent", 1, 4 * (length - 1))
            )
            probs = join_group_summary(
                join_group_summary(probs, discounted_probs, ["recent", "lang"]),
                backoff_weights,
                ["context", "lang"],
            )
            prob_expr = "coalesce(share, 0) + coalesce(leftover, 1) * chance AS chance"
            probs = probs.selectExpr("gram", "place", "lang", prob_expr)
        surprisal = struct("place", (-log2("chance")).alias("bits"))
        return probs.groupBy("gram").agg(
            sort_array(collect_list(surprisal))["bits"].alias("bits")
        )


Identifier = LanguageIdentifier | DistributedLanguageIdentifier


def fit_language_identifier(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> Identifier:
    """Train on all rows that have a ``lang`` and a ``text`` with a letter, including duplicates.

    Rejection thresholds are calibrated on a holdout set, using models trained without it. The final
    models are trained on all texts. Duplicate texts always land in the same split. Other columns
    are ignored.
    """
    is_holdout = pmod(xxhash64("text"), lit(settings.calibration_folds)) == 0
    labelled = docs.select("lang", "text").dropna().where(F.col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumns(
        {"set_aside": is_holdout, "text": make_valid_utf8("text")}
    )
    calibration_identifier, final_identifier = _fit_models(labelled, settings)
    # Otherwise Arrow's pool retains the memory used by the counts until the application exits.
    pa.default_memory_pool().release_unused()
    with discarding_intermediates(docs.sparkSession):
        calibrations = _calibrate(
            calibration_identifier,
            labelled.where("set_aside"),
            settings.max_false_rejections,
        )
    return replace(final_identifier, calibrations=calibrations)


def drop_rejected_languages(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` is accepted as one of the trained languages."""
    pred_col = _unique_column_name(docs, "prediction")
    return (
        identifier.with_prediction(docs, pred_col)
        .where(~F.col(pred_col)["rejected"])
        .drop(pred_col)
    )


def _unique_column_name(docs: DataFrame, name: str) -> str:
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _predict_languages(
    languages: list[str],
    calibrations: Mapping[str, Calibration],
    texts: pa.Array,
    entropies: np.ndarray,
) -> pa.Array:
    has_no_letter = ~_has_letter(texts)
    if languages:
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        is_unknown = has_no_letter
    else:
        best_idx = np.zeros(len(texts), int)
        min_entropy = np.zeros(len(texts))
        is_unknown = np.ones(len(texts), bool)
    labels = languages or [UNDETERMINED]
    label_calibrations = [calibrations.get(label, Calibration()) for label in labels]
    median, threshold = np.array([(c.usual, c.limit) for c in label_calibrations])[
        best_idx
    ].T
    score = 1 / (1 + _USUAL_ODDS ** ((min_entropy - threshold) / (threshold - median)))
    columns = [
        pc.if_else(is_unknown, UNDETERMINED, pa.array(labels).take(best_idx)),
        np.where(is_unknown, 0.0, score),
        pa.array(min_entropy, mask=is_unknown),
        has_no_letter | (min_entropy > threshold),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def _fit_models(labelled: DataFrame, settings: LanguageSettings) -> list[Identifier]:
    """Fit two identifiers: the first excludes the holdout set and the second includes it."""
    schema = "lang string, gram binary, uses long, trial_uses long"
    counts = materialize(
        labelled.mapInArrow(partial(_count_ngrams, settings.order), schema)
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"), F.sum("trial_uses").alias("trial_uses"))
    )
    model_sizes = [size for _, size in counts.groupBy("lang").count().collect()]
    order = settings.order
    count_cols = ("trial_uses", "uses")
    if settings.max_ngrams is not None:
        top_k = settings.max_ngrams // max(len(model_sizes), 1)
        with discarding_intermediates(counts.sparkSession):
            pruned = [
                _build_pruned_models(counts, col, order, top_k) for col in count_cols
            ]
        return [LanguageIdentifier(order, models) for models in pruned]
    if sum(model_sizes) > settings.max_local_ngrams:
        return [_build_distributed_models(counts, col, order) for col in count_cols]
    local_counts = counts.toArrow()
    return [
        LanguageIdentifier(order, _build_local_models(local_counts, col, order))
        for col in count_cols
    ]


def _extract_ngrams_by_text(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _SLICE_BYTES):
        ngrams, ngram_ids = _extract_character_ngrams(batch["text"], order)
        text_ids = np.repeat(np.arange(len(batch)), ngram_ids.sizes())
        pair_keys, counts = np.unique(
            text_ids * len(ngrams) + ngram_ids.values, return_counts=True
        )
        pair_text_ids, pair_ngram_ids = np.divmod(pair_keys, len(ngrams))
        yield pa.record_batch(
            {
                "digest": batch["digest"].take(pair_text_ids),
                "gram": _pack_ngrams(ngrams[pair_ngram_ids]),
                "uses": counts,
            }
        )


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = (
            batch.select(["lang", "set_aside"])
            .to_pandas()
            .groupby(["lang", "set_aside"])
        )
        for (lang, is_holdout), row_indices in groups.indices.items():
            for chunk in split_batches_by_bytes(
                [batch.take(row_indices)], _SLICE_BYTES
            ):
                ngrams, ngram_ids = _extract_character_ngrams(chunk["text"], order)
                counts = np.bincount(ngram_ids.values)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": _pack_ngrams(ngrams),
                        "uses": counts,
                        "trial_uses": np.zeros_like(counts) if is_holdout else counts,
                    }
                )


def _build_local_models(
    counts: pa.Table, count_col: str, order: int
) -> dict[str, CharacterModel]:
    models = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(
            pc.and_(pc.equal(counts["lang"], lang), pc.greater(counts[count_col], 0))
        )
        if len(lang_counts):
            models[lang] = CharacterModel(
                _unpack_ngrams(lang_counts["gram"], order),
                lang_counts[count_col].to_numpy(),
            )
    return models


def _build_distributed_models(
    counts: DataFrame, count_col: str, order: int
) -> Identifier:
    """Compute each language's ``CharacterModel`` parameters without collecting them."""
    order_counts = counts.select("lang", "gram", F.col(count_col).alias("count")).where(
        "count > 0"
    )
    languages = sorted(
        lang for (lang,) in order_counts.select("lang").distinct().collect()
    )
    if not languages:
        return LanguageIdentifier(order, {})
    n1, n2 = (count_if(F.col("count") == n) for n in (1, 2))
    discount = when((n1 > 0) & (n2 > 0), n1 / (n1 + 2 * n2)).otherwise(0.75)
    orders = []
    for length in range(order, 0, -1):
        order_counts = materialize(
            order_counts.withColumn("context", substring("gram", 1, 4 * (length - 1)))
        )
        discounts = order_counts.groupBy("lang").agg(discount.alias("discount"))
        totals = order_counts.groupBy("context", "lang").agg(
            F.sum("count").alias("total"), count("*").alias("followers")
        )
        contexts = materialize(join_group_summary(totals, discounts, ["lang"]))
        discounted_probs = join_group_summary(
            order_counts, contexts, ["context", "lang"]
        ).selectExpr("gram AS recent", "lang", "(count - discount) / total AS share")
        backoff_expr = "discount * followers / total AS leftover"
        orders.insert(
            0, (discounted_probs, contexts.selectExpr("context", "lang", backoff_expr))
        )
        order_counts = order_counts.groupBy(
            "lang", substring("gram", 5, 4 * length).alias("gram")
        ).count()
    return DistributedLanguageIdentifier(languages, orders)


def _build_pruned_models(
    counts: DataFrame, count_col: str, order: int, top_k: int
) -> dict[str, CharacterModel]:
    """Aggregate all counts in Spark, collecting only ``top_k`` n-grams per language and order."""
    order_counts = counts.select("lang", "gram", F.col(count_col).alias("count")).where(
        "count > 0"
    )
    orders: dict[str, list[PrunedNgrams]] = {}
    for length in range(order, 0, -1):
        order_counts = materialize(
            order_counts.withColumn("context", substring("gram", 1, 4 * (length - 1)))
        )
        totals = order_counts.groupBy("lang", "context").agg(
            F.sum("count").alias("total")
        )
        ranked = rank_within(order_counts, "rank", ["lang"], [desc("count"), "gram"])
        top_ngrams = join_group_summary(
            ranked.where(F.col("rank") <= top_k), totals, ["lang", "context"]
        )
        local_counts = top_ngrams.select("lang", "gram", "count", "total").toArrow()
        counts_of_counts = order_counts.groupBy("lang").agg(
            *(count_if(F.col("count") == n) for n in (1, 2))
        )
        for lang, n1, n2 in counts_of_counts.collect():
            lang_counts = local_counts.filter(pc.equal(local_counts["lang"], lang))
            if len(lang_counts):
                stats = (
                    lang_counts["count"].to_numpy(),
                    lang_counts["total"].to_numpy(),
                    n1,
                    n2,
                )
                ngrams = PrunedNgrams(
                    _unpack_ngrams(lang_counts["gram"], length), *stats
                )
                orders.setdefault(lang, []).insert(0, ngrams)
        # Lower orders use continuation counts: the number of distinct characters before an n-gram.
        order_counts = order_counts.groupBy(
            "lang", substring("gram", 5, 4 * length).alias("gram")
        ).count()
    return {lang: CharacterModel.pruned(orders.pop(lang)) for lang in sorted(orders)}


def _pack_ngrams(ngrams: np.ndarray) -> pa.Array:
    arrow_type = pa.binary(4 * ngrams.shape[1])
    buffers = [None, pa.py_buffer(ngrams.tobytes())]
    return pa.Array.from_buffers(arrow_type, len(ngrams), buffers).cast(pa.binary())


def _unpack_ngrams(ngrams: pa.ChunkedArray, order: int) -> np.ndarray:
    return np.frombuffer(b"".join(ngrams.to_pylist()), np.uint32).reshape(-1, order)


def _calibrate(
    identifier: Identifier, holdout: DataFrame, max_false_rejections: float
) -> dict[str, Calibration]:
    """Set each threshold midway between the in-language and out-of-language median cross-entropies.

    The threshold is raised if it would reject too many in-language texts, and is always at least
    one bit per character above the in-language median.
    """
    if not identifier.languages:
        return {}
    entropy_by_model = map_from_arrays(lit(identifier.languages), "entropies")
    scored = identifier.with_cross_entropies(holdout, "entropies")
    scored = scored.select("lang", explode(entropy_by_model).alias("model", "bits"))
    # Round to bound the number of distinct values that an exact percentile holds in memory.
    entropy = F.round("bits", 2)
    is_same_lang = F.col("lang") == F.col("model")
    stats = scored.groupBy("model").agg(
        F.median(when(is_same_lang, entropy)).alias("usual"),
        percentile(when(is_same_lang, entropy), 1 - max_false_rejections).alias(
            "unusual"
        ),
        F.median(when(~is_same_lang, entropy)).alias("alien"),
    )
    threshold_expr = expr("greatest((usual + alien) / 2, unusual, usual + 1)")
    rows = (
        stats.where("usual IS NOT NULL")
        .select("model", "usual", threshold_expr)
        .collect()
    )
    return {model: Calibration(median, threshold) for model, median, threshold in rows}


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _extract_character_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct n-grams and, per text, the index of the n-gram ending at each character.

    Texts are lowercased and padded with spaces, so even an empty text produces an n-gram.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padded = pc.binary_join_element_wise(" " * (order - 1), lowercased, " ", "")
    joined = b"".join(padded.cast(pa.binary()).to_pylist()).translate(
        _NORMALIZATION_TABLE
    )
    code_points = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(code_points, order)
    lengths = pc.utf8_length(padded).to_numpy().astype(np.int64)
    ngrams_per_text = lengths - (order - 1)
    starts = concat_ranges(np.cumsum(lengths) - lengths, ngrams_per_text)
    ngram_ids, unique_hashes = pd.factorize(
        hash_ngrams(windows).take(starts), size_hint=1 << 16
    )
    start_by_id = np.empty(len(unique_hashes), np.int64)
    start_by_id[ngram_ids] = starts
    return windows[start_by_id], RaggedArray.of_sizes(ngram_ids, ngrams_per_text)
