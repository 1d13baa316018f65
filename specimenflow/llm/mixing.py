"""Mix sources to target weights by sampling blocks with a fixed word count.

Each source's documents are concatenated and split into numbered blocks. Every output shard samples
its slot count per source. A source's n-th slot gets the n-th block of a keyed permutation of its
block numbers, with a new permutation for each epoch, so blocks are sampled without replacement
within an epoch. Slots are then joined to blocks on source and block number.

Planning uses only word counts. Text is shuffled only when the mix is read, and no step collects a
whole source in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from specimenflow.llm.corpus import to_keyed_rows, row_key, get_shuffle_partitions
from specimenflow.llm.words import concat_ranges, mix64
from specimenflow.operators.joins import join_group_summary
from specimenflow.operators.ordering import sum_before
from specimenflow.storage.scratch import materialize

MAX_SOURCES = 100_000

Source = str | None
SourceWeights = (
    Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_WITH_SPACE_PATTERN = rf"{_WORD_PATTERN}[\x20\x09-\x0D]*"
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class MixSettings:
    """Settings for the size and sampling of a mix.

    The target size is ``total_share`` times the corpus word count, if the sources can supply it.
    Each source, and therefore each document, contributes at most ``max_epochs`` times its own size.
    """

    total_share: float = 1.0
    max_epochs: int = 4
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """A planned mix of ``docs``.

    ``layout`` has one row per document, with its ``size`` and ``start`` offset within its source.
    ``slots`` has one row per ``shard`` and ``slot``, with the assigned ``block`` and its ``length``.
    """

    docs: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return each slot's document spans: ``n_words`` from ``first_word``, at slot ``offset``."""
        block_size = self.block_words
        start = col("start")
        end = expr("start + size")
        overlapping_blocks = expr(
            f"sequence(start DIV {block_size}, (start + size - 1) DIV {block_size})"
        )
        doc_blocks = self.layout.filter("size > 0").withColumn(
            "block", explode(overlapping_blocks)
        )
        block_start = col("block") * block_size
        span_start = greatest(start, block_start)
        # Force a sort-merge join: slots are generated from a few rows, so Spark would broadcast them.
        joined = doc_blocks.join(self.slots.hint("merge"), ["source_number", "block"])
        return joined.select(
            "shard",
            "slot",
            "epoch",
            "source",
            "key",
            (span_start - block_start).alias("offset"),
            (span_start - start).alias("first_word"),
            (least(end, block_start + col("length")) - span_start).alias("n_words"),
            "size",
        ).filter("n_words > 0")

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's size and ``target``."""
        sampled_counts = (
            self.spans().groupBy("key").agg(F.sum("n_words").alias("taken"))
        )
        return self.layout.join(sampled_counts, "key", "left").select(
            col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``words``."""
        span = struct("shard", "slot", "offset", "first_word", "n_words")
        words = regexp_extract_all("row.text", lit(_WORD_PATTERN), 0)
        span_words = (
            self._with_rows(self.spans(), span)
            .select("row.doc_id", "row.source", "uses", words.alias("words"))
            .select("*", inline("uses"))
            .withColumn("words", _slice_words(col("words")))
        )
        sorted_spans = array_sort(collect_list(struct("offset", "doc_id", "words")))
        return (
            span_words.groupBy("shard", "slot", "source")
            .agg(sorted_spans.alias("parts"))
            .withColumns(
                {"doc_ids": col("parts.doc_id"), "words": flatten("parts.words")}
            )
            .drop("parts")
        )

    def documents(self) -> DataFrame:
        """Return the mix with the columns of ``docs``, one row per contiguous passage and epoch.

        Fully sampled documents are unchanged. Otherwise ``text`` is the passage with its original
        whitespace, and ``n_chars``, if present, is updated to the passage length.
        """
        doc_window = Window.partitionBy("key").orderBy("epoch", "first_word")
        # Gaps and islands: contiguous spans have the same number of skipped words before them.
        skipped_words = expr("first_word + n_words") - F.sum("n_words").over(doc_window)
        passages = (
            self.spans()
            .withColumn("skipped", skipped_words)
            .groupBy("key", "size", "epoch", "skipped")
            .agg(
                F.min("first_word").alias("first_word"),
                F.sum("n_words").alias("n_words"),
            )
        )
        sampled_docs = self._with_rows(
            passages, struct("size", "first_word", "n_words")
        )
        text = array_join(
            _slice_words(
                regexp_extract_all("row.text", lit(_WORD_WITH_SPACE_PATTERN), 0)
            ),
            "",
        )
        passage_row = col("row").withField("text", text)
        if length_type := dict(self.docs.dtypes).get("n_chars"):
            passage_row = passage_row.withField(
                "n_chars", length(text).cast(length_type)
            )
        row = when(expr("n_words = size"), col("row")).otherwise(passage_row)
        return sampled_docs.select("row", inline("uses")).select(inline(array(row)))

    def _with_rows(self, spans: DataFrame, span: Column) -> DataFrame:
        """Join each document's ``row`` to its spans, collected as ``uses`` so it is shuffled once."""
        rows = (
            to_keyed_rows(self.docs, _key()).repartition("key").dropDuplicates(["key"])
        )
        return rows.join(
            spans.groupBy("key").agg(collect_list(span).alias("uses")), "key"
        )


def plan_mix(
    docs: DataFrame, weights: SourceWeights, settings: MixSettings = MixSettings()
) -> Mix:
    """Build a deterministic mix plan for ``docs`` (``doc_id``, ``source``, ``text``).

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the sources
    sorted by code point, nulls last. Null is a valid source, and sources without a weight are not
    sampled. Each source meets its target to the nearest word, so the last block of each epoch and
    the final block may be partial. Words are delimited by ASCII whitespace, and null text has no
    words. Rows are deduplicated on the three columns; other columns do not affect the plan. Empty
    input produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = materialize(
        docs.select(_key(), "source", word_count.alias("size")).distinct()
    )
    source_totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (
        source_totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")

    names = sources["source"].to_pylist()
    sizes = sources["source_size"].to_pylist()
    source_weights = weights(names) if callable(weights) else weights
    targets = compute_source_targets(
        sizes, [source_weights.get(name, 0) for name in names], settings
    )
    sources = sources.append_column(
        "target", pa.array(map(float, targets), pa.float64())
    )
    sources = sources.append_column(
        "source_number", pa.array(range(len(names)), pa.int64())
    )

    random_order = [xxhash64("key", lit(settings.seed)), col("key")]
    doc_offsets = sum_before(doc_sizes, "start", col("size"), ["source"], random_order)
    layout = join_group_summary(
        doc_offsets, broadcast(spark.createDataFrame(sources)), ["source"], "inner"
    )

    sampler = _ShardSampler(
        np.int64(sizes), np.int64([round(target) for target in targets]), settings
    )
    num_partitions = max(min(sampler.shard_count, get_shuffle_partitions(docs)), 1)
    slots = spark.range(sampler.shard_count, numPartitions=num_partitions).mapInArrow(
        partial(_fill_shards, sampler),
        "shard long, slot long, source_number long, epoch long, block long, length long",
    )
    return Mix(docs, layout, slots, settings.block_words)


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], settings: MixSettings
) -> list[Fraction]:
    """Allocate the word budget by weight, redistributing any excess over a source's epoch cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    active_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    budget = Fraction(settings.total_share) * sum(sizes)
    remaining_weight = sum(active_weights.values())
    targets = [Fraction(0)] * len(sizes)
    # Sources reach their cap in this order, so a single pass is enough.
    for index in sorted(
        active_weights, key=lambda index: sizes[index] / active_weights[index]
    ):
        max_words = Fraction(settings.max_epochs * sizes[index])
        targets[index] = min(
            budget * active_weights[index] / remaining_weight, max_words
        )
        budget = budget - targets[index]
        remaining_weight = remaining_weight - active_weights[index]
    return targets


def permute(indices: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(count)`` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    The permutation is stateless, so any task can evaluate any index.
    """
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    result = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = result[pending] >> bits
        right = result[pending] & mask
        key = keys[pending]
        for _ in range(_FEISTEL_ROUNDS):
            key = mix64(key + np.uint64(1))
            left, right = right, left ^ (mix64(right ^ key) & mask)
        result[pending] = left << bits | right
        pending = pending[result[pending].astype(np.int64) >= counts[pending]]
    return result.astype(np.int64)


class _ShardSampler:
    """Samples a shard from its number alone, so tasks can run in any order and be retried."""

    def __init__(
        self, sizes: np.ndarray, quotas: np.ndarray, settings: MixSettings
    ) -> None:
        self._settings = settings
        self._sizes = sizes
        self._quotas = quotas
        self._blocks = -(-sizes // settings.block_words)
        epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
        self._draws = epochs * self._blocks - (-remainder // settings.block_words)
        self.shard_count = int(-(-self._draws.sum() // settings.shard_blocks))

    def fill(self, shard: int) -> pa.RecordBatch:
        block_size = self._settings.block_words
        seed = self._settings.seed
        prior_counts, counts = self._source_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        size = self._sizes[source]
        epoch, position = np.divmod(
            concat_ranges(prior_counts, counts), self._blocks[source]
        )
        # A source's trailing partial block stays last, so word counts can be derived from position.
        block = position.copy()
        is_full = position < size // block_size
        keys = mix64(
            mix64(source.astype("u8") + np.uint64(seed << 32)) + epoch.astype("u8")
        )
        block[is_full] = permute(
            position[is_full], size[is_full] // block_size, keys[is_full]
        )
        epoch_words = np.minimum(size, self._quotas[source] - epoch * size)
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([seed, shard]).permutation(len(source)),
                "source_number": source,
                "epoch": epoch,
                "block": block,
                "length": np.minimum(epoch_words - position * block_size, block_size),
            }
        )

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source slot counts for all preceding shards combined and for this shard.

        Repeatedly bisects the shard range, sampling counts for the first half and assigning the
        remainder to the second. Per-shard counts vary like a multinomial while totals stay exact.
        """
        start, end = 0, self.shard_count
        prior_counts = np.zeros_like(self._draws)
        counts = self._draws
        while end - start > 1:
            middle = (start + end) // 2
            rng = np.random.default_rng([self._settings.seed, start, end])
            left_counts = _sample_capped_multinomial(
                rng, (middle - start) * self._settings.shard_blocks, counts
            )
            if shard < middle:
                end, counts = middle, left_counts
            else:
                start = middle
                prior_counts = prior_counts + left_counts
                counts = counts - left_counts
        return prior_counts, counts


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample counts proportional to and capped at ``available``, resampling any excess."""
    counts = np.zeros_like(available)
    while shortfall := num_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def _fill_shards(
    sampler: _ShardSampler, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(sampler.fill, batch["id"].to_pylist())


def _key() -> Column:
    return row_key("doc_id", "source", "text")


def _slice_words(words: Column) -> Column:
    return F.slice(words, col("first_word").cast("int") + 1, col("n_words").cast("int"))
