"""Detect benchmark contamination with SimHash windows, using only built-in Spark functions.

Texts are represented as sequences of word shingles. Each item uses a window close to its own
length: the largest predefined size for which a window is guaranteed to fall inside a copy at any
offset. Items are fingerprinted at every offset, so a verbatim copy has a window at distance 0.

Fingerprints are split into blocks. Two fingerprints within Hamming distance ``radius`` have a block
that differs in at most one bit (multi-index hashing; Norouzi, Punjani and Fleet, 2012). The index
stores each block and its one-bit variants, so an equi-join finds all matches within the radius.

Edits can move all windows of a copy outside the radius, so a second scan searches for each item's
anchors: enough of its rarest shingles that the rest cannot reach the similarity threshold (prefix
filtering; Chaudhuri, Ganti and Kaushik, 2006). Every leak contains an anchor, and every passage
around a window or anchor hit is verified, so the result equals that of an exhaustive comparison.

Windows are generated, probed and discarded during the corpus scans. Only hits are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    inline,
    lit,
    log1p,
    lower,
    map_from_entries,
    map_keys,
    min_by,
    nvl,
    posexplode_outer,
    regexp_extract_all,
    shiftleft,
    shiftright,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from specimenflow.llm.corpus import to_keyed_rows, row_key
from specimenflow.operators.joins import join_group_summary
from specimenflow.operators.ordering import number_rows
from specimenflow.operators.tables import union_all
from specimenflow.storage.scratch import materialize

# Exclude the top four bits of each hash so that bit-parallel addition cannot overflow.
FINGERPRINT_BITS = 60

# Window sizes in shingles. The stride is a quarter of the window size.
_LADDER = (1, 2, 3, 5, 8, 11, 16, 22, 30, 42, 60)
_STRIDES = {size: max(size // 4, 1) for size in _LADDER}
_WORD = r"[\p{L}\p{M}\p{N}]+"
# Fraction of documents sampled to estimate shingle frequency. Affects speed, never results.
_RARITY_SAMPLE = 0.02


@dataclass(frozen=True)
class DecontaminationSettings:
    """Settings for benchmark leak detection.

    A passage is a leak if it contains at least ``min_similarity`` of an item's shingles by weight.
    Shingles common to many items are down-weighted, so shared instructions alone are not a leak.
    Case and punctuation are ignored. A passage is a candidate if one of its windows is within
    ``radius`` bits of an item window, or if it contains one of the item's anchors. At most
    ``windows_per_pass`` item windows or anchors are broadcast at a time; larger benchmarks require
    more corpus scans.

    A passage may be up to ``passage_stretch`` times the item's length to allow for inserted words.
    Shingles spread further apart, as in any long text on the same topic, do not count as a copy.
    """

    shingle_words: int = 2
    min_similarity: float = 0.8
    radius: int = 11
    windows_per_pass: int = 30_000
    passage_stretch: int = 2

    @property
    def blocks(self) -> list[tuple[int, int]]:
        """Start bit and width of each block. Two differing bits per block exceed the radius."""
        num_blocks = self.radius // 2 + 1
        boundaries = [
            FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
        ]
        return [(start, end - start) for start, end in pairwise(boundaries)]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``similarity`` and ``first_word`` per document-item match.

    ``first_word`` is the zero-based position of the first shared shingle in the most similar
    passage. Ties are broken by the least stretch beyond the item's length, then earliest position.
    Documents and items whose text is null or shorter than a shingle never match. Rows are
    deduplicated by id and text, null ids are preserved, and other columns are ignored.
    """
    leaks = _compute_leaks(docs, benchmark, settings)
    return leaks.select(
        col("key.id").alias("doc_id"), "item_id", "similarity", "first_word"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, sorted ``item_ids`` and maximum ``similarity`` per row.

    Clean rows have empty ``item_ids`` and similarity 0. See ``find_leaks`` for the matching rules.
    """
    leak_summary = (
        _compute_leaks(docs, benchmark, settings)
        .groupBy("key")
        .agg(
            collect_set("item_id").alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    return join_group_summary(docs.select(_key()), leak_summary, ["key"]).select(
        col("key.id").alias("doc_id"),
        col("similarity").isNotNull().alias("contaminated"),
        array_sort(coalesce("item_ids", array())).alias("item_ids"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows matched by ``find_leaks`` and return the rest unchanged."""
    leak_keys = _compute_leaks(docs, benchmark, settings).select("key")
    return (
        to_keyed_rows(docs, _key()).join(leak_keys, "key", "left_anti").select("row.*")
    )


def simhash(hashes_column: str, max_hashes: int) -> Column:
    """Compute the bitwise majority of an array of up to ``max_hashes`` hashes (at most 63).

    Bits are counted in parallel (SWAR): up to 15 hashes are summed in the 4-bit fields of a long,
    then those sums are added in its bytes. An offset makes exactly the strict majorities reach 64.
    """
    nibble_ones = lit(int("1" * 15, 16))
    byte_ones = lit(int("01" * 8, 16))
    zero = lit(0).cast("long")
    hashes = [coalesce(get(hashes_column, i), zero) for i in range(max_hashes)]
    groups = [hashes[start : start + 15] for start in range(0, max_hashes, 15)]
    nibble_counts = [
        [
            _balanced_sum([shiftright(h, bit).bitwiseAND(nibble_ones) for h in group])
            for group in groups
        ]
        for bit in range(4)
    ]
    # Keep the result non-nullable, or Spark copies the whole expression into inferred null checks.
    offset = (63 - coalesce(shiftright(F.size(hashes_column), 1), zero)) * byte_ones

    def compute_majority_bits(bit: int) -> Column:
        nibbles = (
            shiftright(counts, bit // 4 * 4) for counts in nibble_counts[bit % 4]
        )
        counts = _balanced_sum(
            [offset, *(nibble.bitwiseAND(15 * byte_ones) for nibble in nibbles)]
        )
        return shiftleft(shiftright(counts, 6).bitwiseAND(byte_ones), bit)

    return _balanced_sum([compute_majority_bits(bit) for bit in range(8)])


def join_within_radius(
    probe_df: DataFrame, build_df: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Join rows of equal ``size`` whose ``fingerprint`` Hamming distance is at most ``radius``.

    Each pair appears once per matching block. ``build_df`` is broadcast and must be bounded.
    """
    blocks = settings.blocks
    max_width = max(width for _, width in blocks)
    bucket_keys = [
        shiftleft(
            col("size").cast("long") * len(blocks) + block_index, max_width
        ).bitwiseXOR(shiftright("fingerprint", start_bit).bitwiseAND((1 << width) - 1))
        for block_index, (start_bit, width) in enumerate(blocks)
    ]
    bucket_key = explode(array(*bucket_keys))
    # Collect each bucket's fingerprints into an array so a probe checks them all with one lookup.
    index = (
        build_df.withColumn("slot", bucket_key)
        .withColumn("flip", explode(lit([0, *(1 << bit for bit in range(max_width))])))
        .groupBy(expr("slot ^ flip").alias("slot"))
        .agg(collect_set("fingerprint").alias("held"))
    )
    return (
        probe_df.withColumn("slot", bucket_key)
        .join(broadcast(index), "slot")
        .withColumn("near", explode("held"))
        .filter(expr("bit_count(fingerprint ^ near)") <= settings.radius)
        .join(
            broadcast(build_df.withColumnRenamed("fingerprint", "near")),
            ["size", "near"],
        )
        .drop("slot", "held", "near")
    )


def _key() -> Column:
    return row_key("doc_id", "text")


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    deduped = benchmark.select(row_key("item_id", "text"), "text").dropDuplicates(
        ["key"]
    )
    items = materialize(
        _shingle_texts(deduped, settings.shingle_words).toDF("item", "shingles")
    )
    items = items.withColumn("length", F.size("shingles")).filter("length > 0")
    items = items.withColumns({"size": _window_size("length"), "stride": lit(1)})
    # Safe to collect: at most one row per window size in _LADDER.
    window_counts = dict(
        items.groupBy("size").agg(F.sum(expr("length - size + 1"))).collect()
    )
    sizes = sorted(window_counts) or _LADDER[:1]
    fingerprint = simhash("hashes", max(sizes))
    item_windows = _fingerprint_windows(items, fingerprint).withColumnRenamed(
        "start", "offset"
    )
    item_windows = number_rows(
        item_windows.drop("shingles", "stride"), "number", start=0
    )
    doc_windows = _fingerprint_windows(
        _explode_window_sizes(docs, sizes, settings.shingle_words), fingerprint
    )
    shingled = _shingle_texts(docs.select(_key(), "text"), settings.shingle_words)
    # With an inner explode, Spark would infer a filter that recomputes the shingles.
    doc_shingles = shingled.select(
        "*", posexplode_outer("shingles").alias("start", "shingle")
    )
    weights = materialize(_compute_shingle_weights(items))
    profiles = materialize(_build_item_profiles(weights, settings))
    anchors = materialize(_select_anchor_shingles(weights, docs, settings))

    def split_into_batches(numbered_df: DataFrame, num_rows: int) -> list[DataFrame]:
        num_batches = max(math.ceil(num_rows / settings.windows_per_pass), 1)
        batch_id = expr(f"number DIV {settings.windows_per_pass}")
        return [
            numbered_df.filter(batch_id == i).drop("number") for i in range(num_batches)
        ]

    def materialize_contexts(hits: DataFrame, batch: DataFrame) -> DataFrame:
        return materialize(
            _extract_hit_contexts(hits, profiles.join(batch, "item", "left_semi"))
        )

    window_contexts = [
        materialize_contexts(join_within_radius(doc_windows, batch, settings), batch)
        for batch in split_into_batches(item_windows, sum(window_counts.values()))
    ]
    anchor_contexts = [
        materialize_contexts(doc_shingles.join(broadcast(batch), "shingle"), batch)
        for batch in split_into_batches(
            number_rows(anchors, "number", start=0), anchors.count()
        )
    ]
    best_start = min_by(
        "first_word", struct(-col("similarity"), "extent", "first_word")
    )
    return materialize(
        _verify_passages(
            union_all(window_contexts + anchor_contexts).distinct(),
            profiles,
            settings.min_similarity,
        )
        .groupBy("key", col("item.id").alias("item_id"))
        .agg(F.max("similarity").alias("similarity"), best_start.alias("first_word"))
    )


def _shingle_texts(texts: DataFrame, width: int) -> DataFrame:
    """Return ``key`` and ``shingles``, the ordered hashes of ``width``-word n-grams in ``text``."""
    tokens = regexp_extract_all(lower(nvl("text", lit(""))), lit(_WORD), 0)
    words = col("words")
    start_words = F.slice(words, 1, greatest(F.size(words) - (width - 1), lit(0)))
    shingles = transform(
        start_words,
        lambda word, i: xxhash64(word, *(words[i + n] for n in range(1, width))),
    )
    return texts.select("key", tokens.alias("words")).select(
        "key", shingles.alias("shingles")
    )


def _window_size(length: str) -> Column:
    def select_size_if_fits(fallback: Column, size: int) -> Column:
        return when(col(length) >= size + _STRIDES[size] - 1, size).otherwise(fallback)

    return reduce(select_size_if_fits, _LADDER[1:], lit(_LADDER[0]))


def _explode_window_sizes(
    docs: DataFrame, sizes: Sequence[int], shingle_words: int
) -> DataFrame:
    specs = [
        struct(lit(n).alias("size"), lit(_STRIDES[n]).alias("stride")) for n in sizes
    ]
    shingled = _shingle_texts(docs.select(_key(), "text"), shingle_words)
    return shingled.select("*", inline(array(*specs)))


def _fingerprint_windows(df: DataFrame, fingerprint: Column) -> DataFrame:
    """Explode ``shingles`` into sliding windows by ``size`` and ``stride`` and fingerprint each."""
    starts = expr(
        "if(size(shingles) >= size, sequence(0, size(shingles) - size, stride), NULL)"
    )
    return (
        df.withColumn("start", explode(starts))
        .withColumn("hashes", expr("slice(shingles, start + 1, size)"))
        .withColumn("fingerprint", fingerprint)
        .drop("hashes")
    )


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Compute the IDF ``weight`` per shingle and ``total`` per item, as integers for exact sums."""
    exploded = items.select(
        "item", "length", explode(array_distinct("shingles")).alias("shingle")
    )
    idf = ceil(1000 * log1p(items.count() / count("*")))
    weighted = join_group_summary(
        exploded, exploded.groupBy("shingle").agg(idf.alias("weight")), ["shingle"]
    )
    return weighted.withColumn(
        "total", F.sum("weight").over(Window.partitionBy("item"))
    )


def _preceding_weight(order: Column) -> Column:
    """Return the cumulative shingle weight per item by ``order``, excluding the current row."""
    window_spec = Window.partitionBy("item").orderBy(order, "shingle")
    return F.sum("weight").over(window_spec) - col("weight")


def _build_item_profiles(
    weights: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Compute each item's ``weights``, minimum shingle overlap (``fewest``) and passage ``span``."""
    is_needed = (
        _preceding_weight(desc("weight")) / col("total") < settings.min_similarity
    )
    return (
        weights.withColumn("needed", is_needed)
        .groupBy("item", "length", "total")
        .agg(
            map_from_entries(collect_list(struct("shingle", "weight"))).alias(
                "weights"
            ),
            count_if("needed").alias("fewest"),
        )
        .withColumn("span", col("length") * settings.passage_stretch)
    )


def _select_anchor_shingles(
    weights: DataFrame, docs: DataFrame, settings: DecontaminationSettings
) -> DataFrame:
    """Return (``item``, ``shingle``) anchors. Every leak contains one of its item's anchors."""
    texts = docs.sample(_RARITY_SAMPLE, seed=0).select(_key(), "text")
    sample = _shingle_texts(texts, settings.shingle_words)
    sample_shingles = sample.select(explode_outer("shingles").alias("shingle"))
    frequencies = (
        sample_shingles.join(weights, "shingle", "left_semi").groupBy("shingle").count()
    )
    suffix_weight = col("total") - _preceding_weight(
        (nvl("count", lit(0)) + 1) / col("weight")
    )
    return (
        join_group_summary(weights, frequencies, ["shingle"])
        .withColumn("rest", suffix_weight / col("total"))
        .filter(col("rest") >= settings.min_similarity)
        .select("item", "shingle")
    )


def _extract_hit_contexts(hits: DataFrame, profiles: DataFrame) -> DataFrame:
    """Extract the shingles ``around`` each hit, keeping contexts that overlap the item enough.

    A context starts at ``origin`` and covers every passage containing the hit. Contexts are aligned
    to multiples of the span so that neighbouring hits deduplicate to one row. ``profiles`` is
    broadcast and must be bounded.
    """
    item_shingles = profiles.select(
        "item", "span", "fewest", map_keys("weights").alias("wanted")
    )
    return (
        hits.join(broadcast(item_shingles), "item")
        .withColumn("origin", expr("greatest(start - start % span - span, 0)"))
        .withColumn("around", expr("slice(shingles, origin + 1, 3 * span)"))
        .filter("size(array_intersect(around, wanted)) >= fewest")
        .select("key", "item", "origin", "around")
        .distinct()
    )


def _verify_passages(
    contexts: DataFrame, profiles: DataFrame, min_similarity: float
) -> DataFrame:
    """Return passages that start at one of the item's shingles and reach ``min_similarity``."""

    def to_weighted_shingle(shingle: Column, index: Column) -> Column:
        position = col("origin") + index
        weight = try_element_at("weights", shingle)
        return struct(
            position.alias("word"), shingle.alias("shingle"), weight.alias("weight")
        )

    def add_previous_position(match: Column) -> Column:
        earlier = F.filter(
            "uses", lambda x: (x.shingle == match.shingle) & (x.word < match.word)
        )
        return match.withField("previous", nvl(array_max(earlier["word"]), lit(-1)))

    def is_first_occurrence_in_passage(match: Column) -> Column:
        start = col("first_word")
        return match.word.between(start, start + col("span") - 1) & (
            match.previous < start
        )

    matches = F.filter(
        transform("around", to_weighted_shingle), lambda x: x.weight.isNotNull()
    )
    overlap = aggregate("held", lit(0).cast("long"), lambda acc, x: acc + x.weight)
    extent = expr("greatest(array_max(held.word) - first_word + 1, length)").alias(
        "extent"
    )
    return (
        contexts.join(profiles, "item")
        .withColumn("uses", matches)
        .withColumn("uses", transform("uses", add_previous_position))
        .withColumn("first_word", explode_outer("uses.word"))
        .withColumn("held", F.filter("uses", is_first_occurrence_in_passage))
        .select(
            "key",
            "item",
            "first_word",
            extent,
            (overlap / col("total")).alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum the terms as a balanced tree to limit expression depth."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )
