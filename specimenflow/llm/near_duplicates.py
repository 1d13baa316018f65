"""Find near-duplicate documents with HyperMinHash and verify them on full shingle sets.

Identical texts collapse into one *node* with one sketch. Two nodes are *candidates* if they share
an LSH band and their estimated similarity does not rule out a match. Exact Jaccard similarity is
computed only within each connected component of the candidate graph.

Neither stage enumerates all pairs in a large bucket or component. A linear pass first merges most
of its nodes into one group. The remaining nodes are compared against all others in bounded-size
tiles, and each tile emits only group merges. Bucket sizes therefore need no cap that would drop
matches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nvl,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from specimenflow.llm.corpus import materialize_with_cleanup, to_keyed_rows, row_key
from specimenflow.llm.hyperminhash import (
    REGISTER_BYTES,
    REGISTERS,
    estimate_jaccard,
    sketch,
)
from specimenflow.llm.words import (
    RaggedArray,
    hash_shingles,
    split_batches_by_bytes,
    hash_words,
)
from specimenflow.operators.graphs import connected_components
from specimenflow.operators.joins import join_group_summary
from specimenflow.storage.scratch import materialize

# Takes a tile's nodes and a boolean matrix of pairs to compare; returns the matrix of matches.
Comparator = Callable[[pa.StructArray, np.ndarray], np.ndarray]

_SCOUTS = 16
_PAIRS_AT_ONCE = 1 << 14
_SHINGLES_AT_ONCE = 1 << 12


@dataclass(frozen=True)
class DedupSettings:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    LSH banding and the sketch estimate each have a false negative rate of at most about
    ``miss_chance`` at the threshold, and far lower for more similar pairs. Each side of a tile holds
    about ``tile_nodes`` nodes, with each text weighted by ``ceil(byte length / node_bytes)``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-5
    tile_nodes: int = 512
    node_bytes: int = 8192

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("shingle_words must be positive, and threshold in (0, 1]")

    @property
    def band_registers(self) -> int:
        """The largest band size that meets ``miss_chance``; larger bands reduce false positives."""

        def false_negative_rate(band_size: int) -> float:
            return (1 - self.threshold**band_size) ** (REGISTERS // band_size)

        return max(
            (
                n
                for n in range(1, REGISTERS + 1)
                if false_negative_rate(n) <= self.miss_chance
            ),
            default=1,
        )


def near_duplicate_groups(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Words are delimited by ASCII whitespace, with A-Z lowercased. Each text is represented by its
    set of 64-bit shingle hashes; a text shorter than one shingle forms a single shingle. Null texts
    and texts with no words have an empty set and never match. ``component_id`` is the minimum id in
    the connected component, and ``kept`` flags the row with that id. Duplicate rows get identical
    results. Null ids sort last, and if several texts in a group share the minimum id, only one is
    kept. Other columns are ignored, and empty input produces empty output.
    """
    return _label_duplicates(docs, settings).drop("key")


def drop_near_duplicates(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Keep one row per group, with all its columns. Rows with the same id and text count as one."""
    retained_keys = _label_duplicates(docs, settings).filter("kept").select("key")
    rows = to_keyed_rows(docs, _key())
    return (
        rows.join(retained_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _key() -> Column:
    return row_key("doc_id", "text")


def _label_duplicates(docs: DataFrame, settings: DedupSettings) -> DataFrame:
    digest = unhex(sha2(nvl("text", lit("")), 256).substr(1, 32))
    rows = docs.select(_key(), digest.alias("digest"), "text")
    min_key = min_by("key", struct(isnull("key.id"), "key"))

    def compute_labels() -> DataFrame:
        sketch_schema = (
            f"{rows.drop('text').schema.toDDL()}, n_shingles long, registers binary"
        )
        nodes = materialize(
            rows.mapInArrow(partial(_sketch_texts, settings), sketch_schema)
            .groupBy("digest", "n_shingles")
            .agg(min_key.alias("key"), first("registers").alias("registers"))
            .withColumn("node", monotonically_increasing_id())
        )
        # Force a sort-merge join, even with few candidates, so the plan is the same at every scale.
        candidates = (
            _find_candidate_components(nodes, settings).hint("merge").join(rows, "key")
        )
        texts = materialize(candidates.select("bucket", "node", "text"))
        groups = _compute_verified_groups(texts, settings)
        grouped = materialize(
            nodes.join(groups, "node", "left").selectExpr(
                "digest", "key", "n_shingles", "coalesce(group, node) AS group"
            )
        )
        canonical_keys = grouped.groupBy("group").agg(min_key.alias("leader"))
        text_labels = join_group_summary(grouped, canonical_keys, ["group"]).select(
            "digest", "n_shingles", "leader"
        )
        canonical_key = expr("if(n_shingles > 0, leader, key)")
        return join_group_summary(rows.drop("text"), text_labels, ["digest"]).select(
            "key",
            col("key.id").alias("doc_id"),
            "n_shingles",
            canonical_key["id"].alias("component_id"),
            (canonical_key == col("key")).alias("kept"),
        )

    return materialize_with_cleanup(docs.sparkSession, compute_labels)


def _find_candidate_components(nodes: DataFrame, settings: DedupSettings) -> DataFrame:
    """Return each candidate's ``node`` and ``key``, with its connected component as ``bucket``."""

    @arrow_udf("boolean")
    def is_candidate_pair(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            _may_reach_threshold(
                settings, *_unpack_sketches(left), *_unpack_sketches(right)
            )
        )

    members = materialize(_get_bucket_members(nodes, settings.band_registers))
    sketches = nodes.select("node", struct("registers", "n_shingles").alias("sketch"))
    pivot_merges = _merges(
        members.select("pivot", "node")
        .distinct()
        .join(sketches.toDF("pivot", "pivot_sketch"), "pivot")
        .join(sketches, "node")
        .filter(is_candidate_pair("sketch", "pivot_sketch"))
        .select("pivot", "node")
    )
    non_pivots = members.filter("members > 2").select("bucket", "node")
    non_pivots = non_pivots.withColumns({"group": col("node"), "weight": lit(1)})
    tile_assignments = _assign_tiles(
        _apply_group_merges(non_pivots, pivot_merges), settings
    ).join(sketches, "node")
    tile_merges = _merges(
        _compared(
            tile_assignments, "sketch", partial(_compare_by_estimated_jaccard, settings)
        )
    )

    singletons = nodes.selectExpr("node", "key", "node AS group")
    merged_groups = pivot_merges.select("group").union(tile_merges.select("group"))
    candidates = reduce(
        _apply_group_merges,
        [pivot_merges, tile_merges],
        singletons.join(merged_groups, "group", "semi"),
    )
    return candidates.withColumnRenamed("group", "bucket")


def _compute_verified_groups(texts: DataFrame, settings: DedupSettings) -> DataFrame:
    """Return each candidate ``node`` with its ``group``, verified by exact Jaccard similarity.

    Each candidate component is hash-partitioned, though most fit in one partition. A small sample
    of its nodes (``scout``) is replicated to every partition. Sampled nodes are preferred as group
    ids, so the partitions agree on the id of the dominant group.
    """
    compare_exact = partial(_compare_by_exact_jaccard, settings)
    texts = texts.withColumn("weight", ceil(octet_length("text") / settings.node_bytes))
    bucket_sizes = texts.groupBy("bucket").agg(
        ceil(F.sum("weight") / settings.tile_nodes).alias("parts"),
        count("*").alias("count"),
    )
    tile_assignments = (
        join_group_summary(texts, bucket_sizes, ["bucket"])
        .withColumn("part", expr("pmod(xxhash64(node), parts)"))
        .withColumn("scout", expr("pmod(hash(node), count)") < _SCOUTS)
        .withColumn(
            "tile", expr("explode(if(scout, sequence(0, parts - 1), array(part)))")
        )
        .selectExpr(
            "bucket", "tile", "NOT scout AS late", "0 AS side", "node AS group", "text"
        )
    )
    initial_merges = (
        _compared(tile_assignments, "text", compare_exact)
        .groupBy("group")
        .agg(F.min("into").alias("into"))
    )
    grouped = materialize(
        _apply_group_merges(texts.withColumn("group", col("node")), initial_merges)
    )
    tile_merges = _merges(
        _compared(_assign_tiles(grouped, settings), "text", compare_exact)
    )
    return _apply_group_merges(grouped, tile_merges).select("node", "group")


def _get_bucket_members(nodes: DataFrame, band_registers: int) -> DataFrame:
    """Return each LSH bucket's non-pivot nodes, its ``pivot`` (minimum node) and size (``members``)."""
    band_bytes = band_registers * REGISTER_BYTES
    band_hashes = [
        xxhash64(lit(band), substring("registers", band * band_bytes + 1, band_bytes))
        for band in range(REGISTERS // band_registers)
    ]
    bucket = explode(array(*band_hashes)).alias("bucket")
    bucketed = nodes.filter("n_shingles > 0").select("node", bucket)
    shared_buckets = (
        bucketed.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("members"))
        .filter("members > 1")
    )
    return join_group_summary(bucketed, shared_buckets, ["bucket"], "inner").filter(
        col("node") != col("pivot")
    )


def _assign_tiles(members: DataFrame, settings: DedupSettings) -> DataFrame:
    """Assign tiles so any two rows in the same ``bucket`` but different groups share a ``tile``.

    Each bucket is hash-partitioned, and a tile is a pair of partitions. The largest group gets its
    own partitions, which are never paired with each other, so a bucket with one dominant group and
    a few outliers stays cheap.
    """
    multi_group_buckets = (
        members.groupBy("bucket", "group")
        .agg(F.sum("weight").alias("load"))
        .groupBy("bucket")
        .agg(
            max_by("group", struct("load", "group")).alias("largest"),
            ceil((F.sum("load") - F.max("load")) / settings.tile_nodes).alias("minors"),
            ceil(F.max("load") / settings.tile_nodes).alias("majors"),
        )
        .filter("minors > 0")
    )
    in_largest_group = col("group") == col("largest")
    largest_group_partition = expr("minors + pmod(xxhash64(node), majors)")
    partition = when(in_largest_group, largest_group_partition).otherwise(
        expr("pmod(xxhash64(node), minors)")
    )
    num_paired_partitions = col("minors") + when(in_largest_group, 0).otherwise(
        col("majors")
    )
    return (
        join_group_summary(members, multi_group_buckets, ["bucket"], "inner")
        .withColumn("part", partition)
        .withColumn("met", explode(sequence(lit(0), num_paired_partitions - 1)))
        .selectExpr(
            *members.columns,
            "least(part, met) * (minors + majors) + greatest(part, met) AS tile",
            "group != largest AS late",
            "int(signum(part - met)) AS side",
        )
    )


def _compared(seats: DataFrame, content: str, comparison: Comparator) -> DataFrame:
    """Compare rows within each tile and return merges from ``group`` to its representative, ``into``.

    ``seats`` holds the tile assignments. The representative is the first of the connected groups,
    with ``late`` groups sorted last. Rows with the same nonzero ``side`` are not compared.
    """
    rows = collect_list(struct("late", "side", "group", content)).alias("rows")
    tiles = seats.groupBy("bucket", "tile").agg(rows).select("rows")
    return tiles.mapInArrow(
        partial(_compare_tiles, comparison), "group long, into long"
    )


def _merges(links: DataFrame) -> DataFrame:
    return materialize(connected_components(links).toDF("group", "into"))


def _apply_group_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    joined = rows.join(merges, "group", "left")
    return joined.withColumn("group", coalesce("into", "group")).drop("into")


def _build_shingle_sets(texts: pa.Array, settings: DedupSettings) -> RaggedArray:
    return hash_shingles(hash_words(texts), settings.shingle_words).distinct()


def _sketch_texts(
    settings: DedupSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        shingle_sets = _build_shingle_sets(batch["text"], settings)
        registers = pa.array(
            [row.tobytes() for row in sketch(shingle_sets)], pa.binary()
        )
        with_counts = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(shingle_sets.sizes())
        )
        yield with_counts.append_column("registers", registers)


def _compare_tiles(
    comparison: Comparator, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        merges = set()
        for tile in batch["rows"]:
            rows = tile.values
            late, side, group = (
                np.asarray(rows.field(name)) for name in ("late", "side", "group")
            )
            same_group = group[:, None] == group
            comparable = (side[:, None] != side) | (side == 0)
            matches = comparison(rows, np.triu(comparable & ~same_group))
            representatives = _find_component_representatives(
                same_group | matches | matches.T, np.lexsort((group, late))
            )
            merges.update(zip(group.tolist(), group[representatives].tolist()))
        merge_pairs = np.int64([pair for pair in merges if pair[0] != pair[1]]).reshape(
            -1, 2
        )
        yield pa.record_batch(list(merge_pairs.T), names=["group", "into"])


def _find_component_representatives(
    adjacency: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """For each node of a symmetric adjacency matrix, return the first reachable node in ``order``."""
    representatives = np.full(len(order), -1)
    for start in order:
        frontier = [start] if representatives[start] < 0 else []
        while len(frontier):
            representatives[frontier] = start
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (representatives < 0)
            )
    return representatives


def _compare_by_estimated_jaccard(
    settings: DedupSettings, rows: pa.StructArray, asked: np.ndarray
) -> np.ndarray:
    registers, sizes = _unpack_sketches(rows.field("sketch"))
    pairs = np.argwhere(asked)
    matches = np.zeros_like(asked)
    for start in range(0, len(pairs), _PAIRS_AT_ONCE):
        a, b = pairs[start : start + _PAIRS_AT_ONCE].T
        matches[a, b] = _may_reach_threshold(
            settings, registers[a], sizes[a], registers[b], sizes[b]
        )
    return matches


def _compare_by_exact_jaccard(
    settings: DedupSettings, rows: pa.StructArray, asked: np.ndarray
) -> np.ndarray:
    """Compare the ``asked`` pairs, counting intersections with a shingle incidence matrix product."""
    shingle_sets = _build_shingle_sets(rows.field("text"), settings)
    order = np.argsort(shingle_sets.values)
    _, doc_freq = np.unique(shingle_sets.values[order], return_counts=True)
    is_shared = doc_freq > 1
    postings = RaggedArray.of_sizes(
        shingle_sets.owners()[order[is_shared.repeat(doc_freq)]], doc_freq[is_shared]
    )
    shingle_ids = postings.owners()
    intersection = np.zeros(asked.shape, np.int64)
    for start in range(0, len(postings), _SHINGLES_AT_ONCE):
        end = min(start + _SHINGLES_AT_ONCE, len(postings))
        entries = slice(postings.offsets[start], postings.offsets[end])
        incidence = np.zeros((len(shingle_sets), end - start), np.float32)
        incidence[postings.values[entries], shingle_ids[entries] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = shingle_sets.sizes()[:, None] + shingle_sets.sizes() - intersection
    threshold = Fraction(settings.threshold).limit_denominator()
    return asked & (intersection * threshold.denominator >= union * threshold.numerator)


def _unpack_sketches(sketches: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    packed = b"".join(sketches.field("registers").to_numpy(zero_copy_only=False))
    registers = np.frombuffer(packed, np.uint16).reshape(-1, REGISTERS)
    return registers, sketches.field("n_shingles").to_numpy()


def _may_reach_threshold(
    settings: DedupSettings,
    left: np.ndarray,
    left_sizes: np.ndarray,
    right: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return False where a true match would score this low with probability below ``miss_chance``.

    That probability is at most exp(-buckets * kl_divergence), by the Chernoff-Hoeffding bound.
    """
    estimate, buckets = estimate_jaccard(left, right, left_sizes, right_sizes)
    threshold = min(settings.threshold, 1 - 1e-9)
    observed = np.clip(estimate, 1e-9, threshold)
    kl_divergence = observed * np.log(observed / threshold) + (1 - observed) * np.log(
        (1 - observed) / (1 - threshold)
    )
    return buckets * kl_divergence <= -np.log(settings.miss_chance)
