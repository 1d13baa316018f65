"""Exact top-k inner product search using vector-approximation files (VA-files).

Follows Weber, Schek and Blott (1998). Vectors are stored in pages. Each page holds the exact vectors
and a quantized approximation: one byte per component, giving its cell index in that dimension.
A search scans the cells to bound every distance, defined as the negated score. It then reads exact
vectors in ascending order of lower bound, until no remaining candidate can enter the top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from specimenflow.llm.corpus import get_shuffle_partitions
from specimenflow.storage.scratch import materialize

# Below this squared norm, the inner product of two vectors cannot overflow a long.
_MAX_SQUARED_NORM = 9.2e18
# Bounds are widened by this relative tolerance to cover floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-12
_QUERY_BATCH_SIZE = 256


def to_fixed_point(vector: Column | str, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``, or null if non-finite or outside long range."""

    def convert(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, convert)


@dataclass(frozen=True)
class VectorIndex:
    """A VA-file index with one row per page and page ids in ``[0, page_count)``."""

    pages: DataFrame
    page_count: int

    def search(
        self, queries: DataFrame, k: int = 10, block_rows: int = 4096
    ) -> DataFrame:
        """Return up to ``k`` top matches per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` has the same schema and input rules as the indexed table. A query never matches
        the row with its own id, and ties go to the smaller id. Blocks of about ``block_rows``
        queries are compared with one page at a time, so neither side needs to fit in memory.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        blocks, block_count = _group_vectors(queries, block_rows)
        blocks = blocks.toDF("block", "queries").withColumn(
            "page", _explode_range(self.page_count)
        )
        pages = self.pages.withColumn("block", _explode_range(block_count))
        partition_count = min(
            self.page_count * block_count, get_shuffle_partitions(queries)
        )
        # The sort-merge join keeps each block's pages contiguous within a partition.
        join_keys = ["block", "page"]
        tiles = pages.repartition(partition_count, *join_keys).join(
            blocks.hint("merge"), join_keys
        )
        candidates = tiles.mapInArrow(
            partial(_search_pages, k), "query_id long, vec_id long, score long"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def build_vector_index(
    vectors: DataFrame, bits: int = 6, page_rows: int = 4096
) -> VectorIndex:
    """Index ``vec_id`` and ``vector`` (an integer array) using ``2 ** bits`` cells per dimension.

    A row is dropped if its id, vector or any component is null, or if its norm is so large that a
    score could overflow. Duplicate ids keep the lexicographically smallest vector. Shorter vectors
    are zero-padded, and other columns are ignored. Rows are hashed into pages by id, so identical
    vectors do not cause skew, and each page computes its cell boundaries from its own rows.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8")
    groups, page_count = _group_vectors(vectors, page_rows)
    schema = "page long, dimensions int, ids binary, marks binary, cells binary, exact binary"
    pages = groups.mapInArrow(partial(_quantize_pages, 1 << bits), schema)
    return VectorIndex(materialize(pages), page_count)


def _group_vectors(vectors: DataFrame, group_rows: int) -> tuple[DataFrame, int]:
    """Hash valid rows into groups of about ``group_rows``; return the groups and the group count."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_vectors = (
        vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
        .filter(col("vec_id").isNotNull())
        .filter(squared_norm < _MAX_SQUARED_NORM)
    )
    group_count = max(math.ceil(vectors.count() / group_rows), 1)
    groups = (
        valid_vectors.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .groupBy(pmod(xxhash64("vec_id"), lit(group_count)).alias("number"))
        .agg(collect_list(struct("vec_id", "vector")).alias("rows"))
    )
    return groups, group_count


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))


def _to_matrix(
    rows: pa.ListScalar, min_width: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and a matrix of their vectors, zero-padded to at least ``min_width``."""
    ids, vectors = rows.values.flatten()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(ids), max(lengths.max(), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    order = np.argsort(ids.to_numpy())
    return ids.to_numpy()[order], matrix[order]


def _quantize_pages(
    cell_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page_id, rows in zip(batch["number"], batch["rows"]):
            ids, vectors = _to_matrix(rows)
            # Equal-frequency binning per dimension: cell c spans boundaries c to c + 1.
            quantile_indices = (
                np.linspace(0, len(ids) - 1, cell_count + 1).round().astype(int)
            )
            boundaries = np.sort(vectors, axis=0)[quantile_indices]
            cells = np.column_stack(
                list(map(np.searchsorted, boundaries[1:-1].T, vectors.T))
            )
            arrays = {
                "ids": ids,
                "marks": boundaries,
                "cells": cells.astype(np.uint8),
                "exact": vectors,
            }
            yield pa.record_batch(
                {"page": [page_id.as_py()], "dimensions": np.int32([vectors.shape[1]])}
                | {name: [array.tobytes()] for name, array in arrays.items()}
            )


@dataclass(frozen=True)
class _Page:
    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    exact: np.ndarray

    @classmethod
    def of(cls, row: pa.StructScalar) -> _Page:
        def read_matrix(name: str, dtype: type = np.int64) -> np.ndarray:
            return np.frombuffer(row[name].as_buffer(), dtype).reshape(
                -1, row["dimensions"].as_py()
            )

        ids = np.frombuffer(row["ids"].as_buffer(), np.int64)
        return cls(
            ids,
            read_matrix("marks"),
            read_matrix("cells", np.uint8),
            read_matrix("exact"),
        )

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's lower and upper distance bounds to every row, based on its cells."""
        boundaries = self.marks.astype(float)
        dims = np.arange(self.cells.shape[1])
        low = boundaries[:-1][self.cells, dims]
        high = boundaries[1:][self.cells, dims]
        centre = (low + high) / 2
        radius = (high - low) / 2
        radius += _ROUNDING_TOLERANCE * (np.abs(centre) + radius)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            query_batch = queries[start : start + _QUERY_BATCH_SIZE].astype(float)
            distance = -query_batch @ centre.T
            max_error = np.abs(query_batch) @ radius.T
            yield from zip(distance - max_error, distance + max_error)


class _TopK:
    """The running top ``k`` matches for one query, sorted by descending score."""

    def __init__(self, query_id: int, k: int) -> None:
        self.query_id, self.k = query_id, k
        self.ids = self.scores = np.empty(0, np.int64)

    def read(
        self, page: _Page, query: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> int:
        """Score the page's exact vectors until no other can enter the top k; return the number read."""
        candidates = np.flatnonzero(
            (lower <= self._kth_distance()) & (page.ids != self.query_id)
        )
        if len(candidates) > self.k:
            candidates = candidates[
                lower[candidates]
                <= np.partition(upper[candidates], self.k - 1)[self.k - 1]
            ]
        candidates = candidates[np.argsort(lower[candidates])]
        read_count = 0
        while (
            read_count < len(candidates)
            and lower[candidates[read_count]] <= self._kth_distance()
        ):
            rows = candidates[read_count : 2 * read_count + self.k]
            ids = np.append(self.ids, page.ids[rows])
            scores = np.append(self.scores, page.exact[rows] @ query)
            top_indices = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores, read_count = (
                ids[top_indices],
                scores[top_indices],
                read_count + len(rows),
            )
        return read_count

    def _kth_distance(self) -> float:
        return -self.scores[-1] if len(self.scores) == self.k else math.inf


def _search_pages(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each query block's pages, using the running top k to prune candidates in later pages."""
    tiles = (tile for batch in batches for tile in batch.to_struct_array())
    for _, block_tiles in groupby(tiles, lambda tile: tile["block"].as_py()):
        results: list[_TopK] = []
        for tile in block_tiles:
            page = _Page.of(tile)
            width = tile["dimensions"].as_py()
            query_ids, queries = _to_matrix(tile["queries"], width)
            queries = queries[:, :width]
            results = results or [_TopK(query_id, k) for query_id in query_ids]
            for top_k, query, bounds in zip(results, queries, page.bounds(queries)):
                top_k.read(page, query, *bounds)
        matches = [
            [np.full_like(top_k.ids, top_k.query_id), top_k.ids, top_k.scores]
            for top_k in results
        ]
        yield pa.record_batch(
            list(np.hstack(matches)), names=["query_id", "vec_id", "score"]
        )
