"""Hashing the words and shingles of a batch of texts inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class RaggedArray:
    """Rows of unequal length: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def take(self, rows: np.ndarray) -> RaggedArray:
        sizes = self.sizes()[rows]
        return RaggedArray.of_sizes(
            self.values.take(concat_ranges(self.offsets[rows], sizes)), sizes
        )

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Each row's distinct values in order, and how often the row holds each."""
        ordered = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            ordered[start:end].sort()
        is_first = np.ones(len(ordered) + 1, bool)
        is_first[1:-1] = ordered[1:] != ordered[:-1]
        is_first[self.offsets] = True
        firsts = np.flatnonzero(is_first)
        return RaggedArray(
            ordered[firsts[:-1]], np.searchsorted(firsts, self.offsets)
        ), np.diff(firsts)

    def distinct(self) -> RaggedArray:
        return self.counted()[0]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for every pair, one after another."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def slice_by_bytes(texts: pa.Array, limit: int = _BATCH_BYTES) -> list[slice]:
    """Cut texts into runs of about ``limit`` bytes. A longer text stays whole."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // limit)) + 1
    return [
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(texts)])
    ]


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text``, which bounds the arrays made from one."""
    for batch in batches:
        for part in slice_by_bytes(batch["text"], limit):
            yield batch[part]


def encode_utf8(texts: pa.Array) -> RaggedArray:
    """The UTF-8 bytes of each text; none for null."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def decode_utf8(encoded: RaggedArray) -> pa.Array:
    """The reverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(encoded.offsets), pa.py_buffer(encoded.values)]
    return pa.Array.from_buffers(pa.large_string(), len(encoded), buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map in which every bit affects every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_string_lists(pieces: pa.ListArray) -> RaggedArray:
    """A 64-bit hash of every non-empty string in each list."""
    coded = pieces.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    codes = coded.indices.to_numpy()
    kept = np.flatnonzero(pc.binary_length(coded.dictionary).to_numpy()[codes])
    return RaggedArray(
        hashes[codes[kept]], np.searchsorted(kept, pieces.offsets.to_numpy())
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """Hash the runs between ASCII white space, with A-Z lower-cased. Null has no words."""
    return hash_string_lists(
        pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    )


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every run of ``width`` words. Fewer words make one shingle, and no words make none."""
    sizes = words.sizes()
    starts = words.offsets[:-1] + np.arange(len(words)) * width
    padded = np.zeros(len(words.values) + (len(words) + 1) * width, np.uint64)
    padded[concat_ranges(starts, sizes)] = words.values
    rolling = np.zeros(len(padded) - width, np.uint64)
    for place in range(width):
        rolling *= ODD_MULTIPLIER
        rolling += padded[place : place + len(rolling)]
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return RaggedArray.of_sizes(mix64(rolling[concat_ranges(starts, counts)]), counts)


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is in the sorted, non-empty ``keys``, and whether it is there."""
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return places, keys[places] == wanted
