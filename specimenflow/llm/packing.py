"""Pack token ids into fixed-length rows using best-fit-decreasing (Ding et al., 2024).

A document is split only if it is longer than a row, and no tokens are dropped. Each task tokenises
its own partition and packs it into bounded-size shards, so there is no shuffle. Output layout::

    shards/<digest>.npz    NumPy arrays, documented in ``_build_shard_arrays``
    index/                 Parquet: each shard's name, size and document ids

The index is committed last and serves as the manifest of valid shards.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from specimenflow.llm.blobs import open_blob, write_blob
from specimenflow.llm.corpus import repartition_by_file
from specimenflow.llm.tokenizer import Tokenizer, batch_encoder
from specimenflow.llm.words import concat_ranges, split_batches_by_bytes
from specimenflow.storage.files import HadoopPath

_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "n_rows": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
    }
)
_ROW_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "row": pa.int32(),
        "n_tokens": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "pieces": pa.list_(pa.int32()),
        "cu_seqlens": pa.list_(pa.int32()),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
    }
)
_TEXT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


@dataclass(frozen=True)
class PackingSettings:
    """Row and shard sizes. A shard is flushed at a document boundary on reaching ``shard_tokens``."""

    row_tokens: int = 2048
    shard_tokens: int = 1 << 23


class PackedTokens:
    """Reader for the output of ``write_packed_tokens`` from any Spark application."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        root = HadoopPath(spark, folder)
        self.index = spark.read.parquet(f"{root}/index")
        self._shards = f"{root}/shards"

    def rows(self) -> DataFrame:
        """Read all packed rows from the shards.

        ``doc_ids`` and ``pieces`` identify each segment's document and chunk, and ``cu_seqlens``
        holds the segment boundaries. ``input_ids`` and ``position_ids`` are the row's raw bytes from
        the corresponding matrices.
        """
        read_rows = partial(_read_rows, self._shards)
        return repartition_by_file(self.index).mapInArrow(
            read_rows, from_arrow_schema(_ROW_SCHEMA)
        )

    def texts(self, tokenizer: Tokenizer) -> DataFrame:
        """Return each document's ``doc_id`` and ``text``, reassembled and decoded from its chunks."""
        read_texts = partial(_read_texts, self._shards, tokenizer)
        return repartition_by_file(self.index).mapInArrow(
            read_texts, from_arrow_schema(_TEXT_SCHEMA)
        )


def write_packed_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    settings: PackingSettings = PackingSettings(),
) -> PackedTokens:
    """Tokenise and pack every row's ``text`` into a new folder.

    Each document ends with an EOS token, the first id after the vocabulary, which is also used for
    padding. Null or empty text produces only that token. Duplicate rows are packed separately, a
    null ``doc_id`` is preserved, other columns are ignored, and empty input produces no shards.
    Invalid UTF-8 is replaced with U+FFFD. Shard membership depends on the partitioning of ``docs``.
    """
    root = HadoopPath(docs.sparkSession, folder)
    write_shards = partial(_write_shards, f"{root}/shards", tokenizer, settings)
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    texts.mapInArrow(write_shards, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{root}/index"
    )
    return PackedTokens(docs.sparkSession, folder)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items, longest first, into the tightest-fitting row; return their rows and offsets."""
    rows = np.empty_like(lengths)
    starts = np.empty_like(lengths)
    open_rows = _CapacitySegmentTree(capacity)
    row_count = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        row, free_space = open_rows.take_tightest(length) or (row_count, capacity)
        row_count = max(row_count, row + 1)
        rows[item], starts[item] = row, capacity - free_space
        if free_space > length:
            open_rows.put(row, free_space - length)
    return rows, starts


class _CapacitySegmentTree:
    """A segment tree with one leaf per amount of free space, for O(log(capacity)) lookups.

    Each node stores the maximum free space of any open row in its subtree.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity)]

    def put(self, row: int, free_space: int) -> None:
        self._rows[free_space].append(row)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit row for ``length`` and return it with its free space, or None if none fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._update(free_space)
        return row, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._rows[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def _write_shards(
    folder: str,
    tokenizer: Tokenizer,
    settings: PackingSettings,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoding = tokenizer.encoding()
    encode = batch_encoder(encoding)

    def write_shard(
        doc_ids: list[int | None], tokens: list[np.ndarray]
    ) -> pa.RecordBatch:
        arrays = _build_shard_arrays(
            tokens, settings.row_tokens, end_id=encoding.n_vocab
        )
        name = write_blob(folder, _serialize_npz(arrays), ".npz")
        sizes = len(arrays["input_ids"]), sum(map(len, tokens)) + len(tokens)
        return pa.record_batch(
            [[value] for value in (name, *sizes, doc_ids)], _INDEX_SCHEMA
        )

    doc_ids, tokens, token_count = [], [], 0
    for batch in split_batches_by_bytes(batches):
        encoded = encode(batch["text"])
        for index, doc_id in enumerate(batch["doc_id"].to_pylist()):
            doc_ids.append(doc_id)
            tokens.append(encoded[index])
            token_count += len(tokens[-1]) + 1
            if token_count >= settings.shard_tokens:
                yield write_shard(doc_ids, tokens)
                doc_ids, tokens, token_count = [], [], 0
    if tokens:
        yield write_shard(doc_ids, tokens)


def _build_shard_arrays(
    tokens: list[np.ndarray], seq_len: int, end_id: int
) -> dict[str, np.ndarray]:
    """Pack documents into the arrays of one shard.

    ``input_ids`` and ``position_ids`` are matrices of the smallest unsigned dtype that fits, with a
    minimum of 16 bits. Positions restart at each segment and are 0 in padding. Row ``r`` contains
    segments ``row_offsets[r]`` to ``row_offsets[r + 1]`` (exclusive). For each segment,
    ``cumulative_lengths`` holds its end offset within the row, ``documents`` its position in the
    index's ``doc_ids``, and ``pieces`` its chunk index within that document.
    """
    doc_lengths = np.array([len(ids) + 1 for ids in tokens])
    chunk_counts = -(-doc_lengths // seq_len)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(doc_lengths), chunk_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - chunk_indices * seq_len, seq_len)
    rows, starts = best_fit_decreasing(lengths, seq_len)

    def allocate_matrix(max_value: int, fill: int) -> np.ndarray:
        return np.full(
            (rows.max() + 1, seq_len), fill, "<u2" if max_value < 1 << 16 else "<u4"
        )

    input_ids = allocate_matrix(end_id, fill=end_id)
    position_ids = allocate_matrix(seq_len - 1, fill=0)
    positions = np.arange(seq_len)
    segments = np.column_stack(
        [doc_indices, chunk_indices * seq_len, rows, starts, lengths]
    )
    for doc_index, doc_offset, row, start, length in segments.tolist():
        ids = tokens[doc_index][doc_offset : doc_offset + length]
        input_ids[row, start : start + len(ids)] = ids
        position_ids[row, start : start + length] = positions[:length]
    order = np.lexsort((starts, rows))
    segment_arrays = {
        "cumulative_lengths": starts + lengths,
        "documents": doc_indices,
        "pieces": chunk_indices,
    }
    return {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "row_offsets": np.searchsorted(
            rows[order], np.arange(len(input_ids) + 1)
        ).astype(np.int32),
        **{
            name: values[order].astype(np.int32)
            for name, values in segment_arrays.items()
        },
    }


def _serialize_npz(arrays: dict[str, np.ndarray]) -> memoryview:
    """Serialize arrays as ``.npz``. ``input_ids`` compresses poorly, so it is stored uncompressed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, array in arrays.items():
            member = io.BytesIO()
            np.save(member, array)
            compression = (
                zipfile.ZIP_STORED if name == "input_ids" else zipfile.ZIP_DEFLATED
            )
            archive.writestr(
                zipfile.ZipInfo(f"{name}.npy"), member.getbuffer(), compression, 1
            )
    return buffer.getbuffer()


def _read_shards(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for name, doc_ids in zip(batch["shard"].to_pylist(), batch["doc_ids"]):
            with open_blob(folder, name) as file:
                arrays = dict(np.load(io.BytesIO(file.read())))
            yield name, doc_ids.values, arrays


def _read_rows(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name, doc_ids, arrays in _read_shards(folder, batches):
        offsets = arrays["row_offsets"]
        ends = arrays["cumulative_lengths"]
        row_indices = np.arange(len(offsets), dtype=np.int32)
        columns = [
            pa.repeat(name, len(offsets) - 1),
            row_indices[:-1],
            ends[offsets[1:] - 1],
            pa.ListArray.from_arrays(offsets, doc_ids.take(arrays["documents"])),
            pa.ListArray.from_arrays(offsets, arrays["pieces"]),
            pa.ListArray.from_arrays(
                offsets + row_indices, np.insert(ends, offsets[:-1], 0)
            ),
            [row.tobytes() for row in arrays["input_ids"]],
            [row.tobytes() for row in arrays["position_ids"]],
        ]
        yield pa.record_batch(columns, _ROW_SCHEMA)


def _read_texts(
    folder: str, tokenizer: Tokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoding = tokenizer.encoding()
    for _, doc_ids, arrays in _read_shards(folder, batches):
        offsets = arrays["row_offsets"]
        ends = arrays["cumulative_lengths"]
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        starts = ends - arrays["position_ids"][rows, ends - 1] - 1
        tokens: list[list[int]] = [[] for _ in doc_ids]
        for segment in np.argsort(arrays["pieces"], kind="stable"):
            ids = arrays["input_ids"][rows[segment], starts[segment] : ends[segment]]
            tokens[arrays["documents"][segment]] += ids.tolist()
        yield pa.record_batch(
            [doc_ids, [encoding.decode(ids[:-1]) for ids in tokens]], _TEXT_SCHEMA
        )
