"""Web archives (WARC 1.1) stored as seekable Zstandard bundles, with payload deduplication.

Archive directory layout::

    bundles/<digest>.warc.zst    complete records in independent frames, followed by a seek table
    index/                       Parquet: record id -> bundle, frame, offset in the frame, length

The index is committed last; only the bundles it references are part of the archive.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    isnull,
    length,
    lit,
    make_valid_utf8,
    min_by,
    regexp_replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from specimenflow.llm.blobs import open_blob, write_blob
from specimenflow.llm.corpus import repartition_by_file
from specimenflow.llm.seekable import SeekableReader, SeekableWriter
from specimenflow.operators.joins import join_group_summary
from specimenflow.storage.files import HadoopPath
from specimenflow.storage.scratch import materialize

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing an archive.

    A lookup decompresses one frame of about ``frame_bytes``, and a task buffers one bundle of up to
    about ``bundle_bytes`` before compression. Payloads under ``min_revisit_bytes`` are never
    deduplicated. Pages have no capture timestamp, so ``date`` is used for every record.
    """

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 128 << 20
    level: int = 3
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"


class WebArchive:
    """Reader for an archive written by ``write_archive`` in any Spark application."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        root = HadoopPath(spark, folder)
        self.index = spark.read.parquet(f"{root}/index")
        self._bundles = f"{root}/bundles"

    def records(self) -> DataFrame:
        """Parse all records from the bundles. Revisit records have a null ``payload``."""
        bundle_names = repartition_by_file(self.index.select("bundle").distinct())
        return bundle_names.mapInArrow(
            partial(_scan_bundles, self._bundles), from_arrow_schema(_RECORD_SCHEMA)
        )

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up records by the ``record_id`` column, reading only the frames containing them."""
        locations = (
            self.index.join(record_ids.select("record_id"), "record_id", "left_semi")
            .repartition("bundle", "frame")
            .sortWithinPartitions("bundle", "frame")
        )
        return locations.mapInArrow(
            partial(_fetch_records, self._bundles), from_arrow_schema(_RECORD_SCHEMA)
        )

    def pages(self, **payload_exprs: Column) -> DataFrame:
        """Return one row per record, with each revisit resolved to its original response.

        The columns are ``page_id``, ``url``, ``record_id``, ``record_type``, ``refers_to`` (the
        page id of a revisit's response) and each of ``payload_exprs``, evaluated on the full
        ``payload``. Only the expression results are shuffled, not the payloads.
        """
        base_columns = ["page_id", "url", "record_id", "record_type"]
        derived_columns = [expr.alias(name) for name, expr in payload_exprs.items()]
        records = materialize(
            self.records().select(*base_columns, "refers_to_record", *derived_columns)
        )
        responses = records.where("record_type = 'response'")
        targets = responses.selectExpr(
            "record_id AS refers_to_record", "page_id AS refers_to", *payload_exprs
        )
        revisits = records.where("record_type = 'revisit'").drop(*payload_exprs)
        resolved = join_group_summary(revisits, targets, ["refers_to_record"])
        combined = resolved.unionByName(responses, allowMissingColumns=True)
        return combined.select(*base_columns, "refers_to", *payload_exprs)


def write_archive(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> WebArchive:
    """Write one record per page (``page_id``, ``url``, ``html``) into a new folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads,
    the one with the lowest id (nulls last) is written as a ``response`` and the rest as ``revisit``
    records referencing it. The record id is a hash of the three columns, so rows that match on all
    three are deduplicated. Null ids and URLs round-trip as null, other columns are ignored, and
    empty input produces an empty index.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    captures = (
        pages.select("page_id", make_valid_utf8("url").alias("url"), payload)
        .withColumn("digest", sha2("payload", 256))
        .withColumn("record_id", _record_id())
    )
    revisits = _find_revisits(captures, settings.min_revisit_bytes)
    records = (
        captures.repartition("record_id")
        .dropDuplicates(["record_id"])
        .join(revisits, "record_id", "left")
        .sortWithinPartitions("record_id")
    )
    root = HadoopPath(pages.sparkSession, folder)
    write_partition = partial(_write_bundles, f"{root}/bundles", settings)
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{root}/index"
    )
    return WebArchive(pages.sparkSession, folder)


def _record_id() -> Column:
    """Build a deterministic, name-based version 8 UUID for each record."""
    digest = sha2(to_json(struct("page_id", "url", "digest")), 256)
    uuid_pattern = "(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "urn:uuid:$1-$2-8$3-a$4-$5")


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's ``record_id`` and ``refers_to_record`` without shuffling payloads."""
    candidates = captures.where(length("payload") >= min_bytes)
    digests = materialize(candidates.select("digest", "page_id", "record_id"))
    sort_key = struct(isnull("page_id"), "page_id", "record_id")
    originals = (
        digests.groupBy("digest")
        .agg(
            min_by("record_id", sort_key).alias("refers_to_record"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    duplicates = join_group_summary(digests, originals, ["digest"], "inner").where(
        "record_id != refers_to_record"
    )
    return materialize(duplicates.select("record_id", "refers_to_record").distinct())


def _write_bundles(
    folder: str, settings: ArchiveSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    captures = _rows(batches)
    while True:
        writer, entries = SeekableWriter(settings.frame_bytes, settings.level), []
        for capture in captures:
            record = _format_record(capture, settings.date)
            frame, offset = writer.append(record)
            ids = {"record_id": capture["record_id"], "page_id": capture["page_id"]}
            entries.append(
                ids | {"frame": frame, "offset": offset, "length": len(record)}
            )
            if writer.plain_bytes >= settings.bundle_bytes:
                break
        if not entries:
            return
        bundle = {"bundle": write_blob(folder, writer.finish(), ".warc.zst")}
        yield pa.RecordBatch.from_pylist(
            [entry | bundle for entry in entries], _INDEX_SCHEMA
        )


def _scan_bundles(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        with open_blob(folder, row["bundle"]) as file:
            reader = SeekableReader(file)
            for frame in map(reader.frame, range(reader.frame_count)):
                records, offset = [], 0
                while offset < len(frame):
                    record, offset = _parse_record(frame, offset)
                    records.append(record)
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _fetch_records(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bundle, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
        with open_blob(folder, bundle) as file:
            reader = SeekableReader(file)
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                records = [
                    _parse_record(frame, entry["offset"])[0] for entry in frame_entries
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        yield from batch.to_pylist()


def _format_record(capture: dict[str, Any], date: str) -> bytes:
    payload = capture["payload"]
    url = capture["url"]
    original_id = capture["refers_to_record"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original_id else payload
    )
    uri = quote(url or "about:blank", safe=_URI_SAFE_CHARS)
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{capture['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if original_id else None,
        "WARC-Refers-To": f"<{original_id}>" if original_id else None,
        "Page-ID": capture["page_id"],
        # Preserve the raw URL if it is not a valid URI, JSON-encoded so it cannot break the header.
        "Page-URL": None if uri == url else json.dumps(url),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _format_header(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_record(frame: bytes, offset: int) -> tuple[dict[str, Any], int]:
    """Parse the record at ``offset`` and return it with the offset of the next record."""
    header_end = frame.index(_BLANK_LINE, offset)
    version, *lines = frame[offset:header_end].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"no record starts at offset {offset}")
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields["Content-Length"])
    payload_start = frame.index(_BLANK_LINE, block_start) + len(_BLANK_LINE)
    original_id = fields.get("WARC-Refers-To")
    url_json = fields.get("Page-URL")
    record = {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": json.loads(url_json) if url_json else fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to_record": original_id and original_id.strip("<>"),
        "payload": None if original_id else frame[payload_start:block_end],
    }
    return record, block_end + len(_BLANK_LINE)
