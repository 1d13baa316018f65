import hashlib
import io
import struct

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import col

from specimenflow.llm import queries, sql
from specimenflow.llm.seekable import SeekableReader, SeekableWriter
from specimenflow.llm.warc import ArchiveSettings, WebArchive, write_archive
from tests.compare import count_rows, records
from tests.llm.corpora import assert_equals_sql, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
DUPLICATE_HTML = "é" * 50
# One URL and one payload embed fake WARC headers to check that the parser ignores them.
PAGES = [
    (9, "http://a.test/9", DUPLICATE_HTML),
    (4, "http://a.test/4", DUPLICATE_HTML),
    (None, "http://a.test/none", DUPLICATE_HTML),
    (5, "http://a.test/5", "x" * 99),
    (6, "http://a.test/6", "x" * 99),
    (7, None, None),
    (8, "", ""),
    (
        -1,
        "http://a.test/ü \r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (10, "http://a.test/long", generate_text(200_000, 0)),
    *((100 + n, f"http://b.test/{n}", generate_text(40, n)) for n in range(60)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "an archive 100%"
    pages = with_conflicting_columns(
        spark.createDataFrame(PAGES + PAGES[:2], PAGE_SCHEMA)
    )
    write_archive(
        pages, str(path), ArchiveSettings(frame_bytes=2000, bundle_bytes=10_000)
    )
    return path


def test_pages_round_trip_deduplicated_with_full_payloads(spark, folder):
    pages = WebArchive(spark, str(folder)).pages(html=col("payload").cast("string"))
    assert count_rows(pages.select("page_id", "url", "html")) == {
        (i, u, h or ""): 1 for i, u, h in PAGES
    }
    revisits = pages.filter("record_type = 'revisit' OR refers_to IS NOT NULL")
    assert set(count_rows(revisits.select("page_id", "refers_to"))) == {
        (9, 4),
        (None, 4),
    }


def test_fetches_individual_records_by_index(spark, folder):
    archive = WebArchive(spark, str(folder))
    assert archive.index.filter("frame > 0 AND offset > 0").count() > 0
    fetched = {
        r.page_id: r
        for r in records(archive.fetch(archive.index.filter("page_id % 3 = 0")))
    }
    assert set(fetched) == {i for i, _, _ in PAGES if i and i % 3 == 0}
    assert fetched[102].payload == generate_text(40, 2).encode()
    assert fetched[9].payload is None
    assert (
        fetched[9].payload_digest == hashlib.sha256(DUPLICATE_HTML.encode()).hexdigest()
    )


def test_bundles_are_readable_with_standard_zstd_reader(folder):
    bundles = [path.read_bytes() for path in folder.glob("bundles/*.warc.zst")]
    assert len(bundles) > 3
    record_count = 0
    for content in bundles:
        reader = zstandard.ZstdDecompressor().stream_reader(
            io.BytesIO(content), read_across_frames=True
        )
        decompressed = reader.read()
        frame_count, _, magic = struct.unpack("<IBI", content[-9:])
        sizes = list(struct.iter_unpack("<II", content[-9 - 8 * frame_count : -9]))
        assert magic == 0x8F92EAB1 and sum(size for _, size in sizes) == len(
            decompressed
        )
        assert decompressed.startswith(b"WARC/1.1\r\n")
        record_count += decompressed.count(b"\r\nWARC-Record-ID: <urn:uuid:")
    assert record_count == len(PAGES)


def test_corrupt_frame_raises_and_other_frames_remain_readable():
    writer = SeekableWriter(frame_bytes=1, level=3)
    for seed in range(3):
        writer.append(generate_text(50, seed).encode())
    # Simulate corruption by flipping a bit in the first frame.
    content = bytearray(writer.finish())
    content[40] ^= 1
    reader = SeekableReader(pa.BufferReader(content))
    assert reader.frame(2).decode() == generate_text(50, 2)
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(content[:-1]))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = write_archive(
        spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "archive")
    )
    assert archive.pages().isEmpty()


def test_archived_pages_matches_reference_sql(spark, sample_folder):
    result = queries.archived_pages(spark, sample_folder)
    assert_equals_sql(result, sample_folder, "pages", sql.ARCHIVED_PAGES)
