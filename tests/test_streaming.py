"""Streaming results must match batch results despite out-of-order input, crashes and replays."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from specimenflow import Inventory
from specimenflow.deletes.cascade import CHANGED_TABLES, plan_removals
from specimenflow.exports.rows import build_export_rows
from specimenflow.exports.sql import EXPORT_ROWS
from specimenflow.pulls import sql
from specimenflow.storage.releases import DraftRelease
from specimenflow.streaming.deletes import CascadeDeleteStream
from specimenflow.streaming.export import ExportStream
from specimenflow.streaming.intake import DailyIntakeStream, ProcessingSessionStream
from specimenflow.streaming.job import read_stream
from specimenflow.streaming.pulls import (
    BackorderStream,
    CohortPullStream,
    RequestPullStream,
)
from specimenflow.streaming.tables import AppendOnlyTable, KeyedTable
from tests import inventories
from tests.compare import (
    assert_equals_sql,
    count_rows,
    records,
    run_sql,
    create_df,
    read_table_records,
)
from tests.stops import Stopped


class StreamInputFolder:
    """A streaming source folder that receives a table's rows as Parquet files."""

    def __init__(self, spark, parent, table):
        self.table = table
        self.folder = parent / f"inbox-{table}"
        self.folder.mkdir()
        self.stream = read_stream(spark, str(self.folder), table)

    def deliver(self, rows):
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(inventories.to_arrow_table(self.table, rows), self.folder / name)


@pytest.fixture
def feed(spark, tmp_path, messy_folder, destination, monkeypatch):
    """Return a runner that streams each table's rows, randomly ordered, in two micro-batches.

    The first batch crashes once before and once after publishing. The runner creates a new job
    instance for every start and returns the latest release.
    """
    original_publish = DraftRelease.publish

    def crash_before_publish(draft, **metadata):
        raise Stopped

    def crash_after_publish(draft, **metadata):
        original_publish(draft, **metadata)
        raise Stopped

    def run(
        job_factory, *tables, combine=lambda stream: stream, after_batch=lambda: None
    ):
        sources = [StreamInputFolder(spark, tmp_path, table) for table in tables]
        stream = combine(*(source.stream for source in sources))
        for batch_id, crashes in enumerate(
            [[crash_before_publish, crash_after_publish], []]
        ):
            for source in sources:
                rows = [
                    vars(row) for row in read_table_records(messy_folder, source.table)
                ]
                random.Random(1).shuffle(rows)
                source.deliver(rows[batch_id::2])
            for crash in crashes:
                with monkeypatch.context() as patch:
                    patch.setattr(DraftRelease, "publish", crash)
                    with pytest.raises(StreamingQueryException, match="Stopped"):
                        job_factory(destination).catch_up(stream)
            job_factory(destination).catch_up(stream)
            after_batch()
        assert destination.latest().number == 2
        return destination.latest()

    return run


def test_requests_are_processed_exactly_once(feed, messy, messy_folder):
    release = feed(partial(RequestPullStream, messy), "pull_requests")
    pull_list_df = release.read("pull_list").drop("pick_no")
    assert_equals_sql(pull_list_df, messy_folder, sql.PLASMA_REQUEST_PULL)
    for status in ("unmatched", "rejected"):
        expected_sql = (
            f"SELECT request_id FROM ({sql.PLASMA_SHORTFALL}) WHERE status = '{status}'"
        )
        assert_equals_sql(
            release.read(status).select("request_id"), messy_folder, expected_sql
        )


def test_cohort_patients_are_processed_exactly_once(feed, messy, messy_folder):
    release = feed(partial(CohortPullStream, messy), "pull_patients")
    expected_sql = f"SELECT * EXCLUDE (line_no) FROM ({sql.COHORT_PULL})"
    assert_equals_sql(release.read("pull_list"), messy_folder, expected_sql)


def test_backorders_are_filled_regardless_of_arrival_order(feed, messy, messy_folder):
    tables = ("pull_requests", "specimen_positions")
    release = feed(
        partial(BackorderStream, messy), *tables, combine=BackorderStream.combine
    )
    barcodes_by_request = defaultdict(list)
    serum_sql = f"{sql.WITH_PULLS} FROM matches WHERE mode = 'serum' ORDER BY pick_no"
    for match in records(run_sql(messy_folder, serum_sql)):
        barcodes_by_request[match.request_id].append(match.inventory_id)
    expected = Counter()
    for request in records(run_sql(messy_folder, sql.PARSED_REQUESTS)):
        barcodes = barcodes_by_request[request.request_id]
        status = (
            "matched" if barcodes else "open" if request.request_date else "bad_date"
        )
        expected[
            request.request_id, status, len(barcodes), next(iter(barcodes), None)
        ] += 1
    assert count_rows(release.read("request_fill")) == expected


def test_each_delete_batch_publishes_consistent_tables(
    spark, feed, messy, destination, tmp_path
):
    def assert_matches_batch_job():
        keys_df = spark.read.parquet(str(tmp_path / "inbox-delete_keys"))
        removals = count_rows(
            plan_removals(messy, keys_df, all_dispatches=True).drop("seq")
        )
        assert count_rows(destination.latest().read("removals")) == removals
        current = Inventory.open(spark, destination.folder)
        for table in CHANGED_TABLES:
            expected = Counter(
                row
                for row in count_rows(messy[table])
                if (table, row[0]) not in removals
            )
            assert count_rows(current[table]) == expected
        assert build_export_rows(current).join(keys_df, "inventory_id").isEmpty()

    feed(
        partial(CascadeDeleteStream, messy),
        "delete_keys",
        after_batch=assert_matches_batch_job,
    )


def test_aliquots_are_buffered_until_top_specimen_arrives(feed, messy, messy_folder):
    release = feed(partial(ExportStream, messy), "specimens")
    assert_equals_sql(release.read("specimen_webtable"), messy_folder, EXPORT_ROWS)
    orphans_sql = """SELECT id AS specimen_id FROM specimens WHERE activity_status_id = 1
                 AND top_specimen_id NOT IN (SELECT id FROM specimens)"""
    pending_df = release.read("waiting_specimens")
    assert_equals_sql(pending_df.select("specimen_id"), messy_folder, orphans_sql)


def test_late_rows_update_daily_aggregates(feed, messy, messy_folder):
    release = feed(DailyIntakeStream, "specimens")
    rows_by_centre_day = defaultdict(list)
    for row in read_table_records(messy_folder, "specimens"):
        if row.created_at:
            rows_by_centre_day[row.current_center_id, row.created_at.date()].append(row)
    expected = Counter()
    for group_key, rows in rows_by_centre_day.items():
        quantities = [row.quantity for row in rows if row.quantity is not None]
        top_count = sum(row.top_specimen_id == row.id for row in rows)
        expected[
            (*group_key, len(rows), top_count, sum(quantities) if quantities else None)
        ] += 1
    assert count_rows(release.read("daily_intake")) == expected
    undated_df = messy["specimens"].filter("created_at IS NULL")
    assert count_rows(release.read("undated_specimens")) == count_rows(undated_df)


def test_sessions_match_reference_sessionization(feed, messy_folder):
    release = feed(ProcessingSessionStream, "specimens")
    aliquots = [
        (row.current_center_id, row.created_at, row.parent_specimen_id)
        for row in read_table_records(messy_folder, "specimens")
    ]
    sessions = []
    for centre, time, parent in sorted(row for row in aliquots if None not in row):
        last = sessions[-1] if sessions else None
        if not last or last[0] != centre or time - last[1][-1] > timedelta(minutes=30):
            sessions.append((centre, [], set()))
        sessions[-1][1].append(time)
        sessions[-1][2].add(parent)
    assert count_rows(release.read("sessions")) == Counter(
        (centre, times[0], times[-1], len(times), len(parents))
        for centre, times, parents in sessions
    )


def test_late_row_merges_two_sessions(spark, tmp_path, destination):
    def make_aliquot(minute, parent_id):
        created_at = datetime(2020, 1, 1, 9) + timedelta(minutes=minute)
        return {
            "current_center_id": 1,
            "created_at": created_at,
            "parent_specimen_id": parent_id,
        }

    job = ProcessingSessionStream(destination)
    source = StreamInputFolder(spark, tmp_path, "specimens")
    source.deliver([make_aliquot(0, 7), make_aliquot(60, 7)])
    job.catch_up(source.stream)
    assert job.read(job.SESSIONS).count() == 2
    source.deliver([make_aliquot(30, 8)])
    job.catch_up(source.stream)
    merged = (1, datetime(2020, 1, 1, 9), datetime(2020, 1, 1, 10), 3, 2)
    assert list(count_rows(job.read(job.SESSIONS))) == [merged]


def count_shuffled_rows(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def count_shuffled_or_written_rows(action):
    counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, path):
        df = writer._df
        counts.append(len(df.collect()))
        counts.append(count_shuffled_rows(df._jdf.queryExecution().executedPlan()))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", count_and_write):
        action()
    return sum(counts)


@pytest.mark.parametrize("kind", ["export", "sessions", "delete"])
def test_small_batch_does_not_shuffle_or_rewrite_history(
    spark, tmp_path, destination, kind
):
    def make_specimen(n):
        top_id = n if n % 2 else -n
        created_at = datetime(2020, 1, 1) + timedelta(hours=5 * n)
        return (
            n,
            f"S{n}",
            top_id,
            inventories.SERUM,
            10,
            1,
            1,
            created_at,
            None,
            top_id,
        )

    tables = inventories.CLINIC_INVENTORY | {
        "specimens": [make_specimen(n) for n in range(1, 5000)],
        "specimen_positions": [(n, 2, "A1") for n in range(1, 5000)],
        "dispatch_specimens": [(n, 1, n) for n in range(1, 5000)],
    }
    inventory = Inventory.open(spark, inventories.write(tmp_path / "source", tables))
    job = {
        "export": ExportStream(inventory, destination),
        "sessions": ProcessingSessionStream(destination),
        "delete": CascadeDeleteStream(inventory, destination),
    }[kind]
    large_batch_df, small_batch_df = (
        job.prepare(inventory["specimens"].filter(f"id {op} 4995"))
        for op in ("<", ">=")
    )
    job.process(large_batch_df, 0)
    assert (
        0 < count_shuffled_or_written_rows(lambda: job.process(small_batch_df, 1)) < 500
    )


def test_compaction_preserves_rows_and_latest_versions(spark, destination):
    log_table = AppendOnlyTable("log", fan_in=2)
    keyed_table = KeyedTable("keyed", fan_in=2, key=("k",))
    folder_counts = []
    for batch in range(6):
        draft = destination.begin()
        draft.outputs.update(draft.previous.outputs if draft.previous else {})
        batch_df = create_df(spark, [(batch % 4, batch)], "k v")
        log_table.append(draft, batch_df)
        keyed_table.upsert(
            draft, batch_df, create_df(spark, [(2,)], "k") if batch == 4 else None
        )
        release = draft.publish()
        folder_counts.append(len(release.outputs["keyed"].paths))
    assert folder_counts == [1, 1, 2, 1, 2, 2]
    assert count_rows(log_table.read(release)) == Counter(
        (batch % 4, batch) for batch in range(6)
    )
    assert sorted(count_rows(keyed_table.read(release))) == [(0, 4), (1, 5), (3, 3)]
