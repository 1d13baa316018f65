"""Activity metrics per centre, aggregated from the stream of new specimens."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    size,
    struct,
    to_date,
)

from specimenflow.functions.times import time_bucket
from specimenflow.operators.intervals import add_chain_start
from specimenflow.operators.joins import (
    join_group_summary,
    semi_join_with_pushdown,
    spread,
)
from specimenflow.operators.tables import union_all
from specimenflow.storage.releases import Destination, DraftRelease
from specimenflow.storage.scratch import materialize
from specimenflow.streaming.job import StreamJob
from specimenflow.streaming.tables import AppendOnlyTable, KeyedTable


class DailyIntakeStream(StreamJob):
    """Maintain totals of new specimens per centre and day. Late rows count towards their event date.

    The totals are a streaming aggregation with one state row per centre and day. Specimens with a
    null ``created_at`` are quarantined unchanged in a separate table.
    """

    TOTALS = KeyedTable("daily_intake", key=("center_id", "intake_date"))
    UNDATED = AppendOnlyTable("undated_specimens")

    def prepare(self, stream: DataFrame) -> DataFrame:
        totals = (
            stream.filter("created_at IS NOT NULL")
            .groupBy(
                col("current_center_id").alias("center_id"),
                to_date("created_at").alias("intake_date"),
            )
            .agg(
                count("*").alias("specimen_count"),
                count_if(col("top_specimen_id") == col("id")).alias("top_count"),
                F.sum("quantity").alias("total_quantity"),
            )
        )
        undated = stream.filter("created_at IS NULL").select(
            struct("*").alias("undated")
        )
        return union_all([totals, undated])

    def apply(self, batch: DataFrame, draft: DraftRelease) -> None:
        self.TOTALS.upsert(draft, batch.filter("undated IS NULL").drop("undated"))
        self.UNDATED.append(
            draft, batch.filter("undated IS NOT NULL").select("undated.*")
        )


class ProcessingSessionStream(StreamJob):
    """Sessionize each centre's aliquots, splitting on inactivity longer than ``gap``.

    Events are bucketed into periods of length ``gap``. All aliquots in a period belong to the same
    session, so sessions are built from one interval per period, regardless of volume. A late row
    can bridge existing sessions, which are then merged and reaggregated. Only sessions close in
    time to the batch's rows are read back and merged.
    """

    SESSIONS = KeyedTable("sessions", key=("center_id", "started_at"))
    _ACTIVITY = AppendOnlyTable("activity", sorted_by="period")

    def __init__(
        self, destination: Destination, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(destination)
        if gap < timedelta(seconds=1):
            raise ValueError(f"the gap must be at least a second: {gap}")
        self._gap = gap

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            "current_center_id AS center_id", "parent_specimen_id", "created_at"
        ).dropna()

    def apply(self, batch: DataFrame, draft: DraftRelease) -> None:
        period = self._period("created_at").alias("period")
        activity = batch.groupBy("center_id", period, "parent_specimen_id").agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            count("*").alias("aliquots"),
        )
        intervals = (
            self._ACTIVITY.append(draft, activity)
            .groupBy("center_id", "period")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
            )
        )
        if draft.previous:
            nearby_sessions = self.SESSIONS.read_part(
                draft.previous, partial(self._near, intervals)
            )
            intervals = union_all([intervals, nearby_sessions])
        window_end = col("ended_at") + lit(self._gap)
        sessionized = materialize(
            add_chain_start(
                intervals, "session", ["center_id"], "started_at", window_end
            )
        )

        # Intervals with a null period are sessions from previous batches.
        superseded_sessions = sessionized.filter(
            "period IS NULL AND started_at != session"
        )
        changed_sessions = materialize(
            sessionized.groupBy("center_id", col("session").alias("started_at"))
            .agg(
                F.max("ended_at").alias("ended_at"), count("period").alias("new_spans")
            )
            .filter("new_spans > 0")
        )
        sessions = self._counted(changed_sessions, self._ACTIVITY.read(draft))
        self.SESSIONS.upsert(
            draft, sessions, superseded_sessions.select(*self.SESSIONS.key, "ended_at")
        )

    def _near(self, intervals: DataFrame, sessions: DataFrame) -> DataFrame:
        """Return sessions that share a centre and day with any interval padded by the gap."""

        def explode_days(df: DataFrame, padding: timedelta) -> DataFrame:
            start = col("started_at") - lit(padding)
            end = col("ended_at") + lit(padding)
            return df.withColumn("day", explode(sequence(to_date(start), to_date(end))))

        affected_days = (
            explode_days(intervals, self._gap).select("center_id", "day").distinct()
        )
        matched = explode_days(sessions, timedelta(0)).join(
            affected_days, affected_days.columns, "left_semi"
        )
        return matched.drop("day").distinct()

    def _counted(self, sessions: DataFrame, activity: DataFrame) -> DataFrame:
        periods = sequence(self._period("started_at"), self._period("ended_at"))
        session_periods = spread(sessions, size(periods)).withColumn(
            "period", explode(periods)
        )
        # The time range bounds the number of distinct periods, so the filter can be pushed down
        # to skip historical activity at scan time.
        counts = semi_join_with_pushdown(
            activity, "period", sessions.select(explode(periods))
        )
        counts = counts.drop("started_at", "ended_at")
        return (
            join_group_summary(
                counts, session_periods, ["center_id", "period"], "inner"
            )
            .groupBy("center_id", "started_at", "ended_at")
            .agg(
                F.sum("aliquots").alias("aliquot_count"),
                count_distinct("parent_specimen_id").alias("parent_count"),
            )
        )

    def _period(self, timestamp_column: str) -> Column:
        return time_bucket(col(timestamp_column), int(self._gap.total_seconds()))
