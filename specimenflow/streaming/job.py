"""Exactly-once micro-batch processing for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from specimenflow.sources.schemas import declared_schema
from specimenflow.storage.releases import Destination, DraftRelease
from specimenflow.storage.scratch import discarding_intermediates, materialize
from specimenflow.streaming.tables import AppendOnlyTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_stream(
    spark: SparkSession, folder: str, table: str, **options: Any
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's declared schema."""
    return (
        spark.readStream.schema(declared_schema(table))
        .options(**options)
        .parquet(folder)
    )


class StreamJob(ABC):
    """Base class for jobs that publish one release per micro-batch.

    All tables in a batch, including the job's state tables, are committed atomically. Each release
    records its batch id, which makes replays after a restart idempotent.
    """

    def __init__(self, destination: Destination) -> None:
        self.destination = destination

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to ``apply``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, draft: DraftRelease) -> None:
        """Apply a micro-batch to the draft, which starts with the previous batch's tables."""

    def start(
        self, stream: DataFrame, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume the query. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        Spark commits every state store partition in every batch, so ``state_partitions`` should be
        far lower than the usual shuffle partition count. It defaults to one per core and cannot
        be changed after the first start.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        # The query copies the session config at startup.
        spark = stream.sparkSession
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            state_partitions or spark.sparkContext.defaultParallelism,
        )
        try:
            return writer.start(
                checkpointLocation=str(self.destination.folder / "_checkpoint")
            )
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)

    def catch_up(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, state_partitions, availableNow=True).awaitTermination()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply and publish a micro-batch, unless it is a replay of the last published batch."""
        draft = self.destination.begin()
        last_batch_id = draft.previous.facts["batch_id"] if draft.previous else -1
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"batch {last_batch_id} is published, but the checkpoint is at {batch_id}"
            )
        with discarding_intermediates(draft.spark):
            # Stateful operators must run even for a replay. Moving the batch to the job's session
            # also enables adaptive query execution for its joins, which streaming sessions disable.
            materialized_batch = materialize(batch, draft.spark, compact=True)
            if batch_id > last_batch_id:
                draft.outputs.update(draft.previous.outputs if draft.previous else {})
                self.apply(materialized_batch, draft)
                draft.publish(batch_id=batch_id)

    def read(self, table: AppendOnlyTable) -> DataFrame:
        """Read one of the job's tables as of the last published batch."""
        release = self.destination.latest()
        if release is None:
            raise LookupError(
                f"no batch has been published to {self.destination.folder}"
            )
        return table.read(release)
