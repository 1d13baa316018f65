"""Streaming pull jobs driven by new requests, cohort members and stored specimens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from specimenflow.operators.tables import union_all
from specimenflow.plans import filters, joins
from specimenflow.plans.stock import select_pull_list_columns, get_drawn_specimens
from specimenflow.pulls import matching
from specimenflow.pulls.cohort import cohort_candidates, select_earliest_per_visit
from specimenflow.rules import COHORT_TYPES, PLASMA, SERUM, PullMode, RequestRules
from specimenflow.sources.inventory import Inventory
from specimenflow.storage.releases import Destination, DraftRelease
from specimenflow.storage.scratch import materialize
from specimenflow.streaming.job import StreamJob
from specimenflow.streaming.tables import AppendOnlyTable, KeyedTable


class RequestPullStream(StreamJob):
    """Match a stream of ``pull_requests`` against a stock snapshot taken at job creation."""

    PULL_LIST = AppendOnlyTable("pull_list")
    UNMATCHED = AppendOnlyTable("unmatched")
    REJECTED = AppendOnlyTable("rejected")

    def __init__(
        self,
        inventory: Inventory,
        destination: Destination,
        mode: PullMode = PLASMA,
        rules: RequestRules = RequestRules(),
    ) -> None:
        super().__init__(destination)
        self._mode, self._rules = mode, rules
        self._stock = matching.assign_slots(
            matching.get_eligible_stock(inventory, [mode], rules)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return matching.parse_requests(stream, [self._mode], self._rules)

    def apply(self, batch: DataFrame, draft: DraftRelease) -> None:
        stock = filters.filter_listed_patients(self._stock, batch)
        pull = matching.RequestPull(batch, stock, self._rules)
        outputs = {
            self.PULL_LIST: pull.pull_list(),
            self.UNMATCHED: pull.unmatched(),
            self.REJECTED: pull.rejected(),
        }
        draft.for_each(
            outputs, lambda table: table.append(draft, outputs[table].drop("mode"))
        )


class CohortPullStream(StreamJob):
    """Append to the cohort pull list from a stream of ``pull_patients``, once per patient."""

    PULL_LIST = AppendOnlyTable("pull_list")

    def __init__(
        self,
        inventory: Inventory,
        destination: Destination,
        types: Sequence[str] = COHORT_TYPES,
    ) -> None:
        super().__init__(destination)
        earliest_specimens = select_earliest_per_visit(
            cohort_candidates(inventory, None, types)
        )
        self._picks = materialize(select_pull_list_columns(earliest_specimens))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Deduplicate patients across batches and restarts using Spark's state store."""
        return stream.select("pnumber").dropna().dropDuplicates(["pnumber"])

    def apply(self, batch: DataFrame, draft: DraftRelease) -> None:
        self.PULL_LIST.append(draft, filters.filter_listed_patients(self._picks, batch))


class BackorderStream(StreamJob):
    """Track requests and update their fulfilment status as specimens are stored.

    The input is the union of two streams, built by ``combine``. Stored specimens are pre-aggregated
    to a count and the first specimen per patient and day, so request-specimen pairs are never
    materialized.
    """

    FILL = KeyedTable("request_fill", key=("request_id",))
    _REQUESTS = AppendOnlyTable("requests")
    _STOCK_DAYS = AppendOnlyTable("stock_days")

    def __init__(
        self,
        inventory: Inventory,
        destination: Destination,
        mode: PullMode = SERUM,
        rules: RequestRules = RequestRules(),
    ) -> None:
        super().__init__(destination)
        self._mode, self._rules = mode, rules
        self._containers = filters.exclude_label_prefix(
            joins.select_containers(inventory),
            rules.excluded_prefix,
            rules.allowed_labels,
        )
        eligible_specimens = matching.assign_pull_modes(
            get_drawn_specimens(inventory, rules.active_status), [mode], rules
        )
        self._specimens = materialize(
            eligible_specimens.select(
                "mode", "pnumber", "day", *matching.PULL_ORDER, "inventory_id"
            )
        )

    @staticmethod
    def combine(requests: DataFrame, positions: DataFrame) -> DataFrame:
        """Union the ``pull_requests`` and ``specimen_positions`` streams to share a checkpoint."""
        return union_all([requests, positions])

    def apply(self, batch: DataFrame, draft: DraftRelease) -> None:
        requests = batch.filter("request_id IS NOT NULL")
        requests = matching.parse_requests(requests, [self._mode], self._rules)
        request_columns = ["request_id", "mode", "pnumber", "request_date"]
        new_requests = self._REQUESTS.append(draft, requests.select(request_columns))
        new_stock = batch.join(self._specimens, "specimen_id").join(
            self._containers, "container_id"
        )
        first_specimen = F.min(struct(*matching.PULL_ORDER, "inventory_id")).alias(
            "first"
        )
        new_daily_stock = self._STOCK_DAYS.append(
            draft, matching.aggregate_stock_by_day(new_stock, first_specimen)
        )

        tolerance = self._rules.tolerance_days
        # Filter the state tables to this batch's patients so that only their rows are shuffled.
        patients = new_requests.select("pnumber").union(
            new_daily_stock.select("pnumber")
        )
        patient_requests = filters.filter_listed_patients(
            self._REQUESTS.read(draft), patients
        )
        daily_stock = filters.filter_listed_patients(
            self._STOCK_DAYS.read(draft), patients
        )
        restocked_requests = matching.match_days(
            patient_requests, new_daily_stock, tolerance, "left_semi"
        ).select(request_columns)
        changed_requests = new_requests.union(restocked_requests).distinct()
        status = (
            when(isnull("request_date"), "bad_date")
            .when(isnull("matches"), "open")
            .otherwise("matched")
        )
        status_updates = (
            matching.match_days(changed_requests, daily_stock, tolerance, "left")
            .groupBy("request_id", "request_date")
            .agg(F.sum("stocked").alias("matches"), F.min("first").alias("first"))
            .select(
                "request_id",
                status.alias("status"),
                coalesce("matches", lit(0)).alias("match_count"),
                col("first.inventory_id").alias("first_inventory_id"),
            )
        )
        self.FILL.upsert(draft, status_updates)
