"""Incremental export from a stream of new specimens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from specimenflow.exports.rows import enrich_for_export, locate_unpulled_specimens
from specimenflow.exports.table import EXPORT_TABLE
from specimenflow.operators.joins import semi_join_with_pushdown
from specimenflow.plans import filters, joins
from specimenflow.rules import StockRules
from specimenflow.sources.inventory import Inventory
from specimenflow.sources.schemas import REQUIRED_COLUMNS
from specimenflow.storage.releases import Destination, DraftRelease
from specimenflow.storage.scratch import materialize
from specimenflow.streaming.job import StreamJob
from specimenflow.streaming.tables import AppendOnlyTable, KeyedTable

_TOP_ID_COLUMN = "top_specimen_id"


class ExportStream(StreamJob):
    """Export each specimen once both it and its top specimen have arrived, in either order.

    Any specimen may later be referenced as a top specimen, so the few columns needed for that join
    are retained for all of them. They are stored in a table because a stream-stream join would
    put all aliquots of a top specimen in one partition and could never evict its state.

    Top specimens and pending aliquots are sorted by top specimen id. Each batch reads only the
    relevant id ranges and appends its changes, so orphaned aliquots add no cost to later batches.
    """

    EXPORT = KeyedTable(EXPORT_TABLE, key=("inventory_id",))
    WAITING = KeyedTable(
        "waiting_specimens", sorted_by=_TOP_ID_COLUMN, key=("specimen_id",)
    )
    _TOPS = AppendOnlyTable("tops", sorted_by=_TOP_ID_COLUMN)

    def __init__(
        self,
        inventory: Inventory,
        destination: Destination,
        rules: StockRules = StockRules(),
    ) -> None:
        super().__init__(destination)
        self._inventory = inventory.load(set(joins.STOCK_TABLES) - {"specimens"})
        self._rules = rules

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*REQUIRED_COLUMNS["specimens"])

    def apply(self, batch: DataFrame, draft: DraftRelease) -> None:
        self._TOPS.append(draft, joins.select_top_specimens(batch))
        new_specimens = filters.keep_active(
            joins.select_specimens(batch), self._rules.active_status
        )
        candidates = new_specimens.dropna(subset=[_TOP_ID_COLUMN]).withColumn(
            "waited", lit(False)
        )
        if draft.previous:
            new_ids = batch.select("id")
            unblocked = self.WAITING.read_part(
                draft, lambda df: semi_join_with_pushdown(df, _TOP_ID_COLUMN, new_ids)
            )
            unblocked = materialize(unblocked, compact=True)
            candidates = candidates.union(unblocked.withColumn("waited", lit(True)))

        top_specimens = materialize(
            semi_join_with_pushdown(
                self._TOPS.read(draft),
                _TOP_ID_COLUMN,
                candidates.select(_TOP_ID_COLUMN),
            )
        )
        top_lookup = top_specimens.select(_TOP_ID_COLUMN, "has_top")
        joined = materialize(
            candidates.join(top_lookup, _TOP_ID_COLUMN, "left"), compact=True
        )
        self.WAITING.upsert(
            draft,
            joined.filter("has_top IS NULL").select(*new_specimens.columns),
            deleted=joined.filter("waited").select("specimen_id", _TOP_ID_COLUMN),
        )

        matched = filters.keep_with_top(joined).drop("has_top")
        positions = self._inventory["specimen_positions"]
        positions = semi_join_with_pushdown(
            positions, "specimen_id", matched.select("specimen_id")
        )
        inventory = self._inventory.replace(specimen_positions=positions)
        unpulled = locate_unpulled_specimens(matched, inventory, self._rules)
        # Join the top specimen's columns last to avoid shuffling a copy for every aliquot.
        enriched = unpulled.join(
            joins.join_top_visit(top_specimens, inventory), _TOP_ID_COLUMN
        )
        self.EXPORT.upsert(draft, enrich_for_export(enriched, inventory))
