"""Jobs that publish an updated inventory: delete, restore and withdraw.

Each release also references the unchanged tables, so calling ``Inventory.open`` on the
destination returns the complete updated inventory.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from specimenflow.deletes.audit_trail import delete_log, delete_totals
from specimenflow.deletes.cascade import (
    CHANGED_TABLES,
    nullify_top_references,
    get_remaining_rows,
    listed_specimens,
    plan_removals,
    get_removed_rows,
)
from specimenflow.operators.tables import checksum
from specimenflow.sources.inventory import Inventory
from specimenflow.sources.keys import Keys, delete_key_table
from specimenflow.sources.schemas import key_column
from specimenflow.storage.releases import Destination, DraftRelease, Release, run_key
from specimenflow.storage.scratch import discarding_intermediates

log = logging.getLogger(__name__)

REMOVALS = "removals"
DELETE_LOG = "delete_log"
DELETE_TOTALS = "delete_totals"


class RestoreMismatchError(RuntimeError):
    """Raised when a restored table does not match its expected state."""


def archive_name(table: str) -> str:
    """Return the name of the output that archives the rows deleted from ``table``."""
    return f"archive/{table}"


def run_cascade_delete(
    inventory: Inventory,
    keys: Keys,
    destination: Destination,
    *,
    all_dispatches: bool = False,
    archive: bool = False,
) -> Release:
    """Delete specimens by barcode, cascading to their links and any emptied dispatches and visits.

    Publishes the five changed tables in one release with ``removals``, ``delete_log`` and
    ``delete_totals``. The totals are also stored in the release's ``facts``. ``all_dispatches``
    removes every emptied dispatch, not only each specimen's first. ``archive`` saves the deleted
    rows for ``run_restore``. Positions and descendants are not deleted, which may leave dangling
    references.

    The job is idempotent: a rerun with the same arguments writes only the missing outputs, and is
    a no-op once the release is published.
    """
    keys = delete_key_table(inventory.spark, keys)
    inventory.load(CHANGED_TABLES)
    fingerprint = inventory.replace(delete_keys=keys).fingerprint(
        [*CHANGED_TABLES, "delete_keys"]
    )
    draft = destination.begin(
        inputs=inventory.paths.values(),
        run_key=run_key("cascade_delete", fingerprint, all_dispatches, archive),
    )
    if draft.already_published:
        return draft.previous

    removals = write_removals(draft, inventory, keys, all_dispatches)
    if archive:
        removed_rows = get_removed_rows(inventory, removals)
        draft.write_all({archive_name(table): df for table, df in removed_rows.items()})
    draft.write_all(
        {
            **get_remaining_rows(inventory, removals),
            DELETE_LOG: delete_log(keys, removals),
        }
    )
    inventory.carry_over(draft)
    return _publish_with_totals(draft)


def run_delete_rehearsal(
    inventory: Inventory,
    keys: Keys,
    destination: Destination,
    *,
    all_dispatches: bool = False,
) -> Release:
    """Dry-run a delete, publishing only ``delete_log`` and ``delete_totals``."""
    keys = delete_key_table(inventory.spark, keys)
    draft = destination.begin(inputs=inventory.paths.values())
    draft.write(
        DELETE_LOG, delete_log(keys, plan_removals(inventory, keys, all_dispatches))
    )
    return _publish_with_totals(draft)


def write_removals(
    draft: DraftRelease,
    inventory: Inventory,
    keys: DataFrame,
    all_dispatches: bool = False,
) -> DataFrame:
    """Write and return the removals, reusing the output of a previous attempt if present."""
    if not draft.has(REMOVALS):
        with discarding_intermediates(draft.spark):
            draft.write(REMOVALS, plan_removals(inventory, keys, all_dispatches))
    return draft.read(REMOVALS)


def run_restore(
    inventory: Inventory,
    delete_release: Release,
    destination: Destination,
    expected: Inventory | None = None,
) -> Release:
    """Undo a delete by merging its archive into ``inventory``.

    An archived row is inserted only if its key is not already in the table, so the restore is
    idempotent. If ``expected`` is given, nothing is published unless each restored table matches
    it by checksum.
    """
    tables = [
        table
        for table in delete_release.outputs
        if archive_name(table) in delete_release.outputs
    ]
    if not tables:
        raise ValueError("this delete was run without an archive")
    draft = destination.begin(inputs=inventory.paths.values())
    inventory.load(tables)

    def restore_table(table: str) -> DataFrame:
        df, key = inventory[table], key_column(table)
        missing_rows = delete_release.read(archive_name(table)).join(
            df.select(key), key, "left_anti"
        )
        return df.unionByName(missing_rows)

    draft.write_all({table: restore_table(table) for table in tables})
    if expected is not None:
        draft.for_each(tables, partial(_verify_restored_table, draft, expected))
    inventory.carry_over(draft)
    return draft.publish()


def run_clear_top_pointers(
    inventory: Inventory, keys: Keys, destination: Destination
) -> Release:
    """Withdraw specimens from exports and pulls by setting their ``top_specimen_id`` to null.

    No rows are deleted and nothing else changes. The number of matched specimens is stored in the
    release's ``facts`` as ``listed_specimens``.
    """
    keys = delete_key_table(inventory.spark, keys)
    draft = destination.begin(inputs=inventory.paths.values())
    specimens = inventory["specimens"]
    draft.write("specimens", nullify_top_references(specimens, keys))
    inventory.carry_over(draft)
    matched_count = listed_specimens(specimens, keys).count()
    log.info("cleared the top pointers of %d specimens", matched_count)
    return draft.publish(listed_specimens=matched_count)


def _publish_with_totals(draft: DraftRelease) -> Release:
    draft.write(DELETE_TOTALS, delete_totals(draft.read(DELETE_LOG)))
    # Safe to collect: there is only one row per step.
    totals = {row.step: row.row_count for row in draft.read(DELETE_TOTALS).collect()}
    log.info("cascade delete: %s", totals)
    return draft.publish(**totals)


def _verify_restored_table(
    draft: DraftRelease, expected: Inventory, table: str
) -> None:
    if checksum(draft.read(table)) != checksum(expected[table]):
        raise RestoreMismatchError(
            f"the restored {table} differ from the expected rows"
        )
