"""DuckDB reference queries that the tests use to verify the delete jobs."""

from specimenflow.pulls.sql import WITH_PULLS

WITH_DELETE = """
WITH doomed AS (
    SELECT s.id AS specimen_id, s.collection_event_id, min(seq) AS seq,
           (SELECT min(dispatch_id) FROM dispatch_specimens WHERE specimen_id = s.id) AS tested_id
    FROM specimens s JOIN delete_keys USING (inventory_id)
    GROUP BY s.id, s.collection_event_id
), emptied_dispatches AS (
    SELECT dispatch_id, count(*) AS links, max(seq) AS seq,
           last(tested_id ORDER BY seq) = dispatch_id AS tested
    FROM dispatch_specimens LEFT JOIN doomed USING (specimen_id)
    WHERE dispatch_id IN (SELECT id FROM dispatches)
    GROUP BY dispatch_id
    HAVING count(seq) = count(*)
), emptied_visits AS (
    SELECT s.collection_event_id, max(seq) AS seq
    FROM specimens s LEFT JOIN doomed ON specimen_id = s.id
    WHERE s.collection_event_id IN (SELECT id FROM collection_events)
    GROUP BY s.collection_event_id
    HAVING count(seq) = count(*)
), removals AS (
    SELECT 'specimens' AS table_name, specimen_id AS id, seq FROM doomed
    UNION ALL
    SELECT 'dispatch_specimens', id, seq FROM dispatch_specimens JOIN doomed USING (specimen_id)
    UNION ALL
    SELECT 'dispatches', dispatch_id, seq FROM emptied_dispatches WHERE tested
    UNION ALL
    SELECT 'event_attrs', id, seq FROM event_attrs JOIN emptied_visits USING (collection_event_id)
    UNION ALL
    SELECT 'collection_events', collection_event_id, seq FROM emptied_visits
)
"""

CASCADE_DELETE = f"{WITH_DELETE} SELECT * FROM removals"

CASCADE_DELETE_LOG = f"""
{WITH_DELETE}
SELECT seq, inventory_id, count(id) > 0 AS found,
       count(*) FILTER (table_name = 'specimens') AS pointers_cleared,
       count(*) FILTER (table_name = 'dispatch_specimens') AS links_deleted,
       count(*) FILTER (table_name = 'specimens') AS specimens_deleted,
       count(*) FILTER (table_name = 'dispatches') AS dispatches_deleted,
       count(*) FILTER (table_name = 'event_attrs') AS attrs_deleted,
       count(*) FILTER (table_name = 'collection_events') AS events_deleted
FROM delete_keys LEFT JOIN removals USING (seq)
GROUP BY seq, inventory_id
"""

CASCADE_DELETE_ALL_DISPATCHES = f"""
{WITH_DELETE}
SELECT dispatch_id, links AS links_deleted, NOT tested AS left_by_default FROM emptied_dispatches
"""

DELETE_ARCHIVE_RESTORE = f"""
{WITH_DELETE}, sizes (table_name, size) AS (
    SELECT 'specimens', count(*) FROM specimens
    UNION ALL SELECT 'dispatch_specimens', count(*) FROM dispatch_specimens
    UNION ALL SELECT 'dispatches', count(*) FROM dispatches
    UNION ALL SELECT 'event_attrs', count(*) FROM event_attrs
    UNION ALL SELECT 'collection_events', count(*) FROM collection_events
)
SELECT table_name, count(id) AS rows_archived, size - count(id) AS rows_after_delete,
       size AS rows_after_restore
FROM sizes LEFT JOIN removals USING (table_name)
GROUP BY table_name, size
"""

REMAINING_SPECIMENS = (
    "SELECT * FROM specimens ANTI JOIN delete_keys USING (inventory_id)"
)

SPECIMENS_WITH_TOPS_CLEARED = """
SELECT * REPLACE (
    IF(inventory_id IN (SELECT inventory_id FROM delete_keys), NULL, top_specimen_id)
    AS top_specimen_id)
FROM specimens
"""

CLEAR_TOP_POINTERS = f"""
SELECT id, inventory_id, top_specimen_id FROM ({SPECIMENS_WITH_TOPS_CLEARED})
"""

DELETE_KEY_LOOKUP = f"""
{WITH_DELETE}
SELECT seq, inventory_id,
       CASE WHEN d.specimen_id IS NOT NULL THEN 'found'
            WHEN inventory_id IN (SELECT inventory_id FROM specimens) THEN 'repeat'
            ELSE 'unknown' END AS outcome,
       d.specimen_id, v.id AS collection_event_id,
       CASE WHEN d.specimen_id IS NOT NULL THEN (
           SELECT count(DISTINCT dispatch_id) FROM dispatch_specimens l
           WHERE l.specimen_id = d.specimen_id) END AS dispatch_count,
       tested_id AS first_dispatch_id
FROM delete_keys
LEFT JOIN doomed d USING (seq)
LEFT JOIN collection_events v ON v.id = d.collection_event_id
"""

DELETE_DANGLING_REFERENCES = f"""
{WITH_DELETE}, remaining AS ({REMAINING_SPECIMENS})
SELECT 'specimens.top_specimen_id' AS reference, id AS row_id, top_specimen_id AS removed_id
FROM remaining WHERE top_specimen_id IN (SELECT specimen_id FROM doomed)
UNION ALL
SELECT 'specimens.parent_specimen_id', id, parent_specimen_id
FROM remaining WHERE parent_specimen_id IN (SELECT specimen_id FROM doomed)
UNION ALL
SELECT 'specimens.original_collection_event_id', id, original_collection_event_id
FROM remaining
WHERE original_collection_event_id IN (SELECT collection_event_id FROM emptied_visits)
UNION ALL
SELECT 'specimen_positions.specimen_id', specimen_id, specimen_id
FROM specimen_positions SEMI JOIN doomed USING (specimen_id)
"""

DELETE_PULL_CONFLICTS = f"""
{WITH_PULLS}, turns AS (
    SELECT *,
           (SELECT min(seq) FROM delete_keys k WHERE k.inventory_id = p.inventory_id) AS own,
           (SELECT min(seq) FROM delete_keys k WHERE k.inventory_id = p.top_inventory_id) AS top
    FROM pulled p
)
SELECT inventory_id, pull, IF(own IS NULL, 'top_deleted', 'deleted') AS cause,
       coalesce(own, top) AS seq, times_listed
FROM turns
WHERE own IS NOT NULL OR top IS NOT NULL
"""
