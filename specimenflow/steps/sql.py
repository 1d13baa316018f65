"""DuckDB reference queries that the tests use to verify the individual steps."""

from specimenflow.deletes import sql as deletes
from specimenflow.exports.sql import EXPORT_ROWS
from specimenflow.pulls import sql as pulls
from specimenflow.reports.sql import VISIT_SPECIMEN_COUNTS

JOIN_TOP_SPECIMEN = """
SELECT s.id AS specimen_id, t.id = s.top_specimen_id AS has_top,
       t.inventory_id AS top_inventory_id, t.created_at AS date_drawn
FROM specimens s LEFT JOIN specimens t ON t.id = s.top_specimen_id
"""

JOIN_TYPE_AND_CENTER = """
SELECT s.id AS specimen_id, ty.name AS type_name, ty.name_short AS specimen_type,
       ce.name_short AS centre
FROM specimens s
JOIN code_lists ty ON ty.kind = 'specimen_type' AND ty.id = s.specimen_type_id
JOIN code_lists ce ON ce.kind = 'center' AND ce.id = s.current_center_id
"""

JOIN_OWN_VISIT = """
SELECT s.id AS specimen_id, visit_number, pnumber, name_short AS study
FROM specimens s
JOIN collection_events v ON v.id = s.collection_event_id
JOIN patients p ON p.id = v.patient_id
JOIN code_lists st ON st.kind = 'study' AND st.id = p.study_id
"""

JOIN_TOP_VISIT = f"""
SELECT s.id AS specimen_id, visit_number, pnumber, study
FROM specimens s JOIN ({JOIN_OWN_VISIT}) t ON t.specimen_id = s.top_specimen_id
"""

JOIN_STORAGE_POSITION = """
SELECT s.id AS specimen_id, c.id AS container_id, label AS container_label, position_string
FROM specimens s
LEFT JOIN (specimen_positions pos JOIN containers c ON c.id = pos.container_id)
  ON pos.specimen_id = s.id
"""

JOIN_TOP_CONTAINER = """
SELECT c.top_container_id, c.id AS container_id, c.label AS container_label,
       name_short AS top_container_type
FROM containers c
LEFT JOIN containers tc ON tc.id = c.top_container_id
LEFT JOIN code_lists tt ON tt.kind = 'container_type' AND tt.id = tc.container_type_id
"""

FILTER_ACTIVE = (
    "SELECT id AS specimen_id, inventory_id FROM specimens WHERE activity_status_id = 1"
)

FILTER_STUDY = f"SELECT * FROM ({JOIN_OWN_VISIT}) WHERE study = 'KDCS'"

FILTER_SPECIMEN_TYPES = f"SELECT * FROM ({JOIN_TYPE_AND_CENTER}) WHERE {pulls.IS_SERUM}"

FILTER_HAS_TOP_SPECIMEN = f"SELECT * FROM ({JOIN_TOP_SPECIMEN}) WHERE has_top"

FILTER_STORED = (
    f"SELECT * FROM ({JOIN_STORAGE_POSITION}) WHERE container_id IS NOT NULL"
)

EXCLUDE_PREFIX = f"""
SELECT * FROM ({JOIN_STORAGE_POSITION}) WHERE NOT starts_with(container_label, 'SS')
"""

EXCLUDE_PREFIX_ALLOW_LIST = (
    f"SELECT * FROM ({JOIN_STORAGE_POSITION}) WHERE {pulls.LABEL_ALLOWED}"
)

EXCLUDE_PREFIX_KEEP_NULL = f"{EXCLUDE_PREFIX} OR container_label IS NULL"

POSITION_LABEL = f"""
SELECT specimen_id, container_label || position_string AS pos_label FROM ({FILTER_STORED})
"""

PULL_LABEL = f"""
SELECT specimen_id, concat(container_label, position_string) AS label FROM ({FILTER_STORED})
"""

FORMAT_DATE_DRAWN = f"""
SELECT specimen_id, strftime(date_drawn, '%Y-%m-%d') AS date_drawn FROM ({JOIN_TOP_SPECIMEN})
"""

PULL_LIST_PROJECTION = (
    f"SELECT {pulls.PULL_LIST_COLUMNS} FROM ({pulls.STORED_SPECIMENS})"
)

EXPORT_PROJECTION = REFRESH_EXPORT_TABLE = EXPORT_ROWS

SURROGATE_ID = f"""
SELECT row_number() OVER (ORDER BY inventory_id) AS id, inventory_id FROM ({EXPORT_ROWS})
"""

REQUEST_COUNT_CAST = f"""
SELECT request_id, count_text, requested_count FROM ({pulls.PARSED_REQUESTS})
"""

REQUEST_BAND_JOIN = f"""
{pulls.WITH_PULLS} SELECT request_id, specimen_id FROM matches WHERE mode = 'serum'
"""

DAYS_FROM_REQUEST = f"""
{pulls.WITH_PULLS}
SELECT request_id, (day - request_date)::INT AS days_off, count(*) AS stocked
FROM matches WHERE mode = 'serum' GROUP BY ALL
"""

SPECIMEN_TYPE_COUNTS = f"""
{pulls.WITH_PULLS} SELECT * EXCLUDE (mode) FROM type_counts WHERE mode = 'serum'
"""

UNMATCHED_MESSAGE = """
SELECT request_id, concat('no specimens found for patient: patient: ', study_num,
                          ', date: ', collection_date) AS message
FROM pull_requests
"""

TAKE_PER_REQUEST = f"""
{pulls.WITH_PULLS} SELECT request_id, pick_no, inventory_id FROM listed WHERE mode = 'plasma'
"""

COHORT_KEY_TABLE = "SELECT pnumber FROM pull_patients"

COHORT_SEMI_JOIN = (
    f"SELECT * FROM ({JOIN_OWN_VISIT}) SEMI JOIN pull_patients USING (pnumber)"
)

ONE_SPECIMEN_PER_VISIT = (
    f"{pulls.WITH_PULLS} SELECT pnumber, visit_number, specimen_id FROM cohort"
)

SORT_PULL_LIST = f"""
SELECT row_number() OVER (ORDER BY pnumber, visit_number NULLS FIRST) AS line_no, *
FROM ({ONE_SPECIMEN_PER_VISIT})
"""

DELETE_KEY_TABLE = "SELECT seq, inventory_id FROM delete_keys"

RESOLVE_INVENTORY_IDS = f"""
SELECT seq, inventory_id, outcome, specimen_id FROM ({deletes.DELETE_KEY_LOOKUP})
"""

SPECIMEN_DISPATCHES = f"""
{deletes.WITH_DELETE}
SELECT specimen_id, id, dispatch_id, seq FROM dispatch_specimens JOIN doomed USING (specimen_id)
"""

FIRST_DISPATCH_PER_SPECIMEN = f"""
SELECT seq, min(dispatch_id) AS dispatch_id FROM ({SPECIMEN_DISPATCHES}) GROUP BY seq
"""

SPECIMEN_COLLECTION_EVENT = f"""
{deletes.WITH_DELETE}
SELECT collection_event_id, seq, specimen_id, patient_id, visit_number
FROM doomed JOIN collection_events v ON v.id = collection_event_id
"""

EVENT_SPECIMEN_COUNTS = (
    f"SELECT collection_event_id, specimen_count FROM ({VISIT_SPECIMEN_COUNTS})"
)

CLEAR_TOP_SPECIMEN = deletes.SPECIMENS_WITH_TOPS_CLEARED

_AFTER_DELETE = f"""
{deletes.WITH_DELETE}
SELECT * FROM {{0}} WHERE id NOT IN (SELECT id FROM removals WHERE table_name = '{{0}}')
"""

DELETE_DISPATCH_LINKS = _AFTER_DELETE.format("dispatch_specimens")
DELETE_SPECIMENS = _AFTER_DELETE.format("specimens")
DELETE_EMPTIED_DISPATCHES = _AFTER_DELETE.format("dispatches")
DELETE_EVENT_ATTRS = _AFTER_DELETE.format("event_attrs")
DELETE_EMPTIED_EVENTS = _AFTER_DELETE.format("collection_events")

DELETE_AUDIT = f"""
{deletes.WITH_DELETE}, steps (step, table_name) AS (
    VALUES ('pointers_cleared', 'specimens'), ('links_deleted', 'dispatch_specimens'),
           ('specimens_deleted', 'specimens'), ('dispatches_deleted', 'dispatches'),
           ('attrs_deleted', 'event_attrs'), ('events_deleted', 'collection_events')
)
SELECT step, table_name, count(id) AS row_count
FROM steps LEFT JOIN removals USING (table_name) GROUP BY ALL
UNION ALL
SELECT 'keys_not_found', 'delete_keys', count(*) FROM delete_keys ANTI JOIN doomed USING (seq)
"""

PULL_LIST_CSV_SINK = f"""
SELECT nullif(COLUMNS(* EXCLUDE (request_id))::VARCHAR, '') FROM ({pulls.SERUM_REQUEST_PULL})
"""

TYPE_COUNT_CSV_SINK = f"""
SELECT nullif(COLUMNS(* EXCLUDE (request_id))::VARCHAR, '') FROM ({SPECIMEN_TYPE_COUNTS})
"""
