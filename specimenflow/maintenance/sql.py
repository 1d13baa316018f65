"""DuckDB reference queries for the results of the maintenance jobs."""

from specimenflow.lineage.sql import CONTAINER_PATHS, LINEAGE_ROOTS

INVENTORY_REPAIR = f"""
WITH links AS (
    SELECT l.id, s.id IS NULL OR d.id IS NULL AS orphaned,
           l.id > min(l.id) OVER (PARTITION BY dispatch_id, specimen_id) AS repeated
    FROM dispatch_specimens l
    LEFT JOIN specimens s ON s.id = specimen_id LEFT JOIN dispatches d ON d.id = dispatch_id
)
SELECT 'specimens' AS table_name, id AS row_id, 'top_reset' AS action,
       top_specimen_id AS old_top_id, root_id AS new_top_id
FROM ({LINEAGE_ROOTS}) JOIN specimens ON id = specimen_id
WHERE verdict IN ('top_null', 'top_differs')
UNION ALL
SELECT 'containers', id, 'top_reset', top_container_id, root_id
FROM ({CONTAINER_PATHS}) JOIN containers ON id = container_id
WHERE verdict IN ('top_null', 'top_differs')
UNION ALL
SELECT 'specimen_positions', specimen_id, 'orphan_removed', NULL, NULL
FROM specimen_positions
LEFT JOIN specimens s ON s.id = specimen_id LEFT JOIN containers c ON c.id = container_id
WHERE s.id IS NULL OR c.id IS NULL
UNION ALL
SELECT 'dispatch_specimens', id, if(orphaned, 'orphan_removed', 'repeat_removed'), NULL, NULL
FROM links
WHERE orphaned OR repeated
UNION ALL
SELECT 'event_attrs', a.id, 'orphan_removed', NULL, NULL
FROM event_attrs a ANTI JOIN collection_events e ON e.id = collection_event_id
"""

PATIENT_MERGE = """
WITH RECURSIVE people AS (
    SELECT id FROM patients UNION SELECT id FROM site_patients
), verdicts AS (
    SELECT a.id AS a, b.id AS b, same_person
    FROM patient_reviews r, people a, people b
    WHERE a.id != b.id AND a.id IN (patient_a_id, patient_b_id)
      AND b.id = if(a.id = patient_a_id, patient_b_id, patient_a_id)
    QUALIFY r.id = max(r.id) OVER (PARTITION BY a.id, b.id)
), reach(id, other) AS (
    SELECT a, b FROM verdicts WHERE same_person
    UNION
    SELECT id, b FROM reach JOIN verdicts ON a = other AND same_person
), members AS (
    SELECT r.id, min(other) AS group_id, count(*) AS group_size, min(p.id) AS first_patient
    FROM reach r LEFT JOIN patients p ON p.id = other
    GROUP BY r.id
), disputed AS (
    SELECT group_id
    FROM verdicts JOIN reach r ON r.id = a AND other = b JOIN members m ON m.id = a
    WHERE NOT same_person
), judged AS (
    SELECT *, CASE WHEN group_id IN (FROM disputed) THEN 'disputed'
                   WHEN first_patient IS NULL THEN 'no_patient' ELSE 'merged' END AS outcome
    FROM members
)
SELECT id AS registration_id, group_id, group_size, outcome,
       if(outcome = 'merged', first_patient, NULL) AS survivor_id,
       (SELECT count(*) FROM collection_events JOIN patients p ON p.id = patient_id
        WHERE p.id = judged.id AND outcome = 'merged' AND p.id != first_patient) AS visits_moved
FROM judged
"""

# Omits ``to_container_id``, since any retained box with free capacity is a valid destination.
CONSOLIDATED_SPECIMENS = """
WITH shelved AS (
    FROM specimen_positions WHERE specimen_id IN (SELECT id FROM specimens)
), boxes AS (
    SELECT id, top_container_id, capacity, count(*) AS held
    FROM containers JOIN shelved ON container_id = id
    WHERE top_container_id IN (SELECT id FROM containers) AND NOT starts_with(label, 'SS')
    GROUP BY ALL
    HAVING held <= capacity
), emptied AS (
    FROM boxes
    WINDOW alike AS (PARTITION BY top_container_id, capacity)
    QUALIFY row_number() OVER (alike ORDER BY held DESC, id) > ceil(sum(held) OVER alike / capacity)
)
SELECT specimen_id, top_container_id, id AS from_container_id, position_string AS from_position
FROM shelved JOIN emptied ON container_id = id
"""
