"""The audits' results stated as DuckDB SQL. The tests compare the jobs with these."""

from specimenflow.exports.sql import EXPORT_ROWS, VISIT_ATTRIBUTE_TABLE
from specimenflow.pulls.sql import WITH_PULLS

_TO_ASCII_UPPER = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"

REFERENCE_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(r.{column}) AS null_count,
           count(r.{column}) FILTER (t.id IS NULL) AS broken_count,
           count(DISTINCT r.{column}) FILTER (t.id IS NULL) AS broken_values
    FROM {table} r LEFT JOIN (SELECT id FROM {target}) t ON t.id = r.{column}
    """
    for table, column, target in [
        ("specimens", "top_specimen_id", "specimens"),
        ("specimens", "specimen_type_id", "code_lists WHERE kind = 'specimen_type'"),
        ("specimens", "collection_event_id", "collection_events"),
        ("specimens", "current_center_id", "code_lists WHERE kind = 'center'"),
        ("collection_events", "patient_id", "patients"),
        ("patients", "study_id", "code_lists WHERE kind = 'study'"),
        ("specimen_positions", "specimen_id", "specimens"),
        ("specimen_positions", "container_id", "containers"),
        ("containers", "top_container_id", "containers"),
        ("containers", "container_type_id", "code_lists WHERE kind = 'container_type'"),
        ("dispatch_specimens", "dispatch_id", "dispatches"),
        ("dispatch_specimens", "specimen_id", "specimens"),
        ("event_attrs", "collection_event_id", "collection_events"),
    ]
)

VISIT_MISMATCH_AUDIT = """
WITH owners AS (
    SELECT v.id, pnumber FROM collection_events v JOIN patients p ON p.id = v.patient_id
)
SELECT s.id AS specimen_id, s.inventory_id, s.collection_event_id AS own_event_id,
       t.collection_event_id AS top_event_id, a.pnumber AS own_pnumber, b.pnumber AS top_pnumber,
       CASE WHEN a.pnumber IS NULL OR b.pnumber IS NULL THEN 'unresolved'
            WHEN a.pnumber != b.pnumber THEN 'other_patient' ELSE 'other_visit' END AS severity
FROM specimens s
JOIN specimens t ON t.id = s.top_specimen_id
LEFT JOIN owners a ON a.id = s.collection_event_id
LEFT JOIN owners b ON b.id = t.collection_event_id
WHERE s.collection_event_id IS DISTINCT FROM t.collection_event_id
"""

EXPORT_EXCLUSION_REASONS = f"""
SELECT s.id AS specimen_id, s.inventory_id,
       CASE WHEN starts_with(c.label, 'SS') THEN 'already_pulled' WHEN t.id IS NULL THEN 'no_top'
            WHEN v.id IS NULL THEN 'no_visit' WHEN p.id IS NULL THEN 'no_patient'
            WHEN st.id IS NULL THEN 'no_study' WHEN ty.id IS NULL THEN 'no_type'
            ELSE 'no_centre' END AS reason
FROM (FROM specimens ANTI JOIN ({EXPORT_ROWS}) USING (inventory_id)) s
LEFT JOIN specimens t ON t.id = s.top_specimen_id
LEFT JOIN collection_events v ON v.id = t.collection_event_id
LEFT JOIN patients p ON p.id = v.patient_id
LEFT JOIN code_lists st ON st.kind = 'study' AND st.id = p.study_id
LEFT JOIN code_lists ty ON ty.kind = 'specimen_type' AND ty.id = s.specimen_type_id
LEFT JOIN specimen_positions pos ON pos.specimen_id = s.id
LEFT JOIN containers c ON c.id = pos.container_id
WHERE s.activity_status_id = 1
"""

ALIQUOT_CONSISTENCY_AUDIT = """
SELECT p.id AS specimen_id, p.quantity, count(*) AS aliquot_count,
       (sum(a.quantity) FILTER (a.quantity > 0))::DECIMAL(30, 10) AS aliquot_quantity,
       coalesce(p.quantity > 0 AND aliquot_quantity > p.quantity, false) AS overdrawn,
       count(*) FILTER (a.created_at < p.created_at) > 0 AS predated
FROM specimens p JOIN specimens a ON a.parent_specimen_id = p.id AND a.id != p.id
GROUP BY p.id, p.quantity
HAVING overdrawn OR predated
"""

WITHDRAWN_CONSENT_PULLS = f"""
{WITH_PULLS}
SELECT inventory_id, pull, pnumber, p.collection_event_id,
       min(v.collection_event_id) AS withdrawn_event_id
FROM pulled p JOIN ({VISIT_ATTRIBUTE_TABLE}) v USING (pnumber)
WHERE translate(trim(consent, ' '), {_TO_ASCII_UPPER}) = 'WITHDRAWN'
GROUP BY ALL
"""

LOOKALIKE_IDENTIFIERS = f"""
WITH identifiers AS (
    SELECT *,
           translate(regexp_replace(identifier, '[ -]', '', 'g'), {_TO_ASCII_UPPER}) AS normal_form
    FROM (SELECT 'specimen' AS kind, id, inventory_id AS identifier FROM specimens
          UNION ALL SELECT 'patient', id, pnumber FROM patients)
)
SELECT *, count(*) OVER alike AS group_size, min(id) OVER alike AS first_id
FROM identifiers
WHERE normal_form != ''
WINDOW alike AS (PARTITION BY kind, normal_form)
QUALIFY group_size > 1
"""

QUANTITY_OUTLIERS = """
WITH measured AS (
    SELECT id AS specimen_id, specimen_type_id, quantity FROM specimens
    WHERE activity_status_id = 1 AND specimen_type_id IS NOT NULL AND quantity IS NOT NULL
), typical AS (
    SELECT specimen_type_id,
           list(quantity ORDER BY quantity)[(count(*) + 1) // 2] AS typical_quantity
    FROM measured WHERE quantity > 0 GROUP BY specimen_type_id
)
SELECT specimen_id, specimen_type_id, quantity, typical_quantity,
       CASE WHEN quantity <= 0 THEN 'not_positive'
            WHEN quantity > 10 * typical_quantity THEN 'too_large'
            WHEN 10 * quantity < typical_quantity THEN 'too_small' END AS problem
FROM measured LEFT JOIN typical USING (specimen_type_id)
WHERE problem IS NOT NULL
"""

POSITION_CONFLICTS = f"""
SELECT container_id, translate(trim(position_string, ' '), {_TO_ASCII_UPPER}) AS slot,
       label AS container_label, count(*) AS specimen_count, min(s.id) AS first_specimen_id,
       max(s.id) AS last_specimen_id
FROM specimen_positions
JOIN specimens s ON s.id = specimen_id
JOIN containers c ON c.id = container_id
WHERE activity_status_id = 1 AND slot != ''
GROUP BY ALL
HAVING count(*) > 1
"""

STOCK_AUDIT_SAMPLE = """
SELECT inventory_id, f.id AS top_container_id,
       count(*) OVER (PARTITION BY f.id) AS population_count,
       (row_number() OVER (PARTITION BY f.id ORDER BY sha256(inventory_id)))::INT AS sample_no,
       c.label AS container_label, position_string
FROM specimens s
JOIN specimen_positions ON specimen_id = s.id
JOIN containers c ON c.id = container_id
JOIN containers f ON f.id = c.top_container_id
WHERE activity_status_id = 1
QUALIFY sample_no <= ceil(population_count / 50)
"""
