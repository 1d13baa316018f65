"""DuckDB reference queries that the tests use to verify the export jobs."""

EXPORT_ROWS = """
SELECT s.inventory_id, ty.name AS specimen_type, t.inventory_id AS sinventory_id,
       st.name_short AS study, p.pnumber, v.visit_number AS vnumber, t.created_at AS date_drawn,
       s.created_at, ce.name_short AS center, c.label || pos.position_string AS pos_label,
       s.quantity, tt.name_short AS top_container, NULL::VARCHAR AS comment
FROM specimens s
JOIN specimens t ON t.id = s.top_specimen_id
JOIN collection_events v ON v.id = t.collection_event_id
JOIN patients p ON p.id = v.patient_id
JOIN code_lists st ON st.kind = 'study' AND st.id = p.study_id
JOIN code_lists ty ON ty.kind = 'specimen_type' AND ty.id = s.specimen_type_id
JOIN code_lists ce ON ce.kind = 'center' AND ce.id = s.current_center_id
LEFT JOIN specimen_positions pos ON pos.specimen_id = s.id
LEFT JOIN containers c ON c.id = pos.container_id
LEFT JOIN containers tc ON tc.id = c.top_container_id
LEFT JOIN code_lists tt ON tt.kind = 'container_type' AND tt.id = tc.container_type_id
WHERE s.activity_status_id = 1 AND NOT starts_with(coalesce(c.label, ''), 'SS')
"""

EXPORT_BY_STUDY = f"""
SELECT study, year(date_drawn)::INT AS draw_year, count(*) AS row_count,
       count(DISTINCT pnumber) AS patient_count, sum(quantity)::DECIMAL(30, 10) AS total_quantity
FROM ({EXPORT_ROWS})
GROUP BY ALL
"""

EXPORT_FIT_VIOLATIONS = rf"""
WITH cells AS (
    SELECT inventory_id,
           unnest(['inventory_id', 'sinventory_id', 'pnumber', 'study',
                   'specimen_type', 'center', 'pos_label', 'top_container']) AS column_name,
           unnest([inventory_id, sinventory_id, pnumber, study,
                   specimen_type, center, pos_label, top_container]) AS cell,
           unnest([100, 100, 100, 50, 255, 255, 255, 255]) AS width
    FROM ({EXPORT_ROWS})
)
SELECT inventory_id, column_name, 'too_long' AS problem, length(cell)::INT AS value_length
FROM cells WHERE length(cell) > width
UNION ALL
SELECT inventory_id, column_name, 'not_latin1', length(cell)::INT
FROM cells WHERE regexp_matches(cell, '[^\x00-\xFF]')
"""

VISIT_ATTRIBUTE_TABLE = r"""
WITH latest AS (
    SELECT * FROM event_attrs
    QUALIFY id = max(id) OVER (PARTITION BY collection_event_id, attr_name)
)
SELECT v.id AS collection_event_id, p.pnumber, v.visit_number,
       max(attr_value) FILTER (attr_name = 'consent') AS consent,
       max(attr_value) FILTER (attr_name = 'fasting') AS fasting,
       max(attr_value) FILTER (attr_name = 'kit_lot') AS kit_lot,
       max(attr_value) FILTER (attr_name = 'note') AS note,
       (max(attr_value) FILTER (
           attr_name = 'weight_kg' AND regexp_full_match(attr_value, '[0-9]{1,3}(\.[0-9]{1,2})?')
       ))::DECIMAL(5, 2) AS weight_kg
FROM collection_events v
LEFT JOIN patients p ON p.id = v.patient_id
LEFT JOIN latest a ON a.collection_event_id = v.id
GROUP BY v.id, p.pnumber, v.visit_number
"""
