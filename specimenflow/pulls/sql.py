"""DuckDB reference queries that the tests use to validate the pull jobs.

The queries use naive joins between requests and specimens and are only intended for small
inputs.
"""

STORED_SPECIMENS = """
SELECT s.id AS specimen_id, s.inventory_id, ty.name_short AS specimen_type,
       t.inventory_id AS top_inventory_id, p.pnumber, v.visit_number, t.created_at AS date_drawn,
       s.quantity, ce.name_short AS centre, c.label AS container_label, pos.position_string,
       tt.name_short AS top_container_type, st.name_short AS study, v.id AS collection_event_id,
       ce.id AS center_id, c.id AS container_id, c.top_container_id
FROM specimens s
JOIN specimens t ON t.id = s.top_specimen_id
JOIN collection_events v ON v.id = s.collection_event_id
JOIN patients p ON p.id = v.patient_id
JOIN code_lists st ON st.kind = 'study' AND st.id = p.study_id
JOIN code_lists ty ON ty.kind = 'specimen_type' AND ty.id = s.specimen_type_id
JOIN code_lists ce ON ce.kind = 'center' AND ce.id = s.current_center_id
JOIN specimen_positions pos ON pos.specimen_id = s.id
JOIN containers c ON c.id = pos.container_id
LEFT JOIN containers tc ON tc.id = c.top_container_id
LEFT JOIN code_lists tt ON tt.kind = 'container_type' AND tt.id = tc.container_type_id
WHERE s.activity_status_id = 1
"""

SPECIMEN_DETAILS = f"""
SELECT * EXCLUDE (study, collection_event_id, center_id, container_id, top_container_id)
FROM ({STORED_SPECIMENS})
"""

PARSED_REQUESTS = """
SELECT * EXCLUDE (date_text),
       CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
             AND NOT starts_with(date_text, '0000')
            THEN try_cast(date_text AS DATE) END AS request_date,
       CASE WHEN regexp_full_match(count_text, '[+-]?[0-9]+')
            THEN try_cast(count_text AS INT) END AS requested_count
FROM (SELECT *, split_part(collection_date, ' ', 1) AS date_text FROM pull_requests)
"""

PULL_LIST_COLUMNS = """
pnumber, visit_number, strftime(date_drawn, '%Y-%m-%d') AS date_drawn, inventory_id, specimen_type,
centre, concat(container_label, position_string) AS label, top_container_type
"""

IS_SERUM = """
specimen_type IN ('Serum B', 'SerumB100', 'SerumB300', 'SerumG100', 'SerumG300', 'SerumG400')
"""

LABEL_ALLOWED = """
(NOT starts_with(container_label, 'SS')
 OR container_label IN ('SSBH08', 'SSBH09', 'SSBH10', 'SSBH11', 'SSBH12', 'SSBH13', 'SSBH14',
                        'SSBH15', 'SSBJ01', 'SSBJ02', 'SSBJ03', 'SSBJ04', 'SSBJ05', 'SSBJ06'))
"""

WITH_PULLS = f"""
WITH stock AS (
    SELECT *, date_drawn::DATE AS day, IF({IS_SERUM}, 'serum', 'plasma') AS mode
    FROM ({STORED_SPECIMENS})
    WHERE study = 'KDCS' AND ({IS_SERUM} OR specimen_type = 'Plasma') AND {LABEL_ALLOWED}
), accepted AS (
    SELECT 'serum' AS mode, * FROM ({PARSED_REQUESTS})
    UNION ALL
    SELECT 'plasma', * FROM ({PARSED_REQUESTS}) WHERE requested_count IS NOT NULL
), matches AS (
    SELECT s.*, request_id, request_date, requested_count,
           row_number() OVER (
               PARTITION BY s.mode, request_id ORDER BY date_drawn, specimen_id) AS pick_no
    FROM accepted r
    JOIN stock s ON s.mode = r.mode AND pnumber = study_num AND abs(day - request_date) <= 5
), listed AS (
    SELECT * FROM matches WHERE mode = 'serum' OR pick_no <= requested_count
), type_counts AS (
    SELECT mode, request_id, pnumber, first(visit_number ORDER BY pick_no) AS visit_number,
           strftime(min(date_drawn), '%Y-%m-%d') AS date_drawn, specimen_type,
           count(*) AS specimen_count
    FROM matches
    GROUP BY mode, request_id, pnumber, specimen_type
), unmatched AS (
    SELECT *, concat('no specimens found for patient: patient: ', study_num,
                     ', date: ', collection_date) AS message
    FROM accepted ANTI JOIN matches USING (mode, request_id)
), cohort_candidates AS (
    SELECT * FROM ({STORED_SPECIMENS})
    WHERE specimen_type = 'PlasmaL1000' AND NOT starts_with(container_label, 'SS')
      AND pnumber IN (SELECT pnumber FROM pull_patients)
), cohort AS (
    SELECT *, 'cohort' AS mode FROM cohort_candidates
    QUALIFY row_number() OVER (
        PARTITION BY pnumber, visit_number ORDER BY date_drawn NULLS LAST, specimen_id) = 1
), pulled AS (
    SELECT mode AS pull, specimen_id, inventory_id, top_inventory_id, center_id, top_container_id,
           container_id, container_label, position_string, pnumber, collection_event_id,
           count(*) AS times_listed
    FROM (SELECT * FROM listed UNION ALL BY NAME SELECT * FROM cohort)
    GROUP BY ALL
)
"""

SERUM_REQUEST_PULL = f"""
{WITH_PULLS} SELECT request_id, {PULL_LIST_COLUMNS} FROM listed WHERE mode = 'serum'
"""

PLASMA_REQUEST_PULL = f"""
{WITH_PULLS} SELECT request_id, {PULL_LIST_COLUMNS} FROM listed WHERE mode = 'plasma'
"""

REQUEST_TYPE_COUNTS = f"{WITH_PULLS} SELECT * FROM type_counts"

UNMATCHED_REQUESTS = f"""
{WITH_PULLS} SELECT mode, request_id, study_num, collection_date, message FROM unmatched
"""

PULL_LIST_REPORT = f"""
{WITH_PULLS}, records (mode, section, request_id, place, kind, content) AS (
    SELECT unnest(['serum', 'plasma']), 0, NULL::BIGINT, NULL::BIGINT, 'header',
           'pnumber|visitNumber|dateDrawn|inventoryId|specimenType|centre|label|topContainerType'
    UNION ALL
    SELECT mode, 1, request_id, pick_no, 'row',
           concat(pnumber, '|', visit_number, '|', date_drawn, '|', inventory_id, '|',
                  specimen_type, '|', centre, '|', label, '|', top_container_type)
    FROM (SELECT mode, request_id, pick_no, {PULL_LIST_COLUMNS} FROM listed)
    UNION ALL SELECT DISTINCT mode, 1, request_id, NULL, 'blank', '' FROM matches
    UNION ALL SELECT DISTINCT mode, 2, NULL, NULL, 'blank', '' FROM unmatched
    UNION ALL SELECT mode, 3, request_id, NULL, 'message', message FROM unmatched
)
SELECT mode,
       row_number() OVER (
           PARTITION BY mode ORDER BY section, request_id, place NULLS LAST) AS record_no,
       kind, request_id, content
FROM records
"""

TYPE_COUNT_REPORT = f"""
{WITH_PULLS}, records (mode, request_id, place, kind, content) AS (
    SELECT unnest(['serum', 'plasma']), NULL::BIGINT, NULL::VARCHAR, 'header',
           'pnumber|visitNumber|dateDrawn|specimenType|specimenCount'
    UNION ALL
    SELECT mode, request_id, specimen_type, 'row',
           concat(pnumber, '|', visit_number, '|', date_drawn, '|', specimen_type, '|',
                  specimen_count)
    FROM type_counts
    UNION ALL SELECT mode, request_id, NULL, 'blank', '' FROM accepted
)
SELECT mode,
       row_number() OVER (
           PARTITION BY mode ORDER BY request_id NULLS FIRST, place NULLS LAST) AS record_no,
       kind, request_id, content
FROM records
"""

UNMATCHED_REQUEST_REASONS = f"""
{WITH_PULLS}, drawn AS (
    SELECT v.patient_id, t.created_at::DATE AS day, ty.name_short AS specimen_type,
           s.activity_status_id = 1 AS active, c.id IS NOT NULL AS shelved,
           c.label AS container_label
    FROM specimens s
    JOIN specimens t ON t.id = s.top_specimen_id
    JOIN collection_events v ON v.id = s.collection_event_id
    LEFT JOIN code_lists ty ON ty.kind = 'specimen_type' AND ty.id = s.specimen_type_id
    LEFT JOIN specimen_positions pos ON pos.specimen_id = s.id
    LEFT JOIN containers c ON c.id = pos.container_id
)
SELECT request_id,
       CASE WHEN p.id IS NULL THEN 'unknown_patient'
            WHEN st.name_short IS DISTINCT FROM 'KDCS' THEN 'other_study'
            WHEN request_date IS NULL THEN 'bad_date'
            WHEN count(day) = 0 THEN 'nothing_drawn'
            WHEN count(*) FILTER ({IS_SERUM}) = 0 THEN 'no_serum'
            WHEN count(*) FILTER ({IS_SERUM} AND active) = 0 THEN 'not_active'
            WHEN count(*) FILTER ({IS_SERUM} AND active AND shelved) = 0 THEN 'not_stored'
            WHEN count(*) FILTER ({IS_SERUM} AND active AND {LABEL_ALLOWED}) = 0
                THEN 'blocked_label'
            ELSE 'no_centre' END AS reason
FROM unmatched r
LEFT JOIN patients p ON p.pnumber = r.study_num
LEFT JOIN code_lists st ON st.kind = 'study' AND st.id = p.study_id
LEFT JOIN drawn d ON d.patient_id = p.id AND day BETWEEN request_date - 5 AND request_date + 5
WHERE mode = 'serum'
GROUP BY request_id, request_date, p.id, st.name_short
"""

NEAREST_DRAW_FOR_REQUEST = f"""
{WITH_PULLS}
SELECT request_id, request_date, day AS nearest_date, (day - request_date)::INT AS days_off,
       count(day) AS specimen_count
FROM unmatched r
LEFT JOIN stock s ON s.mode = r.mode AND pnumber = study_num AND day IS NOT NULL
WHERE r.mode = 'serum' AND request_date IS NOT NULL
GROUP BY request_id, request_date, day
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(day - request_date), day) = 1
"""

REQUEST_TOLERANCE_SWEEP = f"""
{WITH_PULLS}, tolerances AS (
    SELECT unnest(range(31))::INT AS tolerance_days
), per_request AS (
    SELECT tolerance_days, request_id, count(*) AS pairs,
           count(DISTINCT collection_event_id) AS visits
    FROM accepted r
    JOIN stock s ON s.mode = r.mode AND pnumber = study_num
    JOIN tolerances ON abs(day - request_date) <= tolerance_days
    WHERE r.mode = 'serum'
    GROUP BY ALL
)
SELECT tolerance_days, coalesce(sum(pairs), 0)::BIGINT AS pull_rows,
       count(request_id) AS matched_requests,
       (SELECT count(*) FROM pull_requests) - count(request_id) AS unmatched_requests,
       count(*) FILTER (visits > 1) AS ambiguous_requests
FROM tolerances LEFT JOIN per_request USING (tolerance_days)
GROUP BY tolerance_days
"""

PLASMA_SHORTFALL = f"""
{WITH_PULLS}, judged AS (
    SELECT request_id, greatest(r.requested_count, 0)::BIGINT AS requested,
           count(specimen_id) AS available
    FROM accepted r LEFT JOIN matches USING (mode, request_id)
    WHERE mode = 'plasma'
    GROUP BY ALL
)
SELECT request_id,
       CASE WHEN requested IS NULL THEN 'rejected' WHEN available = 0 THEN 'unmatched'
            WHEN requested > available THEN 'short' ELSE 'filled' END AS status,
       requested, available, least(requested, available) AS listed,
       requested - least(requested, available) AS shortfall
FROM pull_requests LEFT JOIN judged USING (request_id)
"""

OVERLAPPING_REQUEST_GROUPS = f"""
WITH dated AS (
    SELECT *, coalesce(request_date - lag(request_date) OVER in_order > 10, true) AS opens
    FROM ({PARSED_REQUESTS})
    WHERE study_num IS NOT NULL AND request_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY study_num ORDER BY request_date, request_id)
), chained AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY study_num ORDER BY request_date) AS chain_no
    FROM dated
)
SELECT request_id, request_date, min(request_id) OVER whole AS group_id,
       count(*) OVER whole AS group_size, min(request_date) OVER whole AS first_date,
       max(request_date) OVER whole AS last_date
FROM chained
WINDOW whole AS (PARTITION BY study_num, chain_no)
"""

CONTESTED_SPECIMENS = f"""
{WITH_PULLS}
SELECT inventory_id, mode, pnumber, count(*) AS request_count, min(request_id) AS first_request_id,
       max(request_id) AS last_request_id, count(DISTINCT request_date) AS distinct_dates
FROM listed
GROUP BY ALL
HAVING count(*) > 1
"""

STOCK_AFTER_PULL = f"""
{WITH_PULLS}
SELECT collection_event_id, pnumber, visit_number, count(*) AS stock_before,
       count(*) FILTER (taken) AS pulled, count(*) FILTER (NOT taken) AS stock_after,
       coalesce(sum(quantity) FILTER (NOT taken), 0)::DECIMAL(30, 10) AS quantity_after,
       bool_and(taken) AS exhausted
FROM (SELECT *, specimen_id IN (SELECT specimen_id FROM listed) AS taken FROM stock)
WHERE mode = 'plasma'
GROUP BY ALL
HAVING bool_or(taken)
"""

PULL_PICK_SHEET = f"""
{WITH_PULLS}
SELECT center_id,
       row_number() OVER (
           PARTITION BY center_id
           ORDER BY top_container_id NULLS LAST, container_label NULLS LAST, container_id,
                    position_string NULLS LAST, specimen_id) AS pick_no,
       inventory_id, pull, top_container_id, container_id, container_label, position_string
FROM pulled
"""

COHORT_PULL = f"""
{WITH_PULLS}
SELECT row_number() OVER (ORDER BY pnumber, visit_number NULLS FIRST) AS line_no,
       {PULL_LIST_COLUMNS}
FROM cohort
"""

COHORT_COVERAGE = f"""
{WITH_PULLS}, visits AS (
    SELECT DISTINCT p.pnumber, v.visit_number, c.pnumber IS NOT NULL AS covered
    FROM collection_events v
    JOIN patients p ON p.id = v.patient_id
    LEFT JOIN cohort c
      ON c.pnumber = p.pnumber AND c.visit_number IS NOT DISTINCT FROM v.visit_number
), entries AS (
    SELECT pnumber, count(*) AS times_listed, pnumber IN (SELECT pnumber FROM patients) AS known
    FROM pull_patients WHERE pnumber IS NOT NULL GROUP BY pnumber
)
SELECT pnumber, times_listed, known, count(covered) AS visit_count,
       count(*) FILTER (covered) AS covered_count,
       coalesce(string_agg(visit_number::VARCHAR, ',' ORDER BY visit_number)
                FILTER (NOT covered), '') AS missing_visits
FROM entries LEFT JOIN visits USING (pnumber)
GROUP BY pnumber, times_listed, known
"""
