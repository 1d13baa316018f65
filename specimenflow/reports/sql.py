"""DuckDB reference queries that the tests use to validate the exact (non-approximate) reports."""

from specimenflow.exports.sql import EXPORT_ROWS

STOCK_ROLLUP = f"""
SELECT (3 - grouping(study) - grouping(specimen_type) - grouping(center))::INT AS level,
       study, specimen_type, center, count(*) AS specimen_count, count(pos_label) AS located_count,
       count(DISTINCT pnumber) AS patient_count, sum(quantity)::DECIMAL(30, 10) AS total_quantity
FROM ({EXPORT_ROWS})
GROUP BY ROLLUP (study, specimen_type, center)
HAVING count(*) > 0
"""

FREEZER_OCCUPANCY = """
WITH members AS (
    SELECT c.id, c.top_container_id, IF(c.capacity > 0, c.capacity, 0) AS slots,
           count(specimen_id) AS used,
           count(specimen_id) FILTER (activity_status_id IS DISTINCT FROM 1) AS reclaimable
    FROM containers c
    LEFT JOIN specimen_positions ON container_id = c.id
    LEFT JOIN specimens s ON s.id = specimen_id
    GROUP BY ALL
)
SELECT f.id AS top_container_id, f.label, ty.name_short AS container_type,
       count(*) AS container_count, sum(slots)::BIGINT AS capacity, sum(used)::BIGINT AS used_slots,
       sum(reclaimable)::BIGINT AS reclaimable_slots,
       count(*) FILTER (slots > 0 AND used > slots) AS overfull_containers,
       sum(used) / nullif(sum(slots), 0) AS fill_ratio
FROM containers f
JOIN members m ON m.top_container_id = f.id
LEFT JOIN code_lists ty ON ty.kind = 'container_type' AND ty.id = f.container_type_id
GROUP BY f.id, f.label, ty.name_short
"""

VISIT_SPECIMEN_COUNTS = """
SELECT v.id AS collection_event_id, patient_id, visit_number,
       (SELECT count(*) FROM specimens s WHERE s.collection_event_id = v.id) AS specimen_count,
       (SELECT count(*) FROM specimens s
        WHERE s.collection_event_id = v.id AND activity_status_id = 1) AS active_count,
       (SELECT count(*) FROM event_attrs a WHERE a.collection_event_id = v.id) AS attr_count
FROM collection_events v
"""

VISIT_TIMELINE = """
WITH dated AS (
    SELECT v.id AS collection_event_id, patient_id, visit_number, min(created_at) AS drawn_at
    FROM collection_events v
    JOIN patients p ON p.id = patient_id
    JOIN specimens s ON s.collection_event_id = v.id AND s.top_specimen_id = s.id
    WHERE created_at IS NOT NULL
    GROUP BY v.id, patient_id, visit_number
), paired AS (
    SELECT *, lag(collection_event_id) OVER in_order AS previous_event_id,
           (drawn_at::DATE - lag(drawn_at::DATE) OVER in_order)::INT AS days_since_previous,
           lag(visit_number) OVER in_order AS previous_number
    FROM dated
    WINDOW in_order AS (PARTITION BY patient_id ORDER BY drawn_at, collection_event_id)
)
SELECT * EXCLUDE (previous_number), coalesce(days_since_previous <= 10, false) AS confusable,
       coalesce(visit_number <= previous_number, false) AS out_of_order
FROM paired
"""

DISPATCH_SPECIMEN_COUNTS = """
SELECT d.id AS dispatch_id, count(l.id) AS link_count, count(DISTINCT s.id) AS specimen_count
FROM dispatches d
LEFT JOIN dispatch_specimens l ON l.dispatch_id = d.id
LEFT JOIN specimens s ON s.id = l.specimen_id
GROUP BY d.id
"""

DISPATCH_ROUTES = """
WITH trips AS (
    SELECT *, (SELECT count(*) FROM dispatch_specimens WHERE dispatch_id = d.id) AS links,
           (epoch_us(received_at) - epoch_us(packed_at)) / 1e6 / 3600 AS transit
    FROM dispatches d
    WHERE sender_center_id IS NOT NULL AND receiver_center_id IS NOT NULL
)
SELECT sender_center_id, receiver_center_id, count(*) AS dispatch_count,
       sum(links)::BIGINT AS link_count, count(*) - count(received_at) AS unreceived_count,
       median(transit) FILTER (transit >= 0) AS median_transit_hours
FROM trips
GROUP BY ALL
"""

CUSTODY_CHAIN = """
WITH legs AS (
    SELECT s.id AS specimen_id, current_center_id, d.*, row_number() OVER in_order AS leg,
           lag(receiver_center_id) OVER in_order != sender_center_id AS gap
    FROM (SELECT DISTINCT specimen_id, dispatch_id FROM dispatch_specimens) l
    JOIN specimens s ON s.id = l.specimen_id
    JOIN dispatches d ON d.id = l.dispatch_id
    WINDOW in_order AS (PARTITION BY s.id ORDER BY packed_at NULLS FIRST, d.id)
)
SELECT specimen_id, count(*) AS leg_count, first(sender_center_id ORDER BY leg) AS first_sender_id,
       last(id ORDER BY leg) AS last_dispatch_id,
       last(receiver_center_id ORDER BY leg) AS last_receiver_id,
       count(*) FILTER (gap) AS gap_count,
       coalesce(last(received_at IS NOT NULL AND receiver_center_id != current_center_id
                     ORDER BY leg), false) AS misplaced
FROM legs
GROUP BY specimen_id
"""
