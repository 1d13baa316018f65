"""Recursive DuckDB reference queries that the tests compare with the hierarchy jobs."""

_ROOT_TRAVERSAL_TEMPLATE = """
WITH RECURSIVE nodes (id, parent, top, label) AS ({nodes}),
traced AS (
    SELECT id, top, IF(parent IS NULL, id, NULL) AS root_id, IF(parent IS NULL, 0, NULL) AS depth,
           IF(parent IS NULL, label, NULL) AS path
    FROM nodes WHERE parent IS NULL OR parent NOT IN (SELECT id FROM nodes)
    UNION ALL
    SELECT n.id, n.top, root_id, depth + 1, path || '/' || n.label
    FROM nodes n JOIN traced t ON t.id = n.parent
)
SELECT id, root_id, depth, path,
       CASE WHEN t.id IS NULL THEN 'cycle' WHEN root_id IS NULL THEN 'broken'
            WHEN t.top IS NULL THEN 'top_null' WHEN t.top = root_id THEN 'ok'
            ELSE 'top_differs' END AS verdict
FROM nodes LEFT JOIN traced t USING (id)
"""

_SPECIMEN_NODES = (
    "SELECT id, parent_specimen_id, top_specimen_id, NULL::VARCHAR FROM specimens"
)
_CONTAINER_NODES = """
SELECT id, parent_container_id, top_container_id, coalesce(label, '?') FROM containers
"""

LINEAGE_ROOTS = f"""
SELECT id AS specimen_id, root_id, depth, verdict FROM ({_ROOT_TRAVERSAL_TEMPLATE.format(nodes=_SPECIMEN_NODES)})
"""

CONTAINER_PATHS = f"""
SELECT id AS container_id, root_id, depth, path, verdict FROM ({_ROOT_TRAVERSAL_TEMPLATE.format(nodes=_CONTAINER_NODES)})
"""

LINEAGE_DESCENDANT_TOTALS = """
WITH RECURSIVE climbed (id, ancestor, passed) AS (
    SELECT id, id, [id] FROM specimens
    UNION ALL
    SELECT c.id, s.parent_specimen_id, list_append(passed, s.parent_specimen_id)
    FROM climbed c JOIN specimens s ON s.id = c.ancestor
    WHERE NOT list_contains(passed, s.parent_specimen_id)
)
SELECT ancestor AS specimen_id, count(*) AS descendant_count,
       (max(len(passed)) - 1)::INT AS generations,
       count(*) FILTER (activity_status_id = 1) AS active_count,
       coalesce(sum(quantity) FILTER (activity_status_id = 1), 0)::DECIMAL(30, 10)
           AS active_quantity
FROM climbed JOIN specimens USING (id)
WHERE ancestor != id AND ancestor IN (SELECT id FROM specimens)
GROUP BY ancestor
"""
