WITH RECURSIVE closure(root, org_id) AS (
    SELECT id, id FROM org_unit
    UNION
    SELECT c.root, o.id FROM closure c JOIN org_unit o ON o.parent_ou = c.org_id
),
latest AS (
    SELECT record, max(id) AS call_number FROM call_number WHERE record > 0 GROUP BY record
)
SELECT cl.root, l.record, max(CAST(c.create_date AS DATE)) AS last_added
FROM latest l
JOIN copies c ON c.call_number = l.call_number AND c.create_date IS NOT NULL
JOIN closure cl ON cl.org_id = c.circ_lib
GROUP BY cl.root, l.record
