WITH RECURSIVE walk(root, org_id, depth) AS (
    SELECT id, id, 0 FROM org_unit
    UNION
    SELECT w.root, o.id, w.depth + 1
    FROM walk w JOIN org_unit o ON o.parent_ou = w.org_id
    WHERE w.depth < (SELECT count(*) FROM org_unit)
)
SELECT root, org_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY root, org_id
