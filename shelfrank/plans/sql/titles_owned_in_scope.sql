WITH RECURSIVE closure(root, org_id) AS (
    SELECT id, id FROM org_unit
    UNION
    SELECT c.root, o.id FROM closure c JOIN org_unit o ON o.parent_ou = c.org_id
)
SELECT DISTINCT cl.root, cn.record
FROM call_number cn
JOIN closure cl ON cl.org_id = cn.owning_lib
WHERE cn.record > 0
