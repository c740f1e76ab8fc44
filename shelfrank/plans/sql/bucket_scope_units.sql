WITH RECURSIVE closure(root, org_id) AS (
    SELECT id, id FROM org_unit
    UNION
    SELECT c.root, o.id FROM closure c JOIN org_unit o ON o.parent_ou = c.org_id
),
managed AS (
    SELECT bk.id AS bucket, bk.description,
           CASE WHEN bk.description IN ('sagenewitems', 'sagenewyoungadult', 'sagenewkids', 'sagenewlp',
                                        'sagenewdvds', 'sagenewaudiobooks', 'sagerecentreturned',
                                        'sagelast14daytopcirc') THEN 'all'
                WHEN bk.description = 'newitemsbranch' THEN 'branch'
                ELSE 'system' END AS level,
           h.id AS home_id, h.parent_ou
    FROM bucket bk
    LEFT JOIN usr u ON u.id = bk.owner
    LEFT JOIN org_unit h ON h.id = u.home_ou
    WHERE bk.description IN ('sagenewitems', 'sagenewyoungadult', 'sagenewkids', 'sagenewlp', 'sagenewdvds',
                             'sagenewaudiobooks', 'newitems', 'newyoungadult', 'newkids', 'sagerecentreturned',
                             'recentreturned', 'sagelast14daytopcirc', 'last14daytopcirc', 'last90daytopcirc',
                             'last90daytopcircdvd', 'last90daytopcircnodvd', 'newitemsbranch')
),
rooted AS (
    SELECT bucket, description, level,
           CASE level WHEN 'branch' THEN home_id WHEN 'system' THEN parent_ou END AS root
    FROM managed
)
SELECT r.bucket, r.root, cl.org_id
FROM rooted r JOIN closure cl ON cl.root = r.root
WHERE r.level <> 'all'
