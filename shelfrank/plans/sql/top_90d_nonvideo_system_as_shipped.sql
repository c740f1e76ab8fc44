WITH RECURSIVE closure(root, org_id) AS (
    SELECT id, id FROM org_unit
    UNION
    SELECT c.root, o.id FROM closure c JOIN org_unit o ON o.parent_ou = c.org_id
),
buckets AS (
    SELECT bk.id AS bucket, h.parent_ou AS root
    FROM bucket bk
    LEFT JOIN usr u ON u.id = bk.owner
    LEFT JOIN org_unit h ON h.id = u.home_ou
    WHERE bk.description = 'last90daytopcircnodvd'
),
loans AS (
    SELECT DISTINCT id, target_copy, circ_lib FROM circulation
    WHERE xact_start > TIMESTAMP '2016-07-01 00:00:00' - INTERVAL 90 DAY
),
facts AS (
    SELECT l.id, l.circ_lib, loc.owning_lib,
           CASE WHEN cn.record > 0 THEN cn.record END AS record
    FROM loans l
    JOIN copies c ON c.id = l.target_copy
    JOIN copy_location loc ON loc.id = c.location
    LEFT JOIN call_number cn ON cn.id = c.call_number
    WHERE c.id <> -1 AND c.opac_visible AND c.holdable AND c.circulate
      AND loc.opac_visible AND loc.holdable AND loc.circulate
      AND (loc.name IS NOT NULL AND NOT (contains(loc.name, 'DVD') OR contains(loc.name, 'Video') OR contains(loc.name, 'Magazines') OR contains(loc.name, 'MAGAZINES') OR contains(loc.name, 'PERIODICALS') OR contains(loc.name, 'ADULT MAGAZINES') OR contains(loc.name, 'CHILDREN''S MAGAZINES') OR contains(loc.name, 'ADULTOS ' || chr(10) || 'ESPANOL ' || chr(10) || 'REVISTAS')))
      AND (c.circ_modifier IS NOT NULL AND NOT contains(c.circ_modifier, 'DVD'))
),
scoped AS (
    SELECT cl.root, f.* FROM facts f JOIN closure cl ON cl.org_id = f.circ_lib
    WHERE cl.root IN (SELECT root FROM buckets)
      AND EXISTS (SELECT 1 FROM closure c2 WHERE c2.root = cl.root AND c2.org_id = f.owning_lib)
),
counts AS (
    SELECT root, record, count(*) AS checkouts FROM scoped GROUP BY root, record
),
cut AS (
    SELECT *, row_number() OVER (PARTITION BY root ORDER BY checkouts DESC, record DESC NULLS LAST) AS rn
    FROM counts
),
kept AS (
    SELECT root, record, checkouts,
           row_number() OVER (PARTITION BY root ORDER BY checkouts DESC, record DESC) AS position
    FROM cut WHERE rn <= 100 AND record IS NOT NULL
)
SELECT b.bucket, k.record, CAST(k.position AS INTEGER) AS position, k.checkouts
FROM buckets b JOIN kept k ON k.root = b.root
