WITH RECURSIVE closure(root, org_id) AS (
    SELECT id, id FROM org_unit
    UNION
    SELECT c.root, o.id FROM closure c JOIN org_unit o ON o.parent_ou = c.org_id
),
buckets AS (
    SELECT bk.id AS bucket, h.id AS root
    FROM bucket bk
    LEFT JOIN usr u ON u.id = bk.owner
    LEFT JOIN org_unit h ON h.id = u.home_ou
    WHERE bk.description = 'newitemsbranch'
),
eligible AS (
    SELECT c.id, c.call_number, c.circ_lib, CAST(c.create_date AS DATE) AS day, loc.owning_lib
    FROM copies c
    JOIN copy_location loc ON loc.id = c.location AND loc.opac_visible AND loc.holdable AND loc.circulate
    WHERE c.id <> -1 AND c.opac_visible AND c.holdable AND c.circulate
),
scoped AS (
    SELECT cl.root, e.* FROM eligible e JOIN closure cl ON cl.org_id = e.circ_lib
    WHERE cl.root IN (SELECT root FROM buckets)
      AND EXISTS (SELECT 1 FROM closure c2 WHERE c2.root = cl.root AND c2.org_id = e.owning_lib)
),
pool AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY root ORDER BY day DESC NULLS FIRST, id DESC) AS rn
        FROM scoped) WHERE rn <= 300
),
titled AS (
    SELECT p.root, p.day,
           CASE WHEN coalesce(cn.record > 0
                AND re.id IS NOT NULL
                AND NOT regexp_matches(re.marc, '(?s)<leader>.{7}[bs]')
                AND regexp_matches(re.marc, '(?s)<controlfield tag=.008.>.{7}(2015|2016)')
                AND EXISTS (SELECT 1 FROM call_number o JOIN closure c3 ON c3.org_id = o.owning_lib WHERE o.record = cn.record AND c3.root = p.root), false) THEN cn.record END AS title
    FROM pool p
    LEFT JOIN call_number cn ON cn.id = p.call_number
    LEFT JOIN record_entry re ON re.id = cn.record
),
dated AS (
    SELECT root, title AS record, max(day) AS last_added FROM titled GROUP BY root, title
),
cut AS (
    SELECT *, row_number() OVER (PARTITION BY root ORDER BY last_added DESC, record DESC NULLS LAST) AS rn
    FROM dated WHERE last_added IS NOT NULL
),
kept AS (
    SELECT root, record, last_added,
           row_number() OVER (PARTITION BY root ORDER BY last_added DESC, record DESC) AS position
    FROM cut WHERE rn <= 100 AND record IS NOT NULL
)
SELECT b.bucket, k.record, CAST(k.position AS INTEGER) AS position, k.last_added
FROM buckets b JOIN kept k ON k.root = b.root
