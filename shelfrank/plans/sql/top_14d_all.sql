WITH buckets AS (
    SELECT id AS bucket, CAST(NULL AS INTEGER) AS root FROM bucket WHERE description = 'sagelast14daytopcirc'
),
loans AS (
    SELECT DISTINCT id, target_copy, circ_lib FROM circulation
    WHERE xact_start > TIMESTAMP '2016-07-01 00:00:00' - INTERVAL 14 DAY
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
      AND (loc.name IS NOT NULL AND NOT (contains(loc.name, 'Magazines') OR contains(loc.name, 'MAGAZINES') OR contains(loc.name, 'PERIODICALS') OR contains(loc.name, 'ADULT MAGAZINES') OR contains(loc.name, 'CHILDREN''S MAGAZINES') OR contains(loc.name, 'ADULTOS ESPANOL REVISTAS')))
),
scoped AS (
    SELECT CAST(NULL AS INTEGER) AS root, f.* FROM facts f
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
FROM buckets b CROSS JOIN kept k
