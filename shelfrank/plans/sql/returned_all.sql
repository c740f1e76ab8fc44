WITH buckets AS (
    SELECT id AS bucket, CAST(NULL AS INTEGER) AS root FROM bucket WHERE description = 'sagerecentreturned'
),
loans AS (
    SELECT DISTINCT id, target_copy, circ_lib, checkin_scan_time FROM circulation
    WHERE checkin_scan_time IS NOT NULL
),
facts AS (
    SELECT l.id, l.circ_lib, l.checkin_scan_time, cn.record, loc.owning_lib,
           (c.id <> -1 AND coalesce(c.opac_visible AND c.holdable AND c.circulate, false)
            AND coalesce(loc.opac_visible AND loc.holdable AND loc.circulate, false)) AS usable
    FROM loans l
    JOIN copies c ON c.id = l.target_copy
    JOIN call_number cn ON cn.id = c.call_number AND cn.record > 0
    LEFT JOIN copy_location loc ON loc.id = c.location
),
scoped AS (
    SELECT CAST(NULL AS INTEGER) AS root, f.* FROM facts f
),
pool AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY root ORDER BY CAST(checkin_scan_time AS DATE) DESC,
                                     checkin_scan_time DESC, id DESC) AS rn
        FROM scoped) WHERE rn <= 200
),
titles AS (
    SELECT DISTINCT root,
           CASE WHEN usable THEN record END AS record
    FROM pool p
),
cut AS (
    SELECT *, row_number() OVER (PARTITION BY root ORDER BY record DESC NULLS FIRST) AS rn FROM titles
),
kept AS (
    SELECT root, record, row_number() OVER (PARTITION BY root ORDER BY record DESC) AS position
    FROM cut WHERE rn <= 100 AND record IS NOT NULL
)
SELECT b.bucket, k.record, CAST(k.position AS INTEGER) AS position
FROM buckets b CROSS JOIN kept k
