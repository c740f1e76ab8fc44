WITH history AS (
    SELECT target_copy, count(DISTINCT id) AS loans, max(xact_start) AS last_start
    FROM circulation GROUP BY target_copy
)
SELECT c.id AS copy, c.circ_lib, c.location,
       CASE WHEN cn.record > 0 THEN cn.record END AS record,
       coalesce(h.loans, 0) AS loans, CAST(h.last_start AS DATE) AS last_loan
FROM copies c
LEFT JOIN history h ON h.target_copy = c.id
LEFT JOIN call_number cn ON cn.id = c.call_number
WHERE c.id <> -1 AND NOT c.deleted
  AND c.create_date <= TIMESTAMP '2016-07-01 00:00:00' - INTERVAL 365 DAY
  AND NOT EXISTS (SELECT 1 FROM circulation l WHERE l.target_copy = c.id
                  AND l.xact_start > TIMESTAMP '2016-07-01 00:00:00' - INTERVAL 365 DAY)
