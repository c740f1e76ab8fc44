WITH loans AS (
    SELECT DISTINCT id, target_copy, xact_start FROM circulation
    WHERE xact_start > TIMESTAMP '2016-07-01 00:00:00' - INTERVAL 90 DAY
)
SELECT CASE WHEN cn.record > 0 THEN cn.record END AS record,
       count(*) FILTER (WHERE l.xact_start > TIMESTAMP '2016-07-01 00:00:00' - INTERVAL 14 DAY) AS loans_14d,
       count(*) AS loans_90d
FROM loans l
LEFT JOIN copies c ON c.id = l.target_copy
LEFT JOIN call_number cn ON cn.id = c.call_number
GROUP BY 1
