WITH loans AS (
    SELECT DISTINCT id, target_copy, circ_lib, CAST(xact_start AS DATE) AS start_day,
           CAST(checkin_scan_time AS DATE) AS checkin_day
    FROM circulation
)
SELECT l.id, l.target_copy, l.circ_lib,
       CASE WHEN cn.record > 0 THEN cn.record END AS record,
       l.start_day, l.checkin_day
FROM loans l
LEFT JOIN copies c ON c.id = l.target_copy
LEFT JOIN call_number cn ON cn.id = c.call_number
