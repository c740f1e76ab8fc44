SELECT c.id, c.call_number, c.circ_lib,
       CASE WHEN cn.record > 0 THEN cn.record END AS record,
       CAST(c.create_date AS DATE) AS day
FROM copies c
LEFT JOIN call_number cn ON cn.id = c.call_number
