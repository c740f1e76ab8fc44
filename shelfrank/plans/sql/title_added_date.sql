WITH latest AS (
    SELECT record, max(id) AS call_number FROM call_number WHERE record > 0 GROUP BY record
)
SELECT l.record, l.call_number, max(CAST(c.create_date AS DATE)) AS last_added
FROM latest l
LEFT JOIN copies c ON c.call_number = l.call_number
GROUP BY l.record, l.call_number
