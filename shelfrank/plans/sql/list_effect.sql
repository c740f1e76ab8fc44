WITH members AS (
    SELECT bucket, target_biblio_record_entry AS record, min(create_time) AS joined
    FROM bucket_item GROUP BY ALL
    HAVING min(create_time) BETWEEN TIMESTAMP '2014-07-31 00:00:00' AND TIMESTAMP '2016-06-01 00:00:00'
),
loans AS (
    SELECT DISTINCT l.id, l.xact_start, cn.record
    FROM circulation l JOIN copies c ON c.id = l.target_copy JOIN call_number cn ON cn.id = c.call_number
    WHERE cn.record > 0
)
SELECT m.bucket, count(DISTINCT m.record) AS members,
       count(l.id) FILTER (WHERE l.xact_start < m.joined AND l.xact_start >= m.joined - INTERVAL 30 DAY) AS loans_before,
       count(l.id) FILTER (WHERE l.xact_start >= m.joined AND l.xact_start < m.joined + INTERVAL 30 DAY) AS loans_after
FROM members m LEFT JOIN loans l ON l.record = m.record
GROUP BY m.bucket
