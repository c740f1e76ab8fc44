WITH runs AS (
    SELECT e.event_def, CAST(e.run_time AS DATE) AS day, count(*) AS events,
           count(*) FILTER (WHERE e.state <> 'invalid' AND (o.id IS NULL OR o.is_error OR o.data IS NULL)) AS unsent
    FROM trigger_event e LEFT JOIN event_output o ON o.id = e.template_output
    WHERE e.run_time < TIMESTAMP '2016-07-01 00:00:00'
    GROUP BY ALL
),
days AS (
    SELECT event_def, CAST(unnest(range(min(day)::TIMESTAMP, TIMESTAMP '2016-07-01', INTERVAL 1 DAY)) AS DATE) AS day
    FROM runs GROUP BY event_def
)
SELECT d.event_def, CAST(DATE '2016-07-01' - d.day AS INTEGER) AS days_back,
       strftime(d.day, '%Y-%m-%d') AS ymd, strftime(d.day, '%m-%d-%Y') AS mdy,
       coalesce(r.events, 0) AS events, coalesce(r.unsent, 0) AS unsent
FROM days d LEFT JOIN runs r ON r.event_def = d.event_def AND r.day = d.day
WHERE coalesce(r.events, 0) = 0 OR r.unsent > 0
