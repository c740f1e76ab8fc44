WITH groups AS (
    SELECT DISTINCT event_def, CAST(run_time AS DATE) AS run_date FROM trigger_event
    WHERE run_time IS NOT NULL
),
refs AS (
    SELECT DISTINCT te.event_def, CAST(te.run_time AS DATE) AS run_date, eo.id, coalesce(eo.data, '') AS data
    FROM trigger_event te JOIN event_output eo ON eo.id = te.template_output
    WHERE te.run_time IS NOT NULL
),
bodies AS (
    SELECT event_def, run_date, count(*) AS outputs, string_agg(data, '' ORDER BY id) AS body
    FROM refs GROUP BY event_def, run_date
)
SELECT g.event_def, g.run_date, coalesce(b.outputs, 0) AS outputs,
       '<?xml version=''1.0'' encoding=''UTF-8''?>' || chr(10) || '<file type=''notice''>'
       || coalesce(b.body, '') || '</file>' AS body
FROM groups g LEFT JOIN bodies b ON b.event_def = g.event_def AND b.run_date = g.run_date
