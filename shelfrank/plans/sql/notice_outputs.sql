SELECT te.event_def, CAST(te.run_time AS DATE) AS run_date, te.template_output AS output,
       count(*) AS events
FROM trigger_event te
WHERE te.run_time IS NOT NULL AND te.template_output IS NOT NULL
  AND te.template_output IN (SELECT id FROM event_output)
GROUP BY 1, 2, 3
