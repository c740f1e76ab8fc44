SELECT table_name, check_name, CAST(bad_rows AS BIGINT) AS bad_rows FROM (
    SELECT 'org_unit' AS table_name, 'rows' AS check_name, count(*) AS bad_rows FROM org_unit
    UNION ALL SELECT 'org_unit', 'repeated_id', coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM org_unit GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'org_unit', 'repeated_row', (SELECT count(*) FROM org_unit) - (SELECT count(*) FROM (SELECT DISTINCT * FROM org_unit))
    UNION ALL SELECT 'copy_location' AS table_name, 'rows' AS check_name, count(*) AS bad_rows FROM copy_location
    UNION ALL SELECT 'copy_location', 'repeated_id', coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM copy_location GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'copy_location', 'repeated_row', (SELECT count(*) FROM copy_location) - (SELECT count(*) FROM (SELECT DISTINCT * FROM copy_location))
    UNION ALL SELECT 'usr' AS table_name, 'rows' AS check_name, count(*) AS bad_rows FROM usr
    UNION ALL SELECT 'usr', 'repeated_id', coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM usr GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'usr', 'repeated_row', (SELECT count(*) FROM usr) - (SELECT count(*) FROM (SELECT DISTINCT * FROM usr))
    UNION ALL SELECT 'bucket' AS table_name, 'rows' AS check_name, count(*) AS bad_rows FROM bucket
    UNION ALL SELECT 'bucket', 'repeated_id', coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM bucket GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'bucket', 'repeated_row', (SELECT count(*) FROM bucket) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bucket))
    UNION ALL SELECT 'bucket_item' AS table_name, 'rows' AS check_name, count(*) AS bad_rows FROM bucket_item
    UNION ALL SELECT 'bucket_item', 'repeated_id', coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM bucket_item GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'bucket_item', 'repeated_row', (SELECT count(*) FROM bucket_item) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bucket_item))
    UNION ALL SELECT 'record_entry' AS table_name, 'rows' AS check_name, count(*) AS bad_rows FROM record_entry
    UNION ALL SELECT 'record_entry', 'repeated_id', coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM record_entry GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'record_entry', 'repeated_row', (SELECT count(*) FROM record_entry) - (SELECT count(*) FROM (SELECT DISTINCT * FROM record_entry))
    UNION ALL SELECT 'call_number' AS table_name, 'rows' AS check_name, count(*) AS bad_rows FROM call_number
    UNION ALL SELECT 'call_number', 'repeated_id', coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM call_number GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'call_number', 'repeated_row', (SELECT count(*) FROM call_number) - (SELECT count(*) FROM (SELECT DISTINCT * FROM call_number))
    UNION ALL SELECT 'copies' AS table_name, 'rows' AS check_name, count(*) AS bad_rows FROM copies
    UNION ALL SELECT 'copies', 'repeated_id', coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM copies GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'copies', 'repeated_row', (SELECT count(*) FROM copies) - (SELECT count(*) FROM (SELECT DISTINCT * FROM copies))
    UNION ALL SELECT 'circulation' AS table_name, 'rows' AS check_name, count(*) AS bad_rows FROM circulation
    UNION ALL SELECT 'circulation', 'repeated_id', coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM circulation GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'circulation', 'repeated_row', (SELECT count(*) FROM circulation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM circulation))
    UNION ALL SELECT 'trigger_event' AS table_name, 'rows' AS check_name, count(*) AS bad_rows FROM trigger_event
    UNION ALL SELECT 'trigger_event', 'repeated_id', coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM trigger_event GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'trigger_event', 'repeated_row', (SELECT count(*) FROM trigger_event) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trigger_event))
    UNION ALL SELECT 'event_output' AS table_name, 'rows' AS check_name, count(*) AS bad_rows FROM event_output
    UNION ALL SELECT 'event_output', 'repeated_id', coalesce(sum(n), 0) FROM (SELECT id, count(*) AS n FROM event_output GROUP BY id HAVING count(*) > 1)
    UNION ALL SELECT 'event_output', 'repeated_row', (SELECT count(*) FROM event_output) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_output))
    UNION ALL SELECT 'copies', 'dangling_call_number', count(*) FROM copies WHERE call_number IS NOT NULL AND call_number NOT IN (SELECT id FROM call_number)
    UNION ALL SELECT 'copies', 'dangling_location', count(*) FROM copies WHERE location IS NOT NULL AND location NOT IN (SELECT id FROM copy_location)
    UNION ALL SELECT 'call_number', 'dangling_record', count(*) FROM call_number WHERE record IS NOT NULL AND record NOT IN (SELECT id FROM record_entry)
    UNION ALL SELECT 'circulation', 'dangling_target_copy', count(*) FROM circulation WHERE target_copy IS NOT NULL AND target_copy NOT IN (SELECT id FROM copies)
    UNION ALL SELECT 'bucket', 'dangling_owner', count(*) FROM bucket WHERE owner IS NOT NULL AND owner NOT IN (SELECT id FROM usr)
    UNION ALL SELECT 'bucket_item', 'dangling_bucket', count(*) FROM bucket_item WHERE bucket IS NOT NULL AND bucket NOT IN (SELECT id FROM bucket)
    UNION ALL SELECT 'usr', 'dangling_home_ou', count(*) FROM usr WHERE home_ou IS NOT NULL AND home_ou NOT IN (SELECT id FROM org_unit)
    UNION ALL SELECT 'trigger_event', 'dangling_template_output', count(*) FROM trigger_event WHERE template_output IS NOT NULL AND template_output NOT IN (SELECT id FROM event_output)
    UNION ALL SELECT 'circulation', 'checkin_before_start', count(*) FROM circulation WHERE checkin_scan_time < xact_start
    UNION ALL SELECT 'copies', 'null_flags', count(*) FROM copies WHERE opac_visible IS NULL OR holdable IS NULL OR circulate IS NULL
)
