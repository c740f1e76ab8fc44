WITH usable AS (
    SELECT DISTINCT cn.record
    FROM copies c
    JOIN copy_location loc ON loc.id = c.location
    JOIN call_number cn ON cn.id = c.call_number
    WHERE c.id <> -1 AND NOT c.deleted AND NOT cn.deleted
      AND c.opac_visible AND c.holdable AND c.circulate
      AND loc.opac_visible AND loc.holdable AND loc.circulate
), members AS (
    SELECT DISTINCT bucket, target_biblio_record_entry AS record FROM bucket_item
), judged AS (
    SELECT bucket, record,
           CASE WHEN record IS NULL OR record <= 0
                     OR NOT EXISTS (SELECT 1 FROM record_entry r WHERE r.id = m.record) THEN 'missing'
                WHEN EXISTS (SELECT 1 FROM record_entry r WHERE r.id = m.record AND r.deleted) THEN 'deleted'
                WHEN NOT EXISTS (SELECT 1 FROM usable u WHERE u.record = m.record) THEN 'no_copy'
           END AS reason
    FROM members m
)
SELECT bucket, record, reason FROM judged WHERE reason IS NOT NULL
