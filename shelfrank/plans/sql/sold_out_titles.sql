WITH usable AS (
    SELECT c.id, cn.record
    FROM copies c
    JOIN copy_location loc ON loc.id = c.location
    JOIN call_number cn ON cn.id = c.call_number
    WHERE c.id <> -1 AND NOT c.deleted AND NOT cn.deleted AND cn.record > 0
      AND c.opac_visible AND c.holdable AND c.circulate AND loc.opac_visible AND loc.holdable AND loc.circulate
),
loans AS (
    SELECT DISTINCT l.id, u.record, l.target_copy, l.xact_start AS start, l.checkin_scan_time
    FROM circulation l JOIN usable u ON u.id = l.target_copy
),
spans AS (
    SELECT record, target_copy, greatest(start, TIMESTAMP '2016-07-01 00:00:00' - INTERVAL 90 DAY) AS start,
           least(coalesce(checkin_scan_time,
                          (SELECT min(n.start) FROM loans n WHERE n.target_copy = l.target_copy AND n.start > l.start),
                          TIMESTAMP '2016-07-01 00:00:00'), TIMESTAMP '2016-07-01 00:00:00') AS stop
    FROM loans l
),
kept AS (SELECT * FROM spans WHERE stop > start),
points AS (SELECT record, start AS time FROM kept UNION SELECT record, stop FROM kept),
gaps AS (SELECT record, time, lead(time) OVER (PARTITION BY record ORDER BY time) AS next FROM points),
busy AS (
    SELECT g.record, g.time, g.next, count(DISTINCT k.target_copy) AS out
    FROM gaps g JOIN kept k ON k.record = g.record AND k.start <= g.time AND k.stop >= g.next
    GROUP BY ALL
),
amounts AS (SELECT record, count(*) AS copies FROM usable GROUP BY record)
SELECT b.record, a.copies, CAST(sum(date_sub('microsecond', b.time, b.next)) AS DOUBLE) / 3600000000.0 AS hours
FROM busy b JOIN amounts a ON a.record = b.record AND a.copies = b.out
GROUP BY b.record, a.copies
