WITH borrowed AS (
    SELECT DISTINCT l.usr, cn.record
    FROM circulation l
    JOIN copies c ON c.id = l.target_copy
    JOIN copy_location loc ON loc.id = c.location
    JOIN call_number cn ON cn.id = c.call_number
    WHERE l.xact_start > TIMESTAMP '2016-07-01 00:00:00' - INTERVAL 90 DAY
      AND cn.record > 0
      AND c.id <> -1 AND c.opac_visible AND c.holdable AND c.circulate
      AND loc.opac_visible AND loc.holdable AND loc.circulate
      AND (loc.name IS NOT NULL AND NOT (contains(loc.name, 'Magazines') OR contains(loc.name, 'MAGAZINES') OR contains(loc.name, 'PERIODICALS') OR contains(loc.name, 'ADULT MAGAZINES') OR contains(loc.name, 'CHILDREN''S MAGAZINES') OR contains(loc.name, 'ADULTOS ESPANOL REVISTAS')))
),
pairs AS (
    SELECT a.record, b.record AS other, count(*) AS patrons
    FROM borrowed a JOIN borrowed b ON b.usr = a.usr AND b.record <> a.record
    GROUP BY a.record, b.record
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY record ORDER BY patrons DESC, other DESC) AS position FROM pairs
)
SELECT record, other, CAST(position AS INTEGER) AS position, patrons FROM ranked WHERE position <= 10
