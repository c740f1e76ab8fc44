WITH buckets AS (
    SELECT id AS bucket, CAST(NULL AS INTEGER) AS root FROM bucket WHERE description = 'sagenewaudiobooks'
),
eligible AS (
    SELECT c.id, c.call_number, c.circ_lib, CAST(c.create_date AS DATE) AS day, CAST(NULL AS INTEGER) AS owning_lib
    FROM copies c
    WHERE c.id <> -1 AND c.opac_visible AND c.holdable AND c.circulate AND c.circ_modifier = 'Audiobook CD'
),
scoped AS (
    SELECT CAST(NULL AS INTEGER) AS root, e.* FROM eligible e
),
pool AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY root ORDER BY day DESC NULLS FIRST, id DESC) AS rn
        FROM scoped) WHERE rn <= 300
),
titled AS (
    SELECT p.root, p.day,
           CASE WHEN coalesce(cn.record > 0
                AND re.id IS NOT NULL
                AND regexp_matches(re.marc, '(?s)<controlfield tag=.008.>.{7}(2015|2016)'), false) THEN cn.record END AS title
    FROM pool p
    LEFT JOIN call_number cn ON cn.id = p.call_number
    LEFT JOIN record_entry re ON re.id = cn.record
),
titles AS (SELECT DISTINCT root, title AS record FROM titled WHERE title IS NOT NULL),
latest AS (SELECT record, max(id) AS call_number FROM call_number GROUP BY record),
dated AS (
    SELECT t.root, t.record, max(CAST(c.create_date AS DATE)) AS last_added
    FROM titles t
    JOIN latest l ON l.record = t.record
    JOIN copies c ON c.call_number = l.call_number
    GROUP BY t.root, t.record
),
kept AS (
    SELECT * FROM (
        SELECT root, record, last_added,
               row_number() OVER (PARTITION BY root ORDER BY last_added DESC, record DESC) AS position
        FROM dated WHERE last_added IS NOT NULL) WHERE position <= 100
)
SELECT b.bucket, k.record, CAST(k.position AS INTEGER) AS position, k.last_added
FROM buckets b CROSS JOIN kept k
