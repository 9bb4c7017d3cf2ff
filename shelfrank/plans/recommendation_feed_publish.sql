-- Active users' ten best recommendations as expiring feed keys (now 2026-06-30 10:30 UTC, one day).
WITH ul AS (SELECT DISTINCT n.user_id, l.label FROM notes n JOIN note_labels l USING (note_id)
            WHERE l.label IS NOT NULL),
cand AS (SELECT DISTINCT ul.user_id, l.note_id FROM ul JOIN note_labels l ON l.label = ul.label),
recs AS (SELECT c.user_id, c.note_id FROM cand c
         WHERE NOT EXISTS (SELECT 1 FROM notes n WHERE n.note_id = c.note_id AND n.user_id = c.user_id)),
s AS (SELECT note_id,
             CASE WHEN content IS NULL THEN NULL
                  WHEN length(content) = 0 THEN CAST('-inf' AS DOUBLE)
                  ELSE ln(length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) / 5
             END AS score
      FROM notes),
best AS (SELECT note_id, max(score) AS score FROM s WHERE score IS NOT NULL GROUP BY note_id),
ranked AS (SELECT r.user_id, r.note_id,
                  row_number() OVER (PARTITION BY r.user_id ORDER BY b.score DESC NULLS LAST, r.note_id) AS rank
           FROM recs r LEFT JOIN best b USING (note_id)),
active AS (SELECT DISTINCT regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id
           FROM active_users)
SELECT r.user_id || '_rec' AS key, string_agg(CAST(r.note_id AS VARCHAR), ',' ORDER BY r.rank) AS value,
       CAST(52200 AS BIGINT) AS ttl_seconds
FROM ranked r JOIN active a ON a.user_id = CAST(r.user_id AS VARCHAR)
WHERE r.rank <= 10 AND a.user_id <> ''
GROUP BY r.user_id
