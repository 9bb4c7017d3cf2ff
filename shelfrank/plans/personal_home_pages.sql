-- A page of ten notes for every active user: recommendations first, then the best notes of all.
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
active AS (SELECT DISTINCT regexp_replace(user_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS user_id FROM active_users),
personal AS (
  SELECT a.user_id, row_number() OVER (PARTITION BY r.user_id ORDER BY b.score DESC NULLS LAST, r.note_id) AS place, r.note_id
  FROM active a JOIN recs r ON CAST(r.user_id AS VARCHAR) = a.user_id LEFT JOIN best b USING (note_id)
  QUALIFY place <= 10),
filled AS (SELECT a.user_id, count(p.place) AS n FROM active a LEFT JOIN personal p USING (user_id) GROUP BY a.user_id),
rest AS (
  SELECT f.user_id, f.n + row_number() OVER (PARTITION BY f.user_id ORDER BY b.score DESC, b.note_id) AS place, b.note_id
  FROM filled f CROSS JOIN best b
  WHERE f.n < 10 AND f.user_id <> ''
    AND NOT EXISTS (SELECT 1 FROM personal p WHERE p.user_id = f.user_id AND p.note_id = b.note_id)
    AND NOT EXISTS (SELECT 1 FROM notes n WHERE CAST(n.user_id AS VARCHAR) = f.user_id AND n.note_id = b.note_id)
  QUALIFY place <= 10)
SELECT DATE '2026-06-30' AS run_date, user_id, CAST(place AS INTEGER) AS place, note_id, source
FROM (SELECT *, 'personal' AS source FROM personal UNION ALL SELECT *, 'default' AS source FROM rest)
