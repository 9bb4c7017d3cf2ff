-- Per author: distinct notes, notes with a finite best score, best score, mean finite best score.
WITH s AS (
  SELECT note_id,
         CASE WHEN content IS NULL THEN NULL
              WHEN length(content) = 0 THEN CAST('-inf' AS DOUBLE)
              ELSE ln(length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) / 5
         END AS score
  FROM notes),
best AS (SELECT note_id, max(score) AS score FROM s WHERE score IS NOT NULL GROUP BY note_id),
a AS (SELECT DISTINCT user_id, note_id FROM notes)
SELECT a.user_id, CAST(count(*) AS BIGINT) AS n_notes,
       CAST(count(CASE WHEN b.score > CAST('-inf' AS DOUBLE) THEN 1 END) AS BIGINT) AS n_scored,
       max(b.score) AS best_score,
       avg(CASE WHEN b.score > CAST('-inf' AS DOUBLE) THEN b.score END) AS mean_score
FROM a LEFT JOIN best b USING (note_id)
GROUP BY a.user_id
