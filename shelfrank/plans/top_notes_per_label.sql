-- Per label, the ten best notes by their best non-NULL default score.
WITH s AS (
  SELECT note_id,
         CASE WHEN content IS NULL THEN NULL
              WHEN length(content) = 0 THEN CAST('-inf' AS DOUBLE)
              ELSE ln(length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) / 5
         END AS score
  FROM notes),
best AS (SELECT note_id, max(score) AS score FROM s WHERE score IS NOT NULL GROUP BY note_id),
lab AS (SELECT DISTINCT note_id, label FROM note_labels WHERE label IS NOT NULL),
ranked AS (
  SELECT l.label, b.note_id, b.score,
         row_number() OVER (PARTITION BY l.label ORDER BY b.score DESC, b.note_id) AS rank
  FROM lab l JOIN best b USING (note_id))
SELECT label, CAST(rank AS INTEGER) AS rank, note_id, score FROM ranked WHERE rank <= 10
