-- Per lists row: summed finite best scores of the notes its note media point to, and how many media rows counted.
WITH s AS (
  SELECT note_id,
         CASE WHEN content IS NULL THEN NULL
              WHEN length(content) = 0 THEN CAST('-inf' AS DOUBLE)
              ELSE ln(length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) / 5
         END AS score
  FROM notes),
best AS (SELECT note_id, max(score) AS score FROM s WHERE score IS NOT NULL GROUP BY note_id
         HAVING max(score) > CAST('-inf' AS DOUBLE)),
nm AS (SELECT list_id, TRY_CAST(payload_2 AS BIGINT) AS note_id FROM list_media
       WHERE media_type = '2' AND TRY_CAST(payload_2 AS BIGINT) IS NOT NULL),
per_list AS (SELECT nm.list_id, sum(b.score) AS score, count(*) AS n_notes
             FROM nm JOIN best b USING (note_id) GROUP BY nm.list_id)
SELECT l.list_id AS item_id, coalesce(p.score, 0.0) AS score, CAST(coalesce(p.n_notes, 0) AS BIGINT) AS n_notes
FROM lists l LEFT JOIN per_list p USING (list_id)
