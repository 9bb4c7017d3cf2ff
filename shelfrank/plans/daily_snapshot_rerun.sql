-- One copy of the note ranking for each of the two stored days.
WITH s AS (
  SELECT note_id AS item_id,
         CASE WHEN content IS NULL THEN NULL
              WHEN length(content) = 0 THEN CAST('-inf' AS DOUBLE)
              ELSE ln(length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) / 5
         END AS score
  FROM notes),
ranked AS (SELECT item_id, score, row_number() OVER (ORDER BY score DESC, item_id) AS rank
           FROM s WHERE score IS NOT NULL),
days AS (SELECT DATE '2026-06-29' AS run_date UNION ALL SELECT DATE '2026-06-30')
SELECT d.run_date, CAST(r.rank AS INTEGER) AS rank, r.item_id, r.score, 1 AS tag
FROM ranked r CROSS JOIN days d WHERE r.rank <= 10
