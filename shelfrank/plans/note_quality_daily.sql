-- The day's top-10 note rows by default score, ties by id.
WITH s AS (
  SELECT note_id AS item_id,
         CASE WHEN content IS NULL THEN NULL
              WHEN length(content) = 0 THEN CAST('-inf' AS DOUBLE)
              ELSE ln(length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) / 5
         END AS score
  FROM notes),
ranked AS (
  SELECT item_id, score, row_number() OVER (ORDER BY score DESC, item_id) AS rank
  FROM s WHERE score IS NOT NULL)
SELECT DATE '2026-06-30' AS run_date, CAST(rank AS INTEGER) AS rank, item_id, score, 1 AS tag
FROM ranked WHERE rank <= 10
