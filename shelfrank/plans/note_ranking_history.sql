-- The top-10 note rows up to each date on which notes changed, with the best rank on the date before.
WITH s AS (
  SELECT note_id AS item_id, CAST(update_time AS DATE) AS day,
         CASE WHEN content IS NULL THEN NULL
              WHEN length(content) = 0 THEN CAST('-inf' AS DOUBLE)
              ELSE ln(length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) / 5
         END AS score
  FROM notes),
dates AS (SELECT DISTINCT day AS run_date, dense_rank() OVER (ORDER BY day) AS n FROM s WHERE day IS NOT NULL),
ranked AS (
  SELECT run_date, n, item_id, score,
         row_number() OVER (PARTITION BY run_date ORDER BY score DESC, item_id) AS rank
  FROM dates JOIN s ON s.day IS NULL OR s.day <= run_date
  WHERE score IS NOT NULL),
top AS (SELECT * FROM ranked WHERE rank <= 10)
SELECT t.run_date, CAST(t.rank AS INTEGER) AS rank, t.item_id, t.score,
       (SELECT CAST(min(p.rank) AS INTEGER) FROM top p WHERE p.n = t.n - 1 AND p.item_id = t.item_id) AS previous_rank
FROM top t
