-- Both top-10 rankings of the day, tagged by kind.
WITH ns AS (
  SELECT note_id AS item_id,
         CASE WHEN content IS NULL THEN NULL
              WHEN length(content) = 0 THEN CAST('-inf' AS DOUBLE)
              ELSE ln(length(content) + length(regexp_replace(content, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) / 5
         END AS score
  FROM notes),
nr AS (SELECT item_id, score, row_number() OVER (ORDER BY score DESC, item_id) AS rank
       FROM ns WHERE score IS NOT NULL),
ls AS (
  SELECT l.list_id AS item_id, CAST(coalesce(c.n, 0) AS DOUBLE) AS score
  FROM lists l
  LEFT JOIN (SELECT list_id, count(*) AS n FROM list_media
             WHERE media_type IN ('1', '2', '3') GROUP BY list_id) c USING (list_id)),
lr AS (SELECT item_id, score, row_number() OVER (ORDER BY score DESC, item_id) AS rank FROM ls)
SELECT DATE '2026-06-30' AS run_date, 'note' AS kind, CAST(rank AS INTEGER) AS rank, item_id, score, 1 AS tag
FROM nr WHERE rank <= 10
UNION ALL
SELECT DATE '2026-06-30', 'list', CAST(rank AS INTEGER), item_id, score, 1 FROM lr WHERE rank <= 10
