-- The day's top-10 lists rows by valid media count, ties by id.
WITH s AS (
  SELECT l.list_id AS item_id, CAST(coalesce(c.n, 0) AS BIGINT) AS score
  FROM lists l
  LEFT JOIN (SELECT list_id, count(*) AS n FROM list_media
             WHERE media_type IN ('1', '2', '3') GROUP BY list_id) c USING (list_id)),
ranked AS (SELECT item_id, score, row_number() OVER (ORDER BY score DESC, item_id) AS rank FROM s)
SELECT DATE '2026-06-30' AS run_date, CAST(rank AS INTEGER) AS rank, item_id, score, 1 AS tag
FROM ranked WHERE rank <= 10
